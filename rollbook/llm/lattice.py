"""Subword lattices that sum over all segmentations of a word using the forward algorithm.

See Kudo, "Subword Regularization" (ACL 2018), for the unigram model over pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd


class Trie(NamedTuple):
    """Byte-level trie of vocabulary pieces, rooted at state 0.

    The key ``256 * state + byte`` at ``steps[n]`` is the transition to state ``n + 1``.
    ``piece_at`` holds the id of the piece ending at each state, or -1 if there is none.
    """

    steps: pd.Index
    piece_at: np.ndarray
    n_pieces: int


def build_trie(pieces: Iterable[bytes]) -> Trie:
    transitions, terminal_states = {}, []
    for piece in pieces:
        state = 0
        for byte in piece:
            state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
        terminal_states.append(state)
    piece_at = np.full(len(transitions) + 1, -1, np.int32)
    piece_at[terminal_states] = np.arange(len(terminal_states))
    return Trie(pd.Index(list(transitions)), piece_at, len(terminal_states))


class Lattice:
    """Segmentation lattice with a node at each byte boundary and an arc for each matching piece.

    Operations are vectorized across words. Arcs are grouped by offset and length and ordered by
    offset, so no two arcs in a group share a node.
    """

    def __init__(self, trie: Trie, words: list[bytes]):
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._last = np.cumsum(self._lengths + 1) - 1
        self._first = self._last - self._lengths
        self._bytes = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        self._arcs = list(self._find_arcs(trie))

    def _find_arcs(
        self, trie: Trie
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        in_word = np.ones(len(self._bytes), bool)
        in_word[self._last] = False
        starts = self._first
        while len(starts := starts[in_word[starts]]):
            length = 0
            positions = starts
            states = np.zeros(len(starts), np.int64)
            while len(positions):
                states = (
                    trie.steps.get_indexer(256 * states + self._bytes[positions]) + 1
                )
                length, positions = length + 1, positions + 1
                pieces = trie.piece_at[states]
                if len(matched := np.flatnonzero((pieces >= 0) & (states > 0))):
                    yield positions[matched] - length, positions[matched], pieces[
                        matched
                    ]
                active = np.flatnonzero((states > 0) & in_word[positions])
                positions = positions[active]
                states = states[active]
            starts = starts + 1

    def _sweep(
        self, log_probs: np.ndarray, start_nodes: np.ndarray, arcs: Iterable
    ) -> np.ndarray:
        """Return the log of the total probability of paths from ``start_nodes`` to each node."""
        log_totals = np.full((len(self._bytes), *log_probs.shape[1:]), -np.inf)
        log_totals[start_nodes] = 0
        for src, dst, pieces in arcs:
            path_log_probs = log_totals.take(src, axis=0) + log_probs.take(
                pieces, axis=0
            )
            log_totals[dst] = np.logaddexp(log_totals.take(dst, axis=0), path_log_probs)
        return log_totals

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (words, models). ``log_probs`` has one row per piece."""
        return self._sweep(log_probs, self._first, self._arcs)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model using the forward-backward algorithm."""
        reversed_arcs = [
            (dst, src, pieces) for src, dst, pieces in reversed(self._arcs)
        ]
        log_forward = self._sweep(log_probs, self._first, self._arcs)
        log_backward = self._sweep(log_probs, self._last, reversed_arcs)
        log_forward += np.repeat(
            np.log(word_counts) - log_forward[self._last], self._lengths + 1
        )
        src, dst, pieces = map(np.concatenate, zip(*self._arcs))
        arc_counts = np.exp(log_forward[src] + log_probs[pieces] + log_backward[dst])
        return np.bincount(pieces, arc_counts, len(log_probs))
