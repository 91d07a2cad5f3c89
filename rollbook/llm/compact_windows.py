"""Compact windows, which group the passages of a text by their min-hash token.

The Cartesian tree of a sequence has the minimum at its root, with subtrees built from the values to
its left and right. A node ``(left, centre, right)`` represents all subsequences that lie within
``[left, right)`` and contain ``centre``; they all have the value at ``centre`` as their minimum.
For ``n`` random values, about ``2n / (width + 1)`` nodes span at least ``width`` tokens.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (SIGMOD 2023).
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import expand_ranges

_INDEX_MASK = 2**32 - 1
# One in eight random signed 64-bit integers is below this threshold.
_SMALL_HASH_THRESHOLD = -(2**63) + 2**61


def build_compact_windows(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted nodes at least ``width`` wide, as rows ``left``, ``centre`` and ``right``.

    Builds one tree per sorted range ``[left, right)`` of ``hashes``, processing all trees level by
    level. Hashes are compared by their high 32 bits, and on ties the leftmost is the ancestor. A
    chain of ties is split in a single step, so repetitive text does not add levels.
    """
    positions = _find_candidate_centres(hashes, width)
    rank = np.append(hashes[positions], 0) & ~_INDEX_MASK
    index = np.arange(len(rank))
    leftmost_key = rank | index
    rightmost_key = rank | (_INDEX_MASK - index)
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := right - left >= width).any():
        left, right = left[is_wide], right[is_wide]
        bounds = np.searchsorted(positions, np.column_stack([left, right]).ravel())
        first_min = np.minimum.reduceat(leftmost_key, bounds)[::2] & _INDEX_MASK
        last_min = ~np.minimum.reduceat(rightmost_key, bounds)[::2] & _INDEX_MASK

        range_idx, candidate_idx = expand_ranges(first_min, last_min + 1)
        is_min = rank[candidate_idx] == rank[first_min][range_idx]
        range_idx = range_idx[is_min]
        centre = positions[candidate_idx[is_min]]
        start = np.where(
            centre == positions[first_min][range_idx],
            left[range_idx],
            np.roll(centre, 1) + 1,
        )
        levels.append(
            np.stack([start, centre, right[range_idx]])[
                :, right[range_idx] - start >= width
            ]
        )

        left = np.sort(np.append(left, centre + 1))
        right = np.sort(np.append(centre, right))
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def _find_candidate_centres(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions that could hold the minimum of ``width`` consecutive hashes.

    These are the hashes below the threshold, plus every run of ``width`` or more without one.
    """
    is_candidate = hashes < _SMALL_HASH_THRESHOLD
    small_positions = np.concatenate(
        [[-1], np.flatnonzero(is_candidate), [len(hashes)]]
    )
    wide_gaps = np.flatnonzero(np.diff(small_positions) > width)
    is_candidate[
        expand_ranges(small_positions[wide_gaps] + 1, small_positions[wide_gaps + 1])[1]
    ] = True
    return np.flatnonzero(is_candidate)
