"""Verify and remove passages that a text duplicates from candidate excerpts.

Most passage pairs are only a few hundred words long, too short to vectorize efficiently on their
own. Each text is therefore processed by a coroutine that yields the pairs it needs compared next,
and the pairs from many texts are compared in one batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pandas as pd

from rollbook.llm.arrays import find_run_boundaries
from rollbook.llm.words import hash_batch, shingle_hashes, word_hashes, word_offsets

# Fixed-point value of one shingle in the integer surplus score, which rounds in favour of a match.
SURPLUS_UNIT = 2**24

_TEXTS_AT_ONCE = 128
_SHINGLES_AT_ONCE = 30_000

Ranges = list[tuple[int, int]]
# Yields pairs to compare and receives the ranges of matching start positions for each pair.
ComparisonCoroutine = Generator[list["Pair"], list[Ranges], Any]


@dataclass(frozen=True)
class PassageConfig:
    """Match criteria and approximate search parameters for duplicate passages.

    Two equal-length spans of at least ``min_words`` words match if their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``. Identical
    spans share all ``n_hashes`` MinHash values. With the defaults, minimum-length spans exactly at
    the threshold share at least ``min_shared`` of them 99.8% of the time.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    min_shared: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words < 2**16:
            raise ValueError(
                "a passage must hold a shingle, and fewer than 65,536 words"
            )
        if not (1 <= self.min_shared <= self.n_hashes and 0 < self.threshold <= 1):
            raise ValueError(
                "min_shared must lie in 1..n_hashes and the threshold in (0, 1]"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_duplicate_passages(
    text: bytes, excerpts: list[dict], passages: PassageConfig
) -> dict | None:
    """Remove duplicate passages and their trailing whitespace, or return None if there are none.

    Each excerpt has a ``text``, a ``source_id`` and the word offset it aligns to (``lines_up_at``).
    """
    return remove_duplicate_passages_batch([text], [excerpts], passages)[0]


def remove_duplicate_passages_batch(
    texts: list[bytes], excerpts: list[list[dict]], passages: PassageConfig
) -> list[dict | None]:
    """Return the result of ``remove_duplicate_passages`` for each text in a batch."""
    words, offsets = hash_batch(texts)
    shingles = shingle_hashes(words, passages.shingle_words)
    ends = np.maximum(offsets[1:] - passages.shingle_words + 1, offsets[:-1])
    coroutines = (
        _find_duplicate_passages(shingles[begin:end], text_excerpts, passages)
        for begin, end, text_excerpts in zip(offsets.tolist(), ends.tolist(), excerpts)
    )
    matches_per_text = run_batched_comparisons(coroutines, passages)
    return [
        _strip_passages(text, matches) if matches else None
        for text, matches in zip(texts, matches_per_text)
    ]


def _strip_passages(text: bytes, matches: list[tuple[int, int, int]]) -> dict:
    offsets = np.append(word_offsets(text), len(text))
    keep_mask = np.ones(len(offsets) - 1, bool)
    for start, n_words, _ in matches:
        keep_mask[start : start + n_words] = False
    cleaned = text[: offsets[0]] + b"".join(
        text[offsets[a] : offsets[b]] for a, b in _find_true_runs(keep_mask)
    )
    cleaned = cleaned if keep_mask[-1] else cleaned.rstrip()
    return {
        "text": cleaned,
        "n_words": np.count_nonzero(~keep_mask),
        "passages": matches,
    }


def _find_duplicate_passages(
    shingles: np.ndarray, excerpts: list[dict], passages: PassageConfig
) -> ComparisonCoroutine:
    """Return the word offset, length and earliest verified source of each duplicate passage.

    A match for one passage applies to every passage in the text with the same shingle set.
    """
    if len(shingles) < passages.width:
        return []
    excerpts_by_source = defaultdict(list)
    for excerpt in excerpts:
        excerpts_by_source[excerpt["source_id"]].append(excerpt)
    set_ids = _assign_shingle_set_ids(shingles, passages.width)
    is_attributed = np.zeros(len(set_ids), bool)
    matches = []
    for source_id in sorted(excerpts_by_source):
        is_unmatched = ~is_attributed[set_ids]
        if not is_unmatched.any():
            break
        is_verified = yield from _verify(
            shingles, excerpts_by_source[source_id], is_unmatched, passages
        )
        is_in_source = np.zeros(len(set_ids), bool)
        is_in_source[set_ids[is_verified]] = True
        # Report the full passage, since part of it may not match on its own.
        for start, stop in _find_true_runs(is_in_source[set_ids]):
            if is_unmatched[start:stop].any():
                matches.append(
                    (start, stop - start + passages.min_words - 1, source_id)
                )
        is_attributed |= is_in_source
    return sorted(matches)


def _assign_shingle_set_ids(shingles: np.ndarray, width: int) -> np.ndarray:
    """Assign an id to each start position, shared by passages with the same shingle set."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return np.arange(len(shingles) - width + 1)
    return np.unique(
        sum_distinct_per_window(shingles, find_previous_occurrences(shingles), width),
        return_inverse=True,
    )[1]


def _verify(
    shingles: np.ndarray,
    excerpts: list[dict],
    is_unmatched: np.ndarray,
    passages: PassageConfig,
) -> ComparisonCoroutine:
    """Return a mask of start positions whose passage matches one of a source's aligned ``excerpts``.

    Skip the source if no unmatched passage lies within the span of its shared shingles. Skip an
    excerpt if all passages in that span are already verified.
    """
    is_verified, pairs = np.zeros(len(is_unmatched), bool), []
    shingles_by_text = {
        text: shingle_hashes(word_hashes(text.encode()), passages.shingle_words)
        for text in {excerpt["text"] for excerpt in excerpts}
    }
    for excerpt in excerpts:
        offset = max(excerpt["lines_up_at"], 0)
        other = shingles_by_text[excerpt["text"]][offset - excerpt["lines_up_at"] :]
        pairs.append(
            (offset, Pair(shingles[offset : offset + len(other)], other, passages))
        )
    if not any(is_unmatched[offset:][pair.enclosed].any() for offset, pair in pairs):
        return is_verified
    pairs.sort(key=lambda entry: -len(entry[1].known))
    batch_size = 1
    while pairs:
        matched_ranges = yield [pair for _, pair in pairs[:batch_size]]
        for (offset, _), ranges in zip(pairs, matched_ranges):
            for start, stop in ranges:
                is_verified[offset + start : offset + stop] = True
        remaining, batch_size = pairs[batch_size:], 2 * batch_size
        pairs = [
            (pos, pair)
            for pos, pair in remaining
            if not is_verified[pos:][pair.enclosed].all()
        ]
    return is_verified


def run_batched_comparisons(
    coroutines: Iterable[ComparisonCoroutine], passages: PassageConfig
) -> list:
    """Run ``coroutines`` with bounded concurrency and return their results in input order."""
    pending = ((index, coroutine, None) for index, coroutine in enumerate(coroutines))
    results, ready = {}, []
    while active := ready + list(islice(pending, _TEXTS_AT_ONCE - len(ready))):
        requests = []
        for index, coroutine, response in active:
            try:
                requests.append((index, coroutine, coroutine.send(response)))
            except StopIteration as exc:
                results[index] = exc.value
        matched_ranges = iter(
            held_starts([pair for *_, pairs in requests for pair in pairs], passages)
        )
        ready = [
            (*task, list(islice(matched_ranges, len(pairs))))
            for *task, pairs in requests
        ]
    return [results[index] for index in range(len(results))]


def held_starts(pairs: list[Pair], passages: PassageConfig) -> list[Ranges]:
    """Return, per pair, the ranges of start positions where ``own`` matches a passage of ``other``."""
    fast_path_results = [pair.evident_starts() for pair in pairs]
    full_results = _compare_pairs(
        [pair for pair, ranges in zip(pairs, fast_path_results) if ranges is None],
        passages,
    )
    return [
        next(full_results) if ranges is None else ranges for ranges in fast_path_results
    ]


def _compare_pairs(pairs: list[Pair], passages: PassageConfig) -> Iterator[Ranges]:
    bounds = find_run_boundaries(
        np.cumsum([len(pair.own) for pair in pairs]) // _SHINGLES_AT_ONCE
    )
    for begin, end in zip(bounds, bounds[1:]):
        yield from _ComparisonBatch(pairs[begin:end], passages).held_starts()


class Pair:
    """A text's shingles (``own``) aligned with at least as many excerpt shingles (``other``).

    Matches are trimmed to shared shingles, so only start positions ``enclosed`` by the first and
    last shared shingle can match. This preserves the words surrounding a duplicate passage.
    """

    def __init__(self, own: np.ndarray, other: np.ndarray, passages: PassageConfig):
        self.own = own
        self.other = other[: len(own)]
        self.passages = passages
        self.agrees = own == self.other
        self.is_known, is_mismatch = self.agrees.copy(), ~self.agrees
        if len(mismatches := own[is_mismatch]):
            sorted_other = np.sort(other)
            self.is_known[is_mismatch] = (
                sorted_other.take(sorted_other.searchsorted(mismatches), mode="clip")
                == mismatches
            )
        (self.known,) = self.is_known.nonzero()
        start, stop = (
            (int(self.known[0]), int(self.known[-1]) + 1) if len(self.known) else (0, 0)
        )
        self.shared = slice(start, stop)
        self.enclosed = slice(start, max(stop - passages.width + 1, start))

    def evident_starts(self) -> Ranges | None:
        """Return matching start ranges via a fast path, or None if a set comparison is needed."""
        if self.enclosed.start == self.enclosed.stop:
            return []
        return (
            [(self.enclosed.start, self.enclosed.stop)]
            if self._agree_throughout()
            else None
        )

    def _agree_throughout(self) -> bool:
        """Check whether element-wise equal shingles are enough to match the entire shared span."""
        is_equal = self.agrees[self.shared]
        if not (is_equal[0] and is_equal[-1]):
            return False
        if is_equal.all():
            return True
        equal_shingles = np.sort(self.own[self.shared][is_equal])
        n_shared = 1 + np.count_nonzero(equal_shingles[1:] != equal_shingles[:-1])
        return (
            n_shared / (n_shared + 2 * (len(is_equal) - len(equal_shingles)))
            >= self.passages.threshold
        )


class _ComparisonBatch:
    """Pairs concatenated for vectorized comparison.

    Each shingle's previous occurrence within its pair is stored in ``ours`` for the text, ``theirs``
    for the excerpt and ``either`` for both interleaved. ``is_foreign`` marks excerpt-only shingles.
    """

    def __init__(self, pairs: list[Pair], passages: PassageConfig):
        sizes = [len(pair.own) for pair in pairs]
        self.passages = passages
        self.bounds = np.cumsum([0, *sizes])
        self.pair_of = np.repeat(np.arange(len(pairs)), sizes)
        self.is_known = np.concatenate([pair.is_known for pair in pairs])
        (self.known,) = self.is_known.nonzero()
        interleaved = np.empty(2 * self.bounds[-1], pairs[0].own.dtype)
        interleaved[::2] = np.concatenate([pair.own for pair in pairs])
        interleaved[1::2] = np.concatenate([pair.other for pair in pairs])
        self.agrees = interleaved[::2] == interleaved[1::2]

        ids, order = _sort_with_positions(interleaved)
        is_new = np.diff(ids * len(pairs) + self.pair_of[order >> 1], prepend=-1) != 0
        group_ids = is_new.astype(np.int64).cumsum()
        is_excerpt = (order & 1).astype(bool)
        (text_ranks,), (excerpt_ranks,) = (~is_excerpt).nonzero(), is_excerpt.nonzero()
        text_groups = group_ids[text_ranks]
        excerpt_groups = group_ids[excerpt_ranks]
        text_order = order[text_ranks] >> 1
        excerpt_order = order[excerpt_ranks] >> 1
        self.ours = _previous_occurrences_from_sorted(text_groups, text_order)
        self.theirs = _previous_occurrences_from_sorted(excerpt_groups, excerpt_order)
        self.either = _previous_occurrences_from_sorted(group_ids, order)
        is_excerpt_only = np.ones(group_ids[-1] + 1, bool)
        self.is_foreign = np.empty_like(self.agrees)
        is_excerpt_only[text_groups] = False
        self.is_foreign[excerpt_order] = is_excerpt_only[excerpt_groups]

    def held_starts(self) -> list[Ranges]:
        """Return each pair's start ranges within matched spans, trimmed to shared shingles."""
        width = self.passages.width
        ones = np.ones(len(self.either), np.int32)
        union = sum_distinct_per_window(ones, self.either, 2 * width)[::2]
        size_sums = sum(
            sum_distinct_per_window(ones[::2], side, width)
            for side in (self.ours, self.theirs)
        )
        (starts,) = ((size_sums - union) / union >= self.passages.threshold).nonzero()
        matches = np.zeros(len(self.ours) + width - 1, bool)
        matches[starts + width - 1] = (
            self.pair_of[starts] == self.pair_of[starts + width - 1]
        )
        covered = any_per_window(matches, width)
        self._cover_spans(covered)

        shared_positions = self.known[covered[self.known]]
        runs = find_run_boundaries(
            _prefix_sums(~covered)[shared_positions] + self.pair_of[shared_positions]
        )
        first = shared_positions[runs[:-1]]
        last = shared_positions[runs[1:] - 1]
        pair_ids = self.pair_of[first]
        matched_ranges = [[] for _ in self.bounds[1:]]
        ranges = (
            np.column_stack([first, last + 2 - width]) - self.bounds[pair_ids, None]
        )
        for pair_id, (start, stop) in zip(pair_ids.tolist(), ranges.tolist()):
            if start < stop:
                matched_ranges[pair_id].append((start, stop))
        return matched_ranges

    def _cover_spans(self, covered: np.ndarray) -> None:
        """Mark in ``covered`` the longest matching span from the start of each run of shared shingles.

        Each pair's candidates are processed in growing batches, skipping spans already fully covered.
        """
        (starts, stops), batch_size = self._possible_spans(), 1
        while len(starts):
            n_uncovered = _prefix_sums(~covered)
            has_uncovered = n_uncovered[starts] < n_uncovered[stops]
            starts = starts[has_uncovered]
            stops = stops[has_uncovered]
            pair_ids = self.pair_of[starts]
            in_batch = (
                np.arange(len(pair_ids)) - pair_ids.searchsorted(pair_ids) < batch_size
            )
            sizes = (stops - starts) * in_batch
            in_batch &= sizes.cumsum() - sizes < 2 * _SHINGLES_AT_ONCE
            for start, stop in self._longest_matches(starts[in_batch], stops[in_batch]):
                covered[start:stop] = True
            starts = starts[~in_batch]
            stops = stops[~in_batch]
            batch_size = min(3 * batch_size, len(covered))

    def _possible_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest span with non-negative ``surplus`` starting at each run of shared shingles.

        A span cannot start on a shingle that recurs within it, unless both sides are equal there.
        """
        is_equal = self.agrees
        is_known = self.is_known
        shared_positions = self.known
        bounds = self.bounds
        unshared_masks = (self.ours < 0) & ~is_known, (
            self.theirs < 0
        ) & self.is_foreign
        totals = surplus(is_known, *unshared_masks, self.passages)
        # Offset each pair's scores so that surplus from earlier pairs cannot carry over into it.
        penalty = ((bounds[:-1] + 2 * bounds[1:]) * SURPLUS_UNIT)[self.pair_of]
        deficit = np.minimum.accumulate((penalty - totals[1:])[::-1])[::-1]
        is_start = is_known.copy()
        is_start[1:] = (is_known[1:] > is_known[:-1]) | (is_equal[1:] > is_equal[:-1])
        is_start[bounds[:-1]] = is_known[bounds[:-1]]
        (starts,) = is_start.nonzero()
        max_stops = deficit.searchsorted(penalty[starts] - totals[starts], "right")
        next_occurrence = np.full(len(is_equal) + 1, len(is_equal))
        next_occurrence[self.ours] = np.arange(len(is_equal))
        max_stops = np.where(
            is_equal[starts], max_stops, np.minimum(max_stops, next_occurrence[starts])
        )
        stops = (
            shared_positions[
                shared_positions.searchsorted(np.maximum(max_stops, starts + 1)) - 1
            ]
            + 1
        )
        meets_min_length = stops - starts >= self.passages.width
        return starts[meets_min_length], stops[meets_min_length]

    def _longest_matches(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return the longest matching prefix, if any, of each candidate span.

        A match cannot end on a shingle it already contains, unless both sides are equal there.
        """
        sizes = stops - starts
        offsets = sizes.cumsum() - sizes
        start = starts.repeat(sizes)
        positions = np.arange(sizes.sum()) + (starts - offsets).repeat(sizes)

        def cumsum_per_span(
            text_flags: np.ndarray, excerpt_flags: np.ndarray
        ) -> np.ndarray:
            sums = _prefix_sums(np.add(text_flags, excerpt_flags, dtype=np.int32))
            return sums[1:] - sums[offsets].repeat(sizes)

        is_new = self.ours[positions] < start
        union = cumsum_per_span(
            *(self.either[2 * positions + side] >> 1 < start for side in (0, 1))
        )
        intersection = cumsum_per_span(is_new, self.theirs[positions] < start) - union
        is_valid_end = self.agrees[positions] | (self.is_known[positions] & is_new)
        ends = np.append(
            -1,
            np.flatnonzero(
                is_valid_end & (intersection / union >= self.passages.threshold)
            ),
        )
        lengths = ends[ends.searchsorted(offsets + sizes) - 1] + 1 - offsets
        meets_min_length = lengths >= self.passages.width
        return zip(
            starts[meets_min_length].tolist(),
            (starts + lengths)[meets_min_length].tolist(),
        )


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    return _previous_occurrences_from_sorted(*_sort_with_positions(values))


def _sort_with_positions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``values`` and return the stably sorted codes with their original positions."""
    keys = pd.factorize(values)[0] << 32 | np.arange(len(values))
    keys.sort()
    return keys >> 32, keys & (2**32 - 1)


def _previous_occurrences_from_sorted(
    sorted_ids: np.ndarray, order: np.ndarray
) -> np.ndarray:
    (repeated,), previous = (sorted_ids[1:] == sorted_ids[:-1]).nonzero(), np.full(
        len(order), -1
    )
    previous[order[repeated + 1]] = order[repeated]
    return previous


def _prefix_sums(counts: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(counts) + 1, np.int32)
    counts.astype(np.int32, copy=False).cumsum(out=sums[1:])
    return sums


def sum_distinct_per_window(
    values: np.ndarray, previous: np.ndarray, width: int
) -> np.ndarray:
    """Sum each row of ``values`` over the distinct shingles in each sliding window of size ``width``."""
    deltas = values.copy()
    deltas[..., width:] -= values[..., :-width]
    (repeat_indices,) = (
        previous > np.maximum(np.arange(-width, len(previous) - width), -1)
    ).nonzero()
    if len(repeat_indices):
        deltas[..., repeat_indices] -= values[..., repeat_indices]
        repeat_indices = repeat_indices[
            previous[repeat_indices] + width < len(previous)
        ]
        deltas[..., previous[repeat_indices] + width] += values[..., repeat_indices]
    return deltas.cumsum(axis=-1, dtype=values.dtype)[..., width - 1 :]


def any_per_window(flags: np.ndarray, width: int) -> np.ndarray:
    """Return, per row, whether any flag is set in each sliding window of size ``width``."""
    current_width = 1
    while step := min(current_width, width - current_width):
        flags = flags[..., :-step] | flags[..., step:]
        current_width = current_width + step
    return flags


def surplus(
    is_known: np.ndarray,
    only_ours: np.ndarray,
    only_theirs: np.ndarray,
    passages: PassageConfig,
) -> np.ndarray:
    """Compute a cumulative score whose net change over any matching span is non-negative.

    The score increases for each text shingle that is also on the other side, and decreases at the
    first occurrence of each shingle found on only one side.
    """
    scaled_threshold = np.int32(passages.threshold * SURPLUS_UNIT - 1)
    n_unshared = only_ours.view(np.int8) + only_theirs.view(np.int8)
    totals = np.zeros((*is_known.shape[:-1], is_known.shape[-1] + 1), np.int64)
    totals[..., 1:] = (
        is_known * (SURPLUS_UNIT - scaled_threshold) - n_unshared * scaled_threshold
    )
    return totals.cumsum(axis=-1, out=totals)


def _find_true_runs(flags: np.ndarray) -> list[list[int]]:
    """Return the start and stop indices of each run of true values."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()
