"""Match each passage in a tile to a segment (stretch) of an earlier document that contains it.

Exact duplicates are looked up by shingle set. The remaining passages are compared with earlier
segments until they match or the candidates run out. An inverted shingle index filters out segments
that cannot match, and similarity bounds prune most of the rest before verification.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from rollbook.llm.arrays import find_run_boundaries, expand_ranges
from rollbook.llm.passages import (
    SURPLUS_UNIT,
    ComparisonCoroutine,
    Pair,
    PassageConfig,
    Ranges,
    run_batched_comparisons,
    any_per_window,
    find_previous_occurrences,
    sum_distinct_per_window,
    surplus,
)
from rollbook.llm.words import mix64

WINDOW_DTYPE = np.dtype(
    [(name, "<i8") for name in ("minhash", "centre", "first_start", "last_start")]
)
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "shift": pa.int32(),
        "first_start": pa.int32(),
        "last_start": pa.int32(),
        "first_set": pa.int64(),
    }
)

_CELLS_PER_CHUNK = 100_000
_LOW_32_BITS_MASK = 2**32 - 1
# A shingle is rare if it occurs in at most 1 / _RARE_SHARE of the sources. Only affects speed.
_RARE_SHARE = 8


class Tiles:
    """A batch of tiles, with one document segment per row and all shingles in one flat array.

    A start position is *open* while its passage may be a duplicate but has no known source yet.
    """

    def __init__(self, rows: pa.Table, passages: PassageConfig):
        self.passages, width = passages, passages.width
        # A passage missing this many shingles falls below the similarity threshold.
        self.gap = np.count_nonzero(
            np.arange(1, width + 1) / width >= passages.threshold
        )
        tile, self.doc_id, begin = (
            rows[name].to_numpy() for name in ("tile", "doc_id", "begin")
        )
        is_new_document = np.append(
            True, (np.diff(tile) != 0) | (np.diff(self.doc_id) != 0)
        )
        self.document_row = np.maximum.accumulate(
            np.arange(len(rows)) * is_new_document
        )

        shingles, self.row_of, self.bounds = _flatten_list_column(
            rows["shingles"], np.dtype("<u4")
        )
        windows, window_row, self.window_bounds = _flatten_list_column(
            rows["windows"], WINDOW_DTYPE
        )
        self.origin = self.bounds[:-1] - begin
        self.minhash = windows["minhash"]
        self.centre, self.first, self.last = (
            windows[name] + self.origin[window_row] for name in WINDOW_DTYPE.names[1:]
        )

        keys = mix64(shingles + tile.view(np.uint64)[self.row_of])
        self.ids, first_seen_row = _factorize_with_first_owner(keys, self.row_of)
        self.is_known = first_seen_row < self.document_row[self.row_of]
        self.previous = find_previous_occurrences(self.ids)
        self.is_first = self.previous < self.bounds[self.row_of]
        self.n_repeats = np.bincount(self.row_of[~self.is_first], minlength=len(rows))
        self.index = np.sort(self.ids[self.is_first] << 32 | self.row_of[self.is_first])
        self.sets = sum_distinct_per_window(keys, self.previous, width).view(np.int64)
        self.n_distinct = sum_distinct_per_window(
            np.ones(len(keys), np.int32), self.previous, width
        )
        self.column_of = np.zeros(len(keys), np.int32)
        self.is_open = np.zeros(len(keys), bool)

    def matches(self) -> pa.RecordBatch:
        """Return passage matches: look up exact duplicates, then search for near-duplicates."""
        self.is_open[expand_ranges(self.first, self.last + 1)[1]] = True
        matches = [self._copies()]
        starts = np.flatnonzero(self.is_open)
        n_known = sum_distinct_per_window(
            self.is_known.astype(np.int32), self.previous, self.passages.width
        )
        max_similarity = n_known[starts] / self.n_distinct[starts]
        self.is_open[starts] = self._may_match(self.is_known, starts, max_similarity)
        rows = _sorted_unique(self.row_of[self.is_open]).tolist()
        matches += filter(
            None, run_batched_comparisons(map(self._near_copies, rows), self.passages)
        )

        first, last, shift = np.vstack(matches).T
        row = self.row_of[first]
        source = self.row_of[first + shift]
        origin = self.origin[row]
        doc_offsets = (
            shift + origin - self.origin[source],
            first - origin,
            last - origin,
        )
        columns = [
            self.doc_id[row],
            self.doc_id[source],
            *doc_offsets,
            self.sets[first],
        ]
        return pa.record_batch(columns, MATCH_SCHEMA)

    def _copies(self) -> np.ndarray:
        """Close starts whose shingle set is in an earlier document and return one match per set."""
        starts = np.flatnonzero(self.is_open)
        _, source_starts = _factorize_with_first_owner(self.sets[starts], starts)
        document_row = self.document_row[self.row_of[starts]]
        dup_idx = np.flatnonzero(self.row_of[source_starts] < document_row)
        self.is_open[starts[dup_idx]] = False
        dup_idx = dup_idx[
            ~pd.Index(
                source_starts[dup_idx] * len(self.doc_id) + document_row[dup_idx]
            ).duplicated()
        ]
        matches = np.column_stack(
            [starts[dup_idx], starts[dup_idx], source_starts[dup_idx] - starts[dup_idx]]
        )
        is_run_start = (np.diff(matches, axis=0, prepend=0) != [1, 1, 0]).any(axis=1)
        matches[is_run_start, 1] = matches[np.roll(is_run_start, -1), 1]
        return matches[is_run_start]

    def _near_copies(self, row: int) -> ComparisonCoroutine:
        """Scan earlier rows for near-duplicates in growing batches while ``row`` has open starts."""
        begin, end = self.bounds[row : row + 2]
        ids = self.ids[begin:end]
        is_open = self.is_open[begin:end]
        posting_ranges = self.index.searchsorted(
            [ids << 32, ids << 32 | self.document_row[row]]
        )
        sources = self._holders(row, posting_ranges)
        batch_size = 8
        matches = []
        while len(sources):
            for alignments in _iter_chunks(
                self._alignments(row, sources[:batch_size]), len(ids)
            ):
                matches += yield from self._verify(row, alignments)
                if not is_open.any():
                    return matches
            sources = sources[batch_size:]
            batch_size = 3 * batch_size
            if len(sources) > batch_size:
                sources = np.intersect1d(
                    sources, self._holders(row, posting_ranges), assume_unique=True
                )
                sources = self._beyond_common(row, posting_ranges, sources)
        return matches

    def _verify(self, row: int, alignments: np.ndarray) -> ComparisonCoroutine:
        """Verify the alignments that may match an open start, in order and in growing batches."""
        is_open = self.is_open[self.bounds[row] : self.bounds[row + 1]]
        (starts,), matches, n_tried = is_open.nonzero(), [], 0
        alignments, may_match = self._bounded(row, alignments, starts)
        while len(candidates := (may_match & is_open[starts]).any(axis=1).nonzero()[0]):
            candidates = candidates[: 1 + n_tried // 2]
            overlaps = [
                self._aligned(row, *alignment)
                for alignment in alignments[candidates].tolist()
            ]
            matched_ranges = yield [pair for *_, pair in overlaps]
            for candidate, (left, shift, _), ranges in zip(
                candidates, overlaps, matched_ranges
            ):
                if ranges and (may_match[candidate] & is_open[starts]).any():
                    matches += self._settle(row, left, shift, ranges)
            may_match[candidates], n_tried = False, n_tried + len(candidates)
        return matches

    def _holders(self, row: int, posting_ranges: np.ndarray) -> np.ndarray:
        """Return earlier rows that may contain an open passage, given each shingle's posting range.

        A candidate must contain one of the passage's rarest shingles, one at or before its start,
        and one at or after its end. Only the group with the fewest postings is looked up.
        """
        (begin, end), width, gap = (
            self.bounds[row : row + 2],
            self.passages.width,
            self.gap,
        )
        n_postings = _zero_pad(posting_ranges[1] - posting_ranges[0], gap)
        sort_keys = n_postings << 32 | np.arange(len(n_postings))
        needs_lookup = np.zeros(len(n_postings), bool)
        for starts in _iter_chunks(
            np.flatnonzero(self.is_open[begin:end])[:, None], width
        ):
            positions = starts + np.arange(width)
            set_size = self.n_distinct[begin + starts]
            is_distinct = self.previous[begin + positions] < begin + starts
            ranked = np.sort(
                np.where(is_distinct, sort_keys[gap + positions], 2**62)
            )[:, :gap]
            is_rare = (set_size - np.arange(gap)) / set_size >= self.passages.threshold
            left_margin = starts + np.arange(gap + 1)
            groups = [
                (ranked & _LOW_32_BITS_MASK) * is_rare,
                left_margin,
                left_margin + width - 1 + gap,
            ]
            cheapest_group = np.argmin(
                [n_postings[group].sum(axis=1) for group in groups], axis=0
            )
            for group_idx, group in enumerate(groups):
                needs_lookup[group[cheapest_group == group_idx]] = True
        return self._rows_with(posting_ranges[:, needs_lookup[gap:-gap]])

    def _beyond_common(
        self, row: int, posting_ranges: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Prune ``sources`` that share no rare shingle, if common shingles alone cannot match.

        This avoids comparing a heavily edited passage with every variant of a widely copied text.
        Each shingle of a span that is missing from a source is replaced there by a new shingle or
        a repeat, so sources with more repeats than the row are also kept.
        """
        row_slice = slice(*self.bounds[row : row + 2])
        n_repeats = self.n_repeats[row]
        is_common = (posting_ranges[1] - posting_ranges[0])[None] * _RARE_SHARE > len(
            sources
        )
        is_rare = self.is_first[row_slice] & ~is_common
        (may_match,) = self._may_span(is_common, is_rare, is_rare, n_repeats)
        if may_match[np.flatnonzero(self.is_open[row_slice])].any():
            return sources
        has_rare = np.isin(sources, self._rows_with(posting_ranges[:, is_rare[0]]))
        return sources[has_rare | (self.n_repeats[sources] > n_repeats)]

    def _rows_with(self, posting_ranges: np.ndarray) -> np.ndarray:
        """Return the distinct rows listed in the given ranges of the inverted index."""
        ranges = _sorted_unique(posting_ranges[0] << 32 | posting_ranges[1])
        return _sorted_unique(
            self.index[expand_ranges(ranges >> 32, ranges & _LOW_32_BITS_MASK)[1]]
            & _LOW_32_BITS_MASK
        )

    def _alignments(self, row: int, sources: np.ndarray) -> np.ndarray:
        """Return the (source, shift) pairs that align an open window with an equal min-hash.

        Each source's shifts are sorted by the number of agreeing windows, highest first.
        """
        begin, end = self.bounds[row : row + 2]
        starts = begin + np.flatnonzero(self.is_open[begin:end])
        row_windows = np.arange(*self.window_bounds[row : row + 2])
        is_open = starts.searchsorted(self.first[row_windows]) < starts.searchsorted(
            self.last[row_windows] + 1
        )
        row_windows = row_windows[is_open][self.minhash[row_windows[is_open]].argsort()]
        minhashes, (alignment_keys, votes) = self.minhash[row_windows], np.empty(
            (2, 0), np.int64
        )
        max_fanout = (
            minhashes.searchsorted(minhashes, "right") - np.arange(len(row_windows))
        ).max()
        _, source_windows = expand_ranges(
            self.window_bounds[sources], self.window_bounds[sources + 1]
        )
        for chunk in _iter_chunks(source_windows, max_fanout):
            match_bounds = (
                minhashes.searchsorted(self.minhash[chunk], side)
                for side in ("left", "right")
            )
            chunk_idx, window_idx = expand_ranges(*match_bounds)
            centre = self.centre[chunk[chunk_idx]]
            source = self.row_of[centre].astype(np.int64)
            distance = self.centre[row_windows[window_idx]] - centre
            alignment_keys, inverse = np.unique_inverse(
                np.append(alignment_keys, source << 32 | distance)
            )
            votes = np.bincount(inverse, np.append(votes, np.ones(len(source))))
        alignment_keys = alignment_keys[np.lexsort((-votes, alignment_keys >> 32))]
        return np.column_stack(
            [alignment_keys >> 32, -(alignment_keys & _LOW_32_BITS_MASK)]
        )

    def _bounded(
        self, row: int, alignments: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the alignments that pass the similarity bounds and the ``starts`` each may match."""
        (begin, end), (source, shift) = (
            self.bounds[row : row + 2],
            alignments.T[:, :, None],
        )
        ids = self.ids[begin:end]
        positions = np.arange(begin, end) + shift
        is_aligned = (positions >= self.bounds[source]) & (
            positions < self.bounds[source + 1]
        )
        self.column_of[ids] = np.arange(1, len(ids) + 1)
        columns = (
            self.column_of.take(self.ids.take(positions, mode="clip")) * is_aligned
        )
        is_seen = np.zeros((len(columns), len(ids) + 1), bool)
        is_seen.ravel()[
            columns + np.arange(0, is_seen.size, len(ids) + 1)[:, None]
        ] = True
        is_known = is_seen.take(self.column_of[ids], axis=1) & is_aligned
        self.column_of[ids] = 0

        span = slice(starts[0], starts[-1] + self.passages.width)
        previous = self.previous[begin:end][span] - (begin + span.start)
        n_known = sum_distinct_per_window(
            is_known[:, span].astype(np.int32), previous, self.passages.width
        )
        row_set_size = self.n_distinct[begin + starts]
        source_set_size = self.n_distinct.take(begin + starts + shift, mode="clip")
        max_similarity = np.minimum(
            n_known.take(starts - span.start, 1), source_set_size
        ) / np.maximum(row_set_size, source_set_size)
        may_match = self._may_match(is_known, starts, max_similarity)

        candidates = np.flatnonzero(may_match.any(axis=1))
        # For a single alignment, verification is as fast as computing the bound.
        if len(candidates) > 1:
            only_in_row = self.is_first[begin:end] & ~is_known[candidates]
            only_in_source = self.is_first.take(positions[candidates], mode="clip") & (
                columns[candidates] == 0
            )
            may_match[candidates] &= self._may_span(
                is_known[candidates], only_in_row, only_in_source
            )[:, starts]
        return alignments[candidates], may_match[candidates]

    def _may_match(
        self, is_known: np.ndarray, starts: np.ndarray, max_similarity: np.ndarray
    ) -> np.ndarray:
        """Flag passages that can reach the threshold and have a known shingle at or past each end."""
        is_near = any_per_window(_zero_pad(is_known, self.gap), self.gap + 1)
        has_known_ends = (
            is_near[..., starts]
            & is_near[..., starts + self.passages.width - 1 + self.gap]
        )
        return has_known_ends & (max_similarity >= self.passages.threshold)

    def _may_span(
        self,
        is_known: np.ndarray,
        only_in_row: np.ndarray,
        only_in_source: np.ndarray,
        slack: int = 0,
    ) -> np.ndarray:
        """Flag the starts that would be covered if all spans with a deficit <= ``slack`` matched."""
        width = self.passages.width
        prefix_sums = surplus(is_known, only_in_row, only_in_source, self.passages)
        suffix_max = np.maximum.accumulate(prefix_sums[:, ::-1], axis=1)[:, ::-1]
        prefix_min = np.minimum.accumulate(prefix_sums, axis=1)
        in_span = suffix_max[:, width:] >= prefix_min[:, :-width] - slack * SURPLUS_UNIT
        covered = any_per_window(_zero_pad(in_span, width - 1), width)
        covered_from_left = _covered_since_known_shingle(covered, is_known)
        covered_from_right = _covered_since_known_shingle(
            covered[:, ::-1], is_known[:, ::-1]
        )[:, ::-1]
        return ~any_per_window(~(covered_from_left & covered_from_right), width)

    def _aligned(self, row: int, source: int, shift: int) -> tuple[int, int, Pair]:
        """Align ``row`` with ``source`` and return the overlap's start, shift and shingle ids."""
        left = max(self.bounds[row], self.bounds[source] - shift)
        right = min(self.bounds[row + 1], self.bounds[source + 1] - shift)
        row_shingles = self.ids[left:right]
        source_shingles = self.ids[left + shift : right + shift]
        return left, shift, Pair(row_shingles, source_shingles, self.passages)

    def _settle(
        self, row: int, left: int, shift: int, ranges: Ranges
    ) -> Iterator[tuple[int, int, int]]:
        """Close the starts in ``ranges`` (relative to ``left``) and yield ranges with new matches."""
        begin, end = self.bounds[row : row + 2]
        for start, stop in ranges:
            matched = slice(left + start, left + stop)
            if self.is_open[matched].any():
                self.is_open[matched] = False
                yield matched.start, matched.stop - 1, shift
                if not len(
                    remaining := begin + np.flatnonzero(self.is_open[begin:end])
                ):
                    return
                if not self.is_first[begin:end].all():
                    self.is_open[remaining] = ~np.isin(
                        self.sets[remaining], self.sets[matched]
                    )


def _flatten_list_column(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    """Return the flattened items, each item's row index, and the row offsets (including the end)."""
    packed = column.to_pylist()
    sizes = np.array([len(items) // dtype.itemsize for items in packed])
    row_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return (
        np.frombuffer(b"".join(packed), dtype),
        row_indices,
        np.append(0, sizes.cumsum()),
    )


def _factorize_with_first_owner(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's integer code and the owner of its first occurrence."""
    ids, _ = pd.factorize(keys)
    is_new = np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
    return ids, owners[is_new][ids]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_boundaries(sorted_values)[:-1]]


def _iter_chunks(items: np.ndarray, cells_per_item: int) -> Iterator[np.ndarray]:
    chunk_size = max(_CELLS_PER_CHUNK // cells_per_item, 1)
    return (
        items[offset : offset + chunk_size]
        for offset in range(0, len(items), chunk_size)
    )


def _zero_pad(values: np.ndarray, pad_width: int) -> np.ndarray:
    zeros = np.zeros((*values.shape[:-1], pad_width), values.dtype)
    return np.concatenate([zeros, values, zeros], axis=-1)


def _covered_since_known_shingle(
    covered: np.ndarray, is_known: np.ndarray
) -> np.ndarray:
    """Flag positions with contiguous coverage back to the last known shingle."""
    events = (2 * np.arange(covered.shape[1], dtype=np.int32) + covered) * (
        is_known | ~covered
    )
    return (np.maximum.accumulate(events, axis=1) & 1).astype(bool)
