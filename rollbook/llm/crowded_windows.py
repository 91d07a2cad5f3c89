"""Find matches among documents sharing a min-hash that occurs in three or more distinct contexts.

The earliest document may contain only a fragment or a loose variant of a passage that two later
ones share. All windows with such a min-hash are therefore grouped by its anchor, the earliest
document that contains it.

A document's neighbouring windows with the same anchor are merged into one span of shingles before
the shuffle. Two variants of a text are thus compared once per span rather than once per window, and
only sources that actually contain a passage are reported. Each anchor's spans are split into blocks,
and each pair of blocks is compared in a tile of bounded size (see ``stretch_search``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import expand_ranges
from rollbook.llm.passages import PassageConfig
from rollbook.llm.runtime import workspace
from rollbook.llm.stretch_search import MATCH_SCHEMA, WINDOW_DTYPE, Tiles
from rollbook.llm.words import hash_batch, shingle_hashes, encode_utf8
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import lookup_join
from rollbook.sources import scratch
from rollbook.sources.scratch import Materialize

SHINGLES_PER_BLOCK = 1_500_000
_SHINGLES_PER_STEP = 100_000
# Windows up to this many minimum passage lengths apart are merged into one span, including the gap.
_BRIDGED_PASSAGES = 16

_STRETCH = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "begin": pa.int32(),
        "size": pa.int32(),
        "windows": pa.binary(),
        "shingles": pa.binary(),
    }
)


def crowded_matches(
    windows: DataFrame,
    texts: DataFrame,
    passages: PassageConfig,
    keep: Materialize = scratch.materialize,
) -> DataFrame:
    """Return ranges of passage starts to verify against an earlier document at word offset ``shift``.

    ``windows`` holds each document's windows whose min-hash occurs in three or more contexts, as
    returned by ``match_windows``.
    """

    def build_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_window_spans(batch, passages)

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            yield Tiles(table, passages).matches()

    with workspace(windows.sparkSession) as materialize:
        docs_with_windows = lookup_join(texts, windows, ["doc_id"])
        spans = materialize(
            docs_with_windows.mapInArrow(build_spans, from_arrow_schema(_STRETCH))
        )
        matches = _assign_tiles(spans).mapInArrow(
            search_tiles, from_arrow_schema(MATCH_SCHEMA)
        )
        # Deduplicate: each tile containing a span reports its own source for the same passages.
        dedup_keys = ["doc_id", "first_start", "last_start", "first_set"]
        return keep(
            first_per_key(matches, dedup_keys, ["source_id", "shift"]).drop("first_set")
        )


def _build_window_spans(
    batch: pa.RecordBatch, passages: PassageConfig
) -> pa.RecordBatch:
    """Merge neighbouring windows into spans per document and anchor, and attach their shingles.

    A span covers the passages of its windows, padded by one passage length on each side.
    """
    width = passages.width
    window_lists = batch["windows"]
    n_fields = 1 + len(WINDOW_DTYPE)
    word_hashes, offsets = hash_batch(encode_utf8(batch["text"]))
    shingles = shingle_hashes(word_hashes, passages.shingle_words).astype("<u4")
    n_shingles = np.diff(offsets) - passages.shingle_words + 1
    windows = window_lists.flatten().to_numpy().reshape(-1, n_fields)
    row = np.repeat(
        np.arange(len(batch)), window_lists.value_lengths().to_numpy() // n_fields
    )
    anchor, _, _, first, last = windows.T
    order = np.lexsort((first, anchor, row))
    # Drop out-of-bounds windows, which can come from a longer text with the same id.
    order = order[(last + width <= n_shingles[row])[order]]
    row, anchor, first, last = (values[order] for values in (row, anchor, first, last))
    is_span_start = np.diff(row, prepend=-1) != 0
    is_span_start[1:] |= (np.diff(anchor) != 0) | (
        np.diff(first) > _BRIDGED_PASSAGES * width
    )
    (span_starts,) = is_span_start.nonzero()
    row, left = row[span_starts], np.maximum(first[span_starts] - width, 0)
    right = np.minimum(
        np.maximum.reduceat(last, span_starts) + 2 * width, n_shingles[row]
    )
    _, shingle_indices = expand_ranges(offsets[row] + left, offsets[row] + right)
    packed = (
        _pack_binary(
            windows[order, 1:].astype("<i8"),
            np.diff(span_starts, append=len(order)) * len(WINDOW_DTYPE),
        ),
        _pack_binary(shingles[shingle_indices], right - left),
    )
    doc_id = batch["doc_id"].take(row)
    return pa.record_batch(
        [anchor[span_starts], doc_id, left, right - left, *packed], _STRETCH
    )


def _pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array whose element ``i`` holds the next ``counts[i]`` values."""
    offsets = np.cumulative_sum(counts * values.itemsize, include_initial=True)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _assign_tiles(spans: DataFrame) -> DataFrame:
    """Replicate each span to every ``tile`` of its block, then partition and sort by tile.

    An anchor with at most two blocks has a single tile.
    """
    block_counts = spans.groupBy("anchor").agg(
        F.expr(f"ceil(sum(size) / {SHINGLES_PER_BLOCK}) AS n_blocks")
    )
    return (
        lookup_join(spans, block_counts.where("n_blocks > 2"), ["anchor"], "left")
        .fillna({"n_blocks": 2})
        .withColumn("block", F.expr("pmod(xxhash64(doc_id, begin), n_blocks)"))
        .withColumn(
            "other", F.expr("explode(array_remove(sequence(0, n_blocks - 1), block))")
        )
        .withColumn("tile", F.expr("xxhash64(anchor, sort_array(array(block, other)))"))
        .select("tile", "doc_id", "begin", "size", "windows", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id", "begin")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile, combining small tiles and never splitting a tile."""
    buffered, n_buffered, previous_tile = [], 0, None
    for batch in filter(len, batches):
        tiles, start = batch["tile"].to_numpy(), 0
        shingle_offsets = np.cumulative_sum(
            batch["size"].to_numpy(), include_initial=True
        )
        for boundary in np.flatnonzero(
            np.append(tiles[0] != previous_tile, tiles[1:] != tiles[:-1])
        ):
            if (
                n_buffered + shingle_offsets[boundary] - shingle_offsets[start]
                > _SHINGLES_PER_STEP
            ):
                yield pa.Table.from_batches([*buffered, batch[start:boundary]])
                buffered, n_buffered, start = [], 0, boundary
        buffered.append(batch[start:])
        n_buffered = n_buffered + shingle_offsets[-1] - shingle_offsets[start]
        previous_tile = tiles[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)
