"""Pair compact windows with earlier ones and count the min-hash matches for each alignment.

Each window has two partners. Its ``anchor`` is the earliest window with the same min-hash. Its
``twin`` is the earliest that also has the same context, i.e. the same shingles in all its passages.

There is about one window per four words, too many to shuffle as individual rows. Windows are
therefore packed into arrays and bucketed twice: by min-hash for pairing, then by document. Frequent
min-hashes (hot keys) would skew their buckets, so their windows are paired with joins instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import (
    find_first_occurrences,
    find_run_boundaries,
    to_list_array,
)
from rollbook.llm.compact_windows import build_compact_windows
from rollbook.llm.passages import PassageConfig
from rollbook.llm.words import (
    hash_batch,
    generate_hash_seeds,
    shingle_hashes,
    encode_utf8,
)
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import Materialize

WINDOWS_PER_BUCKET = 500_000
# A min-hash is frequent if it has more than this many windows in a batch. Affects performance only.
FREQUENT_IN_BATCH = 16

_BYTES_PER_WORD = 5
_REACH = 2**16 - 1
_UNPAIRED = -1
# Flags for the earliest window of a context: _VARIED if its min-hash has multiple contexts, and
# _CROWDED if it has three or more whose earliest windows span multiple documents.
_VARIED, _CROWDED = 1, 2

_WINDOW = ["minhash", "context", "doc_id", "place"]
_PAIRED = [
    "minhash",
    "doc_id",
    "place",
    "anchor",
    "anchor_place",
    "twin",
    "twin_place",
    "variety",
]
_BUCKET = pa.schema({"bucket": pa.int64(), "values": pa.list_(pa.int64())})
_AGREED = pa.schema(
    dict.fromkeys(
        ["doc_id", "source_id", "shift", "first_start", "last_start"], pa.int64()
    )
)
_UNSETTLED = pa.schema({"doc_id": pa.int64(), "windows": pa.list_(pa.int64())})


def match_windows(
    texts: DataFrame, passages: PassageConfig, keep: Materialize
) -> tuple[DataFrame, DataFrame]:
    """Return the alignments with enough min-hash matches, and the windows that still need a search.

    An alignment holds the ``first_start`` and ``last_start`` at which ``doc_id`` matches an earlier
    ``source_id`` at an offset of ``shift`` words. ``windows`` holds five values per ``_CROWDED``
    window of a ``doc_id``: the anchor's document, the min-hash, centre, first start and last start.
    """
    n_buckets = _estimate_bucket_count(texts, passages)
    schema = from_arrow_schema(_BUCKET)
    hot_key_threshold = FREQUENT_IN_BATCH

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, keys = map(
                np.concatenate,
                zip(*_generate_windows(batch, passages, hot_key_threshold)),
            )
            yield _pack_into_buckets(windows, keys, n_buckets)

    def pair_bucket(bucket: pa.Table) -> pa.Table:
        shared, frequent = _find_colliding_windows(_unpack_records(bucket, _WINDOW))
        paired = _pair_windows(shared)
        unpaired = pa.record_batch(
            [np.full(len(frequent), _UNPAIRED), to_list_array(frequent)], _BUCKET
        )
        return pa.Table.from_batches(
            [_pack_into_buckets(paired, paired[:, 1], n_buckets), unpaired]
        )

    def count_votes(bucket: pa.Table) -> pa.Table:
        paired = _unpack_records(bucket, _PAIRED)
        tables = _select_alignments_by_votes(
            paired, passages
        ), _select_windows_to_search(paired, passages)
        return pa.concat_tables(tables, promote_options="default")

    rows = keep(
        texts.mapInArrow(build_windows, schema)
        .groupBy("bucket")
        .applyInArrow(pair_bucket, schema)
    )
    is_unpaired = F.col("bucket") == _UNPAIRED
    rows = rows.where(~is_unpaired).union(
        _pair_windows_with_joins(rows.where(is_unpaired), n_buckets)
    )
    result_schema = from_arrow_schema(pa.unify_schemas([_AGREED, _UNSETTLED]))
    results = keep(rows.groupBy("bucket").applyInArrow(count_votes, result_schema))
    return (
        results.select(_AGREED.names).dropna(),
        results.select(_UNSETTLED.names).dropna(),
    )


def _estimate_bucket_count(texts: DataFrame, passages: PassageConfig) -> int:
    """Estimate the bucket count from the input size, with at least three per shuffle partition.

    The count is prime, so ids are distributed evenly even if they increase in round steps.
    """
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    n_windows = (
        (n_bytes or 0)
        * 2
        * passages.n_hashes
        // (_BYTES_PER_WORD * (passages.width + 1))
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = count(max(n_windows // WINDOWS_PER_BUCKET + 1, 3 * n_partitions))
    return next(
        n for n in candidates if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )


def _pack_into_buckets(
    records: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Bucket ``records`` by key, returning one row per bucket with its records in a flat array."""
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    return pa.record_batch(_group_by_key(records, buckets), _BUCKET)


def _group_by_key(records: np.ndarray, keys: np.ndarray) -> list[np.ndarray | pa.Array]:
    order = keys.argsort(kind="stable")
    bounds = find_run_boundaries(keys[order])
    lists = pa.ListArray.from_arrays(
        bounds * records.shape[1], records.take(order, 0).ravel()
    )
    return [keys[order[bounds[:-1]]].astype(np.int64), lists]


def _unpack_records(bucket: pa.Table, fields: list[str]) -> np.ndarray:
    return pc.list_flatten(bucket["values"]).to_numpy().reshape(-1, len(fields))


def _generate_windows(
    batch: pa.RecordBatch, passages: PassageConfig, hot_key_threshold: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each hash function's windows, deduplicated per document, and their bucket keys.

    If a min-hash has more than ``hot_key_threshold`` windows, they are flagged as frequent by
    bitwise-inverting ``place``. The first is still keyed by min-hash, so that its bucket receives
    the flag; the rest are distributed by document id.
    """
    width = passages.width
    doc_ids = batch["doc_id"].to_numpy()
    words, offsets = hash_batch(encode_utf8(batch["text"]))
    shingles = shingle_hashes(words, passages.shingle_words)
    prefix_sums = np.cumulative_sum(shingles, include_initial=True).view(np.int64)
    ranges = offsets[:-1], offsets[1:] - passages.shingle_words + 1
    for multiplier in generate_hash_seeds(passages.n_hashes) | 1:
        hashes = (shingles * multiplier).view(np.int64)
        left, centre, right = build_compact_windows(hashes, *ranges, width)
        first, last = np.maximum(left, centre - width + 1), np.minimum(
            centre, right - width
        )
        row = np.repeat(np.arange(len(batch)), np.diff(centre.searchsorted(offsets)))
        context = prefix_sums[last + width] - prefix_sums[first]
        is_new = ~pd.Index(context + row).duplicated()
        row, centre, first, last = (
            values[is_new] for values in (row, centre, first, last)
        )
        minhash = hashes[centre]
        context = context[is_new] + (centre - first)
        doc_id = doc_ids[row]
        place = _place(centre, first, last) - (offsets[row] << 32)
        group_ids = find_first_occurrences(minhash)
        is_frequent = np.bincount(group_ids)[group_ids] > hot_key_threshold
        keys = np.where(
            is_frequent & (group_ids < np.arange(len(group_ids))), doc_id, minhash
        )
        place = np.where(is_frequent, ~place, place)
        yield np.column_stack([minhash, context, doc_id, place]), keys


def _place(centre: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Bit-pack a window's centre, first start and last start into an order-preserving integer."""
    return centre << 32 | (first - centre + _REACH) << 16 | (last - centre + _REACH)


def _decode_positions(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centre = place >> 32
    return centre, centre - (~place >> 16 & _REACH), centre - (~place & _REACH)


def _find_colliding_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the windows that share a min-hash into bucket-local and frequent (cross-bucket) ones."""
    minhash, _, _, place = windows.T
    group_ids = find_first_occurrences(minhash)
    is_frequent = np.zeros(len(windows), bool)
    is_frequent[group_ids[place < 0]] = True
    is_shared = (np.bincount(group_ids, minlength=len(windows)) > 1) & ~is_frequent
    frequent = windows.compress(is_frequent[group_ids], 0)
    frequent[:, -1] = np.maximum(frequent[:, -1], ~frequent[:, -1])
    return windows.compress(is_shared[group_ids], 0), frequent


def _pair_windows(windows: np.ndarray) -> np.ndarray:
    """Pair each window with its anchor and twin. Requires all the windows of each min-hash."""
    _, _, doc_id, place = windows.T
    minhash, context, doc_id, place = windows.T.take(np.lexsort((place, doc_id)), 1)
    anchor = find_first_occurrences(minhash)
    twin = find_first_occurrences(minhash, context)
    is_earliest = twin == np.arange(len(twin))
    is_later_doc = doc_id[anchor] < doc_id
    n_contexts = np.bincount(anchor, is_earliest)[anchor]
    is_crowded = (n_contexts > 2) & (
        np.bincount(anchor, is_earliest & is_later_doc)[anchor] > 0
    )
    variety = (is_earliest & (n_contexts > 1)) * np.where(is_crowded, _CROWDED, _VARIED)
    partners = doc_id[anchor], place[anchor], doc_id[twin], place[twin]
    paired = np.column_stack([minhash, doc_id, place, *partners, variety])
    return paired.compress(is_later_doc | (variety > 0), 0)


def _pair_windows_with_joins(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Pair windows like ``_pair_windows``, using distributed joins over one row per window."""
    windows = rows.select(
        [F.col("values")[i].alias(name) for i, name in enumerate(_WINDOW)]
    )
    twins = first_per_key(windows, ["minhash", "context"], ["doc_id", "place"])
    anchors = twins.groupBy("minhash").agg(
        F.expr("min(struct(doc_id AS anchor, place AS anchor_place)) AS earliest"),
        F.when(F.expr("count(*) > 2 AND min(doc_id) < max(doc_id)"), _CROWDED)
        .when(F.count("*") > 1, _VARIED)
        .otherwise(0)
        .alias("variety"),
    )
    twins = twins.withColumnsRenamed({"doc_id": "twin", "place": "twin_place"})
    with_anchors = lookup_join(
        windows, anchors.select("minhash", "earliest.*", "variety"), ["minhash"]
    )
    return (
        lookup_join(with_anchors, twins, ["minhash", "context"])
        .withColumn(
            "variety", F.expr("IF(twin = doc_id AND twin_place = place, variety, 0)")
        )
        .select(F.pmod("doc_id", F.lit(n_buckets)), F.array(_PAIRED))
        .toDF(*_BUCKET.names)
    )


def _select_alignments_by_votes(
    paired: np.ndarray, passages: PassageConfig
) -> pa.Table:
    """Return each alignment's first and last start with at least ``min_shared`` votes.

    An anchor match counts as one vote, and a twin match as ``n_hashes`` votes.
    """
    _, doc_id, place, anchor, anchor_place, twin, twin_place, _ = paired.T
    (twin_idx,) = (twin < doc_id).nonzero()
    (anchor_idx,) = (
        (anchor < doc_id) & ((anchor != twin) | (anchor_place != twin_place))
    ).nonzero()
    idx = np.append(anchor_idx, twin_idx)
    source_id = np.append(anchor[anchor_idx], twin[twin_idx])
    votes = np.repeat([1, passages.n_hashes], [len(anchor_idx), len(twin_idx)])
    centre, first, last = _decode_positions(place[idx])
    source_pos = _decode_positions(
        np.append(anchor_place[anchor_idx], twin_place[twin_idx])
    )
    doc_id = doc_id[idx]
    shift = source_pos[0] - centre
    first, last = np.maximum(first, source_pos[1] - shift), np.minimum(
        last, source_pos[2] - shift
    )
    alignment = find_first_occurrences(doc_id, source_id, shift) << 32
    intervals = (
        values[first <= last] for values in (alignment + first, alignment + last, votes)
    )
    starts, stops = _sweep(*intervals, passages.min_shared)
    bounds = find_run_boundaries(starts >> 32)
    idx, first = np.divmod(starts[bounds[:-1]], 2**32)
    last = stops[bounds[1:] - 1] - (idx << 32) - 1
    return pa.table([doc_id[idx], source_id[idx], shift[idx], first, last], _AGREED)


def _select_windows_to_search(paired: np.ndarray, passages: PassageConfig) -> pa.Table:
    """Return each document's ``_CROWDED`` windows that need a further search.

    A window qualifies if one of its passages has at least ``min_shared`` min-hashes flagged as
    ``_VARIED`` or ``_CROWDED``.
    """
    minhash, doc_id, place, anchor, *_, variety = paired.compress(
        paired[:, -1] > 0, 0
    ).T
    (centre, first, last), doc_offset = (
        _decode_positions(place),
        find_first_occurrences(doc_id) << 32,
    )
    begin, end = doc_offset + first, doc_offset + last
    starts, stops = _sweep(begin, end, np.ones_like(begin), passages.min_shared)
    (idx,) = (variety == _CROWDED).nonzero()
    idx = idx[
        stops.searchsorted(begin[idx], "right") < starts.searchsorted(end[idx], "right")
    ]
    windows = np.column_stack(
        [values[idx] for values in (anchor, minhash, centre, first, last)]
    )
    return pa.table(_group_by_key(windows, doc_id[idx]), _UNSETTLED)


def _sweep(
    first: np.ndarray, last: np.ndarray, votes: np.ndarray, min_votes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use a sweep line to find the sorted ``[start, stop)`` ranges with at least ``min_votes``."""
    endpoints = np.append(first, last + 1)
    order = endpoints.argsort()
    endpoints = endpoints[order]
    running_votes = np.append(votes, -votes)[order].cumsum()
    (idx,) = (
        (running_votes[:-1] >= min_votes) & (endpoints[:-1] < endpoints[1:])
    ).nonzero()
    return endpoints[idx], endpoints[idx + 1]
