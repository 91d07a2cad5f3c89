"""Near-duplicate document detection using an LSH forest of MinHash signatures.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005).

1. Deduplicate documents with identical shingle sets.
2. Sort documents by their path in each tree, read from the signature at a per-tree offset. The
   first labels form the *stem*, which is the bucket key; the next eight form the *branch*.
3. Select each document's candidates from the neighbours with the longest common prefixes. In a
   sparse bucket, all other documents are candidates. Denser regions require longer prefixes.
4. Verify candidate pairs on their full shingle sets and merge them into clusters.
5. If a dense region still has multiple clusters, compare documents outside the largest cluster
   exactly against the whole region, in bounded-size tiles, so density causes no missed matches.

A large group of near duplicates takes linear time because step 4 merges it. Only documents that
share dense buckets without being near duplicates take quadratic time, distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import to_list_array
from rollbook.llm.graph import (
    LINK_SCHEMA,
    find_connected_components,
    build_spanning_forest,
    with_component_id,
)
from rollbook.llm.runtime import workspace
from rollbook.llm.words import (
    generate_hash_seeds,
    mix64,
    shingle_hashes,
    encode_utf8,
    word_hashes,
)
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import lookup_join
from rollbook.sources import scratch

BRANCH_LABELS = 8
ROWS_PER_SORT = 10_000
SHINGLES_PER_BLOCK = 400_000
DOCUMENTS_PER_BLOCK = 1_000
_SHINGLES_PER_STEP = 1_024


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and index parameters for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity between sets of ``shingle_words``-word shingles.
    The tree count is chosen so the false negative rate at the threshold is at most ``miss_rate``.
    ``stem_labels`` and ``neighbours`` only affect how work is divided between the steps.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    stem_labels: int = 6
    neighbours: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the miss rate in (0, 1)"
            )
        if min(self.shingle_words, self.stem_labels, self.neighbours) < 1:
            raise ValueError(
                "shingle_words, stem_labels and neighbours must be positive"
            )

    @property
    def trees(self) -> int:
        tree_miss_rate = 1 - self.threshold**self.stem_labels
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. Text shorter than a shingle counts as one."""
        words = word_hashes(text)
        hashes = np.sort(
            shingle_hashes(words, max(min(self.shingle_words, len(words)), 1))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, intersection: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold in integer arithmetic so pairs exactly at the threshold pass."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection * ratio.denominator
            >= (size_sums - intersection) * ratio.numerator
        )


def cluster_near_duplicates(
    docs_df: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in a connected component of near duplicates, and that document
    is marked ``kept``. Full texts are compared, ignoring ASCII case. Null texts and texts without
    words never match. Rows with a null id never match either, and get a null component. Rows that
    share an id are treated as versions of one document. Empty input returns an empty result.
    """
    return _build_clusters(docs_df, config, scratch.materialize).drop("text_hash")


def drop_near_duplicates(
    docs_df: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    keep: scratch.Materialize = scratch.materialize,
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks ``kept``, with their original columns.

    Rows with the same id and text are deduplicated.
    """
    key_cols = ["doc_id", "text_hash"]
    duplicates_df = (
        _build_clusters(docs_df, config, keep).filter("NOT kept").select(*key_cols)
    )
    keyed_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    distinct_df = first_per_key(
        keyed_df, key_cols, [F.to_json(F.col("row").dropFields("text"))]
    )
    return distinct_df.join(duplicates_df, key_cols, "left_anti").select("row.*")


def _build_clusters(
    docs_df: DataFrame, config: LSHForestConfig, keep: scratch.Materialize
) -> DataFrame:
    docs_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    with workspace(docs_df.sparkSession) as materialize:
        sketches_df = materialize(_build_sketches(docs_df, config))
        eligible_df = sketches_df.filter("set_hash IS NOT NULL")
        leaves_df = materialize(
            _find_shared_prefix_leaves(
                first_per_key(eligible_df, ["set_hash"], ["doc_id"])
            )
        )
        candidate_ids_df = leaves_df.select("doc_id").distinct()
        texts_df = materialize(
            lookup_join(docs_df, candidate_ids_df, ["doc_id"], "left_semi").distinct()
        )

        roots_df = find_connected_components(
            _verify_pairs(_find_candidate_pairs(leaves_df, config), texts_df, config),
            materialize,
        )
        unresolved_df = materialize(
            _find_unresolved_regions(leaves_df, roots_df, config, materialize)
        )
        roots_df = find_connected_components(
            roots_df.union(_compare_regions(unresolved_df, texts_df, config)),
            materialize,
        )

        sets_df = eligible_df.groupBy("set_hash").agg(
            F.min("doc_id").alias("lowest_id")
        )
        clustered_df = lookup_join(
            sketches_df,
            with_component_id(sets_df, "lowest_id", roots_df),
            ["set_hash"],
            "left",
        )
        return keep(
            clustered_df.selectExpr(
                "doc_id",
                "text_hash",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(component_id = doc_id, true) AS kept",
            )
        )


def _compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    values = (shingles >> 32).astype(np.uint32)[:, None]
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_STEP):
        permuted = values[start : start + _SHINGLES_PER_STEP] * multipliers
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def _compute_tree_paths(
    signatures: np.ndarray, config: LSHForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem (a single hash) and branch (one byte per label) for each document and tree."""
    signature_length = signatures.shape[1]
    labels = mix64(signatures + generate_hash_seeds(signature_length))
    stems = labels.reshape(-1, config.trees, config.stem_labels).sum(axis=2)
    stem_ends = np.arange(1, config.trees + 1) * config.stem_labels
    branches = np.zeros_like(stems)
    for depth in range(BRANCH_LABELS):
        branches = (
            branches << 8 | labels[:, (stem_ends + depth) % signature_length] & 0xFF
        )
    return stems.astype(np.int64), branches.astype(np.int64)


def _build_sketches(docs_df: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Compute each document's shingle count, tree paths and, if eligible for matching, set hash."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = (
            generate_hash_seeds(config.trees * config.stem_labels).astype(np.uint32) | 1
        )
        for batch in batches:
            shingle_sets = [
                config.shingle_set(text) for text in encode_utf8(batch["text"])
            ]
            stems, branches = _compute_tree_paths(
                np.array([_compute_minhash(s, multipliers) for s in shingle_sets]),
                config,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_hash": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "stem": to_list_array(stems),
                    "branch": to_list_array(branches),
                }
            )

    sketches_df = docs_df.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        sketch_batches,
        "doc_id long, text_hash long, n_shingles long, set_hash binary, "
        "stem array<long>, branch array<long>",
    )
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    return sketches_df.withColumn("set_hash", F.when(is_eligible, F.col("set_hash")))


def _find_shared_prefix_leaves(sketches_df: DataFrame) -> DataFrame:
    """Return the leaves of all trees that share a stem with another leaf, with the bucket size."""
    leaves_df = sketches_df.selectExpr(
        "doc_id", "n_shingles", "inline(arrays_zip(stem, branch))"
    )
    bucket_sizes_df = leaves_df.groupBy("stem").agg(F.count("*").alias("stem_size"))
    return lookup_join(leaves_df, bucket_sizes_df.filter("stem_size > 1"), ["stem"])


def _find_candidate_pairs(leaves_df: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Pair all neighbours in sparse buckets, and those with the longest common prefixes elsewhere."""
    salt = F.expr(f"pmod(xxhash64(stem, doc_id), ceil(stem_size / {ROWS_PER_SORT}))")
    bucket_window = Window.partitionBy("stem", salt).orderBy(
        "branch", F.xxhash64("doc_id", "stem")
    )
    leaf = F.struct("doc_id", "branch")
    offsets = range(1, config.neighbours + 1)
    neighbours = F.array(
        *(
            shift(leaf, offset).over(bucket_window)
            for shift in (F.lag, F.lead)
            for offset in offsets
        )
    )
    branch_xor = F.col("branch").bitwiseXOR(F.col("other.branch"))
    suffix_length = F.when(branch_xor == 0, 0).otherwise(
        F.ceil(F.length(F.hex(branch_xor)) / 2)
    )
    pairs_df = (
        leaves_df.withColumn("around", neighbours)
        .withColumn("other", F.explode(F.array_compact("around")))
        .groupBy("doc_id", F.col("other.doc_id").alias("other_id"))
        .agg(
            F.max(BRANCH_LABELS - suffix_length).alias("depth"),
            F.count("*").alias("trees"),
            F.min("stem_size").alias("sparsest"),
        )
    )
    rank_window = Window.partitionBy("doc_id").orderBy(
        F.desc("depth"), F.desc("trees"), "other_id"
    )
    return (
        pairs_df.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {config.neighbours} OR sparsest <= {config.neighbours + 1}")
        .selectExpr("greatest(doc_id, other_id) AS a", "least(doc_id, other_id) AS b")
        .distinct()
    )


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, config: LSHForestConfig
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        left = encode_utf8(left_texts)
        right = encode_utf8(right_texts)
        shingle_sets = {text: config.shingle_set(text) for text in {*left, *right}}
        set_pairs = [(shingle_sets[a], shingle_sets[b]) for a, b in zip(left, right)]
        intersection = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
        )
        return pa.array(
            config.links(
                intersection, np.array([len(a) + len(b) for a, b in set_pairs])
            )
        )

    text_pairs_df = pairs_df.join(texts_df.toDF("b", "b_text"), "b").join(
        texts_df.toDF("a", "a_text"), "a"
    )
    return text_pairs_df.filter(is_similar("a_text", "b_text")).select("a", "b")


def _find_unresolved_regions(
    leaves_df: DataFrame,
    roots_df: DataFrame,
    config: LSHForestConfig,
    materialize: scratch.Materialize,
) -> DataFrame:
    """Return the documents in dense buckets that contain multiple clusters.

    A dense group of documents shares a bucket in every tree. Keying each ``region`` by its largest
    cluster merges those buckets, so the group is compared only once.
    """
    dense_df = leaves_df.filter(f"stem_size > {config.neighbours + 1}")
    dense_df = materialize(with_component_id(dense_df, "doc_id", roots_df))
    cluster_sizes_df = dense_df.groupBy("stem", "stem_size", "component_id").count()
    regions_df = (
        cluster_sizes_df.filter("count < stem_size")
        .groupBy("stem")
        .agg(F.expr("min_by(component_id, struct(-count, component_id)) AS region"))
    )
    members_df = lookup_join(dense_df, regions_df, ["stem"])
    return members_df.select(
        "region", "doc_id", "n_shingles", "component_id"
    ).distinct()


def _compare_regions(
    members_df: DataFrame, texts_df: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Find edges between clusters by exact comparison within each region.

    Documents outside the largest cluster are compared with all members of the region. They are
    hash-partitioned into outer blocks, and the largest cluster into inner blocks. A tile pairs an
    outer block with any block that has the same or a higher index.
    """
    is_outer = F.col("component_id") != F.col("region")
    block_fraction = F.greatest(
        F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / DOCUMENTS_PER_BLOCK)
    )
    block_fraction = block_fraction.cast("decimal(18, 6)")
    block_counts_df = members_df.groupBy("region").agg(
        F.ceil(F.sum(F.when(is_outer, block_fraction))).cast("long").alias("n_outer"),
        F.ceil(F.sum(F.when(~is_outer, block_fraction))).cast("long").alias("n_inner"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_outer, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles_df = (
        lookup_join(members_df, block_counts_df, ["region"])
        .join(texts_df, "doc_id")
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .selectExpr(
            "region",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
            "block",
            "component_id",
            "text",
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = [config.shingle_set(text) for text in encode_utf8(tile["text"])]
        sizes = np.array([len(s) for s in shingle_sets])
        component_ids = tile["component_id"].to_numpy()
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == tile[block_col].to_numpy())
            for block_col in ("first_block", "second_block")
        )
        intersection = _count_shared_shingles(shingle_sets, left, right)
        rows, columns = np.nonzero(
            config.links(intersection, sizes[left, None] + sizes[right])
        )
        return build_spanning_forest(
            component_ids[left[rows]], component_ids[right[columns]]
        )

    return tiles_df.groupBy("region", "first_block", "second_block").applyInArrow(
        compare_tile, LINK_SCHEMA
    )


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each set indexed by ``left`` shares with each other set indexed by ``right``."""
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    set_ids, (chunks, columns) = set_ids[is_shared], np.divmod(
        columns, _SHINGLES_PER_STEP
    )
    intersection = np.zeros((len(left), len(right)), np.int64)
    for chunk in np.unique(chunks):
        incidence = np.zeros((len(shingle_sets), _SHINGLES_PER_STEP), np.float32)
        incidence[set_ids[chunks == chunk], columns[chunks == chunk]] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection
