"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.bpe import decode_tokens, encode_texts
from rollbook.llm.embedding_dedup import cluster_duplicate_embeddings
from rollbook.llm.language_id import fit_language_model, identify_language
from rollbook.llm.lsh_forest import LSHForestConfig, cluster_near_duplicates
from rollbook.llm.mixing import Mixture, assign_copies
from rollbook.llm.quality_classifier import fit_knn_model, score_quality
from rollbook.llm.quality_rules import apply_rules
from rollbook.llm.runtime import read_table
from rollbook.llm.sampling import held_out
from rollbook.llm.substring_dedup import remove_repeated_passages
from rollbook.llm.vocabulary import read_ranks, get_tokenizer_path

RANK_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIXTURE = Mixture(weights=(5, 2, 1), volume=1.0, max_repeats=3.0)
QUALITY_CUTOFF = 0.3


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    The ids are hashed as little-endian 32-bit integers, matching the training shard format.
    """

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        shards = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array(
            [hashlib.sha256(shard).hexdigest() for shard in shards], pa.string()
        )

    ranks = read_ranks(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    return decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs, LSHForestConfig(shingle_words=3, threshold=0.85)
    )


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and link count, linking pairs with cosine similarity >= 0.9."""
    return cluster_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def predict_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` fold from training."""
    docs = read_table(spark, data_dir, "documents")
    ranks = read_ranks(get_tokenizer_path(MULTILINGUAL_RANK_FILE, tokenizer_dir))
    return identify_language(
        docs, fit_language_model(docs.filter(~held_out()), ranks)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        "language.score",
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    results = apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    return results.selectExpr(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_ratio')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the mix, with its source's size and target."""
    mixed = assign_copies(read_table(spark, data_dir, "documents"), MIXTURE).select(
        "doc_id", "mix.*"
    )
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% ``held_out`` fold from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return score_quality(docs, fit_knn_model(docs, labels.filter(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))
