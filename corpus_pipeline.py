"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. It
uses ``keep`` to materialize any intermediate data that its result depends on.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.bpe import decode_tokens, encode_texts
from rollbook.llm.lsh_forest import drop_near_duplicates
from rollbook.llm.mixing import mix_sources
from rollbook.llm.quality_rules import drop_low_quality
from rollbook.llm.queries import MIXTURE, RANK_FILE
from rollbook.llm.runtime import read_table
from rollbook.llm.substring_dedup import remove_repeated_passages
from rollbook.llm.vocabulary import read_ranks, get_tokenizer_path
from rollbook.session import build_session
from rollbook.sources.scratch import Materialize, materialize, scratch_space


def filter_by_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: Materialize = materialize
) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: Materialize = materialize
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs, keep=keep)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: Materialize = materialize
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents that become empty."""
    has_removed_words = F.col("n_removed_words") > 0
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    updated_document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return (
        remove_repeated_passages(nested_df, keep=keep)
        .filter(~has_removed_words | (F.col("text") != ""))
        .select(
            F.when(has_removed_words, updated_document)
            .otherwise(F.col("document"))
            .alias("document")
        )
        .select("document.*")
    )


def mix_to_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: Materialize = materialize
) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, MIXTURE, keep)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: Materialize = materialize
) -> DataFrame:
    """Encode text as token ids and flag whether it round-trips. Null text is treated as empty."""
    ranks = read_ranks(get_tokenizer_path(RANK_FILE))
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, write_output: Materialize = materialize
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage is checkpointed as Parquet on shared storage, so losing an executor only recomputes
    part of one stage. Only the final output, written by ``write_output``, persists after the call.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as keep:
        for _, stage in intermediate_stages:
            docs = keep(stage(spark, docs, sf_dir, keep))
        return write_output(final_stage(spark, docs, sf_dir, keep))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sources", help="folder that holds documents.parquet")
    parser.add_argument("target", help="new folder for the tokens")
    args = parser.parse_args()

    def write_tokens(tokens_df: DataFrame) -> DataFrame:
        tokens_df.write.parquet(args.target)
        return tokens_df.sparkSession.read.parquet(args.target)

    run(build_session(), args.sources, write_tokens)


if __name__ == "__main__":
    main()
