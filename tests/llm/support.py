"""Synthetic documents and pure-Python reference implementations for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÄÖ ü 😀 x\x00y",
    "a\n\n a\na\r\na",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_with_ids(spark, enumerate(texts))


def make_docs_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that may collide with internal ones, a dotted name and a map column."""
    extra_columns = [F.lit("mine").alias(name) for name in (*names, "row", "a.b")]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("a map")
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def mutate_words(
    words: list[str], positions: Iterable[int], suffix: object = "x"
) -> list[str]:
    position_set = set(positions)
    return [
        f"{word}_{suffix}" if i in position_set else word
        for i, word in enumerate(words)
    ]


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def connect_duckdb_corpus(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection
