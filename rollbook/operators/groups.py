"""Select rows and values per key without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join, lookup_null_safe

ROWS_PER_RANGE = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_key_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` by ``keys``, deriving the partition count from the row count.

    Grouping by these keys then needs no further shuffle. Spark's own sizing uses compressed
    bytes, which can put millions of rows in one task when they compress well.
    """
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(rows.count() // ROWS_PER_RANGE + 1, default_parallelism), *keys
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in the column ``place``.

    Spark applies a limit on ``row_number`` before the shuffle as well (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each input task shuffles at most
    ``count`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(place, row_number).filter(f"`{place}` <= {count:d}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` should break all ties between distinct rows."""
    return top_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with the maximum non-null ``column`` per key. Key matching is null-safe."""
    latest = rows.groupBy(*keys).agg(F.max(column).alias(column))
    return lookup_null_safe(
        rows.filter(F.isnotnull(column)), latest, latest.columns, "left_semi"
    )


def two_lowest(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the two smallest distinct values of each of ``columns`` per non-null key.

    The values are in the arrays ``lowest`` and ``runner_up``, with one element per column.
    """
    min_exprs = ", ".join(f"min(`{c}`)" for c in columns)
    second_min_exprs = ", ".join(
        f"min(IF(`{c}` > lowest[{i}], `{c}`, NULL))" for i, c in enumerate(columns)
    )
    min_values = rows.groupBy(key).agg(F.expr(f"array({min_exprs}) AS lowest"))
    return (
        lookup_join(rows, min_values, [key])
        .groupBy(key)
        .agg(
            F.expr("first(lowest) AS lowest"),
            F.expr(f"array({second_min_exprs}) AS runner_up"),
        )
    )
