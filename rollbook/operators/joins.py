"""Joins that preserve parallelism when join keys are skewed.

No broadcast hints are used. Spark broadcasts a side if its size is under the session's threshold,
and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SLICE = 128
ROWS_PER_SALT = 1_000


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup_table`` that was aggregated by ``keys``. Null keys never match.

    A plain join would reuse the aggregate's partitioning, and adaptive query execution (AQE) can
    split a skewed partition only when both sides come directly from a shuffle. Wrapping the join
    keys in expressions gives the lookup table its own shuffle, so hot keys can be split.
    """
    key_exprs = {
        key: F.expr(f"CASE WHEN `{key}` IS NOT NULL THEN `{key}` END") for key in keys
    }
    return rows.join(lookup_table.withColumns(key_exprs), list(keys), how)


def lookup_null_safe(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but with null-safe key equality."""
    keyed_lookup = lookup_table.withColumn("_key", F.struct(*keys)).drop(*keys)
    return (
        rows.withColumn("_key", F.struct(*keys))
        .join(keyed_lookup, "_key", how)
        .drop("_key")
    )


def needs_salting(count: str) -> Column:
    """Return a predicate testing whether the column ``count`` exceeds ``ROWS_PER_SALT``."""
    return F.col(count) > ROWS_PER_SALT


def compute_salt_counts(key_counts: DataFrame, key: str, count: str) -> DataFrame:
    """Return the skewed keys and the number of salt buckets each needs."""
    skewed_keys = key_counts.filter(needs_salting(count))
    return skewed_keys.select(key, F.ceil(F.col(count) / ROWS_PER_SALT).alias("_salts"))


def salted_lookup_join(
    rows: DataFrame, lookup_table: DataFrame, key: str, salt_counts: DataFrame
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup_table`` with one row per key, salting skewed keys.

    AQE measures skew in compressed bytes, so it underestimates skew when rows compress well.
    ``salt_counts`` is the result of ``compute_salt_counts`` for ``rows``, ideally materialized so
    that Spark knows its size. Rows with skewed or null keys are salted by row hash, and a skewed
    key's lookup row is replicated to each of its salt buckets.

    Always uses a sort-merge join, which spills safely however wide ``lookup_table`` is.
    """
    row_hash = F.xxhash64(*rows.columns)
    salt = F.when(F.isnull(key), row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("_salts", F.lit(1)))
    )
    salted_rows = lookup_join(rows, salt_counts, [key], "left").withColumn(
        "_salt", salt
    )
    replicated_lookup = lookup_join(
        lookup_table, salt_counts, [key], "left"
    ).withColumn("_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))"))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [key, "_salt"], "left"
    ).drop("_salt", "_salts")


def sliced_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on many-to-many keys using a fragment-and-replicate strategy.

    A key's input can be too small to be detected as skewed while its output is huge. Each side is
    therefore hashed into slices of bounded size, based on its own row count for the key, and the
    slice pairs are distributed across tasks. Each side is read twice and should contain
    distinct rows.
    """
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false")
    )
    slice_counts = F.struct(
        F.expr(f"ceil(count_if(_left) / {ROWS_PER_SLICE}) AS _left"),
        F.expr(f"ceil(count_if(NOT _left) / {ROWS_PER_SLICE}) AS _right"),
    )
    slices_per_key = tagged_keys.groupBy(*keys).agg(slice_counts.alias("_slices"))
    skewed_keys = slices_per_key.filter("_slices._left * _slices._right > 1")

    def slice_and_replicate(
        rows: DataFrame, slice_col: str, other_slice_col: str
    ) -> DataFrame:
        num_slices = F.expr(f"coalesce(_slices.{slice_col}, 1)")
        return (
            lookup_join(rows, skewed_keys, keys, "left")
            .withColumn(slice_col, F.pmod(F.xxhash64(*rows.columns), num_slices))
            .withColumn(
                other_slice_col,
                F.expr(
                    f"explode(sequence(0, coalesce(_slices.{other_slice_col}, 1) - 1))"
                ),
            )
            .drop("_slices")
        )

    # An explicit partition count prevents AQE from coalescing the partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_left", "_right"]
    sliced_left = (
        slice_and_replicate(left, "_left", "_right")
        .repartition(num_partitions, *join_keys)
        .hint("merge")
    )
    return sliced_left.join(
        slice_and_replicate(right, "_right", "_left"), join_keys
    ).drop("_left", "_right")
