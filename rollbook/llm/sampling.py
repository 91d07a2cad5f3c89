"""Deterministic sampling and train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import top_per_key


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def held_out(id_column: str = "doc_id", n_folds: int = 5) -> Column:
    """Return whether a document is in the test fold, or null if its id is null."""
    return F.crc32(F.col(id_column).cast("string")) % n_folds == 0


def sample_per_key(
    df: DataFrame, key: str, key_counts: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` rows per key, selected by content hash.

    ``key_counts`` has the ``count`` of each key and is used to prefilter to about twice the sample
    size before the shuffle. The caller must ensure that it is small enough to broadcast.
    """
    hashed = df.select(
        key, F.struct("*").alias("row"), hash_uniform(*df.columns).alias("draw")
    )
    candidates = hashed.join(F.broadcast(key_counts), key).filter(
        F.col("draw") * F.col("count") < 2 * limit
    )
    return top_per_key(candidates.distinct(), [key], ["draw"], limit, "place").select(
        "row.*"
    )
