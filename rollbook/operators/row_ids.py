"""Generate surrogate keys for new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_ID_BUCKETS = 16_384


def next_id(rows: DataFrame, id_col: str) -> int:
    """Return the smallest positive id greater than every value of ``id_col``."""
    return max(rows.agg(F.max(id_col)).first()[0] or 0, 0) + 1


def with_ids(
    rows: DataFrame, id_col: str, first_id: int, unique_by: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id of at least ``first_id``.

    Rows are hashed into buckets that are numbered independently and whose ids interleave. The ids
    depend only on the rows' content, so they are deterministic across task retries and reruns.
    They are also nearly dense, so years of runs do not exhaust the id range.
    """
    row_number = F.row_number().over(Window.partitionBy("_lane").orderBy(*unique_by))
    return (
        rows.withColumn("_lane", F.pmod(F.xxhash64(*unique_by), NUM_ID_BUCKETS))
        .withColumn("_place", row_number)
        .withColumn(
            id_col, F.expr(f"{first_id}L + (_place - 1L) * {NUM_ID_BUCKETS} + _lane")
        )
        .drop("_lane", "_place")
    )
