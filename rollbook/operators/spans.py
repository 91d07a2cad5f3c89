"""Merge overlapping and adjacent date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dates are compared as days since the epoch; this value exceeds every valid date.
_OPEN_END_SENTINEL = 2**32


def merge_spans(
    rows: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping and adjacent date ranges into contiguous spans.

    Both bounds are inclusive and a null end means open-ended. Rows with a null start, or an end
    before the start, are ignored. Returns ``keys``, ``span_start``, ``span_end`` and ``row_count``.

    Rows are pre-aggregated by start date, so each window partition is bounded by the number of
    distinct dates rather than by the key's row count.
    """
    ranges_by_start = (
        rows.filter(f"`{start_col}` <= coalesce(`{end_col}`, `{start_col}`)")
        .groupBy(*keys, start_col)
        .agg(
            F.expr(
                f"max(coalesce(unix_date(`{end_col}`), {_OPEN_END_SENTINEL})) AS _reach"
            ),
            F.expr("count(*) AS row_count"),
        )
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max("_reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_by_start.withColumn(
            "_after_gap", F.unix_date(start_col) > previous_max_end + 1
        )
        .withColumn("_span", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.expr(f"min(`{start_col}`) AS span_start"),
            F.expr(
                f"date_from_unix_date(int(nullif(max(_reach), {_OPEN_END_SENTINEL}))) AS span_end"
            ),
            F.expr("sum(row_count) AS row_count"),
        )
        .drop("_span")
    )
