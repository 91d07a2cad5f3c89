"""Update facts and totals incrementally, one delivery at a time.

The ledger is a change log of every fact version that took precedence on arrival, with the
``replaced_absence`` of the version it superseded. ``deduplicate_facts`` gives the same result on the
ledger as on the full feed, and a delivery's entries alone determine the delta for each total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.groups import repartition_by_key_range
from rollbook.plans.facts import (
    ATTENDEE_KEY,
    FACT_KEY,
    deduplicate_facts,
    get_valid_rows,
    get_dedup_order,
)
from rollbook.sources.schemas import DAYS


def build_ledger_entries(delivery: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return a delivery's ledger entries: new facts and corrections that supersede stored ones.

    Incoming and stored versions are compared in a single shuffle, which leaves the entries
    range-partitioned by day. On a tie, the stored version is kept.
    """
    versions = get_valid_rows(delivery).withColumn(
        "stored_absence", F.lit(None).cast(DAYS)
    )
    if ledger is not None:
        stored = ledger.selectExpr(*delivery.columns, "absence AS stored_absence")
        versions = versions.unionByName(stored)
    sort_order = [*get_dedup_order(delivery.columns), F.desc("stored_absence")]
    fact_window = Window.partitionBy(*FACT_KEY).orderBy(*sort_order)
    unbounded_window = fact_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    replaced_absence = F.first("stored_absence", ignorenulls=True).over(
        unbounded_window
    )
    return (
        repartition_by_key_range(versions, ["day_no", "calendar_id", "person_id"])
        .withColumns(
            {
                "place": F.row_number().over(fact_window),
                "replaced_absence": replaced_absence,
            }
        )
        .filter("place = 1 AND stored_absence IS NULL")
        .select(*delivery.columns, "replaced_absence")
    )


def update_totals(entries: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Apply a delivery's ledger ``entries`` as deltas to the ``totals`` of the affected people."""
    deltas = entries.selectExpr(
        *ATTENDEE_KEY,
        "bigint(replaced_absence IS NULL) AS days_recorded",
        "absence - coalesce(replaced_absence, 0) AS absent_days",
        "day_no AS last_day_no",
    )
    return (
        (deltas if totals is None else deltas.unionByName(totals))
        .groupBy(ATTENDEE_KEY)
        .agg(
            F.expr("sum(days_recorded) AS days_recorded"),
            F.expr("CAST(sum(absent_days) AS DECIMAL(19, 4)) AS absent_days"),
            F.expr("max(last_day_no) AS last_day_no"),
        )
    )


def filter_absence_changes(entries: DataFrame) -> DataFrame:
    """Return the ``entries`` that add, update or remove an absence."""
    return entries.filter("absence > 0 OR replaced_absence > 0")


def standing_absences(changes: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Merge ``filter_absence_changes`` output with ``existing`` and return the current absences."""
    versions = changes if existing is None else changes.unionByName(existing)
    return deduplicate_facts(versions).filter("absence > 0")
