"""Select current enrollments and find open enrollments that do not qualify as current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import first_per_key, latest_per_key

MEMBERSHIP_KEY = ["person_id", "calendar_id", "service_type"]


def current_enrollment(
    enrollment: DataFrame, service_types: Sequence[str]
) -> DataFrame:
    """Return the open rows with the latest start date per person, calendar and service type.

    The latest start date is computed over closed rows too, so a newer closed enrollment masks an
    older open one. Ties and duplicate rows are retained.
    """
    latest = latest_per_key(
        _filter_service_types(enrollment, service_types), MEMBERSHIP_KEY, "start_date"
    )
    return latest.filter("end_date IS NULL")


def count_current_enrollments(
    enrollment: DataFrame, service_types: Sequence[str]
) -> DataFrame:
    """Count the ``current_enrollment`` rows per membership key, in the column ``enrollments``."""
    counts_by_start = (
        _filter_service_types(enrollment, service_types)
        .filter("start_date IS NOT NULL")
        .groupBy(*MEMBERSHIP_KEY, "start_date")
        .agg(F.expr("count_if(end_date IS NULL) AS enrollments"))
    )
    return first_per_key(
        counts_by_start, MEMBERSHIP_KEY, [F.desc("start_date")]
    ).filter("enrollments > 0")


def select_home_enrollment(enrollment: DataFrame, service_type: str) -> DataFrame:
    """Select one current enrollment per person, by latest start date and then lowest calendar id."""
    current = _aggregate_start_dates(enrollment, [service_type]).filter(
        "latest_open_start = latest_start"
    )
    candidates = current.selectExpr(
        "person_id", "calendar_id", "latest_start AS start_date"
    )
    return first_per_key(
        candidates, ["person_id"], [F.desc("start_date"), "calendar_id"]
    )


def find_masked_open_enrollments(
    enrollment: DataFrame, service_types: Sequence[str]
) -> DataFrame:
    """Return the memberships that have an open row but no current one, with the ``reason``."""
    reason_expr = """
        CASE WHEN latest_open_start IS NULL THEN 'no_start'
             WHEN latest_open_start < latest_start THEN 'newer_closed' END"""
    memberships = _aggregate_start_dates(enrollment, service_types).withColumn(
        "reason", F.expr(reason_expr)
    )
    return memberships.filter("open_rows > 0 AND reason IS NOT NULL")


def _filter_service_types(
    enrollment: DataFrame, service_types: Sequence[str]
) -> DataFrame:
    valid_rows = enrollment.filter("person_id IS NOT NULL AND calendar_id IS NOT NULL")
    return valid_rows.filter(F.col("service_type").isin(*service_types))


def _aggregate_start_dates(
    enrollment: DataFrame, service_types: Sequence[str]
) -> DataFrame:
    return (
        _filter_service_types(enrollment, service_types)
        .groupBy(MEMBERSHIP_KEY)
        .agg(
            F.expr("count_if(end_date IS NULL) AS open_rows"),
            F.expr("max(IF(end_date IS NULL, start_date, NULL)) AS latest_open_start"),
            F.expr("max(start_date) AS latest_start"),
        )
    )
