"""Compute letter metrics from daily facts for students with an empty slot in the summary.

A fact counts once for every combination of a reconciled row with its student number and a tied
current enrollment. To avoid that join fan-out, facts are aggregated first and the sums are
multiplied by the two counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.formats import format_decimal, format_integer, format_percent
from rollbook.operators.attributes import unfit_figures
from rollbook.operators.groups import union_all
from rollbook.operators.joins import lookup_join, sliced_join
from rollbook.settings import Fallback
from rollbook.sources.schemas import NAME_COLUMNS, STUDENT_NUMBER

CASE = ["service_type", STUDENT_NUMBER]
METRICS_KEY = ["service_type", "person_id", STUDENT_NUMBER, *NAME_COLUMNS, "school"]
TEXT_COLUMNS = ["absent_days", "days_scheduled", "att_rate"]


def find_fallback_candidates(
    extracted: DataFrame, fallbacks: Sequence[Fallback]
) -> DataFrame:
    """Return the rows that may need a fallback: they have a null gap column or may be promoted.

    This does not depend on reconciliation, so facts can be filtered and aggregated while it runs.
    """
    columns = sorted({"p_school", *(f.gap_column for f in fallbacks)})
    return extracted.filter(" OR ".join(f"{column} IS NULL" for column in columns))


def find_eligible_students(
    reconciled: DataFrame, fallbacks: Sequence[Fallback]
) -> DataFrame:
    """Return eligible student numbers, with a ``row_count`` per fallback ``service_type`` and name.

    A null gap column in any reconciled row makes all rows with that student number eligible.
    """
    string_type = reconciled.schema[STUDENT_NUMBER].dataType
    service_types = [
        F.when(F.isnull(f.gap_column), f.service_type).cast(string_type)
        for f in fallbacks
    ]
    gaps = reconciled.select(
        STUDENT_NUMBER, F.explode(F.array(*service_types)).alias("service_type")
    )
    rows = lookup_join(
        reconciled, gaps.filter("service_type IS NOT NULL").distinct(), [STUDENT_NUMBER]
    )
    return rows.groupBy(*CASE, *NAME_COLUMNS).agg(F.expr("count(*) AS row_count"))


def aggregate_fact_totals(daily: DataFrame) -> DataFrame:
    """Aggregate the raw feed per person and school, including duplicate and invalid rows."""
    return daily.groupBy("person_id", "calendar_id", STUDENT_NUMBER, "school").agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("sum(absence) AS fact_days"),
        F.expr("max(day_no) AS last_day_no"),
    )


def aggregate_enrolled_totals(
    totals: DataFrame, candidates: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Sum the output of ``aggregate_fact_totals`` over the current enrollments of ``candidates``.

    Other student numbers are filtered out first. If ``candidates`` can be broadcast, Spark pushes
    the semi join down to the scan; otherwise it runs on the totals, so raw facts are never shuffled.

    ``enrollments`` comes from ``count_current_enrollments``. ``fact_rows`` and ``fact_days`` count
    each fact once, while ``counted_rows`` and ``counted_days``, which letters show, count it once
    per enrollment.
    """
    candidate_totals = lookup_join(
        totals, candidates.select(STUDENT_NUMBER), [STUDENT_NUMBER], "left_semi"
    )
    return (
        lookup_join(candidate_totals, enrollments, ["person_id", "calendar_id"])
        .groupBy(*CASE, "person_id", "school")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("sum(fact_days) AS fact_days"),
            F.expr("sum(CAST(fact_rows AS DECIMAL(19)) * enrollments) AS counted_rows"),
            F.expr("sum(fact_days * enrollments) AS counted_days"),
            F.expr("max(last_day_no) AS last_day_no"),
        )
    )


def figures(enrolled_totals: DataFrame, eligible_students: DataFrame) -> DataFrame:
    """Join enrolled totals to eligible students, returning one row per ``METRICS_KEY``."""
    return _scale_by_row_count(sliced_join(enrolled_totals, eligible_students, CASE))


def merge_totals(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge the ``figures`` output for two sets of facts into their combined totals."""
    sum_columns = ["fact_rows", "fact_days", "counted_rows", "counted_days"]
    return (
        new.unionByName(existing.select(new.columns))
        .groupBy(METRICS_KEY)
        .agg(
            *(
                F.sum(name).cast(new.schema[name].dataType).alias(name)
                for name in sum_columns
            ),
            F.expr("max(last_day_no) AS last_day_no"),
        )
    )


def with_metrics(figure_rows: DataFrame) -> DataFrame:
    """Add the absence and attendance rates and the formatted values used in letters.

    Scheduled days are the highest day number, not a count of facts. If that number is 0, both
    rates are null.
    """
    # Reducing the sum's precision gives the quotient a scale of 15, enough to avoid double rounding.
    absent_share = "try_divide(try_cast(counted_days AS DECIMAL(19, 4)), last_day_no)"
    rates = figure_rows.selectExpr(
        "*", f"{absent_share} AS absent_share", f"1 - {absent_share} AS attended_share"
    )
    return rates.withColumns(
        {
            "absent_days": format_decimal("counted_days"),
            "days_scheduled": format_integer("last_day_no"),
            "att_rate": format_percent("attended_share"),
            "absent_pct": format_percent("absent_share"),
        }
    )


def metrics_of(figure_rows: DataFrame, fallback: Fallback) -> DataFrame:
    """Filter ``figure_rows`` to the fallback's service type and apply ``with_metrics``."""
    return with_metrics(
        figure_rows.filter(F.col("service_type") == fallback.service_type)
    )


def unfit_metrics(metrics: DataFrame, fallback: Fallback) -> DataFrame:
    """Return a fallback's ``unfit_figures``, plus a ``zero_divisor`` row per undefined rate."""
    zero_day_rows = metrics.filter("last_day_no = 0 AND counted_days IS NOT NULL")
    rate_fields = [
        f for f in fallback.fields if f.column in ("attended_share", "absent_share")
    ]
    zero_divisor_errors = (
        zero_day_rows.selectExpr(
            STUDENT_NUMBER,
            f"{field.attribute_id}L AS attribute_id",
            "try_cast(counted_days AS DECIMAL(38, 6)) AS figure",
            "'zero_divisor' AS problem",
        )
        for field in rate_fields
    )
    # The absence rate has no attribute id of its own, so it is reported under the attendance rate's.
    absence_fields = [
        replace(f, column="absent_share")
        for f in rate_fields
        if fallback.shows_absent_share
    ]
    format_errors = unfit_figures(
        metrics, [STUDENT_NUMBER], [*fallback.fields, *absence_fields]
    )
    return union_all([format_errors, *zero_divisor_errors])


def _scale_by_row_count(joined: DataFrame) -> DataFrame:
    scaled_columns = {
        name: F.expr(f"{name} * row_count") for name in ("counted_rows", "counted_days")
    }
    return joined.withColumns(scaled_columns).drop("row_count")
