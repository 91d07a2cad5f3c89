"""Attendance reports. ``facts`` are the deduplicated facts from ``rollbook.plans.facts``.

There is one fact per person, calendar and school day, so a window partitioned by person and
calendar holds at most one school year of rows, regardless of duplicates in the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.groups import top_per_key
from rollbook.operators.joins import lookup_join
from rollbook.operators.spans import merge_spans
from rollbook.plans.facts import ATTENDEE_KEY
from rollbook.sources.schemas import STUDENT_NUMBER

CHRONIC_ABSENCE_THRESHOLD = Decimal("0.1")

_SUM_ABSENT_DAYS_EXPR = "CAST(sum(absent_days) AS DECIMAL(19, 4)) AS absent_days"


def summarize_by_enrollment_coverage(
    facts: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Aggregate days and absences per person and calendar, inside and outside enrollment spans."""
    spans = merge_spans(enrollment, ATTENDEE_KEY, "start_date", "end_date").selectExpr(
        "person_id AS span_person",
        "calendar_id AS span_calendar",
        "span_start",
        "span_end",
    )
    # Merged spans do not overlap, so each fact matches at most one.
    join_condition = """person_id = span_person AND calendar_id = span_calendar
        AND school_date >= span_start AND school_date <= coalesce(span_end, school_date)"""
    enrolled_filter = "FILTER (WHERE span_start IS NOT NULL)"
    outside_filter = "FILTER (WHERE span_start IS NULL)"
    return (
        facts.join(spans, F.expr(join_condition), "left")
        .groupBy(ATTENDEE_KEY)
        .agg(
            F.expr(f"count(*) {enrolled_filter} AS enrolled_days"),
            F.expr(f"coalesce(sum(absence) {enrolled_filter}, 0) AS absent_days"),
            F.expr(f"count(*) {outside_filter} AS outside_days"),
            F.expr(
                f"coalesce(sum(absence) {outside_filter}, 0) AS outside_absent_days"
            ),
        )
        .withColumn("att_rate", _attendance_rate("enrolled_days"))
    )


def find_missing_records(daily: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Return the days on which a calendar has attendance records but an enrolled person has none.

    Sets of days are encoded as bitmasks over 64-day blocks. A school year then takes only a few
    rows per person, and the difference between expected and reported days is a bitwise operation.
    """
    block_keys = ["calendar_id", "block"]
    reported_days = daily.filter(
        "calendar_id IS NOT NULL AND school_date IS NOT NULL"
    ).selectExpr(
        *ATTENDEE_KEY,
        "shiftright(unix_date(school_date), 6) AS block",
        "shiftleft(1L, unix_date(school_date) & 63) AS reported",
    )
    school_days = reported_days.groupBy(block_keys).agg(
        F.expr("bit_or(reported) AS school_days")
    )
    enrolled_mask = (
        "shiftleft(-1L, int(first_bit)) & shiftrightunsigned(-1L, 63 - int(last_bit))"
    )
    expected_days = (
        enrollment.filter("person_id IS NOT NULL AND start_date IS NOT NULL")
        .join(school_days, "calendar_id")
        .selectExpr(
            "*",
            "greatest(unix_date(start_date) - block * 64L, 0) AS first_bit",
            "least(unix_date(end_date) - block * 64L, 63) AS last_bit",
        )
        .filter("first_bit <= last_bit")
        .selectExpr(
            "person_id", *block_keys, f"school_days & {enrolled_mask} AS expected"
        )
    )
    return (
        reported_days.unionByName(expected_days, allowMissingColumns=True)
        .groupBy("person_id", *block_keys)
        .agg(F.expr("bit_or(expected) & ~coalesce(bit_or(reported), 0) AS missing"))
        .filter("missing <> 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(missing, bit) = 1")
        .selectExpr(
            *ATTENDEE_KEY, "date_from_unix_date(block * 64 + bit) AS school_date"
        )
    )


def find_absence_streaks(facts: DataFrame, min_days: int) -> DataFrame:
    """Return streaks of at least ``min_days`` full-day absences with consecutive day numbers."""
    window = Window.partitionBy(ATTENDEE_KEY).orderBy("day_no")
    return (
        facts.withColumn("is_last", F.lead("day_no").over(window).isNull())
        .filter("absence = 1")
        .withColumn("streak", F.col("day_no") - F.row_number().over(window))
        .groupBy(*ATTENDEE_KEY, "streak")
        .agg(
            F.expr("min(day_no) AS first_day_no"),
            F.expr("count(*) AS streak_days"),
            F.expr("min(school_date) AS first_date"),
            F.expr("max(school_date) AS last_date"),
            F.expr("bool_or(is_last) AS ongoing"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )


def find_threshold_crossings(facts: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the day cumulative absence first reaches each threshold, per person and calendar."""
    if min(thresholds) <= 0:
        raise ValueError("thresholds must be positive")
    running_total = F.sum("absence").over(
        Window.partitionBy(ATTENDEE_KEY).orderBy("day_no")
    )
    return (
        facts.filter("absence > 0")
        .withColumn("absent_days", running_total)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .filter("absent_days >= threshold AND absent_days - absence < threshold")
        .select(*ATTENDEE_KEY, "threshold", "day_no", "school_date", "absent_days")
    )


def school_rollup(facts: DataFrame, school_calendar: DataFrame) -> DataFrame:
    """Roll up attendance and chronic absence by school, school level and district.

    Chronic absence is evaluated within each group, so totals are first computed per group and person.
    """
    scopes_expr = """stack(3,
        'school', school_level, school_id,
        'level', school_level, NULL,
        'district', NULL, NULL) AS (scope, school_level, school_id)"""
    group_keys = ["scope", "school_level", "school_id"]
    return (
        _aggregate_attendee_totals(facts)
        .join(school_calendar, "calendar_id", "left")
        .selectExpr("person_id", "days_recorded", "absent_days", scopes_expr)
        .groupBy(*group_keys, "person_id")
        .agg(
            F.expr("sum(days_recorded) AS days_recorded"), F.expr(_SUM_ABSENT_DAYS_EXPR)
        )
        .groupBy(group_keys)
        .agg(
            F.expr("count(*) AS students"),
            F.expr(
                f"count_if(absent_days >= {CHRONIC_ABSENCE_THRESHOLD} * days_recorded) AS chronic_students"
            ),
            F.expr("sum(days_recorded) AS days_recorded"),
            F.expr(_SUM_ABSENT_DAYS_EXPR),
        )
        .withColumn("att_rate", _attendance_rate("days_recorded"))
    )


def get_top_absentees(
    facts: DataFrame, school_calendar: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` people by absent days at each school, breaking ties by lowest id."""
    per_school = (
        _aggregate_attendee_totals(facts)
        .join(school_calendar.filter("school_id IS NOT NULL"), "calendar_id")
        .groupBy("school_id", "person_id")
        .agg(
            F.expr(_SUM_ABSENT_DAYS_EXPR), F.expr("sum(days_recorded) AS days_recorded")
        )
        .filter("absent_days > 0")
    )
    order_by = [F.desc("absent_days"), "person_id"]
    return top_per_key(per_school, ["school_id"], order_by, top_n, "place").select(
        "school_id", "place", "person_id", "absent_days", "days_recorded"
    )


def find_summary_mismatches(
    summary: DataFrame, facts: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return summary absence totals that have no facts or differ by more than ``tolerance``."""
    unpivot_expr = """stack(2, 'primary', p_school, p_absent_days, 'secondary', s_school, s_absent_days)
        AS (slot, school, summary_days)"""
    summary_totals = (
        summary.selectExpr(STUDENT_NUMBER, unpivot_expr).dropna().distinct()
    )
    fact_totals = facts.groupBy(STUDENT_NUMBER, "school").agg(
        F.expr("sum(absence) AS daily_days")
    )
    difference_expr = "CAST(summary_days - daily_days AS DECIMAL(19, 4)) AS difference"
    return (
        lookup_join(summary_totals, fact_totals, [STUDENT_NUMBER, "school"], "left")
        .selectExpr(*summary_totals.columns, "daily_days", difference_expr)
        .filter(F.isnull("daily_days") | (F.abs("difference") > tolerance))
    )


def _aggregate_attendee_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(ATTENDEE_KEY).agg(
        F.expr("count(*) AS days_recorded"), F.expr("sum(absence) AS absent_days")
    )


def _attendance_rate(days_col: str) -> Column:
    return F.expr(f"100 - try_divide(100 * double(absent_days), {days_col})")
