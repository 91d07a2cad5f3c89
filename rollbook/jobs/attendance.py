"""Attendance reports built from the daily feed and enrollments.

Unless noted otherwise, reports use only the latest valid version of each daily record.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.run import JobRun, Target
from rollbook.operators.spans import merge_spans
from rollbook.plans import attendance
from rollbook.plans.enrollment import MEMBERSHIP_KEY
from rollbook.plans.facts import deduplicate_facts
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources


def absence_within_enrollment(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute attendance over each student's enrolled days, reporting other days separately."""
    run = JobRun(spark, sources, target, settings)
    return attendance.summarize_by_enrollment_coverage(
        run.facts(), run.read("enrollment")
    )


def merge_enrollment_spans(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge overlapping, duplicate and adjacent enrollments into contiguous membership spans."""
    enrollment_df = JobRun(spark, sources, target, settings).read("enrollment")
    return merge_spans(
        enrollment_df.dropna(subset=MEMBERSHIP_KEY),
        MEMBERSHIP_KEY,
        "start_date",
        "end_date",
    )


def missing_daily_records(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find school days with no record for an enrolled student, which would count as attended.

    Any feed row counts as a record here, even an invalid one.
    """
    run = JobRun(spark, sources, target, settings)
    return attendance.find_missing_records(
        run.read("daily_absence"), run.read("enrollment")
    )


def absence_streaks(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    min_days: int = 3,
) -> DataFrame:
    """Find streaks of full-day absences on consecutive school days and flag ongoing ones."""
    return attendance.find_absence_streaks(
        JobRun(spark, sources, target, settings).facts(), min_days
    )


def school_attendance_rollup(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Roll up attendance and chronic absence by school, school level and district."""
    run = JobRun(spark, sources, target, settings)
    return attendance.school_rollup(run.facts(), run.read("school_calendar"))


def top_absent_per_school(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    count: int = 10,
) -> DataFrame:
    """Return the students with the most absent days at each school, to prioritize outreach."""
    run = JobRun(spark, sources, target, settings)
    return attendance.get_top_absentees(run.facts(), run.read("school_calendar"), count)


def summary_daily_mismatches(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    tolerance: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Validate the summary's absent days against the daily facts before they appear in letters."""
    run = JobRun(spark, sources, target, settings)
    facts_df = deduplicate_facts(run.read("daily_absence"))
    return attendance.find_summary_mismatches(run.extracted(), facts_df, tolerance)
