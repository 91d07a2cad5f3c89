"""Approximate aggregation and sampling jobs, for when exact or complete results are not needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.run import JobRun, Target
from rollbook.plans import estimates
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources


def approx_students_per_school(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the distinct count of absent students, per calendar and month and overall.

    Counts come from ``absence_sketches``, which can be re-aggregated without rescanning the facts.
    """
    run = JobRun(spark, sources, target, settings)
    sketches_df = run.stage(
        "absence_sketches", estimates.build_monthly_sketches(run.read("daily_absence"))
    )
    return estimates.estimate_absent_students(sketches_df)


def approx_absence_quantiles(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    percentiles: Sequence[int] = (50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of absent days per calendar, as a basis for letter thresholds."""
    feed_df = JobRun(spark, sources, target, settings).read("daily_absence")
    return estimates.estimate_absence_percentiles(feed_df, percentiles)


def approx_frequent_attribute_values(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    min_share: float = 0.02,
) -> DataFrame:
    """Estimate each attribute's most frequent values to detect stale defaults and placeholders."""
    return estimates.estimate_frequent_values(
        JobRun(spark, sources, target, settings).store(), min_share
    )


def sample_students_for_review(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of students per primary school for manual review."""
    summary_df = JobRun(spark, sources, target, settings).read("attendance_summary")
    return estimates.sample_students_per_school(summary_df, size, seed)
