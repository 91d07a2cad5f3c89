"""Jobs for the fallback path, which computes letter metrics from daily facts and enrollments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.run import JobRun, Target
from rollbook.jobs.sync_steps import compute_fallback_metrics
from rollbook.plans import enrollment, fallback
from rollbook.plans.fallback import METRICS_KEY, TEXT_COLUMNS
from rollbook.settings import DEFAULTS, Fallback, Settings
from rollbook.sources import scratch
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import NAME_COLUMNS, STUDENT_NUMBER


def current_enrollment(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List each person's latest primary and secondary enrollments per calendar, if still open."""
    enrollment_df = JobRun(spark, sources, target, settings).read("enrollment")
    return enrollment.current_enrollment(
        enrollment_df, [f.service_type for f in settings.fallbacks]
    )


def hidden_open_enrollments(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find open enrollments the fallback skips due to a newer closed one or a null start date."""
    enrollment_df = JobRun(spark, sources, target, settings).read("enrollment")
    return enrollment.find_masked_open_enrollments(
        enrollment_df, [f.service_type for f in settings.fallbacks]
    )


def primary_fallback_metrics(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage ``primary_metrics``, computed from daily facts for students with no school name."""
    metrics_df = _stage_metrics(
        JobRun(spark, sources, target, settings), settings.primary
    )
    return metrics_df.select(*METRICS_KEY[1:], *TEXT_COLUMNS)


def secondary_fallback_metrics(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage ``secondary_metrics``, computed from daily facts for students with no program id."""
    metrics_df = _stage_metrics(
        JobRun(spark, sources, target, settings), settings.secondary
    )
    return metrics_df.select(*METRICS_KEY[1:], *TEXT_COLUMNS, "absent_pct")


def fallback_fanout_audit(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find fallback totals inflated by several reconciled rows or by tied enrollments."""
    run = JobRun(spark, sources, target, settings)
    with run.scratch() as materialize:
        inflated_df = _compute_metrics(run, settings.fallbacks, materialize).filter(
            "counted_rows > fact_rows"
        )
        return scratch.materialize(inflated_df).selectExpr(
            *METRICS_KEY,
            "fact_rows",
            "CAST(counted_rows AS BIGINT)",
            "CAST(fact_days AS DECIMAL(19, 4))",
            "CAST(counted_days AS DECIMAL(19, 4))",
        )


def _compute_metrics(
    run: JobRun, fallbacks: Sequence[Fallback], materialize: scratch.Materialize
) -> DataFrame:
    run.inputs.check("attendance_summary", "daily_absence", "enrollment")
    required_columns = dict.fromkeys(
        [STUDENT_NUMBER, *NAME_COLUMNS, *(f.gap_column for f in fallbacks)]
    )
    _, metrics_df = compute_fallback_metrics(
        run,
        lambda: materialize(run.reconciled(materialize).select(*required_columns)),
        fallbacks,
        materialize,
    )
    return metrics_df


def _stage_metrics(run: JobRun, fallback_config: Fallback) -> DataFrame:
    with run.scratch() as materialize:
        totals_df = _compute_metrics(run, [fallback_config], materialize)
        metrics_df = run.stage(
            f"{fallback_config.name}_metrics", fallback.with_metrics(totals_df)
        )
    run.report_unfit(fallback.unfit_metrics(metrics_df, fallback_config))
    return metrics_df
