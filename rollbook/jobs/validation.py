"""Job that validates the inputs before a sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.run import JobRun, Target
from rollbook.plans import validation
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources


def validate_sources(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count missing keys, out-of-range values and orphaned foreign keys; write ``failing_rows``."""
    run = JobRun(spark, sources, target, settings)
    run.inputs.check(
        *validation.CHECKS, "person_identity", "attribute_def", "school_calendar"
    )
    failures = run.stage("failing_rows", validation.failing_rows(run.read))
    return validation.count_check_failures(run.read, failures)
