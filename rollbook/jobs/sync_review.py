"""Dry runs and audits of the sync.

None of these jobs writes to the target, and each leaves only its result in the shared scratch directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.jobs.sync_steps import clean_merged, dry_run_merge, build_dry_run_passes
from rollbook.operators.changes import compare_tables, get_recorded_changes
from rollbook.operators.merge import get_incoming_values
from rollbook.operators.row_ids import next_id
from rollbook.plans import sync_review
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import NAME_COLUMNS, STUDENT_NUMBER
from rollbook.sources.scratch import materialize as keep

_CHANGE_KEY_COLUMNS = ["action", "custom_id", "person_id", "attribute_id"]


def preview_sync_changes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the rows the sync would update or insert, with person names and old and new values."""
    run = JobRun(spark, sources, target, settings)
    with run.scratch() as materialize:
        changes = get_recorded_changes(
            dry_run_merge(run, build_dry_run_passes(run, materialize), materialize)
        )
        with_names = changes.join(run.people(), "person_id", "left")
        return keep(
            with_names.selectExpr(
                *_CHANGE_KEY_COLUMNS, *NAME_COLUMNS, "old_value", "value AS new_value"
            )
        )


def preview_nightly_changes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the net inserts, updates and deletes of a sync followed by the cleanup."""
    run = JobRun(spark, sources, target, settings)
    with run.scratch() as materialize:
        first_id = next_id(run.store(), "custom_id")
        merged = materialize(
            dry_run_merge(
                run, build_dry_run_passes(run, materialize), materialize, first_id
            )
        )
        return keep(
            compare_tables(run.store(), clean_merged(run, merged))
            .withColumn("custom_id", F.expr("IF(action = 'insert', NULL, custom_id)"))
            .selectExpr(*_CHANGE_KEY_COLUMNS, "old_value", "value AS new_value")
        )


def sync_run_report(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count people with incoming values, updated rows and inserted rows per pass and attribute."""
    run = JobRun(spark, sources, target, settings)
    with run.scratch() as materialize:
        passes = build_dry_run_passes(run, materialize)
        merged = dry_run_merge(run, passes, materialize)
        return keep(sync_review.build_run_report(passes, run.people(), merged))


def fallback_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the incoming string values of the two fallback passes, per student number."""
    run = JobRun(spark, sources, target, settings)
    with run.scratch() as materialize:
        _, *fallback_passes = build_dry_run_passes(run, materialize)
        return keep(get_incoming_values(fallback_passes, STUDENT_NUMBER))


def ambiguous_incoming_values(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find fields with conflicting values in one pass, which get duplicated or change on every run."""
    run = JobRun(spark, sources, target, settings)
    with run.scratch() as materialize:
        incoming = get_incoming_values(
            build_dry_run_passes(run, materialize), STUDENT_NUMBER
        )
        return keep(sync_review.find_ambiguous_values(incoming, run.people()))


def stale_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find stored letter fields that no longer have a source value. The sync never clears these."""
    run = JobRun(spark, sources, target, settings)
    attribute_ids = [field.attribute_id for field in settings.summary_fields]
    run_date = run.settings.run_time.date()
    with run.scratch() as materialize:
        incoming = get_incoming_values(
            build_dry_run_passes(run, materialize), STUDENT_NUMBER
        )
        return keep(
            sync_review.find_rows_without_source(
                run.store(), incoming, run.people(), attribute_ids, run_date
            )
        )


def fallback_overwrites(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find summary values that a fallback overwrites, e.g. an absence share replaced by a rate."""
    run = JobRun(spark, sources, target, settings)
    with run.scratch() as materialize:
        summary_pass, *fallback_passes = build_dry_run_passes(run, materialize)
        fallback_values = materialize(
            get_incoming_values(fallback_passes, STUDENT_NUMBER)
        )
        filtered_pass = replace(
            summary_pass,
            rows=summary_pass.rows.join(fallback_values, STUDENT_NUMBER, "left_semi"),
        )
        return keep(
            sync_review.find_overwritten_values(
                get_incoming_values([filtered_pass], STUDENT_NUMBER), fallback_values
            )
        )
