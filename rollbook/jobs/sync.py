"""Jobs that sync the attribute table.

Each job atomically publishes one new version of ``<target>/attribute_value``. Until a version is
published, the input of the same name is used as that table. Inserted rows get ids above the current
maximum. Unless noted otherwise, a job returns the full table with a null id on the inserted rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import IGNORE_CASE, fold_case
from rollbook.jobs.run import JobRun, Target
from rollbook.jobs.sync_steps import AttributeSync, clean_merged, nullify_new_ids
from rollbook.operators.attributes import Field
from rollbook.operators.merge import MergePass, merge_attributes
from rollbook.operators.row_ids import next_id
from rollbook.plans.enrollment import select_home_enrollment
from rollbook.settings import DEFAULTS, ENROLLMENT_FIELDS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import STORE_COLUMNS


def sync_attendance(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    resume: bool = False,
) -> DataFrame:
    """Upsert every student's letter fields from the summary, falling back to the daily facts.

    The summary is reconciled and merged first. Students without a primary school name, then those
    without a secondary school id, get that slot's metrics from the daily facts, overwriting the
    summary values. The job stages ``reconciled``, ``primary_metrics`` and ``secondary_metrics`` and
    reports ``unfit_figures``. With ``resume`` it reuses the tables staged by an interrupted attempt.
    Resubmitting a completed run with the same target and run time writes nothing, and is rejected
    if the table has changed since.
    """
    return nullify_new_ids(
        AttributeSync(JobRun(spark, sources, target, settings), resume=resume).publish()
    )


def sync_summary_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge only the reconciled summary: update changed values and insert missing ones."""
    run = JobRun(spark, sources, target, settings)
    return nullify_new_ids(AttributeSync(run, "summary sync", fallbacks=()).publish())


def sync_primary_fallback(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge only the primary metrics from the daily facts, for students without a school name."""
    run = JobRun(spark, sources, target, settings)
    sync = AttributeSync(
        run, "primary sync", with_summary=False, fallbacks=[settings.primary]
    )
    return nullify_new_ids(sync.publish())


def sync_secondary_fallback(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge only the secondary metrics from the daily facts, for students without a program id."""
    run = JobRun(spark, sources, target, settings)
    sync = AttributeSync(
        run, "secondary sync", with_summary=False, fallbacks=[settings.secondary]
    )
    return nullify_new_ids(sync.publish())


def update_changed_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update existing fields from the summary without inserting any; return the changed rows."""
    run = JobRun(spark, sources, target, settings)
    published = AttributeSync(
        run, "summary update", fallbacks=(), insert=False
    ).publish()
    return published.filter("size(updated_by) > 0").select(
        "custom_id", "person_id", "attribute_id", "old_value", "value", "updated_at"
    )


def insert_missing_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each student's missing summary fields; return the inserted rows with their ids."""
    run = JobRun(spark, sources, target, settings)
    return (
        AttributeSync(run, "summary insert", fallbacks=(), update=False)
        .publish()
        .select(STORE_COLUMNS)
    )


def sync_ignoring_case(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full sync with a collation that ignores case and trailing spaces, as many databases do.

    Values keep their original form; ``folded_value`` holds the normalized form used for comparison.
    """
    synced = sync_attendance(
        spark, sources, target, replace(settings, collation=IGNORE_CASE)
    )
    return synced.withColumn("folded_value", fold_case("value"))


def sync_then_clean(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the sync and then the cleanup as one nightly job that publishes once."""
    run = JobRun(spark, sources, target, settings)
    return nullify_new_ids(
        AttributeSync(run, "sync and cleanup").publish(partial(clean_merged, run))
    )


def sync_enrollment_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    records: DataFrame | None = None,
    fields: Sequence[Field] = ENROLLMENT_FIELDS,
) -> DataFrame:
    """Upsert each person's home calendar and entry date from their primary enrollments.

    To merge a different source, pass ``records`` with a ``person_id`` column and its ``fields``
    mapping. Returns the table filtered to the mapped attributes.
    """
    run = JobRun(spark, sources, target, settings)
    if records is None:
        records = select_home_enrollment(
            run.read("enrollment"), settings.primary.service_type
        )
    with run.scratch() as materialize:
        keyed_records = materialize(
            records.withColumn("record_key", F.col("person_id"))
        )
        merged = merge_attributes(
            run.store(),
            [MergePass("enrollment", keyed_records, fields)],
            keyed_records.selectExpr(
                "record_key", "person_id", "person_id AS owner_id"
            ).distinct(),
            "record_key",
            stamp=run.stamp(),
            district_id=run.district_id(),
            first_id=next_id(run.store(), "custom_id"),
            materialize=materialize,
        )
        published = run.publish_store(merged, run.label("enrollment sync"))
    is_mapped = F.col("attribute_id").isin([field.attribute_id for field in fields])
    return nullify_new_ids(published.filter(is_mapped))
