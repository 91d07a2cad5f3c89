"""Jobs that audit one attribute group and remove its duplicate and null rows.

Jobs that delete rows publish one new version of ``<target>/attribute_value`` and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.run import JobRun, Target
from rollbook.operators import cleanup
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import NAME_COLUMNS, STORE_COLUMNS

# Sort by row id last so that a skewed (person, attribute) key is spread across multiple files.
_REPORT_ORDER = ["person_id", "attribute_id", "custom_id"]
_LOOKUP_TABLES = ["attribute_def", "person", "person_identity"]


def audit_duplicate_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the (person, attribute) keys that have more than one row."""
    run = JobRun(spark, sources, target, settings)
    return cleanup.audit_duplicates(run.store(), run.attribute_scope())


def duplicate_attribute_details(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``duplicate_details``: each duplicate row with the student's current name.

    The report is ordered by stored person id and attribute id. The returned ``person_id`` comes
    from the current identity and is the id that the cleanup uses for deduplication.
    """
    run = JobRun(spark, sources, target, settings)
    report = run.stage(
        "duplicate_details", _find_duplicate_rows(run).orderBy(_REPORT_ORDER)
    )
    return report.selectExpr(
        "owner_id AS person_id",
        *NAME_COLUMNS,
        "custom_id",
        "attribute",
        "value",
        "att_count",
    )


def preview_cleanup_deletes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each row the cleanup would delete, with the reason and the id of any retained row."""
    run = JobRun(spark, sources, target, settings)
    planned_deletes = cleanup.plan_deletes(
        run.store(), run.attribute_scope(), run.people()
    )
    return planned_deletes.drop("updated_at", "district_id")


def delete_duplicate_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate values, keeping the earliest row. Conflicting values and nulls are retained."""
    run = JobRun(spark, sources, target, settings)
    run.inputs.check(*_LOOKUP_TABLES)
    return _publish(
        run,
        cleanup.delete_rows(
            run.store(), cleanup.find_redundant_duplicates(_find_duplicate_rows(run))
        ),
    )


def purge_null_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete rows with a null value so that a later sync can reinsert them."""
    run = JobRun(spark, sources, target, settings)
    return _publish(run, cleanup.purge_null_values(run.store(), run.attribute_scope()))


def keep_latest_attribute(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep one row per person and attribute, resolving conflicts in favor of the latest write."""
    run = JobRun(spark, sources, target, settings)
    return _publish(run, cleanup.keep_latest(run.store(), run.attribute_scope()))


def clean_attribute_store(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full cleanup: report duplicates, then deduplicate and delete null values.

    ``duplicate_audit`` and ``duplicate_details`` are written first as an audit trail.
    """
    run = JobRun(spark, sources, target, settings)
    run.inputs.check(*_LOOKUP_TABLES)
    attributes = run.store()
    scope = run.attribute_scope()
    audit = run.stage("duplicate_audit", cleanup.audit_duplicates(attributes, scope))
    details = run.stage(
        "duplicate_details", _find_duplicate_rows(run, audit).orderBy(_REPORT_ORDER)
    )
    return _publish(
        run, cleanup.remove_duplicates_and_nulls(attributes, scope, details)
    )


def _find_duplicate_rows(run: JobRun, audit: DataFrame | None = None) -> DataFrame:
    return cleanup.find_duplicate_rows(
        run.store(), run.attribute_scope(), run.people(), audit
    )


def _publish(run: JobRun, df: DataFrame) -> DataFrame:
    return run.publish_store(df.select(STORE_COLUMNS), run.label("cleanup"))
