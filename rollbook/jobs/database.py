"""Jobs that read from and write to relational databases.

Any job input can be a ``DatabaseTable``. The write-back jobs require ``attribute_value`` to be
one and, unlike all other jobs, modify that input.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import RollbookError
from rollbook.functions.text import EXACT, with_collation
from rollbook.jobs.run import ATTRIBUTE_TABLE, JobRun, Target
from rollbook.jobs.sync_steps import AttributeSync
from rollbook.operators import cleanup
from rollbook.operators.changes import get_recorded_changes
from rollbook.operators.row_ids import next_id
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.database import DatabaseTable
from rollbook.sources.inputs import Sources
from rollbook.sources.scratch import Materialize
from rollbook.sources.write_back import apply_changes, flag_inserted, skipped_changes

log = logging.getLogger(__name__)


def copy_remote_table(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    table: str = "daily_absence",
) -> DataFrame:
    """Stage a full copy of one input so downstream jobs need not query its database."""
    run = JobRun(spark, sources, target, settings)
    return run.stage(table, run.inputs.live(table))


def write_back_sync(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync the application's database table in place, writing only changed rows.

    Changes are persisted to ``<target>/deliveries`` before being applied, so retrying a run replays
    the same changes idempotently. Changes skipped because of a concurrent edit are recorded in
    ``<target>/skipped_changes``. Returns the database table with an ``inserted`` flag marking the
    rows added by this run.
    """
    run = JobRun(spark, sources, target, settings)
    return _apply_remote_changes(
        run,
        "sync",
        lambda materialize: get_recorded_changes(
            AttributeSync(run).merged(materialize)
        ),
    )


def write_back_cleanup(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete later duplicates and null values from the application's table, and return it."""
    run = JobRun(spark, sources, target, settings)

    def build_delete_changes(_materialize: Materialize) -> DataFrame:
        deletes_df = cleanup.plan_deletes(
            run.store(), run.attribute_scope(), run.people()
        )
        old_value_exprs = ["value AS old_value", "updated_at AS old_updated_at"]
        return deletes_df.selectExpr("'delete' AS action", "*", *old_value_exprs)

    return _apply_remote_changes(run, "cleanup", build_delete_changes).drop("inserted")


def _apply_remote_changes(
    run: JobRun, job_name: str, plan_changes: Callable[[Materialize], DataFrame]
) -> DataFrame:
    """Compute the changes or reuse a previous attempt's, apply them and re-read the table."""
    db_table = run.inputs.location(ATTRIBUTE_TABLE)
    if not isinstance(db_table, DatabaseTable):
        raise RollbookError(
            f"{ATTRIBUTE_TABLE} must be a database table to be written in place"
        )
    if run.store_table.head:
        raise RollbookError(
            f"{run.folder} holds an attribute table of its own; use another target"
        )
    outbox_table = run.table("deliveries")
    label = run.label(job_name)
    version = outbox_table.find(label)
    if version is None:
        with run.scratch() as materialize:
            planned_df = with_collation(plan_changes(materialize), EXACT)
            first_new_id = F.lit(next_id(run.store(), "custom_id")).cast("bigint")
            version = outbox_table.replace(
                planned_df.withColumn("first_new_id", first_new_id), label
            )
    changes_df = outbox_table.read(version)
    (first_new_id,) = changes_df.agg(
        F.coalesce(F.max("first_new_id"), F.lit(sys.maxsize))
    ).first()
    written_count = apply_changes(changes_df, db_table, first_new_id)
    attributes_df = run.inputs.read(ATTRIBUTE_TABLE)
    skipped_count = run.stage(
        "skipped_changes", skipped_changes(attributes_df, changes_df, first_new_id)
    ).count()
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(
        level,
        "%s wrote %d rows and skipped %d edited ones",
        label,
        written_count,
        skipped_count,
    )
    return flag_inserted(attributes_df, changes_df, first_new_id)
