"""Jobs that roll back a sync or simulate an interrupted or repeated one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import TableError
from rollbook.jobs.run import JobRun, Target
from rollbook.jobs.sync_steps import AttributeSync, nullify_new_ids
from rollbook.operators.changes import get_recorded_changes, revert_changes
from rollbook.operators.groups import union_all
from rollbook.operators.merge import RECORD_COLUMNS
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import STORE_COLUMNS

PERCENTAGE_ATTRIBUTES = (4122, 4127)


def sync_attendance_restart(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate recovery: stop a sync after its summary pass, resume it, then resubmit it.

    The first attempt stops after staging the summary's updates and inserts, and the second merges
    only the fallbacks into them. Readers see the original table until the second attempt publishes,
    and the final submission is a no-op. Returns the published table with its stored ids and an
    ``inserted`` flag marking new rows.
    """
    first_run = JobRun(spark, sources, target, settings)
    AttributeSync(first_run).save_summary_pass()
    AttributeSync(
        JobRun(spark, sources, first_run.folder, first_run.settings), resume=True
    ).publish()
    published_df = AttributeSync(
        JobRun(spark, sources, first_run.folder, first_run.settings)
    ).publish()
    return published_df.selectExpr(
        *STORE_COLUMNS, "inserted_by IS NOT NULL AS inserted"
    )


def sync_attendance_rerun(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    rerun_time: datetime = datetime(2024, 11, 1, 10, 15, 29, 998_000),
) -> DataFrame:
    """Check idempotency: sync twice from the same sources and return the second run's changes.

    A field that changes on every run has multiple incoming values or is overwritten by a fallback.
    """
    first_run = JobRun(spark, sources, target, settings)
    AttributeSync(first_run).publish()
    second_run = JobRun(
        spark, sources, first_run.folder, replace(settings, run_time=rerun_time)
    )
    return get_recorded_changes(AttributeSync(second_run).publish()).selectExpr(
        "action",
        "person_id",
        "attribute_id",
        "old_value",
        "value AS new_value",
        "updated_at",
    )


def undo_last_sync(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    attribute_ids: Sequence[int] = PERCENTAGE_ATTRIBUTES,
) -> DataFrame:
    """Roll back the target's last sync for ``attribute_ids``, preserving its other changes.

    Reads only the published table and its change log, not the sources. A cleanup discards the
    change log, so there is nothing to roll back after one, and the rows it deleted are not restored.
    """
    run = JobRun(spark, sources, target, settings)
    table = run.store_table
    last_write_df = table.read_added()
    if not set(RECORD_COLUMNS) <= set(last_write_df.columns):
        raise TableError(
            f"the newest version of {table.root} was not published by a sync"
        )
    restored_dfs = [revert_changes(last_write_df, attribute_ids)]
    if table.head.is_append:
        restored_dfs.append(
            table.read(table.version(table.head.number - 1)).select(STORE_COLUMNS)
        )
    table.replace(union_all(restored_dfs), run.label("rollback"))
    return nullify_new_ids(table.read())


def rollback_sync(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    attribute_ids: Sequence[int] = PERCENTAGE_ATTRIBUTES,
) -> DataFrame:
    """Exercise a rollback: publish a sync, then revert it for ``attribute_ids``.

    Safe to rerun, but fails if anything else has been published since that sync.
    """
    run = JobRun(spark, sources, target, settings)
    if not run.store_table.is_at(run.label("rollback")):
        AttributeSync(run).publish()
    return undo_last_sync(
        spark, {}, run.folder, run.settings, attribute_ids=attribute_ids
    )
