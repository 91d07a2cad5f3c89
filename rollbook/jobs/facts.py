"""Jobs that load the raw daily feed into clean fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import timestamp_ntz_literal
from rollbook.jobs.run import JobRun, Target
from rollbook.plans import facts, ledger
from rollbook.plans.facts import ATTENDEE_KEY
from rollbook.session import run_concurrently
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.keyed_table import KeyedTable
from rollbook.sources.tables import VersionedTable, Version


def land_daily_facts(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write latest valid daily records to ``daily_facts`` and invalid rows to ``quarantine``."""
    run = JobRun(spark, sources, target, settings)
    feed_df = run.read("daily_absence")
    facts_df, _ = run_concurrently(
        spark,
        lambda: run.stage("daily_facts", facts.deduplicate_facts(feed_df)),
        lambda: run.stage("quarantine", facts.get_invalid_rows(feed_df)),
    )
    return facts_df


def upsert_absence_totals(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    cutoffs: Sequence[datetime] = (datetime(2024, 10, 1), datetime(2024, 10, 16)),
) -> DataFrame:
    """Load the feed in incremental batches, upserting into ``absence_totals`` after each.

    ``cutoffs`` split the feed by load time. The last batch is replayed to simulate a producer
    retrying after a missing acknowledgment. Returns the totals, along with the absent days as of
    the first batch.

    Batch ids are derived from content, so a later run reprocesses any batch that has gained rows.
    Facts that were already loaded have no effect.
    """
    run = JobRun(spark, sources, target, settings)
    feed_df = run.read("daily_absence")
    ledger_table = run.table("fact_ledger", day_column="day_no", ranged=True)
    totals_table = run.keyed_table("absence_totals", ATTENDEE_KEY)
    batch_dfs = (
        _filter_by_load_time(feed_df, start, end)
        for start, end in pairwise([None, *cutoffs, None])
    )
    batches = [(compute_batch_id(batch_df), batch_df) for batch_df in batch_dfs]
    for batch_id, batch_df in [*batches, batches[-1]]:
        apply_batch(batch_df, batch_id, ledger_table, totals_table)
    opening_df = totals_table.read(totals_table.table.version(1)).selectExpr(
        *ATTENDEE_KEY, "absent_days AS opening_absent_days"
    )
    return totals_table.read().join(opening_df, ATTENDEE_KEY, "left")


def compute_batch_id(batch_df: DataFrame) -> str:
    """Compute a content-based batch id that ignores row order and changes if a row is added."""
    min_loaded_at, max_loaded_at, checksum = batch_df.agg(
        F.min("loaded_at").cast("string"),
        F.max("loaded_at").cast("string"),
        F.sum(F.xxhash64(*batch_df.columns).cast("decimal(38)")),
    ).first()
    return (
        f"delivery loaded from {min_loaded_at} to {max_loaded_at}, checksum {checksum}"
    )


def apply_batch(
    batch_df: DataFrame,
    batch_id: str,
    ledger_table: VersionedTable,
    totals_table: KeyedTable,
) -> None:
    """Merge one feed batch into the ledger and totals tables, exactly once per ``batch_id``.

    Each table commits the batch id with its rows, so a restart resumes at the step that failed.
    """
    if totals_table.table.find(batch_id):
        return
    new_entries_df = ledger_table.read_added(
        ledger_table.find(batch_id)
        or append_batch_to_ledger(batch_df, batch_id, ledger_table)
    )
    previous_totals_df = (
        totals_table.read(only=new_entries_df.select(ATTENDEE_KEY))
        if totals_table.table.head
        else None
    )
    totals_table.upsert(
        ledger.update_totals(new_entries_df, previous_totals_df), batch_id
    )


def append_batch_to_ledger(
    batch_df: DataFrame, batch_id: str, ledger_table: VersionedTable
) -> Version:
    """Append new or superseding facts to the ledger, reading only the days in the batch."""
    existing_df = (
        ledger_table.read_days(facts.get_valid_rows(batch_df))
        if ledger_table.head
        else None
    )
    return ledger_table.append(
        ledger.build_ledger_entries(batch_df, existing_df), batch_id
    )


def _filter_by_load_time(
    feed_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        feed_df = feed_df.filter(F.col("loaded_at") >= timestamp_ntz_literal(start))
    return (
        feed_df.filter(F.col("loaded_at") < timestamp_ntz_literal(end))
        if end
        else feed_df
    )
