"""Tests that streaming and incremental results do not depend on arrival order, batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.catalog import discover_jobs
from rollbook.jobs.facts import land_daily_facts, upsert_absence_totals
from rollbook.jobs.facts_sql import UPSERT_ABSENCE_TOTALS
from rollbook.operators import groups
from rollbook.settings import Settings
from rollbook.sources.inputs import get_input_locations
from rollbook.sources.tables import VersionedTable
from rollbook.streaming.daily import stream_daily_dedup, stream_school_weekly_absence
from tests.messy_data import generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    get_reference_sql,
    write_tables,
)

STREAMED_INPUTS = {
    "stream_daily_dedup": "daily_absence",
    "stream_school_weekly_absence": "daily_absence",
    "stream_absence_alerts": "daily_absence",
    "stream_fallback_metrics": "daily_absence",
    "stream_reconcile_students": "summary_history",
    "stream_summary_sync": "summary_history",
    "stream_duplicate_audit": "attribute_value",
}


def crash_after_append(monkeypatch, append_count):
    """Simulate a crash immediately after ``append_count`` more appends have been committed."""
    original_append = VersionedTable.append
    call_counter = count(1)

    def append_and_crash(table, *args):
        version = original_append(table, *args)
        if next(call_counter) == append_count:
            raise ConnectionError("simulated crash")
        return version

    monkeypatch.setattr(VersionedTable, "append", append_and_crash)


@pytest.mark.parametrize("name", STREAMED_INPUTS)
def test_out_of_order_batches_match_reference_after_restart_and_crash(
    spark, messy, tmp_path, monkeypatch, name
):
    job = discover_jobs()[name]
    table_name = STREAMED_INPUTS[name]
    input_dir = tmp_path / "inbox"
    rows = generate_messy_tables(seed=1)[table_name]
    Random(2).shuffle(rows)
    input_dir.mkdir()

    def write_parts_and_run(*parts):
        for part in parts:
            pq.write_table(
                make_arrow_table(table_name, rows[part::4]),
                input_dir / f"{part}.parquet",
            )
        sources = get_input_locations(messy) | {table_name: str(input_dir)}
        return job(spark, sources, tmp_path / "target", Settings(files_per_batch=1))

    write_parts_and_run(0)
    crash_after_append(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        write_parts_and_run(1)
    pq.write_table(make_arrow_table(table_name, []), input_dir / "empty.parquet")
    assert_same_rows(
        write_parts_and_run(2, 3), connect_duckdb(messy), get_reference_sql(job)
    )


def test_stream_with_trigger_interval_polls_for_files_until_stopped(
    spark, messy, tmp_path
):
    rows = generate_messy_tables(seed=1)["daily_absence"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_part(part):
        pq.write_table(
            make_arrow_table("daily_absence", rows[part::2]), input_dir / "_arriving"
        )
        (input_dir / "_arriving").rename(input_dir / f"{part}.parquet")

    def wait_for_commit(label):
        deadline = time.monotonic() + 120
        while not VersionedTable(spark, str(tmp_path / "daily_reports")).is_at(label):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    write_part(0)
    job_args = (
        {"daily_absence": str(input_dir)},
        tmp_path,
        Settings(trigger_interval="1 second"),
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(stream_daily_dedup, spark, *job_args)
        try:
            wait_for_commit("batch 0")
            write_part(1)
            wait_for_commit("batch 1")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(
        stream_future.result(),
        connect_duckdb(messy),
        get_reference_sql(stream_daily_dedup),
    )


def test_large_batch_deduplication_bounds_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_RANGE", 200)
    fact_rows = [(n, "PENDING", 1, "West", 1, 1) for n in range(2_000)] * 2
    reports_df = stream_daily_dedup(
        spark, write_tables(tmp_path / "in", daily_absence=fact_rows), tmp_path
    )
    rows_per_file_df = (
        reports_df.selectExpr("input_file_name() AS name").groupBy("name").count()
    )
    row_counts = [row_count for _, row_count in rows_per_file_df.collect()]
    assert sum(row_counts) == 2_000 and max(row_counts) <= 200


def test_late_facts_are_written_to_separate_table(spark, messy, tmp_path):
    stream_school_weekly_absence(spark, messy, tmp_path)
    expected_sql = """FROM daily_absence WHERE calendar_id IS NOT NULL AND absence BETWEEN 0 AND 1
              AND loaded_at::DATE > school_date + 7"""
    late_facts_df = VersionedTable(spark, str(tmp_path / "late_facts")).read()
    assert assert_same_rows(late_facts_df, connect_duckdb(messy), expected_sql) > 0


def test_upsert_recovers_from_crash_between_ledger_and_totals_commits(
    spark, messy, tmp_path, monkeypatch
):
    crash_after_append(monkeypatch, 3)
    with pytest.raises(ConnectionError):
        upsert_absence_totals(spark, messy, tmp_path)
    totals_df = upsert_absence_totals(spark, messy, tmp_path)
    assert_same_rows(totals_df, connect_duckdb(messy), UPSERT_ABSENCE_TOTALS)
    for table_name in ("fact_ledger", "absence_totals"):
        assert VersionedTable(spark, str(tmp_path / table_name)).head.number == 3


def test_upsert_applies_source_rows_added_between_runs(spark, messy, tmp_path):
    initial_rows = generate_messy_tables(seed=1)["daily_absence"][::2]
    upsert_absence_totals(
        spark, write_tables(tmp_path / "in", daily_absence=initial_rows), tmp_path
    )
    totals_df = upsert_absence_totals(spark, messy, tmp_path).drop(
        "opening_absent_days"
    )
    expected_sql = (
        f"SELECT * EXCLUDE (opening_absent_days) FROM ({UPSERT_ABSENCE_TOTALS})"
    )
    assert_same_rows(totals_df, connect_duckdb(messy), expected_sql)


def test_invalid_rows_are_quarantined_with_first_failure_reason(spark, messy, tmp_path):
    land_daily_facts(spark, messy, tmp_path)
    expected_sql = """
        SELECT *, CASE WHEN person_id IS NULL THEN 'no_person'
                       WHEN calendar_id IS NULL THEN 'no_calendar'
                       WHEN school_date IS NULL THEN 'no_date'
                       WHEN coalesce(day_no, 0) < 1 THEN 'bad_day_no'
                       WHEN coalesce(absence, 2) NOT BETWEEN 0 AND 1 THEN 'bad_absence'
                  END AS reason
        FROM daily_absence WHERE reason IS NOT NULL"""
    quarantine_df = VersionedTable(spark, str(tmp_path / "quarantine")).read()
    assert assert_same_rows(quarantine_df, connect_duckdb(messy), expected_sql) > 0
