"""Tests for the database jobs against a SQLite file that Spark workers open directly."""

import sqlite3
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from rollbook.errors import SchemaError, TableError
from rollbook.jobs import database
from rollbook.jobs.summary import extract_summary
from rollbook.jobs.summary_sql import EXTRACT_SUMMARY
from rollbook.operators.changes import compare_tables
from rollbook.sources.inputs import Inputs
from rollbook.sources.sqlite import SqliteTable
from rollbook.sources.write_back import apply_changes, flag_inserted, skipped_changes
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_input_df,
    rows_per_task,
    write_tables,
)
from tests.test_database import AFTER, BEFORE

# Synthetic edge cases: boundary values, a date in the Julian-Gregorian gap and a time in a DST gap.
EDGE_CASE_FACTS = [
    (
        2**63 - 1,
        "007",
        -(2**63),
        "",
        2**31 - 1,
        Decimal("99999.9999"),
        date.max,
        datetime.max,
    ),
    (
        2**53 + 1,
        "é\U0001f600 ",
        0,
        "a\0b",
        -1,
        Decimal("-0.0001"),
        date.min,
        datetime.min,
    ),
    (
        None,
        "x" * 70_000,
        1,
        " ",
        0,
        Decimal(0),
        date(1582, 10, 10),
        datetime(2024, 3, 10, 2, 30),
    ),
    *[(None,) * 8] * 2,
]


@pytest.fixture
def table(tmp_path):
    return SqliteTable(f"sqlite:{tmp_path}/site.db", "t")


@pytest.mark.parametrize("connections", [1, 3, 8])
@pytest.mark.parametrize("facts", [EDGE_CASE_FACTS, []], ids=["odd", "empty"])
def test_copy_preserves_values_regardless_of_partitioning(
    spark, table, tmp_path, facts, connections
):
    input_dir = write_tables(tmp_path / "given", daily_absence=facts)
    table.create(Inputs(spark, input_dir).read("daily_absence"))
    remote = replace(table, connections=connections)
    copied_df = database.copy_remote_table(spark, {"daily_absence": remote})
    assert_same_rows(copied_df, connect_duckdb(input_dir), "FROM daily_absence")


def test_writes_concurrently_and_partitions_reads_evenly(spark, table):
    table.create(spark.range(0, 200_000, numPartitions=16))
    assert rows_per_task(table.read(spark)) == [25_000] * 8
    assert table.one_row(spark, "COUNT(DISTINCT id) AS ids").ids == 200_000


def test_task_retry_writes_rows_exactly_once(spark, table):
    table.execute(
        spark, "CREATE TABLE t (id BIGINT)", "CREATE TABLE r (part INTEGER PRIMARY KEY)"
    )
    batch = pa.record_batch({"id": [1, 1, None]})

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError

    with mock.patch("rollbook.sources.sqlite.TaskContext") as task_context:
        task_context.get().partitionId.return_value = 0
        with pytest.raises(ConnectionError):
            list(table._send(["id"], "r", yield_batch_then_fail()))
        for _ in range(2):
            list(table._send(["id"], "r", [batch]))
    assert [row.id for row in table.read(spark).collect()] == [1, 1, None]


def test_execute_rolls_back_all_statements_on_failure(spark, table):
    table.create(spark.range(3))
    with pytest.raises(sqlite3.OperationalError):
        table.execute(spark, "DELETE FROM t", "DELETE FROM absent")
    assert table.read(spark).count() == 3


def test_copy_enforces_schema(spark, table):
    facts_df = make_input_df(spark, "daily_absence", [])
    table.create(facts_df.drop("absence").withColumn("day_no", facts_df.school))
    with pytest.raises(
        SchemaError, match="day_no is string, not int; absence is missing"
    ):
        database.copy_remote_table(spark, {"daily_absence": table})


def test_read_rejects_unsupported_column_type(spark, table):
    table.execute(spark, "CREATE TABLE t (absence DECIMAL(9,4))")
    with pytest.raises(SchemaError, match="absence is DECIMAL"):
        table.read(spark)


@pytest.mark.parametrize("value", ["1.5", "'one'"])
def test_read_fails_when_value_does_not_match_column_type(spark, table, value):
    table.execute(
        spark, "CREATE TABLE t (id BIGINT)", f"INSERT INTO t VALUES ({value})"
    )
    with pytest.raises(PythonException):
        table.read(spark).collect()


def test_rejects_object_store_path(spark):
    with pytest.raises(TableError, match="mounted file system"):
        SqliteTable("sqlite:s3a://district/site.db", "t").create(spark.range(1))


@pytest.fixture
def remote(spark, table):
    table.create(make_input_df(spark, "attribute_value", BEFORE))
    return table


@pytest.fixture
def changes(spark):
    return compare_tables(
        *(make_input_df(spark, "attribute_value", rows) for rows in (BEFORE, AFTER))
    )


def test_apply_changes_writes_only_changed_rows_and_is_idempotent(
    spark, remote, changes
):
    assert [apply_changes(changes, remote, 4) for _ in range(2)] == [3, 0]
    assert sorted(remote.read(spark).collect()) == AFTER
    catalog_df = replace(remote, name="sqlite_schema").read(spark)
    assert [row.name for row in catalog_df.collect()] == ["t"]


@pytest.mark.parametrize("edit", ["OLD", "old  "])
def test_concurrent_edit_is_preserved_and_reported(spark, remote, changes, edit):
    remote.execute(spark, f"UPDATE t SET value = '{edit}' WHERE custom_id > 1")
    assert apply_changes(changes, remote, 4) == 1
    skipped_df = skipped_changes(remote.read(spark), changes, 4).select(
        "action", "custom_id"
    )
    assert sorted(skipped_df.collect()) == [("delete", 3), ("update", 2)]


def test_insert_gets_new_id_on_collision_with_concurrent_insert(spark, remote, changes):
    concurrent_row = (4, 9, 9, "theirs", None, 7)
    remote.append(make_input_df(spark, "attribute_value", [concurrent_row]))
    assert [apply_changes(changes, remote, 4) for _ in range(2)] == [3, 0]
    flagged_rows = sorted(flag_inserted(remote.read(spark), changes, 4).collect())
    assert flagged_rows[2:] == [(*concurrent_row, False), (5, *AFTER[2][1:], True)]


def test_failed_insert_rolls_back_updates_and_deletes(spark, remote, changes):
    reject_inserts_sql = "CREATE TRIGGER closed BEFORE INSERT ON t BEGIN SELECT RAISE(ABORT, 'closed'); END"
    remote.execute(spark, reject_inserts_sql)
    with pytest.raises(sqlite3.IntegrityError, match="closed"):
        apply_changes(changes, remote, 4)
    assert sorted(remote.read(spark).collect()) == BEFORE


def test_usable_summary_filter_is_pushed_down_to_database(spark, messy, table):
    summary_df = Inputs(spark, messy).read("attendance_summary")
    column_mapping = {column: column.replace("_", "") for column in summary_df.columns}
    table.create(summary_df.withColumnsRenamed(column_mapping))
    # This synthetic row has no school ID and would fail the job if it were fetched.
    table.execute(spark, "INSERT INTO t (pscheddays) VALUES ('unreadable')")
    extracted_df = extract_summary(
        spark, {"attendance_summary": replace(table, columns=column_mapping)}
    )
    assert_same_rows(extracted_df, connect_duckdb(messy), EXTRACT_SUMMARY)
