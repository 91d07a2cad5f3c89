"""Test the JDBC jobs against Spark's bundled Derby database, running in memory in the test JVM."""

import json
import uuid
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from rollbook.cli import main
from rollbook.errors import RollbookError, SchemaError
from rollbook.jobs import database
from rollbook.jobs.maintenance_sql import CLEAN_ATTRIBUTE_STORE
from rollbook.jobs.summary import extract_summary
from rollbook.jobs.summary_sql import EXTRACT_SUMMARY
from rollbook.jobs.sync_sql import SYNC_ATTENDANCE
from rollbook.operators.changes import compare_tables
from rollbook.sources.database import DatabaseTable
from rollbook.sources.inputs import Inputs, get_input_locations
from rollbook.sources.schemas import STORE_COLUMNS
from rollbook.sources.write_back import apply_changes, flag_inserted, skipped_changes
from tests.support import (
    TRIAL_SETTINGS,
    assert_new_ids,
    assert_same_rows,
    connect_duckdb,
    make_input_df,
    mask_new_ids,
    write_tables,
    written_plans,
)

EARLIER = datetime(2024, 1, 1)
NOW = datetime(2024, 10, 31)
BEFORE = [
    (1, 1, 1, "same", EARLIER, 7),
    (2, 1, 2, "old", None, 7),
    (3, 1, 3, None, EARLIER, 7),
]
AFTER = [
    (1, 1, 1, "same", EARLIER, 7),
    (2, 1, 2, "old ", NOW, 7),
    (4, None, 4, "", NOW, None),
]


@pytest.fixture
def load(spark):
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )

    def load_into_new_database(df, partition_column=None):
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        table = DatabaseTable(url, "t", partition_column)
        table.create(df)
        return table

    return load_into_new_database


@pytest.mark.parametrize("split_column", [None, "person_id", "school_date"])
def test_copy_is_complete_for_any_partition_column(spark, messy, load, split_column):
    remote = load(Inputs(spark, messy).read("daily_absence"), split_column)
    live_df = Inputs(spark, {"daily_absence": remote}).live("daily_absence")
    assert live_df.rdd.getNumPartitions() == 8
    copied_df = database.copy_remote_table(spark, {"daily_absence": remote})
    assert_same_rows(copied_df, connect_duckdb(messy), "FROM daily_absence")


def test_remote_table_schema_is_validated(spark, load):
    remote = load(
        make_input_df(spark, "daily_absence", []).drop("absence"), "person_id"
    )
    with pytest.raises(SchemaError, match="absence is missing"):
        database.copy_remote_table(spark, {"daily_absence": remote})


def test_database_input_is_snapshotted_on_first_read(spark, remote):
    inputs = Inputs(spark, {"attribute_value": remote})
    inputs.read("attribute_value")
    remote.execute(spark, "DELETE FROM t")
    assert sorted(inputs.read("attribute_value").collect()) == BEFORE
    assert inputs.live("attribute_value").isEmpty()


def test_sync_write_back_is_idempotent(spark, messy, load, tmp_path):
    remote = load(Inputs(spark, messy).read("attribute_value"), "custom_id")
    sources = get_input_locations(messy) | {"attribute_value": remote}
    for _ in range(2):
        synced_df = database.write_back_sync(spark, sources, tmp_path, TRIAL_SETTINGS)
        assert_same_rows(
            mask_new_ids(synced_df), connect_duckdb(messy), SYNC_ATTENDANCE
        )
        assert_new_ids(synced_df.filter("inserted"), messy)


def test_cleanup_write_back_ignores_column_name_case(spark, messy, load):
    df = Inputs(spark, messy).read("attribute_value")
    remote = load(df.toDF(*(column.upper() for column in df.columns)), "custom_id")
    cleaned_df = database.write_back_cleanup(
        spark, get_input_locations(messy) | {"attribute_value": remote}
    )
    assert_same_rows(cleaned_df, connect_duckdb(messy), CLEAN_ATTRIBUTE_STORE)


def test_write_back_rejects_file_sources(spark, messy):
    with pytest.raises(RollbookError, match="must be a database table"):
        database.write_back_sync(spark, messy)


@pytest.fixture
def remote(spark, load):
    return load(make_input_df(spark, "attribute_value", BEFORE))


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
    catalog_df = (
        replace(remote, name="SYS.SYSTABLES").read(spark).filter("TABLETYPE = 'T'")
    )
    assert [row.tablename for row in catalog_df.collect()] == ["T"]


def test_concurrent_update_is_not_overwritten(spark, remote, changes):
    set_clause = """SET "value" = 'by hand', "updated_at" = CURRENT_TIMESTAMP WHERE "custom_id" > 1"""
    remote.execute(spark, f"UPDATE t {set_clause}")
    assert apply_changes(changes, remote, 4) == 1
    values = [row.value for row in sorted(remote.read(spark).collect())]
    assert values == ["same", "by hand", "by hand", ""]


@pytest.mark.parametrize("edit", ["by hand", "old  "])
def test_concurrent_update_with_same_timestamp_is_kept_and_reported(
    spark, remote, changes, edit
):
    remote.execute(spark, f"""UPDATE t SET "value" = '{edit}' WHERE "custom_id" > 1""")
    assert apply_changes(changes, remote, 4) == 1
    skipped_df = skipped_changes(remote.read(spark), changes, 4).select(
        "action", "custom_id"
    )
    assert sorted(skipped_df.collect()) == [("delete", 3), ("update", 2)]


def test_insert_gets_new_id_on_collision_with_concurrent_insert(spark, remote, changes):
    concurrent_row = (4, 9, 9, "theirs", NOW, 7)
    remote.append(make_input_df(spark, "attribute_value", [concurrent_row]))
    assert [apply_changes(changes, remote, 4) for _ in range(2)] == [3, 0]
    flagged_rows = sorted(flag_inserted(remote.read(spark), changes, 4).collect())
    assert flagged_rows[2:] == [(*concurrent_row, False), (5, *AFTER[2][1:], True)]
    assert skipped_changes(remote.read(spark), changes, 4).isEmpty()


def test_bulk_insert_uses_database_generated_ids(spark, remote):
    remote.execute(
        spark,
        """CREATE TABLE numbered (
            custom_id BIGINT GENERATED ALWAYS AS IDENTITY, person_id BIGINT, attribute_id BIGINT,
            value CLOB, updated_at TIMESTAMP, district_id BIGINT)""",
    )
    table = replace(remote, name="numbered", generates_ids=True)
    new_df = make_input_df(
        spark, "attribute_value", [(1_000 + n, n, 1, "new", NOW, 7) for n in range(200)]
    )
    inserts_df = compare_tables(new_df.limit(0), new_df)
    assert [apply_changes(inserts_df, table, 1) for _ in range(2)] == [200, 0]
    assert sorted(row.custom_id for row in table.read(spark).collect()) == list(
        range(1, 201)
    )


def test_failed_insert_rolls_back_updates_and_deletes(spark, remote, changes):
    remote.execute(spark, 'ALTER TABLE t ADD CHECK ("attribute_id" < 4)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        apply_changes(changes, remote, 4)
    assert sorted(remote.read(spark).collect()) == BEFORE


def test_upload_is_retried_when_task_retry_duplicates_rows(
    spark, remote, changes, monkeypatch
):
    original_append = DatabaseTable.append
    append_counts = iter([2, 1])

    def append_with_retry(table, df):
        for _ in range(next(append_counts)):
            original_append(table, df)

    monkeypatch.setattr(DatabaseTable, "append", append_with_retry)
    assert apply_changes(changes, remote, 4) == 3
    assert sorted(remote.read(spark).collect()) == AFTER


def test_summary_filter_is_pushed_down_to_database(spark, messy, load):
    remote = load(Inputs(spark, messy).read("attendance_summary"))
    with written_plans() as plans:
        extracted_df = extract_summary(spark, {"attendance_summary": remote})
    assert "JDBCRelation" in plans[0] and "Filter (isnotnull(p_school_id" in plans[0]
    assert_same_rows(extracted_df, connect_duckdb(messy), EXTRACT_SUMMARY)


def test_cli_syncs_table_with_generated_ids_and_custom_mappings(
    spark, remote, tmp_path
):
    remote.execute(
        spark,
        """CREATE TABLE fields (
            row_no INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, pupil INT, field INT,
            content VARCHAR(200), written TIMESTAMP, district_id INT)""",
    )
    remote.execute(
        spark, "INSERT INTO fields (pupil, field, content) VALUES (1, 70, 'outdated')"
    )
    db_columns = ["row_no", "pupil", "field", "content", "written"]
    table_config = {"url": remote.url, "name": "fields", "generates_ids": True}
    table_config["columns"] = dict(zip(STORE_COLUMNS, db_columns))
    (tmp_path / "places.json").write_text(json.dumps({"attribute_value": table_config}))
    (tmp_path / "ids.json").write_text(json.dumps({"p_school": 70, "s_school": 71}))
    student = {"student_number": "K1", "p_school": "North", "s_school_id": 5}
    write_tables(
        tmp_path,
        attendance_summary=[
            student | {"s_school": "Arts", "s_pct": Decimal("0.1")},
            student | {"s_school": "Trades", "s_pct": Decimal("0.2")},
        ],
        person=[(1, "K1", 1)],
        person_identity=[(1, 1)],
    )
    command = f"""write_back_sync --sources {tmp_path} --target {tmp_path} --show 0
        --locations {tmp_path}/places.json --mapping {tmp_path}/ids.json
        --programs Arts Trades --merged-program Guild"""
    assert main(command.split(), spark) == 0

    rows = sorted(replace(remote, name="fields").read(spark).collect())
    assert [row.row_no for row in rows] == [1, 2, 3, 4, 5]
    values_by_attribute = {row.field: row.content for row in rows}
    assert values_by_attribute == {
        70: "North",
        71: "Guild",
        4131: "5",
        4127: "10.00%",
        4132: "1",
    }
