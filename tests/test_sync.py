"""Tests for sync guarantees: ID assignment, atomic publishing and failure recovery."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.errors import DataError, SchemaError, TableError
from rollbook.jobs import (
    fallback_sql,
    history,
    history_sql,
    recovery,
    recovery_sql,
    summary_sql,
    sync,
)
from rollbook.jobs.fallback import fallback_fanout_audit
from rollbook.jobs.maintenance import purge_null_attributes
from rollbook.jobs.run import JobRun
from rollbook.jobs.sync_review import preview_nightly_changes
from rollbook.jobs.sync_sql import SYNC_ATTENDANCE, SYNC_SUMMARY_ATTRIBUTES
from rollbook.jobs.sync_steps import AFTER_SUMMARY, AttributeSync, nullify_new_ids
from rollbook.operators.attributes import Field
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import get_input_locations
from rollbook.sources.schemas import SCHEMAS, STORE_COLUMNS, TEXT
from rollbook.sources.scratch import get_checkpoint_dir
from rollbook.sources.tables import VersionedTable
from tests.messy_data import generate_messy_tables
from tests.support import (
    TRIAL_SETTINGS,
    assert_new_ids,
    assert_same_rows,
    connect_duckdb,
    mask_new_ids,
    write_tables,
)


def get_published_table(spark, target, table_name="attribute_value"):
    return VersionedTable(spark, str(target / table_name))


def test_staged_tables_match_reference_sql(spark, messy, tmp_path):
    sync.sync_attendance(spark, messy, tmp_path)
    for name, sql in [
        ("reconciled", summary_sql.RECONCILE_STUDENTS),
        ("primary_metrics", fallback_sql.PRIMARY_FALLBACK_METRICS),
        ("secondary_metrics", fallback_sql.SECONDARY_FALLBACK_METRICS),
    ]:
        staged_df = (
            get_published_table(spark, tmp_path, name)
            .read()
            .select(connect_duckdb(messy).sql(sql).columns)
        )
        assert assert_same_rows(staged_df, connect_duckdb(messy), sql) > 0


def test_interrupted_sync_leaves_table_unchanged_and_can_resume(spark, messy, tmp_path):
    def raise_connection_error(_merged_df):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        AttributeSync(JobRun(spark, messy, tmp_path, TRIAL_SETTINGS)).publish(
            raise_connection_error
        )
    assert_same_rows(
        get_published_table(spark, tmp_path).read(),
        connect_duckdb(messy),
        "FROM attribute_value",
    )

    resumed_df = sync.sync_attendance(
        spark, messy, tmp_path, TRIAL_SETTINGS, resume=True
    )
    assert_same_rows(resumed_df, connect_duckdb(messy), SYNC_ATTENDANCE)
    assert get_published_table(spark, tmp_path, "primary_metrics").head.number == 1


def test_resume_from_summary_checkpoint_preserves_change_tracking(
    spark, messy, tmp_path
):
    AttributeSync(JobRun(spark, messy, tmp_path, TRIAL_SETTINGS)).save_summary_pass()
    checkpoint_df = get_published_table(spark, tmp_path, AFTER_SUMMARY).read()
    assert_same_rows(
        nullify_new_ids(checkpoint_df), connect_duckdb(messy), SYNC_SUMMARY_ATTRIBUTES
    )
    assert_same_rows(
        get_published_table(spark, tmp_path).read(),
        connect_duckdb(messy),
        "FROM attribute_value",
    )

    resumed_df = AttributeSync(
        JobRun(spark, messy, tmp_path, TRIAL_SETTINGS), resume=True
    ).publish()
    uninterrupted_df = AttributeSync(
        JobRun(spark, messy, None, TRIAL_SETTINGS)
    ).publish()
    resumed_rows, expected_rows = (
        df.drop("custom_id").collect() for df in (resumed_df, uninterrupted_df)
    )
    assert sorted(map(str, resumed_rows)) == sorted(map(str, expected_rows))


def test_rollback_is_idempotent_and_blocks_rerunning_same_sync(spark, messy, tmp_path):
    for _ in range(2):
        result_df = recovery.rollback_sync(spark, messy, tmp_path, TRIAL_SETTINGS)
        assert_same_rows(result_df, connect_duckdb(messy), recovery_sql.ROLLBACK_SYNC)
    with pytest.raises(TableError, match="has changed since"):
        sync.sync_attendance(spark, messy, tmp_path, TRIAL_SETTINGS)

    sync.sync_enrollment_attributes(spark, messy, tmp_path)
    with pytest.raises(TableError, match="has changed since"):
        recovery.rollback_sync(spark, messy, tmp_path, TRIAL_SETTINGS)


def test_appended_table_is_unaffected_by_source_overwrite(spark, tmp_path):
    sources = write_tables(tmp_path / "in", **generate_messy_tables(seed=1))
    sync.insert_missing_attributes(spark, sources, tmp_path)
    rows_before = sorted(get_published_table(spark, tmp_path).read().collect())
    write_tables(sources)
    assert sorted(get_published_table(spark, tmp_path).read().collect()) == rows_before


@pytest.mark.parametrize("job", [preview_nightly_changes, fallback_fanout_audit])
def test_dry_run_cleans_up_intermediate_checkpoints(spark, messy, job):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    result_df = job(spark, messy)
    assert set(checkpoint_dir.iterdir()) - paths_before == {
        Path(urlparse(result_df.inputFiles()[0]).path).parent
    }


def test_simulated_restart_publishes_exactly_once(spark, messy, tmp_path):
    result_df = recovery.sync_attendance_restart(spark, messy, tmp_path, TRIAL_SETTINGS)
    assert_same_rows(mask_new_ids(result_df), connect_duckdb(messy), SYNC_ATTENDANCE)
    assert_new_ids(result_df.filter("inserted"), messy)
    labels = [
        version.label for version in get_published_table(spark, tmp_path).history()
    ]
    assert labels == ["sync at 2024-10-31T10:15:45", None]


def test_insert_appends_rows_with_new_ids_and_can_be_undone(spark, messy, tmp_path):
    inserted_df = sync.insert_missing_attributes(spark, messy, tmp_path, TRIAL_SETTINGS)
    new_rows_sql = f"""SELECT * EXCLUDE (custom_id) FROM ({SYNC_SUMMARY_ATTRIBUTES})
                   WHERE custom_id IS NULL"""
    assert (
        assert_same_rows(
            inserted_df.drop("custom_id"), connect_duckdb(messy), new_rows_sql
        )
        > 0
    )
    assert_new_ids(inserted_df, messy)
    published_df = get_published_table(spark, tmp_path).read().select(STORE_COLUMNS)
    assert_same_rows(
        published_df.exceptAll(inserted_df),
        connect_duckdb(messy),
        "FROM attribute_value",
    )

    attribute_ids = [field.attribute_id for field in DEFAULTS.letter_fields]
    restored_df = recovery.undo_last_sync(
        spark, {}, tmp_path, attribute_ids=attribute_ids
    )
    assert_same_rows(restored_df, connect_duckdb(messy), "FROM attribute_value")


def test_undo_last_sync_raises_after_purge(spark, messy, tmp_path):
    purge_null_attributes(spark, messy, tmp_path)
    with pytest.raises(TableError, match="not published by a sync"):
        recovery.undo_last_sync(spark, {}, tmp_path)


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_case_insensitive_sync_matches_exact_sync_of_normalized_inputs(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    normalized_db = connect_duckdb(source_dir)
    for name, schema in SCHEMAS.items():
        if text_columns := [
            column.name for column in schema if column.dataType == TEXT
        ]:
            normalize_exprs = ", ".join(
                f"lower(rtrim({column}, ' ')) AS {column}" for column in text_columns
            )
            view_sql = f"SELECT * REPLACE ({normalize_exprs}) FROM '{source_dir}/{name}.parquet'"
            normalized_db.sql(f"CREATE OR REPLACE VIEW {name} AS {view_sql}")
    sql = SYNC_ATTENDANCE
    for literal in (*DEFAULTS.programs.names, DEFAULTS.programs.merged_name, "P", "S"):
        sql = sql.replace(f"'{literal}'", f"'{literal.lower()}'")

    result_df = sync.sync_ignoring_case(spark, source_dir)
    normalized_df = result_df.withColumn("value", result_df.folded_value).select(
        STORE_COLUMNS
    )
    assert_same_rows(normalized_df, normalized_db, sql)
    unchanged_filter = "updated_at IS DISTINCT FROM TIMESTAMP '2024-10-31 10:16:00'"
    assert_same_rows(
        result_df.filter(unchanged_filter.replace("TIMESTAMP", "TIMESTAMP_NTZ")).select(
            STORE_COLUMNS
        ),
        normalized_db,
        f"""FROM '{source_dir}/attribute_value.parquet'
            SEMI JOIN (FROM ({sql}) WHERE {unchanged_filter}) USING (custom_id)""",
    )


def test_case_insensitive_sync_distinguishes_medial_and_final_sigma(spark, tmp_path):
    stored_and_incoming = [
        ("οδοσ", "οδος"),
        ("ΟΔΟΣ ", "οδος"),
        ("ΟΔΟΣ", "οδοσ"),
        ("ςα", "ςΑ"),
    ]
    sources = write_tables(
        tmp_path,
        attendance_summary=[
            (f"K{n}", None, None, new, 1)
            for n, (_, new) in enumerate(stored_and_incoming)
        ],
        attribute_value=[
            (n, n, 4134, old) for n, (old, _) in enumerate(stored_and_incoming)
        ],
        person=[(n, f"K{n}", n) for n in range(4)],
        person_identity=[(n, n) for n in range(4)],
    )
    rows = sorted(
        sync.sync_ignoring_case(spark, sources).filter("attribute_id = 4134").collect()
    )
    assert [row.value for row in rows] == ["οδος", "ΟΔΟΣ ", "οδοσ", "ςα"]


def test_strict_sync_fails_before_publishing(spark, messy, tmp_path):
    with pytest.raises(DataError, match="unfit_figures"):
        sync.sync_summary_attributes(spark, messy, tmp_path, Settings(strict=True))
    assert_same_rows(
        get_published_table(spark, tmp_path).read(),
        connect_duckdb(messy),
        "FROM attribute_value",
    )


def test_sync_rejects_multiple_districts(spark, tmp_path):
    with pytest.raises(DataError, match="several rows"):
        sync.sync_attendance(spark, write_tables(tmp_path, district=[(7,), (8,)]))


def test_sync_fails_fast_on_invalid_input_schema(spark, messy, tmp_path):
    sources = get_input_locations(messy) | {"enrollment": str(messy / "person.parquet")}
    with pytest.raises(SchemaError, match="enrollment: calendar_id is missing"):
        sync.sync_attendance(spark, sources, tmp_path)
    assert not (tmp_path / "reconciled").exists()


def test_upsert_of_custom_records_is_idempotent(spark, tmp_path):
    sources = write_tables(tmp_path / "in", attribute_value=[(5, 1, 6001, "old")])
    records_df = spark.createDataFrame(
        [(1, "A"), (2, "B"), (None, "C")], "person_id long, bus string"
    )
    upsert = partial(
        sync.sync_enrollment_attributes, records=records_df, fields=[Field(6001, "bus")]
    )
    updated_at = datetime(2024, 10, 31, 10, 16)

    first_run_rows = upsert(spark, sources, tmp_path, TRIAL_SETTINGS).collect()
    assert set(first_run_rows) == {
        (5, 1, 6001, "A", updated_at, None),
        (None, 2, 6001, "B", updated_at, None),
    }

    second_run_rows = upsert(
        spark, sources, tmp_path, Settings(run_time=datetime(2025, 1, 1))
    ).collect()
    assert sorted(row[1:] for row in second_run_rows) == sorted(
        row[1:] for row in first_run_rows
    )


def test_runs_with_target_and_no_run_time_get_distinct_labels(spark, messy, tmp_path):
    labels = {JobRun(spark, messy, tmp_path, DEFAULTS).label("sync") for _ in range(2)}
    assert len(labels) == 2


def test_replay_resumes_after_last_applied_extract(spark, messy, tmp_path):
    tables = generate_messy_tables(seed=1)
    tables["summary_history"] = [
        r for r in tables["summary_history"] if r[15] < date(2024, 10, 20)
    ]
    history.replay_summary_extracts(
        spark, write_tables(tmp_path / "in", **tables), tmp_path
    )

    for _ in range(2):
        result_df = history.replay_summary_extracts(spark, messy, tmp_path)
        assert_same_rows(
            result_df, connect_duckdb(messy), history_sql.REPLAY_SUMMARY_EXTRACTS
        )
        assert get_published_table(spark, tmp_path).head.number == 4
