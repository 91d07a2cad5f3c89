import csv
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from rollbook.errors import RollbookError, SchemaError, TableError
from rollbook.jobs.letters import export_letter_files
from rollbook.plans.letters import MAIL_MERGE_COLUMNS
from rollbook.sources.csv_files import export_csv
from rollbook.sources.inputs import CatalogTable, Inputs
from rollbook.sources.keyed_table import KeyedTable
from rollbook.sources.schemas import SCHEMAS, enforce_schema
from rollbook.sources.scratch import scratch_space, get_checkpoint_dir
from rollbook.sources.tables import MAX_FOLDERS, VersionedTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_enforce_schema_reports_all_mismatches(spark):
    df = spark.createDataFrame([], "person_id string, student_number string")
    with pytest.raises(
        SchemaError, match="person_id is string, not bigint; current_identity_id"
    ):
        enforce_schema(df, "person")


def test_enforce_schema_widens_numeric_types_and_drops_extra_columns(spark):
    df = enforce_schema(
        spark.createDataFrame([("x", 7)], "note string, DISTRICT_ID int"), "district"
    )
    assert df.schema == SCHEMAS["district"] and df.collect() == [(7,)]


def test_enforce_schema_rejects_lossy_numeric_cast(spark):
    df = spark.createDataFrame([], SCHEMAS["daily_absence"])
    with pytest.raises(SchemaError, match="absence is decimal"):
        enforce_schema(
            df.withColumn("absence", df.absence.cast("decimal(9,5)")), "daily_absence"
        )


def test_reads_input_from_catalog_table(spark):
    spark.sql("CREATE OR REPLACE TEMP VIEW our_district AS SELECT 7 AS district_id")
    inputs = Inputs(spark, {"district": CatalogTable("our_district")})
    assert inputs.read("district").collect() == [(7,)]
    with pytest.raises(
        RollbookError, match="no location is given for the input person"
    ):
        inputs.read("person")


def test_versioned_table_supports_replace_append_and_time_travel(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(TableError):
        table.read()
    table.replace(spark.range(2), "first")
    table.replace(table.read().selectExpr("id + 10 AS id"))
    for start in (20, 30, 40):
        table.append(spark.range(start, start + 1))

    reopened = VersionedTable(spark, str(tmp_path))
    assert ids(reopened.read()) == [10, 11, 20, 30, 40]
    assert ids(reopened.read_added()) == [40]
    assert ids(reopened.read(reopened.find("first"))) == [0, 1]
    assert reopened.find("never") is None


def test_compaction_bounds_folder_count_without_rewriting_large_base(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    (base_folder,) = table.replace(spark.range(-100_000, 0), "start").folders
    for batch_id in range(50):
        version = table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch {batch_id}"
        )
        assert len(version.folders) <= MAX_FOLDERS and version.folders[0] == base_folder
    assert ids(table.read()) == list(range(-100_000, 50)) and ids(
        table.read_added()
    ) == [49]
    with mock.patch.object(table, "version", wraps=table.version) as version_spy:
        assert (
            table.find("start").number,
            table.find("never"),
            version_spy.call_count,
        ) == (1, None, 1)


def test_read_days_prunes_partitions_between_late_and_current_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), day_column="id")
    for days in (range(30), [None, *range(30, 60)]):
        table.append(spark.createDataFrame([(day,) for day in days], "id long"))
    batch_df = spark.createDataFrame([(59,), (2,), (None,), (99,)], "id long")
    assert set(table.read_days(batch_df).collect()) == {(2,), (59,), (None,)}
    assert len(table.read_days(batch_df).inputFiles()) == 3
    assert table.read_days(batch_df.limit(0)).collect() == []


def test_failed_write_is_not_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter("assert_true(id < 99) IS NULL"))
    assert ids(VersionedTable(spark, str(tmp_path)).read()) == [0, 1]


def test_second_concurrent_writer_fails_with_conflict(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(TableError, match="another writer"):
        second_writer.replace(spark.range(5))
    assert ids(VersionedTable(spark, str(tmp_path)).read()) == [0]


def test_upserts_replace_and_delete_keys_across_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(VersionedTable(spark, str(tmp_path)), ["key"], min_upserts=3),
        {},
    )
    upserts = [
        {"a": [1, 1], "b": [2], None: [3]},
        {"a": [4], "b": []},
        {None: [5, 6]},
        {"c": [7], "a": []},
        {"b": [8]},
    ]
    for batch_id, upsert in enumerate(upserts):
        rows = [(key, value) for key, values in upsert.items() for value in values]
        affected_keys_df = spark.createDataFrame(
            [(key,) for key in upsert], "key string"
        )
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(rows, "key string, n int"),
                str(batch_id),
                affected_keys_df,
            )
        expected |= upsert
        expected_rows = [
            (key, value) for key, values in expected.items() for value in values
        ]
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected_rows, key=str
        )
    folder_counts = [len(version.folders) for version in table.table.history()]
    assert folder_counts[::-1] == [1, 2, 3, 1, 2, 3]


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch_space(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.parent.parent.exists() and file.parent.parent.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RollbookError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    strings = [
        None,
        "",
        " ",
        '""',
        '"',
        "a,b",
        " x ",
        "\n",
        "\r",
        "a\r\nb",
        "a\rb",
        "end\r",
        "\\",
    ]
    strings += ['\\"', "#note", "007", "NULL", "\\N", "\t", "\0", "\ufeffÅ𠮷", "\u2028"]
    rows = [
        pair
        for pair in product([*strings, "long " * 9000], repeat=2)
        if pair != (None, None)
    ]
    input_df = spark.createDataFrame(rows, "first string, second string")
    round_trip_df = export_csv(input_df, str(tmp_path / "out"), {})
    assert set(map(tuple, round_trip_df.collect())) ^ set(rows) == set()


def test_export_overwrites_previous_output_with_plain_csv_partitioned_by_school(
    spark, messy, tmp_path
):
    export_letter_files(spark, messy, tmp_path)
    letters_df = export_letter_files(spark, messy, tmp_path)
    row_count = 0
    for file in (tmp_path / "letters").rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as handle:
            rows = list(csv.DictReader(handle))
        assert list(rows[0]) == MAIL_MERGE_COLUMNS
        assert {f"school={row['p_school_id']}" for row in rows} == {file.parent.name}
        row_count += len(rows)
    assert row_count == letters_df.count() > 0

    assert export_letter_files(spark, messy, tmp_path, threshold=Decimal(500)).isEmpty()


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    with pytest.raises(TableError, match="not an earlier export"):
        export_csv(spark.range(1), str(tmp_path), {})
