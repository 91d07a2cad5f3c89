"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.catalog import Job
from rollbook.settings import TRIAL_RUN_TIME, Settings
from rollbook.sources.schemas import SCHEMAS

# The reference SQL timestamps rows using this same run time.
TRIAL_SETTINGS = Settings(run_time=TRIAL_RUN_TIME)


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an input table from dicts or positional tuples. Omitted columns are null."""
    columns = SCHEMAS[table_name].fieldNames()
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **rows: list) -> Path:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def get_reference_sql(job: Job) -> str | None:
    """Return the SQL that defines a job's expected output, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def assert_same_rows(
    actual: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that column names, types and rows (duplicates included) match; return the row count."""
    connection.register(
        "actual", actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    connection.sql(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual_rel = connection.sql("FROM actual")
    expected_rel = connection.sql("FROM expected")
    assert actual_rel.columns == expected_rel.columns, (
        actual_rel.columns,
        expected_rel.columns,
    )
    assert actual_rel.types == expected_rel.types, (
        actual_rel.types,
        expected_rel.types,
    )
    extra = connection.sql("FROM actual EXCEPT ALL FROM expected LIMIT 5").fetchall()
    missing = connection.sql("FROM expected EXCEPT ALL FROM actual LIMIT 5").fetchall()
    assert not extra and not missing, f"extra rows: {extra}\nmissing rows: {missing}"
    return len(expected_rel)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_final_plan(rows: DataFrame) -> str:
    """Execute ``rows`` and return the final physical plan after adaptive query execution."""
    rows.collect()
    return get_physical_plan(rows).split("== Initial Plan ==")[0]


def mask_new_ids(df: DataFrame) -> DataFrame:
    """Null out the ids of new rows and drop the ``inserted`` flag to match the reference SQL."""
    return df.withColumn("custom_id", F.expr("IF(inserted, NULL, custom_id)")).drop(
        "inserted"
    )


def assert_new_ids(rows: DataFrame, data_dir: Path) -> None:
    """Assert that the ids in ``rows`` are unique and exceed all ids in the input attribute table."""
    ids = [row.custom_id for row in rows.collect()]
    [(max_existing_id,)] = (
        connect_duckdb(data_dir)
        .sql("SELECT max(custom_id) FROM attribute_value")
        .fetchall()
    )
    assert len(set(ids)) == len(ids) and min(ids) > max_existing_id


def rows_per_task(rows: DataFrame) -> list[int]:
    return [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the optimized logical plan of every DataFrame written within the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer: DataFrameWriter, rows: DataFrame) -> None:
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        original_init(writer, rows)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan_and_init):
        yield plans
