"""SQLite tables that executors read and write directly, without a database server."""

from __future__ import annotations

import re
import sqlite3
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rollbook.errors import SchemaError, TableError
from rollbook.sources.database import JDBC_BATCH_SIZE, DatabaseTable
from rollbook.sources.sqlite_types import get_declared_type, get_storage_mapping

SCHEME = "sqlite:"
LOCK_TIMEOUT_SECONDS = 3_600

_LOWEST_ROW_ID = -(2**63)
_HIGHEST_ROW_ID = 2**63 - 1


class SqliteTable(DatabaseTable):
    """A table whose ``url`` is ``sqlite:`` followed by the absolute path of a database file.

    The path must be mounted on every executor, on a file system with reliable locking. Reads are
    partitioned across ``connections`` by rowid range, so no ``split_column`` is needed.
    Write tasks stage their rows in parallel and commit serially. ``options`` are applied as
    pragmas. For column type mappings, see ``rollbook.sources.sqlite_types``.
    """

    def read(self, spark: SparkSession, predicate: str = "true") -> DataFrame:
        db_types = self._declared_types()
        names = [self._library_name(col) for col in db_types]
        mappings = [
            get_storage_mapping(db_type, f"{self.name}: {col}")
            for col, db_type in db_types.items()
        ]
        schema = StructType(
            [StructField(name, m.stored) for name, m in zip(names, mappings)]
        )
        projection = ", ".join(
            f'"{col}" AS "{name}"' for col, name in zip(db_types, names)
        )
        subquery = f"SELECT {projection} FROM {self.name} WHERE _rowid_ BETWEEN ? AND ?"
        query = f"SELECT * FROM ({subquery}) WHERE {predicate}"
        ranges = self._row_ranges()
        fetch = partial(self._fetch, query, ranges, to_arrow_schema(schema))
        df = spark.range(0, len(ranges), numPartitions=len(ranges)).mapInArrow(
            fetch, schema
        )
        return df.select(
            [m.load(df[name]).alias(name) for name, m in zip(names, mappings)]
        )

    def quoted_columns(self, spark: SparkSession) -> dict[str, str]:
        return {self._library_name(col): f'"{col}"' for col in self._declared_types()}

    def one_row(self, spark: SparkSession, aggregates: str) -> Row:
        with self._connect() as conn:
            cursor = conn.execute(f"SELECT {aggregates} FROM {self.name}")
            return Row(*(column[0] for column in cursor.description))(
                *cursor.fetchone()
            )

    def create(self, df: DataFrame) -> None:
        column_defs = ", ".join(
            f'"{field.name}" {get_declared_type(field)}' for field in df.schema
        )
        with self._connect(create=True) as conn:
            conn.execute(f"CREATE TABLE {self.name} ({column_defs})")
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` with one transaction per partition. Task retries are idempotent."""
        spark = df.sparkSession
        commit_log = f"rollbook_receipts_{uuid.uuid4().hex}"
        encoded_df = df.select(
            [
                get_storage_mapping(get_declared_type(f), f.name)
                .save(df[f.name])
                .alias(f.name)
                for f in df.schema
            ]
        )
        self.execute(spark, f"CREATE TABLE {commit_log} (part INTEGER PRIMARY KEY)")
        try:
            counts_df = encoded_df.mapInArrow(
                partial(self._send, df.columns, commit_log), "sent long"
            )
            counts_df.write.format("noop").mode("append").save()
        finally:
            self.execute(spark, f"DROP TABLE {commit_log}")

    def execute(self, spark: SparkSession, *statements: str) -> int:
        with self._connect(create=True) as conn, conn:
            conn.execute("BEGIN IMMEDIATE")
            return sum(
                max(conn.execute(statement).rowcount, 0) for statement in statements
            )

    def _connect(self, create: bool = False) -> closing[sqlite3.Connection]:
        path = Path(re.sub("^(file:)?/+", "/", self.url.removeprefix(SCHEME)))
        if not path.is_absolute():
            raise TableError(
                f"{self.url} is not an absolute path on a mounted file system"
            )
        if create:
            path.parent.mkdir(parents=True, exist_ok=True)
        elif not path.is_file():
            raise TableError(
                f"{path} is missing, or lies in a folder that is not shared"
            )
        conn = sqlite3.connect(path, timeout=LOCK_TIMEOUT_SECONDS, isolation_level=None)
        for pragma, value in self.options.items():
            conn.execute(f"PRAGMA {pragma} = {value}")
        return closing(conn)

    def _declared_types(self) -> dict[str, str]:
        with self._connect() as conn:
            db_types = dict(
                conn.execute(
                    "SELECT name, type FROM pragma_table_xinfo(?)", [self.name]
                )
            )
        if not db_types:
            raise SchemaError(f"the table {self.name} is missing")
        return db_types

    def _row_ranges(self) -> list[tuple[int, int]]:
        """Return a rowid range per connection, with unbounded ends to cover later inserts."""
        bounds_sql = ", ".join(
            f"(SELECT {agg}(_rowid_) FROM {self.name})" for agg in ("MIN", "MAX")
        )
        with self._connect() as conn:
            low, high = (
                bound or 0 for bound in conn.execute(f"SELECT {bounds_sql}").fetchone()
            )
        split_indices = range(1, self.connections if low < high else 1)
        splits = [low + (high - low) * i // self.connections for i in split_indices]
        return list(
            zip([_LOWEST_ROW_ID, *(s + 1 for s in splits)], [*splits, _HIGHEST_ROW_ID])
        )

    def _fetch(
        self,
        query: str,
        ranges: list[tuple[int, int]],
        schema: pa.Schema,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with self._connect() as conn:
            for partition_id in (
                i for batch in batches for i in batch["id"].to_pylist()
            ):
                cursor = conn.execute(query, ranges[partition_id])
                while rows := cursor.fetchmany(JDBC_BATCH_SIZE):
                    # SQLite does not enforce column types. The cast rejects incompatible values.
                    columns = [pa.array(values) for values in zip(*rows)]
                    yield pa.record_batch(columns, schema.names).cast(schema)

    def _send(
        self, columns: list[str], commit_log: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write a partition via a temp table, locking the database only for the final insert."""
        names = ", ".join(f'"{name}"' for name in columns)
        placeholders = ", ".join("?" * len(columns))
        partition_id = TaskContext.get().partitionId()
        inserted_count = 0
        with self._connect() as conn:
            conn.execute(f"CREATE TEMP TABLE rollbook_part ({names})")
            with conn:
                conn.execute("BEGIN")
                for batch in batches:
                    rows = zip(*map(_to_python_list, batch.columns))
                    conn.executemany(
                        f"INSERT INTO temp.rollbook_part VALUES ({placeholders})", rows
                    )
            with conn:
                conn.execute("BEGIN IMMEDIATE")
                if conn.execute(
                    f"INSERT OR IGNORE INTO {commit_log} VALUES (?)", [partition_id]
                ).rowcount:
                    insert_sql = f"INSERT INTO {self.name} ({names}) SELECT * FROM temp.rollbook_part"
                    inserted_count = conn.execute(insert_sql).rowcount
        yield pa.record_batch({"sent": [inserted_count]})


def _to_python_list(column: pa.Array) -> list:
    """Like ``to_pylist``, but faster. Masks nulls so that NumPy does not round large integers."""
    if not (column.null_count and pa.types.is_integer(column.type)):
        return column.to_numpy(zero_copy_only=False).tolist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
