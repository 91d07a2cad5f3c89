"""Tables in a relational database, read and written in parallel over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from rollbook.errors import SchemaError

JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with its connection and parallelism settings.

    ``split_column`` is an evenly distributed integer or date column used to range-partition reads
    across ``connections``. ``options`` such as user and password are passed to Spark's JDBC source.
    ``columns`` maps the library's column names to the table's, where they differ. If
    ``generates_ids`` is set, as for an identity column, new rows are inserted without an ID.
    """

    url: str = field(repr=False)
    name: str
    split_column: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    generates_ids: bool = False

    def read(self, spark: SparkSession, predicate: str = "true") -> DataFrame:
        """Read the table using library column names, including rows with a null ``split_column``.

        ``predicate`` is a standard SQL condition on those names, pushed down to the database.
        """
        reader = self._reader(spark).option("dbtable", self.name)
        if self.split_column:
            column = self.quoted_columns(spark).get(
                self._library_name(self.split_column)
            )
            if column is None:
                raise SchemaError(f"{self.name}: {self.split_column} is missing")
            low, high = self.one_row(
                spark, f"MIN({column}) AS low_end, MAX({column}) AS high_end"
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=column,
                    lowerBound=str(low),
                    upperBound=str(high),
                    numPartitions=self.connections,
                )
        df = reader.load()
        return df.toDF(*map(self._library_name, df.columns)).filter(predicate)

    def quoted_columns(self, spark: SparkSession) -> dict[str, str]:
        """Map each library column name to its quoted SQL identifier."""
        columns = self._reader(spark).load(dbtable=self.name).columns
        return {self._library_name(column): f'"{column}"' for column in columns}

    def one_row(self, spark: SparkSession, aggregates: str) -> Row:
        """Compute ``aggregates`` over the table in the database and return the result row."""
        return (
            self._reader(spark)
            .load(query=f"SELECT {aggregates} FROM {self.name}")
            .first()
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, failing if it already exists."""
        self._write(df, "errorifexists")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def execute(self, spark: SparkSession, *statements: str) -> int:
        """Run ``statements`` in a single transaction and return the number of affected rows."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                affected_rows = sum(
                    map(conn.createStatement().executeLargeUpdate, statements)
                )
            except BaseException:
                conn.rollback()
                raise
            conn.commit()
        return affected_rows

    def _library_name(self, column: str) -> str:
        library_names = {
            db_name.lower(): name for name, db_name in self.columns.items()
        }
        return library_names.get(column.lower(), column.lower())

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc")
        reader = reader.options(
            url=self.url, fetchsize=JDBC_BATCH_SIZE, preferTimestampNTZ=True
        )
        return reader.options(**self.options)

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").mode(mode).options(**self.options).save(
            url=self.url,
            dbtable=self.name,
            batchsize=JDBC_BATCH_SIZE,
            numPartitions=self.connections,
        )
