"""Session configuration and scratch space for operators that process full document texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import apply_defaults
from rollbook.sources.scratch import Materialize, scratch_space

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session defaults and cap the Arrow batch size unless it is already set.

    Tokenising and hashing a batch of text uses about twenty times its size in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return apply_defaults(spark)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a function that materialises intermediate results in the shared scratch directory.

    Each step of an operator writes a table, so its shuffle files are cleaned up as soon as the
    write completes. The tables are deleted when the context exits.
    """
    previous_cleanup = configure_session(spark).conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_space(spark) as materialize:
            yield materialize
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
