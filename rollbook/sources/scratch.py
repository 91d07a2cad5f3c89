"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.sources.files import ManagedFolder

Materialize = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RollbookError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return f"{parent or get_checkpoint_dir(spark)}/rollbook-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage.

    Unlike a checkpoint, Parquet gives downstream plans accurate size statistics and column pruning.
    """
    path = new_scratch_path(rows.sparkSession, parent)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a ``materialize`` function whose files are deleted when the context exits."""
    scratch_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "rollbook-scratch")
    try:
        yield partial(materialize, parent=scratch_dir.location)
    finally:
        scratch_dir.remove()
