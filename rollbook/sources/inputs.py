"""Resolve input tables by name and enforce their declared schemas."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.session import run_concurrently
from rollbook.sources.database import DatabaseTable
from rollbook.sources.files import FileSystemClient
from rollbook.sources.schemas import SCHEMAS, enforce_schema
from rollbook.sources.scratch import Materialize, materialize

# Default read partition column for each growing input, used if its DatabaseTable specifies none.
SPLIT_COLUMNS = {
    "attendance_summary": "p_school_id",
    "summary_history": "extract_date",
    "daily_absence": "person_id",
    "enrollment": "person_id",
    "person": "person_id",
    "person_identity": "identity_id",
    "attribute_value": "custom_id",
}


@dataclass(frozen=True)
class CatalogTable:
    """A table or view of any format registered in the session catalog."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


# A string is the path to a Parquet file or directory.
Location = str | CatalogTable | DatabaseTable

# Either a directory containing <table>.parquet for each input, or a mapping of name to location.
Sources = str | os.PathLike | Mapping[str, Location]


def get_input_locations(input_dir: str | os.PathLike) -> dict[str, Location]:
    """Return each input's default path under ``input_dir``, as a base for per-input overrides."""
    return {
        name: f"{os.fspath(input_dir).rstrip('/')}/{name}.parquet" for name in SCHEMAS
    }


class Inputs:
    """Loads each input lazily on first access and reuses the resulting DataFrame."""

    def __init__(self, spark: SparkSession, sources: Sources):
        self._spark = spark
        self._locations = (
            sources if isinstance(sources, Mapping) else get_input_locations(sources)
        )
        self._opened: dict[tuple[str, str], DataFrame] = {}
        self._copies: dict[tuple[str, str], DataFrame] = {}
        self._copy: Materialize = materialize
        self._copying = threading.Lock()

    def location(self, name: str) -> Location:
        if name not in self._locations:
            raise RollbookError(f"no location is given for the input {name}")
        return self._locations[name]

    def check(self, *names: str) -> None:
        """Validate inputs concurrently, so that an invalid one fails the job before any work."""
        run_concurrently(self._spark, *(partial(self.live, name) for name in names))

    def live(self, name: str, predicate: str = "true") -> DataFrame:
        """Return the rows matching ``predicate``. Every scan re-reads the source."""
        if (name, predicate) not in self._opened:
            location = self.location(name)
            if isinstance(location, DatabaseTable) and location.split_column is None:
                location = replace(location, split_column=SPLIT_COLUMNS.get(name))
            # Validate the unfiltered input first, so that a missing column raises a schema error.
            unfiltered_df = None if predicate == "true" else self.live(name)
            if isinstance(location, DatabaseTable):
                df = location.read(self._spark, predicate)
            elif unfiltered_df is not None:
                df = unfiltered_df.filter(predicate)
            elif isinstance(location, str):
                df = self._spark.read.parquet(location)
            else:
                df = location.read(self._spark)
            self._opened[name, predicate] = enforce_schema(df, name)
        return self._opened[name, predicate]

    def read(self, name: str, predicate: str = "true") -> DataFrame:
        """Return the rows matching ``predicate`` as a DataFrame that is safe to scan repeatedly.

        Database tables are filtered at the source and snapshotted to the checkpoint directory, so
        the database is queried once and all steps see the same rows despite concurrent writes.
        """
        df = self.live(name, predicate)
        if not isinstance(self.location(name), DatabaseTable):
            return df
        with self._copying:
            if (name, predicate) not in self._copies:
                self._copies[name, predicate] = self._copy(df)
        return self._copies[name, predicate]

    @contextmanager
    def copying_to(self, materialize_fn: Materialize) -> Iterator[None]:
        """Take new database snapshots with ``materialize_fn`` and stop reusing them on exit."""
        previous_state = self._copy, dict(self._copies)
        self._copy = materialize_fn
        try:
            yield
        finally:
            self._copy, self._copies = previous_state

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the input as a Parquet file stream. At least one file must already exist."""
        location = self.location(name)
        if not isinstance(location, str):
            raise RollbookError(
                f"{name} must be a folder of files to be read as a stream"
            )
        schema = self.read(name).schema
        if FileSystemClient(self._spark, location).is_file(location):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            directory, separator, file_name = location.rpartition("/")
            location = f"{directory}{separator}{{{file_name}}}"
        reader = self._spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default Spark skips files more than a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d").parquet(location)
