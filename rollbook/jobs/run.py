"""Context shared by the steps of a job: inputs, output directory and settings."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.errors import DataError
from rollbook.functions.clock import audit_timestamp
from rollbook.functions.text import EXACT, with_collation
from rollbook.operators.cleanup import attribute_group
from rollbook.operators.conflicts import find_conflicts
from rollbook.plans import facts, people, summary
from rollbook.session import apply_defaults
from rollbook.settings import TRIAL_RUN_TIME, Settings
from rollbook.sources.inputs import Inputs, Sources
from rollbook.sources.keyed_table import KeyedTable
from rollbook.sources.schemas import STORE_COLUMNS
from rollbook.sources.scratch import (
    Materialize,
    materialize,
    new_scratch_path,
    scratch_space,
)
from rollbook.sources.tables import VersionedTable

Target = str | os.PathLike | None

ATTRIBUTE_TABLE = "attribute_value"


class JobRun:
    """Context for a single job run. Constructing it reads and writes no data."""

    def __init__(
        self, spark: SparkSession, sources: Sources, target: Target, settings: Settings
    ):
        self.spark = apply_defaults(spark)
        self.inputs = Inputs(spark, sources)
        run_time = settings.run_time or (datetime.now() if target else TRIAL_RUN_TIME)
        self.settings = replace(settings, run_time=run_time)
        self.folder = (
            os.fspath(target).rstrip("/") if target else new_scratch_path(spark)
        )

    def label(self, job_name: str) -> str:
        """Return the version label that marks this run of ``job_name`` as complete."""
        return f"{job_name} at {self.settings.run_time.isoformat()}"

    def stamp(self) -> Column:
        return audit_timestamp(self.settings.run_time)

    def read(self, name: str, predicate: str = "true") -> DataFrame:
        """Read an input table and apply the configured collation."""
        return with_collation(
            self.inputs.read(name, predicate), self.settings.collation
        )

    @contextmanager
    def scratch(self) -> Iterator[Materialize]:
        """Open scratch space for a ``with`` block. Database inputs are also materialized there."""
        with scratch_space(self.spark) as materialize_temp, self.inputs.copying_to(
            materialize_temp
        ):
            yield materialize_temp

    def table(
        self, name: str, day_column: str | None = None, ranged: bool = False
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", day_column, ranged)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.table(name), keys)

    def stage(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite table ``name`` with ``df`` using the ``EXACT`` collation, then read it back."""
        table = self.table(name)
        table.replace(with_collation(df, EXACT), label)
        return self.read_back(table)

    def read_back(self, table: VersionedTable) -> DataFrame:
        """Read a published table and apply the configured collation."""
        return with_collation(table.read(), self.settings.collation)

    def extracted(self) -> DataFrame:
        return summary.filter_usable_rows(
            self.read("attendance_summary", summary.IS_USABLE)
        )

    def conflicts(self) -> DataFrame:
        return find_conflicts(self.extracted(), summary.STUDENT_KEY)

    def reconciled(self, materialize_conflicts: Materialize) -> DataFrame:
        """Return the reconciled summary. Conflicts are materialized first, as every rule reads them."""
        conflicts = materialize_conflicts(self.conflicts())
        return summary.reconciled(
            self.extracted(), self.settings.programs, conflicts=conflicts
        )

    def condensed(self, materialize_result: Materialize = materialize) -> DataFrame:
        """Materialize a subset of the reconciled summary that covers all its distinct values."""
        with self.scratch() as materialize_temp:
            programs = self.settings.programs
            conflicts = materialize_temp(self.conflicts())
            return materialize_result(
                summary.condensed(self.extracted(), programs, conflicts=conflicts)
            )

    def facts(self) -> DataFrame:
        return facts.deduplicate_fact_measures(self.read("daily_absence"))

    def people(self, how: str = "inner") -> DataFrame:
        return people.with_identity(
            self.read("person"), self.read("person_identity"), how
        )

    def attribute_scope(self) -> DataFrame:
        return attribute_group(
            self.read("attribute_def"), self.settings.attribute_group
        )

    @cached_property
    def store_table(self) -> VersionedTable:
        return self.table(ATTRIBUTE_TABLE)

    def store(self) -> DataFrame:
        """Read the target's attribute table, falling back to the input if none is published yet."""
        if self.store_table.head is None:
            return self.read(ATTRIBUTE_TABLE)
        return self.read_back(self.store_table).select(STORE_COLUMNS)

    def open_store(self) -> VersionedTable:
        """Open the target's attribute table for writing, initializing it from the input if needed."""
        table = self.store_table
        if table.head is None:
            location = self.inputs.location(ATTRIBUTE_TABLE)
            input_df = self.inputs.read(ATTRIBUTE_TABLE)
            if isinstance(location, str):
                table.adopt(location, input_df.schema)
            else:
                table.replace(input_df)
        return table

    def publish_store(self, df: DataFrame, label: str) -> DataFrame:
        """Overwrite the attribute table with ``df`` and read back the new version."""
        table = self.open_store()
        return table.read(table.replace(with_collation(df, EXACT), label))

    def district_id(self) -> int | None:
        """Return the district id to assign to new rows."""
        rows = self.inputs.live("district").take(2)
        if len(rows) > 1:
            raise DataError(
                "district has several rows, so new rows cannot be assigned to one"
            )
        return rows[0].district_id if rows else None

    def report_unfit(self, unformattable_df: DataFrame) -> None:
        """Report unformattable values. In ``strict`` mode, any problem except ``star`` fails the job."""
        report = self.stage("unfit_figures", unformattable_df)
        if self.settings.strict and (
            example := report.filter("problem <> 'star'").first()
        ):
            raise DataError(
                f"figures cannot be written ({example.problem} in attribute "
                f"{example.attribute_id}); all are listed in {self.folder}/unfit_figures"
            )
