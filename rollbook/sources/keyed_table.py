"""Upsert rows by key without rewriting the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import latest_per_key, union_all
from rollbook.operators.joins import lookup_null_safe
from rollbook.sources.tables import VersionedTable, Version


class KeyedTable:
    """A merge-on-read table in which the latest upsert for a key determines that key's rows.

    Each upsert appends only its own rows. The table is compacted once it has ``min_upserts`` data
    directories and the deltas together are at least as large as the base. This keeps reads cheap
    at a write cost proportional to the changes. Null is a valid key value.
    """

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], min_upserts: int = 8
    ):
        self.table = table
        self._keys = list(keys)
        self._min_upserts = min_upserts

    def read(
        self, version: Version | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of ``version``.

        ``only`` holds full or partial key values to filter by before upserts are merged.
        """
        log_df = self.table.read(version)
        if only is not None:
            log_df = lookup_null_safe(
                log_df, only.distinct(), only.columns, "left_semi"
            )
        if (version or self.table.head).is_append:
            log_df = latest_per_key(log_df, self._keys, "_upsert")
        return _drop_tombstones(log_df)

    def read_upserted(self) -> DataFrame:
        """Return only the rows written by the latest upsert."""
        return _drop_tombstones(self.table.read_added())

    def upsert(
        self, df: DataFrame, label: str, cleared: DataFrame | None = None
    ) -> None:
        """Replace the rows for each key in ``df`` and delete any other keys in ``cleared``.

        Replaying the latest upsert, as a stream does after a failure, is a no-op.
        """
        if self.table.is_at(label):
            return
        head = self.table.head
        if head and len(head.folders) >= self._min_upserts:
            base_size, *delta_sizes = self.table.folder_sizes()
            if sum(delta_sizes) >= base_size:
                self.table.replace(self._entries(self.read()), head.label)
        entries_df = self._entries(df)
        if head and cleared is not None:
            tombstones_df = self._entries(
                cleared.select(self._keys).distinct(), present=False
            )
            entries_df = union_all([entries_df, tombstones_df])
        self.table.append(entries_df, label)

    def _entries(self, df: DataFrame, present: bool = True) -> DataFrame:
        version_number = self.table.head.number if self.table.head else 0
        return df.withColumns(
            {"_upsert": F.lit(version_number), "_present": F.lit(present)}
        )


def _drop_tombstones(entries_df: DataFrame) -> DataFrame:
    return entries_df.filter("_present").drop("_upsert", "_present")
