"""Versioned Parquet tables with atomic commits.

Spark writes each result to a new directory. Only after the write succeeds is a numbered manifest
committed, listing the directories that make up the new version::

    <table>/data/<unique name>/part-*.parquet
    <table>/versions/00000001.json

Readers use the latest manifest, so a failed job leaves the table unchanged, and a job can read
the table it is replacing. Nothing is overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.errors import TableError
from rollbook.sources.files import FileSystemClient

MAX_FOLDERS = 16
# Days are hashed into this many buckets, which bounds the partition count regardless of the data.
DAY_FOLDERS = 1_024


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``label`` identifies the run or batch that produced it."""

    number: int
    label: str | None
    folders: list[str]
    schema: dict

    @property
    def is_append(self) -> bool:
        """Whether this version retains the rows of the previous version."""
        return len(self.folders) > 1


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus commits made through this instance.

    Optimistic concurrency control prevents lost updates: a commit fails if another writer committed
    first. With ``day_column`` set, files are partitioned by a hash of the day for ``read_days``.
    This requires a shuffle, unless appended rows are already range-partitioned by day (``ranged``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day_column: str | None = None,
        ranged: bool = False,
    ):
        self._spark = spark
        self._day_column = day_column
        self._ranged = ranged
        self._files = FileSystemClient(spark, root)
        self.root = root.rstrip("/")
        latest_number = self._newest_number()
        self.head: Version | None = (
            self.version(latest_number) if latest_number else None
        )

    def version(self, number: int) -> Version:
        return Version(**json.loads(self._files.read_text(self._record(number))))

    def history(self) -> Iterator[Version]:
        """Yield every version, newest first."""
        for number in range(self.head.number if self.head else 0, 0, -1):
            yield self.version(number)

    def find(self, label: str) -> Version | None:
        """Return the latest version committed with ``label``, if any, for idempotency checks."""
        latest_number = self.head.number if self.head else 0
        candidate_numbers = sorted(
            map(int, self._files.names(self._claims(label))), reverse=True
        )
        versions = (
            self.version(number)
            for number in candidate_numbers
            if number <= latest_number
        )
        return next((version for version in versions if version.label == label), None)

    def is_at(self, label: str) -> bool:
        """Return whether the latest version was committed with ``label``."""
        return self.head is not None and self.head.label == label

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        version = version or self._published()
        return self._load(version.folders, version.schema)

    def read_added(self, version: Version | None = None) -> DataFrame:
        """Read only the rows added by ``version``."""
        version = version or self._published()
        return self._load(version.folders[-1:], version.schema)

    def read_days(self, batch_df: DataFrame) -> DataFrame:
        """List and read only partitions with days in ``batch_df``. They may hold other days too."""
        partitions = {
            f"day={day}" for (day,) in batch_df.select(self._day()).distinct().collect()
        }
        head = self._published()
        partition_dirs = [
            f"{folder}/{name}"
            for folder in head.folders
            for name in partitions.intersection(
                self._files.names(self._location(folder))
            )
        ]
        return self._load(partition_dirs, head.schema)

    def folder_sizes(self) -> list[int]:
        """Return the size in bytes of each data directory in the latest version, oldest first."""
        return [
            self._files.size(self._location(folder))
            for folder in self._published().folders
        ]

    def replace(self, rows: DataFrame, label: str | None = None) -> Version:
        """Commit a version that replaces the table's contents with ``rows``."""
        return self._publish([self._write(rows)], rows.schema, label)

    def append(self, rows: DataFrame, label: str | None = None) -> Version:
        """Commit a version that appends ``rows``, compacting to stay within ``MAX_FOLDERS``."""
        base_folders = self._kept_folders(self.head) if self.head else []
        return self._publish(
            [*base_folders, self._write(rows, self._ranged)], rows.schema, label
        )

    def adopt(self, path: str, schema: StructType) -> Version:
        """Register existing files in place, until the next version replaces or copies them."""
        return self._publish(
            [FileSystemClient(self._spark, path).absolute(path)], schema, None
        )

    def _kept_folders(self, head: Version) -> list[str]:
        """Return table-managed directories holding the rows of ``head``, with room for one more.

        Compaction merges the newest directories with each older one no larger than their running
        total, which avoids rewriting a large history for a few small batches.
        """
        if not head.folders[0].startswith("data/"):
            return [self._write(self.read())]
        if len(head.folders) < MAX_FOLDERS:
            return head.folders
        sizes = self.folder_sizes()
        start = len(head.folders) - MAX_FOLDERS // 4
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return [
            *head.folders[:start],
            self._write(self._load(head.folders[start:], head.schema)),
        ]

    def _published(self) -> Version:
        if self.head is None:
            raise TableError(f"nothing has been published at {self.root}")
        return self.head

    def _record(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"

    def _newest_number(self) -> int:
        """Binary search the contiguous version numbers for the latest, avoiding a full listing."""
        low, high = 0, 1
        while self._files.exists(self._record(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._record(mid)):
                low = mid
            else:
                high = mid
        return low

    def _claims(self, label: str) -> str:
        """Return the directory indexing the version numbers of commit attempts for ``label``."""
        return f"{self.root}/labels/{hashlib.sha256(label.encode()).hexdigest()}"

    def _location(self, folder: str) -> str:
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def _day(self) -> Column:
        return F.pmod(F.xxhash64(self._day_column), DAY_FOLDERS)

    def _load(self, folders: Sequence[str], schema: dict) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*map(self._location, folders), recursiveFileLookup=True)

    def _write(self, rows: DataFrame, ranged: bool = False) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        if self._day_column:
            output_df = rows.withColumn("day", self._day())
            if not ranged:
                output_df = output_df.hint("rebalance", "day")
            output_df.write.partitionBy("day").parquet(self._location(folder))
        else:
            rows.write.parquet(self._location(folder))
        return folder

    def _publish(
        self, folders: list[str], schema: StructType, label: str | None
    ) -> Version:
        number = self.head.number + 1 if self.head else 1
        version = Version(number, label, folders, schema.jsonValue())
        if label is not None:
            self._files.create_text(f"{self._claims(label)}/{number}", label)
        if not self._files.create_text(
            self._record(number), json.dumps(asdict(version))
        ):
            raise TableError(
                f"another writer published version {number} of {self.root} first"
            )
        self.head = version
        return version
