"""Small-file utilities for Hadoop-compatible file systems: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the names in ``directory``, if it exists, excluding temporary and hidden entries."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def rename(self, src: str, dst: str) -> bool:
        """Rename ``src`` to ``dst``. Return False if ``dst`` already exists."""
        return not self.exists(dst) and self._system.rename(
            self._path(src), self._path(dst)
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically via a rename. Return False if ``path`` already exists."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.rename(temp_path, path)


class ManagedFolder(FileSystemClient):
    """A newly created, uniquely named directory. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._made = self._path(self.location)
        self._system.mkdirs(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
