"""CSV export in a portable dialect that round-trips losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from rollbook.errors import TableError
from rollbook.sources.files import FileSystemClient

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as empty fields and empty strings as a pair of quotes. The reader only
# distinguishes them if nullValue is a sentinel that never occurs in the files.
_READ_OPTIONS = {
    **_DIALECT,
    "nullValue": uuid.uuid4().hex,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}

_EXPORT_MARKER = "_EXPORT"


def export_csv(
    df: DataFrame, path: str, partition_columns: Mapping[str, Column]
) -> DataFrame:
    """Export ``df`` to ``path`` as CSV and return a DataFrame that reads the exported files.

    ``partition_columns`` defines ``<name>=<value>`` directories; the files keep all data columns.
    The export is staged under ``<path>_archive`` and then swapped with the previous export, which
    is archived there. Raises ``TableError`` if ``path`` exists and is not an export.
    """
    fs = FileSystemClient(df.sparkSession, path)
    export_id = uuid.uuid4().hex
    marker_path = f"{path}/{_EXPORT_MARKER}"
    archive_dir = f"{path}_archive"
    if fs.exists(path) and not fs.exists(marker_path):
        raise TableError(f"{path} exists and is not an earlier export")
    writer = df.withColumns(dict(partition_columns)).write.partitionBy(
        *partition_columns
    )
    writer.options(**_DIALECT).csv(f"{archive_dir}/{export_id}")
    fs.create_text(f"{archive_dir}/{export_id}/{_EXPORT_MARKER}", export_id)
    if fs.exists(path):
        fs.rename(path, f"{archive_dir}/before-{export_id}")
    if not fs.rename(f"{archive_dir}/{export_id}", path):
        raise TableError(
            f"{path} could not be replaced; the export is in {archive_dir}/{export_id}"
        )
    return df.sparkSession.read.schema(df.schema).options(**_READ_OPTIONS).csv(path)
