"""Type mappings between Spark and SQLite, which has no native decimal, date or timestamp types.

These are stored losslessly as integers, and the column's declared type identifies the encoding:
``EPOCH_DAY_INT``, ``EPOCH_MICRO_INT`` (no time zone) or ``SCALED_INT(precision,scale)``.
Columns with an unknown declared type are rejected, since they cannot be decoded reliably.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

from rollbook.errors import SchemaError

# The highest precision that always fits in a 64-bit SQLite integer.
MAX_DECIMAL_PRECISION = 18

_SQLITE_TO_SPARK_TYPES = {
    "BIGINT": LongType(),
    "INTEGER": LongType(),
    "INT": IntegerType(),
    "TEXT": StringType(),
}
_SPARK_TO_SQLITE_TYPES = {
    "long": "BIGINT",
    "integer": "INT",
    "string": "TEXT",
    "date": "EPOCH_DAY_INT",
    "timestamp_ntz": "EPOCH_MICRO_INT",
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class StorageMapping:
    """A column's storage type and the functions that encode (``save``) and decode (``load``) it."""

    stored: DataType
    save: Callable[[Column], Column] = lambda column: column
    load: Callable[[Column], Column] = lambda column: column


def get_declared_type(field: StructField) -> str:
    """Return the SQLite column type that stores ``field`` losslessly."""
    dtype = field.dataType
    if isinstance(dtype, DecimalType) and dtype.precision <= MAX_DECIMAL_PRECISION:
        return f"SCALED_INT({dtype.precision},{dtype.scale})"
    if dtype.typeName() not in _SPARK_TO_SQLITE_TYPES:
        raise SchemaError(
            f"{field.name} is {dtype.simpleString()}, which cannot be kept in SQLite"
        )
    return _SPARK_TO_SQLITE_TYPES[dtype.typeName()]


def get_storage_mapping(db_type: str, column_name: str) -> StorageMapping:
    """Return the storage mapping for a column's declared SQLite type."""
    db_type = db_type.upper().replace(" ", "")
    if db_type in _SQLITE_TO_SPARK_TYPES:
        return StorageMapping(_SQLITE_TO_SPARK_TYPES[db_type])
    if db_type == "EPOCH_DAY_INT":
        return StorageMapping(IntegerType(), F.unix_date, F.date_from_unix_date)
    if db_type == "EPOCH_MICRO_INT":
        return StorageMapping(
            LongType(),
            # Unlike timestamp_diff, subtraction does not depend on the session time zone.
            lambda ts: ((ts - F.expr(_EPOCH)).cast("decimal(19,6)") * 10**6).cast(
                "long"
            ),
            lambda micros: F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH)),
        )
    if match := re.fullmatch(r"SCALED_INT\((\d+),(\d+)\)", db_type):
        dtype = DecimalType(*map(int, match.groups()))
        return StorageMapping(
            LongType(),
            lambda value: (value * F.expr(f"{10**dtype.scale}BD")).cast("long"),
            lambda unscaled: (
                unscaled.cast(DecimalType(MAX_DECIMAL_PRECISION))
                * F.expr(f"1E-{dtype.scale}BD")
            ).cast(dtype),
        )
    raise SchemaError(
        f"{column_name} is {db_type or 'untyped'}, which cannot be read from SQLite"
    )
