"""Convert wide records into text attributes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from rollbook.functions.formats import OVERFLOW_MARKER, Formatter, as_text
from rollbook.functions.parsing import Parser
from rollbook.functions.text import EXACT, with_collation


@dataclass(frozen=True)
class Field:
    """Maps a column to an attribute.

    ``format`` converts the column to text and ``parser`` parses that text back. An ``insert_only``
    attribute is inserted if missing but never updated.
    """

    attribute_id: int
    column: str
    format: Formatter = as_text
    parser: Parser | None = None
    insert_only: bool = False


def format_fields(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Select ``keys`` and one formatted text column per field, named by its attribute id.

    If any input column has a collation other than ``EXACT``, all the new columns inherit it.
    """
    formatted = rows.select(
        *keys, *(f.format(f.column).alias(str(f.attribute_id)) for f in fields)
    )
    collations = {
        c.dataType.collation for c in rows.schema if isinstance(c.dataType, StringType)
    }
    return with_collation(formatted, min(collations - {EXACT}, default=EXACT))


def unpivot_fields(formatted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the output of ``format_fields`` into rows of ``attribute_id`` and ``value``.

    Unlike ``DataFrame.unpivot``, ``stack`` preserves the input partitioning.
    """
    stack_args = [
        f"{column}L, `{column}`" for column in formatted.columns if column not in keys
    ]
    stacked = F.expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (attribute_id, value)"
    )
    return formatted.select(*keys, stacked)


def to_attributes(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Return the distinct ``(keys, attribute_id, value)`` of ``rows``, including null values."""
    return unpivot_fields(format_fields(rows, keys, fields), keys).distinct()


def min_formatted_values(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Apply ``format_fields`` and return one row per key with the minimum text of each field."""
    min_exprs = [
        F.expr(f"min(`{f.attribute_id}`) AS `{f.attribute_id}`") for f in fields
    ]
    return format_fields(rows, keys, fields).groupBy(*keys).agg(*min_exprs)


def unfit_figures(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Find the distinct numeric values that their field's format cannot represent.

    Returns ``keys``, ``attribute_id``, ``figure`` and ``problem``, which is ``star`` if the value
    is formatted as ``OVERFLOW_MARKER`` and ``overflow`` if it is formatted as null.
    """
    numeric_columns = {
        column.name
        for column in rows.schema
        if isinstance(column.dataType, NumericType)
    }
    numeric_fields = [field for field in fields if field.column in numeric_columns]
    formatted = rows.withColumns(
        {f"_{n}": f.format(f.column) for n, f in enumerate(numeric_fields)}
    )
    stack_args = [
        f"{f.attribute_id}L, try_cast(`{f.column}` AS DECIMAL(38, 6)), _{n}"
        for n, f in enumerate(numeric_fields)
    ] or ["0L, CAST(NULL AS DECIMAL(38, 6)), ''"]
    stacked = F.expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (attribute_id, figure, text)"
    )
    return (
        formatted.select(*keys, stacked)
        .filter(f"figure IS NOT NULL AND (text IS NULL OR text = '{OVERFLOW_MARKER}')")
        .withColumn("problem", F.expr("IF(text IS NULL, 'overflow', 'star')"))
        .drop("text")
        .distinct()
    )
