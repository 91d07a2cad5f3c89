"""End-of-term rollover for the attribute table. None of these transformations needs a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.attributes import Field


def filter_by_fields(store: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the rows whose attribute is in ``fields``, regardless of person or value."""
    return store.filter(_matches_fields(fields))


def exclude_fields(store: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the complement of ``filter_by_fields``, including rows with a null ``attribute_id``."""
    return store.filter(~_matches_fields(fields) | F.isnull("attribute_id"))


def advance_term(
    store: DataFrame, field: Field, old_term: str, new_term: str, stamp: Column
) -> DataFrame:
    """Update ``field`` from ``old_term`` to ``new_term``, setting ``updated_at`` to ``stamp``."""
    is_old_term = _matches_fields([field]) & (F.col("value") == old_term)
    updates = {"value": F.lit(new_term), "updated_at": stamp}
    return store.withColumns(
        {
            name: F.when(is_old_term, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _matches_fields(fields: Sequence[Field]) -> Column:
    return F.col("attribute_id").isin([field.attribute_id for field in fields])
