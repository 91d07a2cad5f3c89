"""Capture and revert changes to an attribute table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.schemas import STORE_COLUMNS

# A change record holds a row's new and old values. A delete has only the old values.
CHANGE_COLUMNS = ["action", *STORE_COLUMNS, "old_value", "old_updated_at"]

_IS_CHANGED = "NOT (value <=> old_value AND updated_at <=> old_updated_at)"


def get_recorded_changes(merged: DataFrame) -> DataFrame:
    """Return the net inserts and updates of a merge from its audit columns, without a join."""
    return (
        merged.filter(
            f"inserted_by IS NOT NULL OR (size(updated_by) > 0 AND {_IS_CHANGED})"
        )
        .withColumn("action", F.expr("IF(inserted_by IS NULL, 'update', 'insert')"))
        .select(CHANGE_COLUMNS)
    )


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the table."""
    old = before.select("custom_id", F.struct(*STORE_COLUMNS[1:]).alias("old"))
    new = after.select("custom_id", F.struct(*STORE_COLUMNS[1:]).alias("new"))
    return (
        old.join(new, "custom_id", "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END",
            "custom_id",
            "coalesce(new, old).person_id",
            "coalesce(new, old).attribute_id",
            "new.value",
            "new.updated_at",
            "coalesce(new, old).district_id",
            "old.value",
            "old.updated_at",
        )
        .toDF(*CHANGE_COLUMNS)
    )


def revert_changes(merged: DataFrame, attribute_ids: Sequence[int]) -> DataFrame:
    """Revert a merge's changes to the given attributes and clear their audit columns."""
    is_selected = F.coalesce(
        F.col("attribute_id").isin(list(attribute_ids)), F.lit(False)
    )
    revert_exprs = {
        "value": "old_value",
        "updated_at": "old_updated_at",
        "updated_by": "array()",
        "old_value": "NULL",
        "old_updated_at": "NULL",
    }
    return (
        merged.filter(~is_selected | F.isnull("inserted_by"))
        .withColumn("_undo", is_selected & F.expr("size(updated_by) > 0"))
        .withColumns(
            {
                name: F.expr(f"IF(_undo, {expr}, {name})")
                for name, expr in revert_exprs.items()
            }
        )
        .drop("_undo")
    )
