"""Find and remove duplicate and null rows in an entity-attribute-value table.

``scope`` is the subset of the attribute dictionary to process, with ``attribute_id`` and ``name``.
``people`` has one row per ``person_id``, with the ``owner_id`` and names of their current identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.conflicts import find_duplicate_keys
from rollbook.operators.joins import lookup_join

PERSON_ATTRIBUTE_KEY = ["person_id", "attribute_id"]


def attribute_group(attribute_def: DataFrame, group: str) -> DataFrame:
    """Return one group of the attribute dictionary for use as a ``scope``."""
    return attribute_def.filter(F.col("attribute_group") == group).select(
        "attribute_id", "name"
    )


def in_scope(store: DataFrame, scope: DataFrame) -> DataFrame:
    return store.join(scope, "attribute_id", "left_semi")


def audit_duplicates(store: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the duplicate (person, attribute) keys, with their row count in ``att_count``."""
    return find_duplicate_keys(
        in_scope(store, scope), PERSON_ATTRIBUTE_KEY, "att_count"
    )


def find_duplicate_rows(
    store: DataFrame,
    scope: DataFrame,
    people: DataFrame,
    audit: DataFrame | None = None,
) -> DataFrame:
    """Return rows with duplicate keys, adding ``att_count``, ``attribute`` and person details.

    Rows with no match in ``people`` are excluded. Pass a materialized result of
    ``audit_duplicates`` as ``audit`` to avoid recomputing it.
    """
    duplicate_keys = (
        (audit_duplicates(store, scope) if audit is None else audit)
        .join(scope.withColumnRenamed("name", "attribute"), "attribute_id")
        .join(
            people.select("person_id", "owner_id", "last_name", "first_name"),
            "person_id",
        )
    )
    return lookup_join(store, duplicate_keys, PERSON_ATTRIBUTE_KEY)


def find_redundant_duplicates(
    duplicates: DataFrame, order_expr: str = "custom_id"
) -> DataFrame:
    """Return the duplicates to delete, with the id of the retained row in ``kept_id``.

    ``duplicates`` is the output of ``find_duplicate_rows``. Rows match on owner, attribute name and
    value, all of which must be non-null. ``order_expr`` is a SQL expression that is unique per row
    and lowest for the row to retain.
    """
    dedup_keys = ["owner_id", "attribute", "value"]
    retained_ids = (
        duplicates.groupBy(dedup_keys)
        .agg(
            F.expr(f"min_by(custom_id, {order_expr}) AS kept_id"),
            F.expr("count(*) AS _copies"),
        )
        .filter("_copies > 1")
        .drop("_copies")
    )
    return lookup_join(duplicates, retained_ids, dedup_keys).filter(
        "custom_id <> kept_id"
    )


def delete_rows(store: DataFrame, rows_to_delete: DataFrame) -> DataFrame:
    """Return ``store`` without the rows whose ``custom_id`` is in ``rows_to_delete``."""
    return store.join(rows_to_delete.select("custom_id"), "custom_id", "left_anti")


def find_null_rows(store: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows that ``purge_null_values`` removes."""
    return in_scope(store.filter("value IS NULL"), scope)


def purge_null_values(store: DataFrame, scope: DataFrame) -> DataFrame:
    """Drop in-scope rows whose value is null. Empty strings are retained."""
    scoped_ids = scope.selectExpr("attribute_id AS _scoped_id")
    return store.join(
        scoped_ids, F.expr("attribute_id = _scoped_id AND value IS NULL"), "left_anti"
    )


def remove_duplicates_and_nulls(
    store: DataFrame,
    scope: DataFrame,
    duplicates: DataFrame,
    order_expr: str = "custom_id",
) -> DataFrame:
    """Drop redundant ``duplicates`` and in-scope null values from ``store``."""
    return purge_null_values(
        delete_rows(store, find_redundant_duplicates(duplicates, order_expr)), scope
    )


def plan_deletes(store: DataFrame, scope: DataFrame, people: DataFrame) -> DataFrame:
    """Return the rows that ``remove_duplicates_and_nulls`` would drop.

    Each row has a ``reason``, and duplicates also have a ``kept_id``.
    """
    redundant_rows = find_redundant_duplicates(
        find_duplicate_rows(store, scope, people)
    )
    return redundant_rows.selectExpr(
        *store.columns, "'duplicate' AS reason", "kept_id"
    ).unionByName(
        find_null_rows(store, scope).withColumn("reason", F.lit("null_value")),
        allowMissingColumns=True,
    )


def keep_latest(store: DataFrame, scope: DataFrame) -> DataFrame:
    """Deduplicate to one row per person and in-scope attribute.

    Prefer non-null values, then the latest ``updated_at``, then the lowest id. Rows with a null
    ``person_id`` and out-of-scope rows are all retained.
    """
    priority_expr = "struct(value IS NOT NULL, updated_at, ~custom_id)"
    retained_ids = (
        in_scope(store, scope)
        .groupBy(PERSON_ATTRIBUTE_KEY)
        .agg(
            F.expr(f"max_by(custom_id, {priority_expr}) AS _kept_id"),
            F.expr("count(*) AS _rows"),
        )
        .filter("_rows > 1")
    )
    joined = lookup_join(store, retained_ids, PERSON_ATTRIBUTE_KEY, "left")
    return joined.filter("_kept_id IS NULL OR custom_id = _kept_id").select(
        store.columns
    )
