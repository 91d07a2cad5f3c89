"""Write changes back to an attribute table in a database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import TableError
from rollbook.operators.groups import union_all
from rollbook.operators.joins import lookup_null_safe
from rollbook.operators.row_ids import next_id
from rollbook.sources.database import DatabaseTable
from rollbook.sources.schemas import STORE_COLUMNS, enforce_schema
from rollbook.sources.scratch import scratch_space
from rollbook.sources.sqlite import SqliteTable

MAX_UPLOAD_ATTEMPTS = 3

_CONTENT_COLUMNS = ["person_id", "attribute_id", "value"]


def apply_changes(changes: DataFrame, table: DatabaseTable, first_new_id: int) -> int:
    """Apply inserts, updates and deletes, and return the number of affected rows.

    ``changes`` follows the schema of ``rollbook.operators.changes`` and was computed when all ids
    were below ``first_new_id``. Executors write the changes to a staging table in parallel, and the
    database merges them in a single transaction.

    Writes use optimistic concurrency control: a row is updated or deleted only if its value and
    timestamp are unchanged since it was read. An insert is skipped if a row with the same person,
    attribute and value has been added since; otherwise its id is offset past any newly used ids.
    The operation is therefore idempotent, and changes that conflict with a concurrent edit are
    deferred to the next run; see ``skipped_changes``.
    """
    spark = changes.sparkSession
    is_insert = F.expr("action = 'insert'")
    with scratch_space(spark) as materialize:
        new_rows = materialize(table.read(spark, f"custom_id >= {first_new_id}"))
        new_rows = enforce_schema(new_rows, "attribute_value")
        id_offset = max(next_id(new_rows, "custom_id") - first_new_id, 0)
        inserts = lookup_null_safe(
            changes.filter(is_insert), new_rows, _CONTENT_COLUMNS, "left_anti"
        )
        inserts = inserts.withColumn("custom_id", F.col("custom_id") + id_offset)
        return _merge_into(table, changes.filter(~is_insert).unionByName(inserts))


def flag_inserted(rows: DataFrame, changes: DataFrame, first_new_id: int) -> DataFrame:
    """Add an ``inserted`` flag marking the table's ``rows`` that ``changes`` inserted."""
    join_keys = [*_CONTENT_COLUMNS, "updated_at", "is_new"]
    inserts = (
        changes.filter("action = 'insert'")
        .withColumn("is_new", F.lit(True))
        .select(join_keys)
    )
    rows = rows.withColumn("is_new", F.col("custom_id") >= first_new_id)
    flags = inserts.distinct().withColumn("inserted", F.lit(True))
    return lookup_null_safe(rows, flags, join_keys, "left").drop("is_new").fillna(False)


def skipped_changes(
    rows: DataFrame, changes: DataFrame, first_new_id: int
) -> DataFrame:
    """Return the ``changes`` not reflected in the table's ``rows`` due to concurrent writes."""
    compare_columns = [*_CONTENT_COLUMNS, "updated_at"]
    new_rows = rows.filter(F.col("custom_id") >= first_new_id)
    inserts, updates, deletes = (
        changes.filter(F.col("action") == action)
        for action in ("insert", "update", "delete")
    )
    skipped = [
        lookup_null_safe(inserts, new_rows, compare_columns, "left_anti"),
        lookup_null_safe(updates, rows, ["custom_id", *compare_columns], "left_anti"),
        deletes.join(rows, "custom_id", "left_semi"),
    ]
    return union_all(skipped)


def _merge_into(table: DatabaseTable, changes: DataFrame) -> int:
    spark = changes.sparkSession
    rows = changes.selectExpr(
        *STORE_COLUMNS,
        "old_value",
        "old_updated_at",
        # Inserts never match an existing row, so a concurrent id collision fails the transaction.
        "IF(action = 'insert', NULL, custom_id) AS stored_id",
        "int(action = 'delete') AS is_delete",
    )
    for _ in range(MAX_UPLOAD_ATTEMPTS):
        with _staging_table(rows, table) as staging:
            # If an executor is lost just after committing, the retry writes its partition twice.
            (n_duplicates,) = staging.one_row(
                spark, 'COUNT(*) - COUNT(DISTINCT "custom_id") AS doubled'
            )
            if not n_duplicates:
                columns = table.quoted_columns(spark)
                statements = _build_update_delete_sql(table, columns, staging)
                return table.execute(
                    spark, *statements, _build_insert_sql(table, columns, staging)
                )
    raise TableError(f"the changes for {table.name} keep arriving with repeated ids")


@contextmanager
def _staging_table(rows: DataFrame, beside: DatabaseTable) -> Iterator[DatabaseTable]:
    """Write ``rows`` to a uniquely named staging table that is dropped on exit."""
    staging = replace(
        beside, name=f"rollbook_upload_{uuid.uuid4().hex}", split_column=None
    )
    staging.create(rows.limit(0))
    try:
        staging.append(rows)
        yield staging
    finally:
        staging.execute(rows.sparkSession, f"DROP TABLE {staging.name}")


def _build_update_delete_sql(
    table: DatabaseTable, columns: Mapping[str, str], staging: DatabaseTable
) -> list[str]:
    key = columns["custom_id"]
    value = columns["value"]
    updated_at = columns["updated_at"]
    same_value = _build_text_equality_sql(table, f"t.{value}", 'c."old_value"')
    is_unchanged = f"""
        (t.{updated_at} = c."old_updated_at" OR t.{updated_at} IS NULL AND c."old_updated_at" IS NULL)
        AND ({same_value} OR t.{value} IS NULL AND c."old_value" IS NULL)"""
    on_clause = f't.{key} = c."stored_id"'
    set_clause = f'{value} = c."value", {updated_at} = c."updated_at"'
    if isinstance(table, SqliteTable):
        # SQLite has no MERGE.
        delete_sql = f"""
            DELETE FROM {table.name} WHERE {key} IN (
                SELECT t.{key} FROM {staging.name} c JOIN {table.name} t ON {on_clause}
                WHERE c."is_delete" = 1 AND {is_unchanged})"""
        update_sql = f"""
            UPDATE {table.name} AS t SET {set_clause} FROM {staging.name} c
            WHERE {on_clause} AND c."is_delete" = 0 AND {is_unchanged}"""
        return [delete_sql, update_sql]
    # SQL Server requires a trailing semicolon on MERGE; other databases reject it.
    terminator = ";" if table.url.startswith("jdbc:sqlserver:") else ""
    merge_sql = f"""
        MERGE INTO {table.name} t USING {staging.name} c ON ({on_clause})
        WHEN MATCHED AND c."is_delete" = 1 AND {is_unchanged} THEN DELETE
        WHEN MATCHED AND c."is_delete" = 0 AND {is_unchanged} THEN UPDATE SET {set_clause}{terminator}"""
    return [merge_sql]


def _build_insert_sql(
    table: DatabaseTable, columns: Mapping[str, str], staging: DatabaseTable
) -> str:
    """Build a separate INSERT, since Derby fails to generate more than a few ids in a MERGE."""
    insert_columns = [
        name
        for name in STORE_COLUMNS
        if not (name == "custom_id" and table.generates_ids)
    ]
    column_list = ", ".join(columns[name] for name in insert_columns)
    select_list = ", ".join(f'"{name}"' for name in insert_columns)
    return f"""
        INSERT INTO {table.name} ({column_list})
        SELECT {select_list} FROM {staging.name} WHERE "stored_id" IS NULL"""


def _build_text_equality_sql(table: DatabaseTable, left: str, right: str) -> str:
    if not table.url.startswith("jdbc:derby:"):
        return f"{left} = {right}"
    # Spark creates Derby text columns as CLOBs, which cannot be compared without a cast.
    # Derby also pads the shorter string with spaces, so compare the lengths too.
    left_cast, right_cast = (
        f"CAST({operand} AS VARCHAR(32672))" for operand in (left, right)
    )
    return f"{left_cast} = {right_cast} AND LENGTH({left}) = LENGTH({right})"
