"""Upsert wide records into an entity-attribute-value table.

A merge is a sequence of passes. Each applies updates, then inserts, to the previous pass's result:

* A row is updated to the smallest incoming value that differs from its own, treating a stored null
  as an empty string. Existing duplicates are evaluated independently.
* If a person has no row for an attribute, every distinct incoming value is inserted.
* Incoming nulls are ignored, so a merge never clears a value or deletes a row.

All passes are computed together. The smallest differing value is always one of the two smallest,
so each person's candidate values fit in one fixed-width row, however many records share their key.
Updatable rows are joined to those candidates once, and the passes are then applied as
projections. All other rows pass through without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.attributes import Field, format_fields, unpivot_fields
from rollbook.operators.groups import two_lowest, union_all
from rollbook.operators.joins import (
    lookup_join,
    needs_salting,
    compute_salt_counts,
    salted_lookup_join,
    sliced_join,
)
from rollbook.operators.row_ids import with_ids
from rollbook.session import run_concurrently
from rollbook.sources import scratch

RECORD_COLUMNS = ["inserted_by", "updated_by", "old_value", "old_updated_at"]
_NO_PASSES = "CAST(array() AS ARRAY<STRING>)"


@dataclass(frozen=True)
class MergePass:
    """One source of a merge: wide records and the mapping of their columns to attributes."""

    name: str
    rows: DataFrame
    fields: Sequence[Field]


def get_incoming_values(passes: Sequence[MergePass], key: str) -> DataFrame:
    """Return the distinct ``(key, attribute_id, value, sync_pass)`` rows with a non-null value."""
    unpivoted_dfs = (
        unpivot_fields(format_fields(p.rows, [key], p.fields), [key]).withColumn(
            "sync_pass", F.lit(p.name)
        )
        for p in passes
    )
    return union_all(unpivoted_dfs).filter("value IS NOT NULL").distinct()


def merge_attributes(
    store: DataFrame,
    passes: Sequence[MergePass],
    people: DataFrame,
    key: str,
    *,
    stamp: Column,
    district_id: int | None = None,
    first_id: int | None = None,
    update: bool = True,
    insert: bool = True,
    materialize: scratch.Materialize = scratch.materialize,
) -> DataFrame:
    """Apply ``passes`` to ``store`` and return the full table with change-tracking columns.

    ``people`` has one row per ``person_id``, with the join ``key`` for source records and the
    ``owner_id`` to insert new rows under. Inserted and updated rows get ``stamp`` as their
    ``updated_at``. New rows get ``district_id`` and ids from ``first_id`` upwards, or null ids if
    ``first_id`` is omitted.

    Four columns are appended: ``inserted_by`` names the pass that inserted the row, ``updated_by``
    lists the passes that updated it, and ``old_value`` and ``old_updated_at`` hold the original
    values of an updated existing row. If ``store`` already has them, tracking resumes from there.
    """
    source = _union_passes_wide(passes, key)
    lowest_values = two_lowest(source, key, source.columns[1:])
    candidates = materialize(
        lookup_join(
            _find_target_people(store, passes, people, key),
            lowest_values,
            [key],
            "left",
        )
    )
    salt_counts, missing_attributes, multivalued_cells = run_concurrently(
        store.sparkSession,
        lambda: (
            materialize(compute_salt_counts(candidates, "person_id", "held_rows"))
            if update
            else None
        ),
        lambda: (
            materialize(_find_missing_attributes(passes, candidates, key))
            if insert
            else None
        ),
        lambda: (
            materialize(_find_multivalued_cells(source, candidates, key))
            if insert
            else None
        ),
    )

    target = _init_change_tracking(store)
    updatable_ids = [
        f.attribute_id for p in passes for f in p.fields if update and not f.insert_only
    ]
    is_updatable = F.col("attribute_id").isin(updatable_ids)
    rows, passthrough_rows = target.filter(is_updatable), target.filter(
        ~is_updatable | F.isnull(is_updatable)
    )
    if insert:
        inserts = _build_inserts(missing_attributes, multivalued_cells, key)
        if first_id is not None:
            inserts = with_ids(inserts, "custom_id", first_id, inserts.columns)
        insert_defaults = {
            "updated_at": stamp,
            "district_id": F.lit(district_id).cast("bigint"),
            "updated_by": F.expr(_NO_PASSES),
        }
        rows = union_all([rows, inserts.withColumns(insert_defaults)])
    if update:
        rows = salted_lookup_join(
            rows, candidates.filter("lowest IS NOT NULL"), "person_id", salt_counts
        )
        for number in range(len(passes)):
            rows = _apply_updates(rows, passes, number)
    output_columns = [*store.drop(*RECORD_COLUMNS).columns, *RECORD_COLUMNS]
    return union_all(
        _finalize_change_tracking(df, stamp).select(output_columns)
        for df in (rows, passthrough_rows)
    )


def _init_change_tracking(store: DataFrame) -> DataFrame:
    """Save the pre-merge value in ``_stored`` and restore the pre-merge ``updated_at``."""
    if "updated_by" not in store.columns:
        return store.selectExpr(
            "*",
            "value AS _stored",
            "string(NULL) AS inserted_by",
            f"{_NO_PASSES} AS updated_by",
        )
    original_values = {
        "_stored": F.expr("IF(size(updated_by) > 0, old_value, value)"),
        "updated_at": F.expr("IF(size(updated_by) > 0, old_updated_at, updated_at)"),
    }
    return store.withColumns(original_values).drop("old_value", "old_updated_at")


def _index_pass_fields(passes: Sequence[MergePass], number: int) -> dict[int, Field]:
    """Return one pass's fields keyed by cell, the field's index across all passes."""
    offset = sum(len(p.fields) for p in passes[:number])
    return dict(enumerate(passes[number].fields, offset))


def _union_passes_wide(passes: Sequence[MergePass], key: str) -> DataFrame:
    """Union the records of all passes, with one string column per cell."""
    return union_all(
        format_fields(p.rows, [key], p.fields).toDF(
            key, *map(str, _index_pass_fields(passes, number))
        )
        for number, p in enumerate(passes)
    )


def _find_target_people(
    store: DataFrame, passes: Sequence[MergePass], people: DataFrame, key: str
) -> DataFrame:
    """Return people who have a join key or need salting, with a summary of their attributes.

    Joining these narrow rows first avoids also shuffling the wide candidate rows by person.
    """
    person_keys = people.select(key, "person_id", "owner_id")
    all_people = person_keys.join(
        _summarize_existing_attributes(store, passes), "person_id", "full"
    )
    return all_people.filter(F.isnotnull(key) | needs_salting("held_rows"))


def _summarize_existing_attributes(
    store: DataFrame, passes: Sequence[MergePass]
) -> DataFrame:
    """Per person, count mapped attribute rows (``held_rows``) and flag existing cells (``held``)."""
    attribute_ids = [field.attribute_id for p in passes for field in p.fields]
    exists_exprs = ", ".join(
        f"bool_or(attribute_id = {attribute_id})" for attribute_id in attribute_ids
    )
    by_person = store.filter(F.col("attribute_id").isin(attribute_ids)).groupBy(
        "person_id"
    )
    return by_person.agg(
        F.expr(f"array({exists_exprs}) AS held"), F.expr("count(*) AS held_rows")
    )


def _find_missing_attributes(
    passes: Sequence[MergePass], candidates: DataFrame, key: str
) -> DataFrame:
    """Return the attributes each pass must insert, with the smallest incoming value as ``text``."""
    id_literals = ", ".join(
        f"{field.attribute_id}L" for p in passes for field in p.fields
    )
    missing_from_store = (
        candidates.selectExpr("*", "posexplode(lowest) AS (cell, text)")
        .filter("text IS NOT NULL AND held[cell] IS NOT TRUE")
        .withColumn("attribute_id", F.expr(f"array({id_literals})[cell]"))
        .withColumn("has_more", F.expr("runner_up[cell] IS NOT NULL"))
        .select(
            key, "person_id", "owner_id", "cell", "attribute_id", "text", "has_more"
        )
    )
    missing_by_pass: list[DataFrame] = []
    for number, p in enumerate(passes):
        fields_by_cell = _index_pass_fields(passes, number)
        missing = missing_from_store.filter(
            f"cell BETWEEN {min(fields_by_cell)} AND {max(fields_by_cell)}"
        )
        if missing_by_pass:
            # Earlier passes insert under owner_id, which may differ from the matched person_id.
            inserted_keys = union_all(missing_by_pass).selectExpr(
                "owner_id AS person_id", "attribute_id"
            )
            missing = lookup_join(
                missing,
                inserted_keys.distinct(),
                ["person_id", "attribute_id"],
                "left_anti",
            )
        missing_by_pass.append(missing.withColumn("inserted_by", F.lit(p.name)))
    return union_all(missing_by_pass).drop("person_id")


def _find_multivalued_cells(
    source: DataFrame, candidates: DataFrame, key: str
) -> DataFrame:
    """Return each distinct ``text`` per ``cell`` for the few keys with any multivalued cell."""
    multivalued_keys = (
        candidates.filter("array_max(runner_up) IS NOT NULL").select(key).distinct()
    )
    cell_columns = ", ".join(f"`{cell}`" for cell in source.columns[1:])
    return (
        lookup_join(source, multivalued_keys, [key], "left_semi")
        .selectExpr(key, f"posexplode(array({cell_columns})) AS (cell, text)")
        .filter("text IS NOT NULL")
        .distinct()
    )


def _build_inserts(
    missing_attributes: DataFrame, multivalued_cells: DataFrame, key: str
) -> DataFrame:
    """Build one row to insert per distinct incoming value of each missing attribute."""
    multivalued_rows = sliced_join(
        missing_attributes.filter("has_more").drop("text"),
        multivalued_cells,
        [key, "cell"],
    )
    return (
        missing_attributes.filter("NOT has_more")
        .unionByName(multivalued_rows)
        .selectExpr(
            "owner_id AS person_id", "attribute_id", "text AS value", "inserted_by"
        )
        .distinct()
    )


def _apply_updates(
    rows: DataFrame, passes: Sequence[MergePass], number: int
) -> DataFrame:
    """Apply one pass's updates to the rows that predate it, recording it in ``updated_by``."""
    cell_by_id = ", ".join(
        f"{field.attribute_id}L, {'int(NULL)' if field.insert_only else cell}"
        for cell, field in _index_pass_fields(passes, number).items()
    )
    inserted_by = F.col("inserted_by")
    exists_before_pass = inserted_by.isNull() | ~inserted_by.isin(
        [p.name for p in passes[number:]]
    )
    cell = F.when(exists_before_pass, F.expr(f"map({cell_by_id})[attribute_id]"))
    new_value = F.expr(
        "IF(lowest[_cell] <> coalesce(value, ''), lowest[_cell], runner_up[_cell])"
    )
    audit_entry = F.when(F.isnotnull("_new"), F.lit([passes[number].name])).otherwise(
        F.array()
    )
    return (
        rows.withColumn("_cell", cell)
        .withColumn("_new", new_value)
        .withColumns(
            {
                "value": F.coalesce("_new", "value"),
                "updated_by": F.concat("updated_by", audit_entry),
            }
        )
    )


def _finalize_change_tracking(rows: DataFrame, stamp: Column) -> DataFrame:
    # The inline generator blocks predicate pushdown. Without it, a caller's filter on the
    # change-tracking columns would expand into many copies of every pass's nested expressions.
    tracking_expr = """inline(array(struct(
        value,
        IF(size(updated_by) > 0, _stamp, updated_at) AS updated_at,
        updated_by,
        IF(inserted_by IS NULL AND size(updated_by) > 0, _stored, NULL) AS old_value,
        IF(inserted_by IS NULL AND size(updated_by) > 0, updated_at, NULL) AS old_updated_at)))"""
    timestamped_rows = rows.withColumn("_stamp", stamp)
    return timestamped_rows.selectExpr(
        "* EXCEPT (value, updated_at, updated_by)", tracking_expr
    )
