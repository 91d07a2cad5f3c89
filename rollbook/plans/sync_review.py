"""Audit a sync's incoming values and the resulting writes.

``incoming`` is the output of ``rollbook.operators.merge.get_incoming_values``, keyed by student
number.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import union_all
from rollbook.operators.joins import lookup_join, sliced_join
from rollbook.operators.merge import MergePass, get_incoming_values
from rollbook.plans.people import resolve_people
from rollbook.sources.schemas import STUDENT_NUMBER

PASS_FIELD_KEY = ["sync_pass", "attribute_id"]


def find_ambiguous_values(incoming: DataFrame, people: DataFrame) -> DataFrame:
    """Return the fields with multiple distinct incoming values for the same person and pass."""
    value_stats = incoming.groupBy(STUDENT_NUMBER, *PASS_FIELD_KEY).agg(
        F.expr("count(*) AS value_count"),
        F.expr("min(value) AS smallest_value"),
        F.expr("max(value) AS largest_value"),
    )
    return resolve_people(value_stats.filter("value_count > 1"), people).select(
        "sync_pass",
        "person_id",
        "attribute_id",
        "value_count",
        "smallest_value",
        "largest_value",
    )


def find_rows_without_source(
    store: DataFrame,
    incoming: DataFrame,
    people: DataFrame,
    attribute_ids: Sequence[int],
    today: date,
) -> DataFrame:
    """Return stored values of ``attribute_ids`` that have no incoming value, with their age in days."""
    source_keys = resolve_people(
        incoming.select(STUDENT_NUMBER, "attribute_id").distinct(), people
    )
    return (
        store.filter(
            F.isnotnull("value") & F.col("attribute_id").isin(list(attribute_ids))
        )
        .join(source_keys, ["person_id", "attribute_id"], "left_anti")
        .withColumn("age_days", F.datediff(F.lit(today), F.to_date("updated_at")))
        .select("custom_id", "person_id", "attribute_id", "value", "age_days")
    )


def find_overwritten_values(
    summary_values: DataFrame, fallback_values: DataFrame
) -> DataFrame:
    """Pair each ``summary_value`` with every differing ``fallback_value`` for its student and field."""
    join_keys = [STUDENT_NUMBER, "attribute_id"]
    joined = sliced_join(
        summary_values.selectExpr(*join_keys, "value AS summary_value"),
        fallback_values.selectExpr(*join_keys, "value AS fallback_value"),
        join_keys,
    )
    return joined.filter("summary_value <> fallback_value")


def build_run_report(
    passes: Sequence[MergePass], people: DataFrame, merged: DataFrame
) -> DataFrame:
    """Count the people with incoming values and the rows written, per pass and mapped attribute."""
    incoming_counts = lookup_join(
        get_incoming_values(passes, STUDENT_NUMBER)
        .select(STUDENT_NUMBER, *PASS_FIELD_KEY)
        .distinct(),
        people.groupBy(STUDENT_NUMBER).agg(F.expr("count(*) AS people_offered")),
        [STUDENT_NUMBER],
    )
    mapped_fields = [
        F.struct(F.lit(p.name), F.lit(f.attribute_id)) for p in passes for f in p.fields
    ]
    partial_counts = [
        merged.sparkSession.range(1)
        .select(F.inline(F.array(*mapped_fields)))
        .toDF(*PASS_FIELD_KEY),
        incoming_counts.drop(STUDENT_NUMBER),
        merged.selectExpr(
            "explode(updated_by) AS sync_pass", "attribute_id", "1 AS rows_updated"
        ),
        merged.filter("inserted_by IS NOT NULL").selectExpr(
            "inserted_by AS sync_pass", "attribute_id", "1 AS rows_inserted"
        ),
    ]
    count_columns = ["people_offered", "rows_updated", "rows_inserted"]
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns
    ]
    return union_all(partial_counts).groupBy(PASS_FIELD_KEY).agg(*sum_exprs)
