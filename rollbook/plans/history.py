"""Track the history of letter fields across summary extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.attributes import (
    format_fields,
    min_formatted_values,
    unpivot_fields,
)
from rollbook.operators.groups import union_all
from rollbook.plans import summary
from rollbook.plans.summary import EXTRACT_KEY
from rollbook.settings import Settings
from rollbook.sources.schemas import STUDENT_NUMBER


def observations(extracts: DataFrame, settings: Settings) -> DataFrame:
    """Reconcile each ``extract_date`` separately and keep each student's minimum formatted values.

    Returns one row per student number and extract, with a column per attribute id.
    """
    rows = summary.filter_usable_rows(
        extracts.filter(F.isnotnull(STUDENT_NUMBER)), EXTRACT_KEY
    )
    reconciled = summary.condensed(rows, settings.programs, EXTRACT_KEY)
    return min_formatted_values(reconciled, EXTRACT_KEY, settings.summary_fields)


def build_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from ``observations``, with one row per run of equal field values.

    Each row is valid until the next run begins. As in a sync, a missing value does not overwrite
    the previous one. Each window partition holds at most one row per extract.
    """
    field_key = [STUDENT_NUMBER, "attribute_id"]
    date_window = Window.partitionBy(field_key).orderBy("extract_date")
    # Repartitioning before the unpivot shuffles a twelfth as many rows, and all later steps reuse it.
    values = unpivot_fields(snapshots.repartition(STUDENT_NUMBER), EXTRACT_KEY).filter(
        "value IS NOT NULL"
    )
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = values.withColumns(
        {
            "previous": F.lag("value").over(date_window),
            "position": F.row_number().over(date_window),
            "total": F.count("value").over(unbounded_window),
        }
    )
    next_position = F.coalesce(F.lead("position").over(date_window), F.col("total") + 1)
    return numbered.filter("NOT previous <=> value").select(
        *field_key,
        "value",
        F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(date_window).alias("valid_to"),
        (next_position - F.col("position")).alias("observations"),
    )


def get_field_changes(old: DataFrame, new: DataFrame, settings: Settings) -> DataFrame:
    """Return the fields that were added, removed or changed between two summaries."""
    keys = [STUDENT_NUMBER, "is_new"]
    fields = settings.summary_fields
    combined = union_all(
        [old.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))]
    ).filter(F.isnotnull(STUDENT_NUMBER))
    reconciled = summary.condensed(
        summary.filter_usable_rows(combined, keys), settings.programs, keys
    )
    value_pair_template = """struct(
        min(`{0}`) FILTER (WHERE NOT is_new) AS old_value,
        min(`{0}`) FILTER (WHERE is_new) AS new_value) AS `{0}`"""
    value_pairs = (
        format_fields(reconciled, keys, fields)
        .groupBy(STUDENT_NUMBER)
        .agg(
            *(
                F.expr(value_pair_template.format(field.attribute_id))
                for field in fields
            )
        )
    )
    change_expr = """
        CASE WHEN value.old_value IS NULL THEN 'added'
             WHEN value.new_value IS NULL THEN 'removed'
             ELSE 'changed' END AS change"""
    return (
        unpivot_fields(value_pairs, [STUDENT_NUMBER])
        .filter("NOT value.old_value <=> value.new_value")
        .selectExpr(STUDENT_NUMBER, "attribute_id", change_expr, "value.*")
    )


def get_latest_values(snapshots: DataFrame) -> DataFrame:
    """Return the latest non-null ``value`` per student number and attribute, by extract date."""
    attribute_ids = [
        column for column in snapshots.columns if column not in EXTRACT_KEY
    ]
    latest_exprs = [
        F.expr(
            f"max(IF(`{i}` IS NULL, NULL, struct(extract_date, `{i}` AS text))) AS `{i}`"
        )
        for i in attribute_ids
    ]
    return (
        unpivot_fields(
            snapshots.groupBy(STUDENT_NUMBER).agg(*latest_exprs), [STUDENT_NUMBER]
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            STUDENT_NUMBER, "attribute_id", "value.text AS value", "value.extract_date"
        )
    )
