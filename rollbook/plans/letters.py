"""Reading the attribute table back: as letters, as typed values and as a profile."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.parsing import matches, parse_date
from rollbook.operators.attributes import Field
from rollbook.sources.schemas import NAME_COLUMNS, STUDENT_NUMBER

MAIL_MERGE_COLUMNS = [
    "person_id",
    STUDENT_NUMBER,
    *NAME_COLUMNS,
    "p_school_id",
    "p_school",
    "p_nine_date",
    "p_pct",
    "p_absent_days",
]


def pivot_fields(
    store: DataFrame, people: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """One row per person with a column per field: its latest text, then that of the lowest id."""
    stored = store.filter("person_id IS NOT NULL AND value IS NOT NULL").filter(
        _matches_fields(fields)
    )
    ranked = stored.withColumn(
        "version", F.expr("struct(updated_at, ~custom_id, value)")
    )
    latest = "(max(version) FILTER (WHERE attribute_id = {0.attribute_id})).value AS `{0.column}`"
    texts = [F.expr(latest.format(field)) for field in fields]
    wide = ranked.groupBy("person_id").agg(*texts).join(people, "person_id", "left")
    return wide.select(
        "person_id", STUDENT_NUMBER, *NAME_COLUMNS, *(field.column for field in fields)
    )


def find_students_due_letters(wide: DataFrame, threshold: Decimal | int) -> DataFrame:
    """The students whose well-formed primary absences reach ``threshold`` days."""
    return wide.filter(
        F.isnotnull(STUDENT_NUMBER)
        & matches("p_school_id", "[0-9]{1,3}")
        & matches("p_absent_days", r"[0-9]{1,4}\.[0-9]{2}")
        & (F.expr("try_cast(p_absent_days AS DECIMAL(6, 2))") >= threshold)
    ).select(MAIL_MERGE_COLUMNS)


def parsed_values(store: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """The rows of the fields that have a parser, as a number or a date, with their ``status``."""
    parsable = [field for field in fields if field.parser]

    def parsed_by(parsers: set, kind: str) -> Column:
        attempts = [
            F.when(
                _matches_fields([f for f in parsable if f.parser is parser]),
                parser("value"),
            )
            for parser in sorted(parsers, key=lambda parser: parser.__name__)
        ]
        return F.coalesce(*attempts, F.lit(None).cast(kind))

    parsers = {field.parser for field in parsable}
    status = """
        CASE WHEN coalesce(value, '') = '' THEN 'missing'
             WHEN number_value IS NULL AND date_value IS NULL THEN 'malformed'
             ELSE 'ok' END AS status"""
    return (
        store.filter(_matches_fields(parsable))
        .withColumn("number_value", parsed_by(parsers - {parse_date}, "decimal(12,2)"))
        .withColumn("date_value", parsed_by(parsers & {parse_date}, "date"))
        .selectExpr(
            "custom_id", "attribute_id", "value", status, "number_value", "date_value"
        )
    )


def compute_attribute_coverage(store: DataFrame, attribute_def: DataFrame) -> DataFrame:
    """Per attribute that is defined or stored: how many people, rows and values it has."""
    rows = store.filter("attribute_id IS NOT NULL")
    people = (
        rows.filter("person_id IS NOT NULL")
        .groupBy("attribute_id", "person_id")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("attribute_id")
        .agg(
            F.expr("count(*) AS person_count"),
            F.expr("count_if(copies > 1) AS repeated_people"),
        )
    )
    values = (
        rows.groupBy("attribute_id", "value")
        .agg(F.expr("count(*) AS copies"), F.expr("max(updated_at) AS updated_at"))
        .groupBy("attribute_id")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("sum(copies) FILTER (WHERE value = '') AS empty_count"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("max(updated_at) AS last_updated"),
        )
    )
    counts = [
        "row_count",
        "person_count",
        "repeated_people",
        "null_count",
        "empty_count",
        "distinct_values",
    ]
    return (
        attribute_def.join(
            values.join(people, "attribute_id", "left"), "attribute_id", "full"
        )
        .fillna(0, counts)
        .select(*attribute_def.columns, *counts, "max_length", "last_updated")
    )


def _matches_fields(fields: Sequence[Field]) -> Column:
    return F.col("attribute_id").isin([field.attribute_id for field in fields])
