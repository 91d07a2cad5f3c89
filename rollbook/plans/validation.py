"""Data quality checks on the inputs: missing keys, out-of-range values and referential integrity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.conflicts import find_duplicate_keys
from rollbook.operators.groups import union_all
from rollbook.operators.joins import lookup_join
from rollbook.sources.schemas import SCHEMAS, STUDENT_NUMBER

# Failure conditions by table and check name. A row passes if the condition evaluates to null.
CHECKS = {
    "attendance_summary": {
        "no_student_number": "student_number IS NULL",
        "no_school_id": "p_school_id IS NULL AND s_school_id IS NULL",
        "bad_pct": "p_pct NOT BETWEEN 0 AND 1 OR s_pct NOT BETWEEN 0 AND 1",
    },
    "daily_absence": {
        "missing_key": "person_id IS NULL OR calendar_id IS NULL OR day_no IS NULL",
        "bad_day_no": "day_no < 1",
        "bad_absence": "absence IS NULL OR absence NOT BETWEEN 0 AND 1",
    },
    "enrollment": {
        "bad_dates": "start_date IS NULL OR end_date < start_date",
        "unknown_calendar": "calendar_found IS NULL",
    },
    "person": {
        "no_identity": "identity_found IS NULL",
        "shared_number": "number_repeats",
    },
    "attribute_value": {
        "unknown_person": "person_found IS NULL",
        "unknown_attribute": "attribute_found IS NULL",
    },
}

TableReader = Callable[[str], DataFrame]


def failing_rows(read_table: TableReader) -> DataFrame:
    """Return ``table_name``, ``check_name`` and the JSON ``row`` per input row and failed check.

    ``read_table`` loads an input table by name. Each table is scanned once for all of its checks.
    """
    failures = []
    for table, checks in CHECKS.items():
        check_exprs = ", ".join(
            f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
        )
        failures.append(
            _with_lookup_flags(read_table, table)
            .filter(" OR ".join(f"({condition})" for condition in checks.values()))
            .selectExpr(
                f"'{table}' AS table_name",
                f"explode(array({check_exprs})) AS check_name",
                f"to_json(struct({', '.join(SCHEMAS[table].fieldNames())})) AS row",
            )
        )
    return union_all(failures).filter("check_name IS NOT NULL")


def count_check_failures(read_table: TableReader, failures: DataFrame) -> DataFrame:
    """Return ``rows_checked`` and ``rows_failed`` per check, including checks with no failures."""
    checked_counts = union_all(
        read_table(table)
        .selectExpr("count(*) AS rows_checked")
        .select(
            F.lit(table).alias("table_name"),
            F.explode(F.lit(list(checks))).alias("check_name"),
            "rows_checked",
        )
        for table, checks in CHECKS.items()
    )
    join_keys = ["table_name", "check_name"]
    failure_counts = failures.groupBy(join_keys).agg(F.expr("count(*) AS rows_failed"))
    return checked_counts.join(failure_counts, join_keys, "left").fillna(0)


def _with_lookup_flags(read_table: TableReader, table: str) -> DataFrame:
    """Read a table and add the lookup flags its checks need: true on a match, otherwise null."""

    def add_flag(
        rows: DataFrame, flag_name: str, join_key: str, lookup: DataFrame
    ) -> DataFrame:
        return lookup_join(
            rows,
            lookup.toDF(join_key).withColumn(flag_name, F.lit(True)),
            [join_key],
            "left",
        )

    rows = read_table(table)
    if table == "enrollment":
        calendars = read_table("school_calendar").select("calendar_id")
        return add_flag(rows, "calendar_found", "calendar_id", calendars)
    if table == "person":
        duplicate_numbers = find_duplicate_keys(rows, [STUDENT_NUMBER]).select(
            STUDENT_NUMBER
        )
        identities = read_table("person_identity").select("identity_id")
        rows = add_flag(rows, "identity_found", "current_identity_id", identities)
        return add_flag(rows, "number_repeats", STUDENT_NUMBER, duplicate_numbers)
    if table == "attribute_value":
        attributes = read_table("attribute_def").select("attribute_id")
        rows = add_flag(rows, "attribute_found", "attribute_id", attributes)
        return add_flag(
            rows, "person_found", "person_id", read_table("person").select("person_id")
        )
    return rows
