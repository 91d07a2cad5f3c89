"""DuckDB SQL equivalent of the job in ``rollbook.jobs.validation``."""

from __future__ import annotations


def _build_orphan_key_condition(column: str, parent_keys_sql: str) -> str:
    return f"({column} IN (SELECT {parent_keys_sql})) IS NOT TRUE"


_CHECKS = [
    ("attendance_summary", "no_student_number", "student_number IS NULL"),
    (
        "attendance_summary",
        "no_school_id",
        "coalesce(p_school_id, s_school_id) IS NULL",
    ),
    (
        "attendance_summary",
        "bad_pct",
        "least(p_pct, s_pct) < 0 OR greatest(p_pct, s_pct) > 1",
    ),
    (
        "daily_absence",
        "missing_key",
        "list_count([person_id, calendar_id, day_no]) < 3",
    ),
    ("daily_absence", "bad_day_no", "day_no <= 0"),
    ("daily_absence", "bad_absence", "(absence BETWEEN 0 AND 1) IS NOT TRUE"),
    (
        "enrollment",
        "bad_dates",
        "(start_date <= coalesce(end_date, start_date)) IS NOT TRUE",
    ),
    (
        "enrollment",
        "unknown_calendar",
        _build_orphan_key_condition("calendar_id", "calendar_id FROM school_calendar"),
    ),
    (
        "person",
        "no_identity",
        _build_orphan_key_condition(
            "current_identity_id", "identity_id FROM person_identity"
        ),
    ),
    (
        "person",
        "shared_number",
        "student_number IN (SELECT student_number FROM person GROUP BY ALL HAVING count(*) > 1)",
    ),
    (
        "attribute_value",
        "unknown_person",
        _build_orphan_key_condition("person_id", "person_id FROM person"),
    ),
    (
        "attribute_value",
        "unknown_attribute",
        _build_orphan_key_condition("attribute_id", "attribute_id FROM attribute_def"),
    ),
]

VALIDATE_SOURCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS rows_checked,
               count(*) FILTER ({failure_condition}) AS rows_failed FROM {table}"""
    for table, check, failure_condition in _CHECKS
)
