"""DuckDB reference queries for ``rollbook.jobs.fallback``."""

from __future__ import annotations

from rollbook.jobs.summary_sql import (
    SUMMARY_CTES,
    format_days_sql,
    format_integer_sql,
    format_percent_sql,
)


def _build_percent_sql(days_expr: str, scheduled_expr: str) -> str:
    """Build rounded-percentage SQL using integer math, since DuckDB divides decimals as doubles."""
    numerator = f"(({days_expr}) * 10000)::HUGEINT"
    denominator = f"{scheduled_expr}::HUGEINT"
    hundredths = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return (
        f"(sign({numerator} * {denominator}) * ({hundredths}))::DECIMAL(30, 0) * 0.01"
    )


ENROLLMENT_CTES = """
memberships AS (
    SELECT *, max(start_date) OVER (PARTITION BY person_id, calendar_id, service_type) AS latest
    FROM enrollment
    WHERE service_type IN ('P', 'S') AND person_id IS NOT NULL AND calendar_id IS NOT NULL
),
enrolled AS (
    SELECT * EXCLUDE (latest) FROM memberships WHERE start_date = latest AND end_date IS NULL
)"""

FALLBACK_CTES = f"""
{SUMMARY_CTES}, {ENROLLMENT_CTES},
students AS (
    SELECT student_number, last_name, first_name,
           bool_or(p_school IS NULL) OVER same_number AS lacks_primary,
           bool_or(s_school_id IS NULL) OVER same_number AS lacks_secondary
    FROM reconciled WINDOW same_number AS (PARTITION BY student_number)
),
combinations AS (
    SELECT service_type, person_id, student_number, last_name, first_name, school, absence, day_no,
           row_number() OVER (PARTITION BY fact_no, service_type, last_name, first_name) AS use_no
    FROM (SELECT *, row_number() OVER () AS fact_no FROM daily_absence)
    JOIN enrolled USING (person_id, calendar_id)
    JOIN students USING (student_number)
    WHERE if(service_type = 'P', lacks_primary, lacks_secondary)
),
figures AS (
    SELECT service_type, person_id, student_number, last_name, first_name, school,
           count(*) FILTER (use_no = 1) AS fact_rows, count(*) AS counted_rows,
           sum(absence) FILTER (use_no = 1) AS fact_days, sum(absence) AS counted_days,
           max(day_no) AS last_day_no
    FROM combinations GROUP BY ALL
),
metrics AS (
    SELECT service_type, person_id, student_number, last_name, first_name, school,
           {format_days_sql("counted_days")} AS absent_days,
           {format_integer_sql("last_day_no")} AS days_scheduled,
           {format_percent_sql(_build_percent_sql("last_day_no - counted_days", "last_day_no"))} AS att_rate,
           {format_percent_sql(_build_percent_sql("counted_days", "last_day_no"))} AS absent_pct
    FROM figures
)"""

CURRENT_ENROLLMENT = f"WITH {ENROLLMENT_CTES} SELECT * FROM enrolled"

HIDDEN_OPEN_ENROLLMENTS = f"""
WITH {ENROLLMENT_CTES}
SELECT person_id, calendar_id, service_type, count(*) AS open_rows,
       max(start_date) AS latest_open_start, max(latest) AS latest_start,
       if(latest_open_start IS NULL, 'no_start', 'newer_closed') AS reason
FROM memberships ANTI JOIN enrolled USING (person_id, calendar_id, service_type)
WHERE end_date IS NULL GROUP BY person_id, calendar_id, service_type"""

PRIMARY_FALLBACK_METRICS = f"""
WITH {FALLBACK_CTES}
SELECT * EXCLUDE (service_type, absent_pct) FROM metrics WHERE service_type = 'P'"""

SECONDARY_FALLBACK_METRICS = f"""
WITH {FALLBACK_CTES} SELECT * EXCLUDE (service_type) FROM metrics WHERE service_type = 'S'"""

FALLBACK_FANOUT_AUDIT = f"""
WITH {FALLBACK_CTES}
SELECT * EXCLUDE (last_day_no) REPLACE (
    fact_days::DECIMAL(19, 4) AS fact_days, counted_days::DECIMAL(19, 4) AS counted_days)
FROM figures WHERE counted_rows > fact_rows"""
