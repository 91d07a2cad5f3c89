"""DuckDB reference queries for ``rollbook.jobs.facts``."""

from __future__ import annotations


def _build_latest_facts_sql(condition: str = "true") -> str:
    return f"""
SELECT DISTINCT ON (person_id, calendar_id, day_no) * FROM daily_absence
WHERE person_id IS NOT NULL AND calendar_id IS NOT NULL AND school_date IS NOT NULL
  AND day_no > 0 AND absence BETWEEN 0 AND 1 AND {condition}
ORDER BY loaded_at DESC, absence DESC, school_date, student_number, school"""


LAND_DAILY_FACTS = _build_latest_facts_sql()
FACT_CTES = f"facts AS ({LAND_DAILY_FACTS})"

UPSERT_ABSENCE_TOTALS = f"""
WITH {FACT_CTES}, opening AS ({_build_latest_facts_sql("loaded_at < TIMESTAMP '2024-10-01'")})
SELECT person_id, calendar_id, count(*) AS days_recorded,
       sum(absence)::DECIMAL(19, 4) AS absent_days, max(day_no) AS last_day_no,
       (SELECT sum(absence)::DECIMAL(19, 4) FROM opening
        WHERE person_id = facts.person_id AND calendar_id = facts.calendar_id
       ) AS opening_absent_days
FROM facts GROUP BY person_id, calendar_id"""
