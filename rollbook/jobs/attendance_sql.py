"""DuckDB reference queries for ``rollbook.jobs.attendance``."""

from __future__ import annotations

from rollbook.jobs.facts_sql import FACT_CTES
from rollbook.jobs.summary_sql import SUMMARY_CTES

_ENROLLED_ON_DATE = (
    "start_date <= school_date AND (end_date IS NULL OR end_date >= school_date)"
)

ABSENCE_WITHIN_ENROLLMENT = f"""
WITH {FACT_CTES},
judged AS (
    SELECT *, EXISTS (
        FROM enrollment
        WHERE person_id = facts.person_id AND calendar_id = facts.calendar_id AND {_ENROLLED_ON_DATE}
    ) AS inside
    FROM facts
)
SELECT person_id, calendar_id, count(*) FILTER (inside) AS enrolled_days,
       sum(if(inside, absence, 0))::DECIMAL(19, 4) AS absent_days,
       count(*) FILTER (NOT inside) AS outside_days,
       sum(if(inside, 0, absence))::DECIMAL(19, 4) AS outside_absent_days,
       100 - 100 * absent_days::DOUBLE / nullif(enrolled_days, 0) AS att_rate
FROM judged GROUP BY person_id, calendar_id"""

MERGE_ENROLLMENT_SPANS = """
WITH usable AS (
    SELECT *, (person_id, calendar_id, service_type) AS membership FROM enrollment
    WHERE COLUMNS(* EXCLUDE (end_date)) IS NOT NULL AND (end_date < start_date) IS NOT TRUE
),
openings AS (
    SELECT DISTINCT membership, start_date AS span_start FROM usable AS later
    WHERE NOT EXISTS (
        FROM usable
        WHERE membership = later.membership AND start_date < later.start_date
          AND (end_date IS NULL OR end_date >= later.start_date - 1))
)
SELECT person_id, calendar_id, service_type, span_start,
       if(count(end_date) = count(*), max(end_date), NULL) AS span_end, count(*) AS row_count
FROM usable ASOF JOIN openings
  ON usable.membership = openings.membership AND start_date >= span_start
GROUP BY person_id, calendar_id, service_type, span_start"""

MISSING_DAILY_RECORDS = f"""
SELECT person_id, calendar_id, school_date
FROM enrollment
JOIN (SELECT DISTINCT calendar_id, school_date FROM daily_absence) USING (calendar_id)
WHERE person_id IS NOT NULL AND {_ENROLLED_ON_DATE}
EXCEPT
SELECT person_id, calendar_id, school_date FROM daily_absence"""

ABSENCE_STREAKS = f"""
WITH RECURSIVE {FACT_CTES},
missed AS (SELECT * FROM facts WHERE absence = 1),
walked AS (
    SELECT *, day_no AS first_day_no FROM missed
    WHERE (person_id, calendar_id, day_no - 1)
          NOT IN (SELECT (person_id, calendar_id, day_no) FROM missed)
    UNION ALL
    SELECT missed.*, first_day_no FROM walked JOIN missed USING (person_id, calendar_id)
    WHERE missed.day_no - 1 = walked.day_no
),
ends AS (SELECT person_id, calendar_id, max(day_no) AS last_day_no FROM facts GROUP BY ALL)
SELECT person_id, calendar_id, first_day_no, count(*) AS streak_days,
       min(school_date) AS first_date, max(school_date) AS last_date,
       max(day_no) = max(last_day_no) AS ongoing
FROM walked JOIN ends USING (person_id, calendar_id) GROUP BY ALL HAVING streak_days >= 3"""

SCHOOL_ATTENDANCE_ROLLUP = f"""
WITH {FACT_CTES},
per_person AS (
    SELECT CASE grouping(school_level, school_id)
               WHEN 0 THEN 'school' WHEN 1 THEN 'level' ELSE 'district' END AS scope,
           school_level, school_id, count(*) AS days, sum(absence) AS missed
    FROM facts LEFT JOIN school_calendar USING (calendar_id)
    GROUP BY person_id, ROLLUP (school_level, school_id)
)
SELECT scope, school_level, school_id, count(*) AS students,
       count(*) FILTER (missed * 10 >= days) AS chronic_students,
       sum(days)::BIGINT AS days_recorded, sum(missed)::DECIMAL(19, 4) AS absent_days,
       100 - 100 * absent_days::DOUBLE / days_recorded AS att_rate
FROM per_person GROUP BY scope, school_level, school_id"""

TOP_ABSENT_PER_SCHOOL = f"""
WITH {FACT_CTES}
SELECT school_id,
       (rank() OVER (PARTITION BY school_id ORDER BY sum(absence) DESC, person_id))::INT AS place,
       person_id, sum(absence)::DECIMAL(19, 4) AS absent_days, count(*) AS days_recorded
FROM facts JOIN school_calendar USING (calendar_id) WHERE school_id IS NOT NULL
GROUP BY school_id, person_id HAVING sum(absence) > 0 QUALIFY place <= 10"""

SUMMARY_DAILY_MISMATCHES = f"""
WITH {FACT_CTES}, {SUMMARY_CTES},
claims AS (
    SELECT student_number, 'primary' AS slot, p_school AS school, p_absent_days AS summary_days
    FROM extracted
    UNION SELECT student_number, 'secondary', s_school, s_absent_days FROM extracted
),
reported AS (
    SELECT student_number, school, sum(absence)::DECIMAL(19, 4) AS daily_days
    FROM facts GROUP BY ALL
)
SELECT *, (summary_days - daily_days)::DECIMAL(19, 4) AS difference
FROM (FROM claims WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN reported USING (student_number, school)
WHERE daily_days IS NULL OR abs(difference) > 0.5"""
