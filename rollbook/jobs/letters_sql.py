"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.letters``."""

from __future__ import annotations

_FIELD_ATTRIBUTE_IDS = {
    "p_school": 4134,
    "p_school_id": 4130,
    "p_nine_date": 4125,
    "p_pct": 4122,
    "p_absent_days": 4123,
    "p_sched_days": 4124,
    "s_school": 4539,
    "s_school_id": 4131,
    "s_nine_date": 4126,
    "s_pct": 4127,
    "s_absent_days": 4128,
    "s_sched_days": 4129,
    "current_term": 4132,
}
_LATEST_VALUE_COLUMNS = ", ".join(
    f"first(value ORDER BY updated_at DESC, custom_id) FILTER (attribute_id = {attribute_id}) AS {field_name}"
    for field_name, attribute_id in _FIELD_ATTRIBUTE_IDS.items()
)

LETTER_FIELDS_WIDE = f"""
SELECT stored.person_id, student_number, last_name, first_name, {_LATEST_VALUE_COLUMNS}
FROM attribute_value AS stored
LEFT JOIN person ON person.person_id = stored.person_id
LEFT JOIN person_identity ON identity_id = current_identity_id
WHERE stored.person_id IS NOT NULL AND value IS NOT NULL
  AND attribute_id IN {tuple(_FIELD_ATTRIBUTE_IDS.values())}
GROUP BY ALL"""

EXPORT_LETTER_FILES = f"""
SELECT person_id, student_number, last_name, first_name, p_school_id, p_school, p_nine_date, p_pct,
       p_absent_days
FROM ({LETTER_FIELDS_WIDE})
WHERE student_number IS NOT NULL AND p_school_id SIMILAR TO '[0-9]{{1,3}}'
  AND p_absent_days SIMILAR TO '[0-9]{{1,4}}[.][0-9][0-9]'
  AND try_cast(p_absent_days AS DECIMAL(6, 2)) >= 9"""

PARSE_ATTRIBUTE_VALUES = """
WITH judged AS (
    SELECT *, try_strptime(value, '%m/%d/%Y')::DATE AS day,
           CASE WHEN attribute_id IN (4125, 4126)
                THEN value SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4}'
                     AND year(day) BETWEEN 1900 AND 2099
                WHEN attribute_id IN (4122, 4127) THEN value SIMILAR TO '-?[0-9]{1,3}[.][0-9]{2}%'
                WHEN attribute_id IN (4123, 4128) THEN value SIMILAR TO '-?[0-9]{1,4}[.][0-9]{2}'
                ELSE value SIMILAR TO '-?[0-9]{1,10}' END AS well_formed
    FROM attribute_value WHERE attribute_id BETWEEN 4122 AND 4131
)
SELECT custom_id, attribute_id, value,
       CASE WHEN well_formed THEN 'ok' WHEN value <> '' THEN 'malformed' ELSE 'missing' END
           AS status,
       if(well_formed, try_cast(rtrim(value, '%') AS DECIMAL(12, 2)), NULL) AS number_value,
       if(well_formed, day, NULL) AS date_value
FROM judged"""

ATTRIBUTE_COVERAGE = """
WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY attribute_id, person_id) AS copies
    FROM attribute_value WHERE attribute_id IS NOT NULL
)
SELECT attribute_id, name, attribute_group, count(custom_id) AS row_count,
       count(DISTINCT person_id) AS person_count,
       count(DISTINCT person_id) FILTER (copies > 1) AS repeated_people,
       count(custom_id) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       max(updated_at) AS last_updated
FROM attribute_def FULL JOIN stored USING (attribute_id) GROUP BY ALL"""
