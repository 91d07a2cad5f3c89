"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.identity``."""

from __future__ import annotations

from rollbook.jobs.summary_sql import PEOPLE_CTES, SUMMARY_CTES

LINK_PERSON_RECORDS = f"""
WITH RECURSIVE {PEOPLE_CTES},
owned AS (SELECT person_id, owner_id FROM people WHERE owner_id IN (SELECT person_id FROM person)),
ties AS (
    SELECT one.person_id, other.person_id AS other_id
    FROM person AS one JOIN person AS other USING (student_number)
    UNION FROM owned
    UNION SELECT owner_id, person_id FROM owned
),
reached AS (
    SELECT person_id, person_id AS other_id FROM person
    UNION
    SELECT reached.person_id, ties.other_id
    FROM reached JOIN ties ON ties.person_id = reached.other_id
)
SELECT person_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

# DuckDB's built-in edit distance counts bytes, so check for a single edit explicitly on code points.
MATCH_UNKNOWN_STUDENTS = f"""
WITH {SUMMARY_CTES}, {PEOPLE_CTES},
strangers AS (
    SELECT DISTINCT student_number, last_name, first_name
    FROM extracted ANTI JOIN person USING (student_number)
    WHERE student_number || last_name || first_name IS NOT NULL
),
met AS (
    SELECT strangers.*, person_id, lower(trim(strangers.last_name, ' ')) AS a,
           lower(trim(people.last_name, ' ')) AS b
    FROM strangers JOIN people
      ON lower(trim(strangers.first_name, ' ')) = lower(trim(people.first_name, ' '))
),
candidates AS (
    SELECT *, (a <> b)::INT AS edits FROM met
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (
            substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1))
            OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(least(length(a), length(b)) + 1)])
)
SELECT student_number, last_name, first_name,
       first(person_id ORDER BY edits, person_id) AS person_id, min(edits) AS edits,
       count(person_id) AS candidate_count
FROM strangers LEFT JOIN candidates USING (student_number, last_name, first_name)
GROUP BY student_number, last_name, first_name"""
