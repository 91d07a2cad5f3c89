"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.history``."""

from __future__ import annotations

from rollbook.jobs.summary_sql import (
    PEOPLE_CTES,
    CURRENT_EXTRACT,
    build_reconciliation_ctes,
)

HISTORY_CTES = build_reconciliation_ctes("FROM summary_history")

_PREVIOUS_AND_CURRENT_EXTRACTS = f"""
{CURRENT_EXTRACT} UNION ALL BY NAME
FROM summary_history WHERE extract_date = (SELECT max(extract_date) FROM summary_history)"""

SUMMARY_EXTRACT_CHANGES = f"""
WITH {build_reconciliation_ctes(_PREVIOUS_AND_CURRENT_EXTRACTS)},
compared AS (
    SELECT student_number, attribute_id,
           min(value) FILTER (extract_date < DATE '9999-12-31') AS old_value,
           min(value) FILTER (extract_date = DATE '9999-12-31') AS new_value
    FROM summary_texts WHERE student_number IS NOT NULL GROUP BY ALL
)
SELECT student_number, attribute_id,
       if(old_value IS NULL, 'added', if(new_value IS NULL, 'removed', 'changed')) AS change,
       old_value, new_value
FROM compared WHERE old_value IS DISTINCT FROM new_value"""

ATTRIBUTE_HISTORY = f"""
WITH {HISTORY_CTES},
observed AS (
    SELECT student_number, attribute_id, extract_date, min(value) AS value
    FROM summary_texts WHERE student_number IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *,
           rank() OVER (PARTITION BY student_number, attribute_id ORDER BY extract_date)
           - rank() OVER (PARTITION BY student_number, attribute_id, value ORDER BY extract_date)
           AS run
    FROM observed
)
SELECT student_number, attribute_id, value, min(extract_date) AS valid_from,
       lead(min(extract_date)) OVER (
           PARTITION BY student_number, attribute_id ORDER BY min(extract_date)) AS valid_to,
       count(*) AS observations
FROM numbered GROUP BY student_number, attribute_id, value, run"""

REPLAY_SUMMARY_EXTRACTS = f"""
WITH RECURSIVE {HISTORY_CTES}, {PEOPLE_CTES},
days AS (
    SELECT extract_date, rank() OVER (ORDER BY extract_date) AS step,
           extract_date + TIME '07:00:00' AS stamp
    FROM summary_history GROUP BY extract_date
),
offers AS (
    SELECT step, stamp, person_id, owner_id, attribute_id, value
    FROM (
        FROM summary_texts WHERE value IS NOT NULL
        UNION SELECT student_number, extract_date, 4132, '1' FROM summary_texts
    ) JOIN people USING (student_number) JOIN days USING (extract_date)
),
states AS (
    -- A row that is not real keeps the recursion going while the table is empty.
    (SELECT *, true AS is_real, 1::BIGINT AS step FROM attribute_value
     UNION ALL BY NAME SELECT false AS is_real, 1::BIGINT AS step)
    UNION ALL (
        SELECT custom_id, states.person_id, states.attribute_id,
               coalesce(choice, states.value), if(choice IS NULL, updated_at, days.stamp),
               district_id, is_real, states.step + 1
        FROM states JOIN days USING (step), LATERAL (
            SELECT min(value) AS choice FROM offers
            WHERE step = states.step AND person_id = states.person_id AND attribute_id <> 4132
              AND attribute_id = states.attribute_id AND value <> coalesce(states.value, ''))
        UNION ALL
        SELECT DISTINCT NULL, owner_id, attribute_id, value, stamp, (FROM district), true, step + 1
        FROM offers SEMI JOIN states AS reached USING (step)
        ANTI JOIN states USING (step, person_id, attribute_id))
)
SELECT * EXCLUDE (is_real, step) FROM states
WHERE is_real AND step = (SELECT count(*) + 1 FROM days)"""
