"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.sync_review``."""

from __future__ import annotations

from rollbook.jobs.sync_sql import INCOMING_VALUE_CTES, SYNC_CTES, SYNC_THEN_CLEAN

PREVIEW_SYNC_CHANGES = f"""
WITH {SYNC_CTES}
SELECT if(custom_id IS NULL, 'insert', 'update') AS action, custom_id, synced.person_id,
       synced.attribute_id, last_name, first_name, stored.value AS old_value,
       synced.value AS new_value
FROM synced
LEFT JOIN attribute_value AS stored USING (custom_id)
LEFT JOIN people ON people.person_id = synced.person_id
WHERE (synced.value, synced.updated_at) IS DISTINCT FROM (stored.value, stored.updated_at)"""

PREVIEW_NIGHTLY_CHANGES = f"""
WITH cleaned AS ({SYNC_THEN_CLEAN})
SELECT if(custom_id IS NULL, 'insert', 'update') AS action, custom_id, cleaned.person_id,
       cleaned.attribute_id, stored.value AS old_value, cleaned.value AS new_value
FROM cleaned LEFT JOIN attribute_value AS stored USING (custom_id)
WHERE (cleaned.value, cleaned.updated_at) IS DISTINCT FROM (stored.value, stored.updated_at)
UNION ALL
SELECT 'delete', custom_id, person_id, attribute_id, value, NULL
FROM attribute_value ANTI JOIN cleaned USING (custom_id)"""

SYNC_RUN_REPORT = f"""
WITH {SYNC_CTES},
mapped AS (
    SELECT 'summary' AS sync_pass, unnest(range(4122, 4133) || [4134, 4539]) AS attribute_id
    UNION ALL SELECT 'primary', unnest([4122, 4123, 4124, 4132, 4134])
    UNION ALL SELECT 'secondary', unnest([4127, 4128, 4129, 4132, 4539])
),
states AS (
    SELECT *, 'summary' AS sync_pass, 'synced_1' AS state FROM synced_1
    UNION ALL SELECT *, 'primary', 'synced_2' FROM synced_2
    UNION ALL SELECT *, 'secondary', 'synced' FROM synced
),
written AS (
    SELECT sync_pass, attribute_id, count(*) FILTER (updated_in = state) AS updated,
           count(*) FILTER (inserted_in = state) AS inserted
    FROM states GROUP BY ALL
),
reached AS (
    SELECT sync_pass, attribute_id, count(DISTINCT person_id) AS offered FROM offers GROUP BY ALL
)
SELECT sync_pass, attribute_id, coalesce(offered, 0) AS people_offered,
       coalesce(updated, 0) AS rows_updated, coalesce(inserted, 0) AS rows_inserted
FROM mapped
LEFT JOIN reached USING (sync_pass, attribute_id)
LEFT JOIN written USING (sync_pass, attribute_id)"""

FALLBACK_ATTRIBUTES = (
    f"WITH {INCOMING_VALUE_CTES} SELECT * FROM incoming WHERE sync_pass <> 'summary'"
)

AMBIGUOUS_INCOMING_VALUES = f"""
WITH {INCOMING_VALUE_CTES}
SELECT sync_pass, person_id, attribute_id, count(DISTINCT value) AS value_count,
       min(value) AS smallest_value, max(value) AS largest_value
FROM offers GROUP BY ALL HAVING value_count > 1"""

STALE_ATTRIBUTES = f"""
WITH {INCOMING_VALUE_CTES}
SELECT custom_id, person_id, attribute_id, value,
       (DATE '2024-10-31' - updated_at::DATE)::INTEGER AS age_days
FROM attribute_value ANTI JOIN offers USING (person_id, attribute_id)
WHERE value IS NOT NULL AND (attribute_id BETWEEN 4122 AND 4131 OR attribute_id IN (4134, 4539))"""

FALLBACK_OVERWRITES = f"""
WITH {INCOMING_VALUE_CTES}
SELECT DISTINCT student_number, attribute_id, earlier.value AS summary_value,
       later.value AS fallback_value
FROM incoming AS earlier JOIN incoming AS later USING (student_number, attribute_id)
WHERE earlier.sync_pass = 'summary' AND later.sync_pass <> 'summary'
  AND earlier.value <> later.value"""
