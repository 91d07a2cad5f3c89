"""DuckDB SQL equivalent of the job in ``rollbook.jobs.terms``."""

from __future__ import annotations

from rollbook.jobs.sync_sql import AUDIT_TIMESTAMP

CLOSE_TERM = f"""
WITH archived AS (
    FROM attribute_value WHERE attribute_id BETWEEN 4122 AND 4132 OR attribute_id IN (4134, 4539)
)
SELECT 'archive' AS place, * FROM archived
UNION ALL
SELECT 'live', * FROM attribute_value ANTI JOIN archived USING (custom_id)
UNION ALL
SELECT 'live', * REPLACE (
    if(archived.value = '1', '2', archived.value) AS value,
    if(archived.value = '1', {AUDIT_TIMESTAMP}, updated_at) AS updated_at)
FROM archived WHERE attribute_id = 4132"""
