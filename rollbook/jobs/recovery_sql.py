"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.recovery``."""

from __future__ import annotations

from rollbook.jobs.sync_sql import COLUMNS, SYNC_CTES, build_sync_ctes

SYNC_ATTENDANCE_RERUN = f"""
WITH {SYNC_CTES}, {build_sync_ctes("synced", "again", "TIMESTAMP '2024-11-01 10:15:00'")}
SELECT if(synced.row_key IS NULL, 'insert', 'update') AS action, again.person_id,
       again.attribute_id, synced.value AS old_value, again.value AS new_value, again.updated_at
FROM again LEFT JOIN synced ON synced.row_key = again.row_key
WHERE (again.value, again.updated_at) IS DISTINCT FROM (synced.value, synced.updated_at)"""

ROLLBACK_SYNC = f"""
WITH {SYNC_CTES}
SELECT {COLUMNS} FROM attribute_value WHERE attribute_id IN (4122, 4127)
UNION ALL
SELECT {COLUMNS} FROM synced WHERE (attribute_id IN (4122, 4127)) IS NOT TRUE"""
