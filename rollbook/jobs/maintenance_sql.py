"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.maintenance``."""

from __future__ import annotations

from rollbook.jobs.summary_sql import PEOPLE_CTES


def build_cleanup_ctes(table_name: str) -> str:
    """Build CTEs that tag rows of ``table_name`` with a deletion ``reason``. Requires ``PEOPLE_CTES``."""
    return f"""
described AS (
    SELECT stored.*, name AS attribute, owner_id, last_name, first_name,
           attribute_group IS NOT DISTINCT FROM 'attendance' AS in_scope,
           count(*) OVER (PARTITION BY stored.person_id, stored.attribute_id) AS att_count,
           in_scope AND att_count > 1 AND people.person_id IS NOT NULL AS is_candidate
    FROM {table_name} AS stored
    LEFT JOIN attribute_def ON attribute_def.attribute_id = stored.attribute_id
    LEFT JOIN people ON people.person_id = stored.person_id
),
judged AS (
    SELECT *, CASE WHEN is_candidate AND owner_id || attribute || value IS NOT NULL THEN
                  min(custom_id) OVER (PARTITION BY is_candidate, owner_id, attribute, value)
              END AS kept_id,
           CASE WHEN in_scope AND value IS NULL THEN 'null_value'
                WHEN kept_id < custom_id THEN 'duplicate' END AS reason
    FROM described
)"""


_CLEANUP_WITH_CLAUSE = f"WITH {PEOPLE_CTES}, {build_cleanup_ctes('attribute_value')}"
_SELECT_ROWS = "SELECT custom_id, person_id, attribute_id, value, updated_at, district_id FROM judged"

AUDIT_DUPLICATE_ATTRIBUTES = f"""{_CLEANUP_WITH_CLAUSE}
SELECT DISTINCT person_id, attribute_id, att_count FROM judged WHERE in_scope AND att_count > 1"""

DUPLICATE_ATTRIBUTE_DETAILS = f"""{_CLEANUP_WITH_CLAUSE}
SELECT owner_id AS person_id, last_name, first_name, custom_id, attribute, value, att_count
FROM judged WHERE is_candidate"""

PREVIEW_CLEANUP_DELETES = f"""{_CLEANUP_WITH_CLAUSE}
SELECT custom_id, person_id, attribute_id, value, reason, kept_id
FROM judged WHERE reason IS NOT NULL"""

DELETE_DUPLICATE_ATTRIBUTES = (
    f"{_CLEANUP_WITH_CLAUSE} {_SELECT_ROWS} WHERE reason IS DISTINCT FROM 'duplicate'"
)
PURGE_NULL_ATTRIBUTES = (
    f"{_CLEANUP_WITH_CLAUSE} {_SELECT_ROWS} WHERE reason IS DISTINCT FROM 'null_value'"
)
CLEAN_ATTRIBUTE_STORE = f"{_CLEANUP_WITH_CLAUSE} {_SELECT_ROWS} WHERE reason IS NULL"

KEEP_LATEST_ATTRIBUTE = f"""{_CLEANUP_WITH_CLAUSE} {_SELECT_ROWS}
QUALIFY NOT in_scope OR person_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY person_id, attribute_id ORDER BY value IS NULL, updated_at DESC, custom_id)"""
