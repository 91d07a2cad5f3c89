"""DuckDB SQL equivalents of the jobs in ``rollbook.jobs.sync``, applying the passes sequentially.

Between passes, every row (including new ones) carries a stable ``row_key`` and the name of the
pass that last inserted or updated it.
"""

from __future__ import annotations

from rollbook.jobs.fallback_sql import ENROLLMENT_CTES, FALLBACK_CTES
from rollbook.jobs.maintenance_sql import build_cleanup_ctes
from rollbook.jobs.summary_sql import PEOPLE_CTES
from rollbook.sources.schemas import STORE_COLUMNS

COLUMNS = ", ".join(STORE_COLUMNS)
AUDIT_TIMESTAMP = "TIMESTAMP '2024-10-31 10:16:00'"

INITIAL_STATE_CTES = """
at_start AS (
    SELECT *, custom_id::VARCHAR AS row_key, NULL::VARCHAR AS inserted_in,
           NULL::VARCHAR AS updated_in
    FROM attribute_value
)"""

INCOMING_VALUE_CTES = f"""
{FALLBACK_CTES}, {PEOPLE_CTES}, {INITIAL_STATE_CTES},
texts AS (
    SELECT student_number, attribute_id, value, 'summary' AS sync_pass FROM summary_texts
    UNION ALL
    SELECT student_number,
           unnest(if(service_type = 'P', [4134, 4122, 4123, 4124], [4539, 4127, 4128, 4129])),
           unnest([school, att_rate, absent_days, days_scheduled]),
           if(service_type = 'P', 'primary', 'secondary')
    FROM metrics
),
incoming AS (
    SELECT * FROM texts WHERE value IS NOT NULL
    UNION SELECT student_number, 4132, '1', sync_pass FROM texts
),
offers AS (
    SELECT sync_pass, person_id, owner_id, attribute_id, value
    FROM incoming JOIN people USING (student_number)
)"""


def build_pass_ctes(
    input_cte: str, output_cte: str, sync_pass: str, stamp: str = AUDIT_TIMESTAMP
) -> str:
    """Build CTEs that apply one pass to ``input_cte`` as ``output_cte``. Attribute 4132 is insert-only."""
    return f"""
{output_cte}_choices AS (
    SELECT *, (SELECT min(value) FROM offers
               WHERE sync_pass = '{sync_pass}' AND person_id = stored.person_id
                 AND attribute_id = stored.attribute_id AND attribute_id <> 4132
                 AND value <> coalesce(stored.value, '')) AS choice
    FROM {input_cte} AS stored
),
{output_cte} AS MATERIALIZED (
    SELECT * EXCLUDE (choice) FROM {output_cte}_choices WHERE choice IS NULL
    UNION ALL
    SELECT * EXCLUDE (choice)
             REPLACE (choice AS value, {stamp} AS updated_at, '{output_cte}' AS updated_in)
    FROM {output_cte}_choices WHERE choice IS NOT NULL
    UNION ALL
    SELECT DISTINCT NULL, owner_id, attribute_id, value, {stamp}, (FROM district),
           concat_ws('/', '{output_cte}', owner_id, attribute_id, value), '{output_cte}', NULL
    FROM offers ANTI JOIN {input_cte} USING (person_id, attribute_id) WHERE sync_pass = '{sync_pass}'
)"""


def build_sync_ctes(
    input_cte: str, output_cte: str, stamp: str = AUDIT_TIMESTAMP
) -> str:
    """Build CTEs for all three passes, with intermediates ``<output_cte>_1`` and ``<output_cte>_2``."""
    cte_names = [input_cte, f"{output_cte}_1", f"{output_cte}_2", output_cte]
    passes = zip(cte_names, cte_names[1:], ["summary", "primary", "secondary"])
    return ", ".join(build_pass_ctes(*pass_args, stamp) for pass_args in passes)


def _build_single_pass_sql(sync_pass: str) -> str:
    pass_ctes = build_pass_ctes("at_start", "synced", sync_pass)
    return f"WITH {INCOMING_VALUE_CTES}, {pass_ctes}"


SYNC_CTES = f"{INCOMING_VALUE_CTES}, {build_sync_ctes('at_start', 'synced')}"

SYNC_ATTENDANCE = f"WITH {SYNC_CTES} SELECT {COLUMNS} FROM synced"
SYNC_SUMMARY_ATTRIBUTES = (
    f"{_build_single_pass_sql('summary')} SELECT {COLUMNS} FROM synced"
)
SYNC_PRIMARY_FALLBACK = (
    f"{_build_single_pass_sql('primary')} SELECT {COLUMNS} FROM synced"
)
SYNC_SECONDARY_FALLBACK = (
    f"{_build_single_pass_sql('secondary')} SELECT {COLUMNS} FROM synced"
)

UPDATE_CHANGED_ATTRIBUTES = f"""{_build_single_pass_sql("summary")}
SELECT custom_id, person_id, attribute_id, value AS old_value, choice AS value,
       {AUDIT_TIMESTAMP} AS updated_at
FROM synced_choices WHERE choice IS NOT NULL"""

SYNC_THEN_CLEAN = f"""
WITH {SYNC_CTES},
numbered AS (
    SELECT * REPLACE (
               row_number() OVER (ORDER BY custom_id, person_id, attribute_id) AS custom_id),
           custom_id AS stored_id
    FROM synced
),
{build_cleanup_ctes("numbered")}
SELECT stored_id AS {COLUMNS} FROM judged WHERE reason IS NULL"""

SYNC_ENROLLMENT_ATTRIBUTES = f"""
WITH {ENROLLMENT_CTES}, {INITIAL_STATE_CTES},
home AS (
    SELECT DISTINCT ON (person_id) * FROM enrolled WHERE service_type = 'P'
    ORDER BY start_date DESC, calendar_id
),
offers AS (
    SELECT 'enrollment' AS sync_pass, person_id, person_id AS owner_id,
           unnest([5001, 5002]) AS attribute_id,
           unnest([calendar_id::VARCHAR, strftime(start_date, '%m/%d/%Y')]) AS value
    FROM home
),
{build_pass_ctes("at_start", "synced", "enrollment")}
SELECT {COLUMNS} FROM synced WHERE attribute_id IN (5001, 5002)"""
