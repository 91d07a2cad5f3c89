"""DuckDB reference SQL for the final results of ``rollbook.streaming.extracts``."""

from __future__ import annotations

from rollbook.jobs.history_sql import HISTORY_CTES
from rollbook.jobs.summary_sql import PEOPLE_CTES, build_reconciliation_ctes

_LATEST_ROWS_SQL = """
SELECT * FROM summary_history
WHERE student_number IS NOT NULL AND coalesce(p_school_id, s_school_id) IS NOT NULL
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY student_number)"""

STREAM_RECONCILE_STUDENTS = (
    f"WITH {build_reconciliation_ctes(_LATEST_ROWS_SQL)} SELECT * FROM reconciled"
)

STREAM_SUMMARY_SYNC = f"""
WITH {HISTORY_CTES}, {PEOPLE_CTES}
SELECT DISTINCT ON (person_id, attribute_id) person_id, attribute_id, value, extract_date
FROM summary_texts JOIN people USING (student_number) WHERE value IS NOT NULL
ORDER BY extract_date DESC, value"""
