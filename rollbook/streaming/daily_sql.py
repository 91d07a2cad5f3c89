"""DuckDB reference SQL for the final results of ``rollbook.streaming.daily``."""

from __future__ import annotations

from rollbook.jobs.facts_sql import FACT_CTES
from rollbook.jobs.fallback_sql import FALLBACK_CTES

STREAM_DAILY_DEDUP = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM daily_absence"

STREAM_SCHOOL_WEEKLY_ABSENCE = """
SELECT calendar_id, date_trunc('week', school_date)::DATE AS week_start,
       count(*) FILTER (NOT late) AS fact_rows,
       sum(if(late, 0, absence))::DECIMAL(19, 4) AS absent_days,
       count(*) FILTER (late) AS late_rows
FROM (SELECT *, loaded_at::DATE - school_date > 7 AS late FROM daily_absence)
WHERE calendar_id IS NOT NULL AND school_date IS NOT NULL AND absence BETWEEN 0 AND 1
GROUP BY ALL"""

STREAM_ABSENCE_ALERTS = f"""
WITH {FACT_CTES},
running AS (
    SELECT *, sum(absence) OVER (PARTITION BY person_id, calendar_id ORDER BY day_no) AS total
    FROM facts
)
SELECT DISTINCT ON (person_id, calendar_id, threshold)
       person_id, calendar_id, threshold, day_no, school_date, total::DECIMAL(19, 4) AS absent_days
FROM running JOIN (SELECT unnest([3, 6, 9]) AS threshold) ON total >= threshold
ORDER BY day_no"""

STREAM_FALLBACK_METRICS = (
    f"WITH {FALLBACK_CTES} SELECT * EXCLUDE (absent_pct) FROM metrics"
)
