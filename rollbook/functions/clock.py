"""Audit timestamps. Values are naive local times, unaffected by the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The attribute table has minute precision and rounds up at or above this threshold.
ROUND_UP_THRESHOLD = timedelta(seconds=29, milliseconds=999)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock time as ``timestamp``."""
    return F.expr(f"TIMESTAMP_NTZ'{timestamp.replace(tzinfo=None).isoformat()}'")


def audit_timestamp(run_time: datetime) -> Column:
    """Return the ``updated_at`` value for rows written by a run, rounded to the minute."""
    shifted_time = run_time + (timedelta(minutes=1) - ROUND_UP_THRESHOLD)
    return timestamp_ntz_literal(shifted_time.replace(second=0, microsecond=0))
