"""Validate and deduplicate the raw daily feed into one fact per person, calendar and school day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import first_per_key

ATTENDEE_KEY = ["person_id", "calendar_id"]
FACT_KEY = [*ATTENDEE_KEY, "day_no"]

# Maps each rejection reason to the condition that a valid row must satisfy.
_VALIDATION_RULES = {
    "no_person": "person_id IS NOT NULL",
    "no_calendar": "calendar_id IS NOT NULL",
    "no_date": "school_date IS NOT NULL",
    "bad_day_no": "day_no >= 1",
    "bad_absence": "absence >= 0 AND absence <= 1",
}
_IS_VALID = " AND ".join(_VALIDATION_RULES.values())

# Sort order for deduplication. The text columns only break ties between rows with equal measures,
# so dropping them does not change any measure.
_PRECEDENCE_DESC = ["loaded_at", "absence"]
_TIE_BREAKERS_ASC = ["school_date", "student_number", "school"]


def get_valid_rows(daily: DataFrame) -> DataFrame:
    return daily.filter(_IS_VALID)


def get_invalid_rows(daily: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the first failed rule as ``reason``."""
    when_clauses = " ".join(
        f"WHEN ({c}) IS NOT TRUE THEN '{name}'" for name, c in _VALIDATION_RULES.items()
    )
    return daily.filter(f"({_IS_VALID}) IS NOT TRUE").selectExpr(
        "*", f"CASE {when_clauses} END AS reason"
    )


def deduplicate_facts(daily: DataFrame) -> DataFrame:
    """Return the latest valid row per ``FACT_KEY``. An invalid row never replaces a valid one."""
    return first_per_key(
        get_valid_rows(daily), FACT_KEY, get_dedup_order(daily.columns)
    )


def deduplicate_fact_measures(daily: DataFrame) -> DataFrame:
    """Run ``deduplicate_facts`` without the text columns, to avoid reading or shuffling them."""
    return deduplicate_facts(daily.drop("student_number", "school"))


def get_dedup_order(columns: Sequence[str]) -> list[Column]:
    """Return the sort order for a fact's versions, with the version to keep first."""
    return [
        *map(F.desc, _PRECEDENCE_DESC),
        *map(F.asc_nulls_last, _tie_breakers(columns)),
    ]


def _tie_breakers(columns: Sequence[str]) -> list[str]:
    return [name for name in _TIE_BREAKERS_ASC if name in columns]
