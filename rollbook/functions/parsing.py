"""Parsers for the strings produced by the letter formatters.

A parser takes the name of a string column and returns null unless the entire value matches the
expected format. Only ASCII digits are accepted, and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Parser = Callable[[str], Column]

NUMBER_TYPE = "decimal(12,2)"


def matches(column: str, pattern: str) -> Column:
    """Check for a full regex match. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return F.col(column).rlike(rf"\A(?:{pattern})\z")


def parse_integer(column: str) -> Column:
    return _parse_number(column, r"(-?[0-9]{1,10})")


def parse_decimal(column: str) -> Column:
    return _parse_number(column, r"(-?[0-9]{1,4}\.[0-9]{2})")


def parse_percent(column: str) -> Column:
    """Parse a percentage without rescaling it: ``6.25%`` becomes 6.25."""
    return _parse_number(column, r"(-?[0-9]{1,3}\.[0-9]{2})%")


def parse_date(column: str) -> Column:
    """Parse a valid ``MM/dd/yyyy`` date with a year from 1900 to 2099."""
    iso_date = F.regexp_replace(column, "(..)/(..)/(....)", "$3-$1-$2")
    return F.when(
        matches(column, "[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}"), iso_date.try_cast("date")
    )


def _parse_number(column: str, pattern: str) -> Column:
    return F.when(matches(column, pattern), F.regexp_extract(column, pattern, 1)).cast(
        NUMBER_TYPE
    )
