"""Formatters for the numbers and dates shown in letters.

A formatter takes a column name and returns a string column, preserving nulls. All arithmetic uses
decimals, because a floating-point rounding error would be printed on a letter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Formatter = Callable[[str], Column]

OVERFLOW_MARKER = "*"


def as_text(column: str) -> Column:
    """Cast a string or integer column to string, with no width limit."""
    return F.expr(f"CAST(`{column}` AS STRING)")


def format_integer(column: str, width: int = 3) -> Column:
    """Format an integer, returning ``*`` if it exceeds ``width`` characters including the sign."""
    string_expr = f"CAST(`{column}` AS STRING)"
    return F.expr(
        f"IF(length({string_expr}) > {width}, '{OVERFLOW_MARKER}', {string_expr})"
    )


def format_decimal(column: str, precision: int = 6) -> Column:
    """Format to two decimal places (HALF_UP), or null if that exceeds ``precision`` digits."""
    return F.expr(f"CAST(try_cast(`{column}` AS DECIMAL({precision}, 2)) AS STRING)")


def format_percent(column: str, width: int = 6) -> Column:
    """Format a ratio such as 0.12345 as ``12.35%``, or null if the number exceeds ``width``."""
    percent_expr = f"CAST(try_cast(`{column}` * 100 AS DECIMAL({width}, 2)) AS STRING)"
    return F.expr(f"IF(length({percent_expr}) <= {width}, {percent_expr} || '%', NULL)")


def format_date(column: str) -> Column:
    """Format a date as ``MM/dd/yyyy``, e.g. ``03/07/2024``."""
    return F.date_format(column, "MM/dd/yyyy")


def constant_formatter(text: str) -> Formatter:
    """Build a formatter that ignores its column and returns ``text`` for every row."""
    return lambda _column: F.lit(text)
