"""Collation and normalization helpers for string comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

EXACT = "UTF8_BINARY"
IGNORE_CASE = "UTF8_LCASE_RTRIM"

# The collation treats σ and ς as equal, while lowercasing keeps them distinct. This only matters
# when a string uses the form that Unicode's Final_Sigma rule would not produce. A noncharacter
# sentinel is appended to each such sigma for as long as the column uses the collation.
_SENTINEL = "\ufdd0"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]"
_CASE_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:·’" + _SENTINEL + "]{0,8}"
_AT_WORD_END = f"(?<={_CASED}{_CASE_IGNORABLE}.)(?!{_CASE_IGNORABLE}{_CASED})"
_MISPLACED_SIGMA = f"(σ{_AT_WORD_END}|ς(?!{_AT_WORD_END}))(?!{_SENTINEL})"


def with_collation(df: DataFrame, collation: str) -> DataFrame:
    """Apply ``collation`` to every string column, preserving the original spelling."""

    def collate_column(name: str) -> Column:
        text = F.col(name).cast(StringType(EXACT))
        if collation == IGNORE_CASE:
            return F.regexp_replace(text, _MISPLACED_SIGMA, f"$0{_SENTINEL}").cast(
                target_type
            )
        return F.regexp_replace(text, f"([σς]){_SENTINEL}", "$1").cast(target_type)

    target_type = StringType(collation)
    collated_columns = {
        field.name: collate_column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.dataType != target_type
    }
    return df.withColumns(collated_columns) if collated_columns else df


def fold_case(column: str) -> Column:
    """Lowercase a string and trim trailing spaces to match ``IGNORE_CASE`` semantics."""
    return F.lower(F.rtrim(column))


def normalize_name(column: str) -> Column:
    """Lowercase and trim a name for matching. Accents are preserved."""
    return F.lower(F.trim(column))
