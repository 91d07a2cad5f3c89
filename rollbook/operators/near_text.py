"""Fuzzy-match strings within an edit distance of one, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_within_one_edit(
    left: DataFrame, right: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Match distinct ``text_col`` values that share ``keys`` and differ by at most one edit.

    Returns ``keys``, the left ``text_col``, the right one as ``near_text``, and ``edits``: 0, or 1
    for one inserted, deleted or replaced code point. No match is missed, and nulls never match.

    Two strings are within one edit only if deleting at most one code point from each makes them
    equal, so the sides are joined on a hash of those variants and the few candidate pairs are then
    verified. Strings are deduplicated first and compared only with strings within two edits.
    """
    candidate_pairs = _generate_deletion_variants(left, keys, text_col).join(
        _generate_deletion_variants(right, keys, text_col).withColumnRenamed(
            text_col, "near_text"
        ),
        [*keys, "_variant"],
    )
    scored_pairs = candidate_pairs.drop("_variant").withColumn(
        "edits", F.levenshtein(text_col, "near_text", 1)
    )
    return scored_pairs.filter("edits >= 0").distinct()


def _generate_deletion_variants(
    rows: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Hash every single-character deletion of each distinct string.

    The extra position past the end deletes nothing, so the original string is included too.
    """
    return (
        rows.select(*keys, text_col)
        .dropna()
        .distinct()
        .withColumn(
            "_variant", F.expr(f"explode(sequence(1, length(`{text_col}`) + 1))")
        )
        .withColumn(
            "_variant", F.expr(f"xxhash64(overlay(`{text_col}`, '', _variant, 1))")
        )
    )
