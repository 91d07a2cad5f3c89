"""Detect and resolve conflicts between rows whose key should be unique."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import top_per_key, union_all
from rollbook.operators.joins import lookup_join

# A rule compares rows that share a key and returns the ones to retain.
Rule = Callable[[DataFrame, Sequence[str]], DataFrame]


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``count_col``."""
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"count(*) AS `{count_col}`"))
        .filter(f"`{count_col}` > 1")
    )


def find_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Null keys never conflict."""
    return lookup_join(rows, find_duplicate_keys(rows, keys), keys, "left_semi")


def drop_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows that ``find_conflicts`` returns."""
    return lookup_join(rows, find_duplicate_keys(rows, keys), keys, "left_anti")


def reconcile(
    rows: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule],
    conflicts: DataFrame | None = None,
) -> DataFrame:
    """Return the non-conflicting rows plus the distinct rows that ``rules`` select from the rest.

    Rules are independent, so a key may end up with several rows or none. They read only the
    conflicting rows, several times each, so pass those as ``conflicts`` if already materialized.
    """
    conflicting_rows = find_conflicts(rows, keys) if conflicts is None else conflicts
    resolved_rows = union_all(rule(conflicting_rows, keys) for rule in rules).distinct()
    return drop_conflicts(rows, keys).unionByName(resolved_rows)


def beats_a_rival(
    rows: DataFrame, keys: Sequence[str], side: str, score: str
) -> DataFrame:
    """Return rows whose ``score`` exceeds that of a row with the same key and another ``side``.

    ``side`` and ``score`` are SQL expressions; rows where either is null are excluded. To avoid a
    self-join, each row is compared only with the minimum score of the other sides. That is the
    key's overall minimum or, for rows on the side holding it, the second-lowest per-side minimum.
    """
    candidates = rows.selectExpr("*", f"{side} AS _side", f"{score} AS _score").filter(
        " AND ".join(f"`{column}` IS NOT NULL" for column in [*keys, "_side", "_score"])
    )
    min_scores = candidates.groupBy(*keys, "_side").agg(F.expr("min(_score) AS _score"))
    thresholds = (
        top_per_key(min_scores, keys, ["_score", "_side"], 2, "_place")
        .groupBy(*keys)
        .agg(
            F.expr("min_by(_side, _place) AS _weakest_side"),
            F.expr("min(_score) AS _weakest"),
            F.expr("min(IF(_place = 2, _score, NULL)) AS _next_weakest"),
        )
        .filter("_next_weakest IS NOT NULL")
    )
    return (
        lookup_join(candidates, thresholds, keys)
        .filter("_score > IF(_side = _weakest_side, _next_weakest, _weakest)")
        .drop("_side", "_score", "_weakest_side", "_weakest", "_next_weakest")
    )
