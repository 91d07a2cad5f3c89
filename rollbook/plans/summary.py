"""Extract the attendance summary and reconcile students who have multiple rows.

``keys`` is the student number, plus the extract date when several extracts are processed together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ordering import nulls_last_key
from rollbook.operators.conflicts import Rule, beats_a_rival, reconcile
from rollbook.operators.joins import lookup_join
from rollbook.plans import promotion
from rollbook.settings import Programs
from rollbook.sources.schemas import (
    NAME_COLUMNS,
    PRIMARY_SLOT_COLUMNS,
    SECONDARY_SLOT_COLUMNS,
    STUDENT_NUMBER,
    SUMMARY_COLUMNS,
)

STUDENT_KEY = (STUDENT_NUMBER,)
EXTRACT_KEY = (STUDENT_NUMBER, "extract_date")
IS_USABLE = "p_school_id IS NOT NULL OR s_school_id IS NOT NULL"


def filter_usable_rows(
    summary: DataFrame, keys: Sequence[str] = STUDENT_KEY
) -> DataFrame:
    """Return the rows with at least one school id. A school name alone is not enough."""
    usable = summary.filter(IS_USABLE)
    return usable.selectExpr(
        *SUMMARY_COLUMNS, *(key for key in keys if key != STUDENT_NUMBER)
    )


def pick_later_primary(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a later ``p_nine_date`` than the student has at another primary school.

    A row only has to be later than one other, so three schools with three dates yield two rows.
    """
    return beats_a_rival(rows, keys, side="p_school", score="p_nine_date")


def pick_lower_secondary(
    rows: DataFrame, keys: Sequence[str], programs: Programs
) -> DataFrame:
    """Return rows with a primary school and a lower ``s_pct`` than the student has in another program.

    Their secondary school is replaced with the merged program name.
    """
    program_rows = rows.filter(F.col("s_school").isin(*programs.names))
    lower_pct_rows = beats_a_rival(program_rows, keys, side="s_school", score="-s_pct")
    merged_name = F.lit(programs.merged_name).cast(rows.schema["s_school"].dataType)
    return lower_pct_rows.filter("p_school IS NOT NULL").withColumn(
        "s_school", merged_name
    )


def reconciled(
    extracted: DataFrame,
    programs: Programs,
    keys: Sequence[str] = STUDENT_KEY,
    conflicts: DataFrame | None = None,
) -> DataFrame:
    """Return single-row students, plus the distinct output of the three conflict rules for the rest."""
    return reconcile(
        extracted,
        keys,
        _build_conflict_rules(programs, promotion.promote_secondary),
        conflicts,
    )


def condensed(
    extracted: DataFrame,
    programs: Programs,
    keys: Sequence[str] = STUDENT_KEY,
    conflicts: DataFrame | None = None,
) -> DataFrame:
    """Return a linear-size subset of ``reconciled`` that preserves each student's distinct values.

    A promoted row is omitted only if both of its slots appear in other rows. For a student with
    one row per program, the result is the same as ``reconciled``.
    """
    return reconcile(
        extracted,
        keys,
        _build_conflict_rules(programs, promotion.cover_promotions),
        conflicts,
    )


def find_dropped_students(
    extracted: DataFrame, reconciled_rows: DataFrame, programs: Programs
) -> DataFrame:
    """Return students missing from ``reconciled_rows``, with a ``row_count`` and likely ``reason``."""
    rows = extracted.select(
        STUDENT_NUMBER,
        "p_school",
        F.when(F.col("s_school").isin(*programs.names), F.col("s_school")).alias(
            "program"
        ),
        F.expr("struct(*) AS whole_row"),
    )
    reason_expr = """
        CASE WHEN min(whole_row) = max(whole_row) THEN 'copies'
             WHEN min(p_school) <> max(p_school) THEN 'primary_dates'
             WHEN min(program) <> max(program) THEN 'program_shares'
             ELSE 'no_rule' END AS reason"""
    reconciled_keys = reconciled_rows.select(STUDENT_NUMBER).distinct()
    dropped_rows = lookup_join(
        rows.filter(F.isnotnull(STUDENT_NUMBER)),
        reconciled_keys,
        STUDENT_KEY,
        "left_anti",
    )
    return dropped_rows.groupBy(STUDENT_NUMBER).agg(
        F.expr("count(*) AS row_count"), F.expr(reason_expr)
    )


def consolidate_student_rows(extracted: DataFrame, merged_name: str) -> DataFrame:
    """Build exactly one row per student number from the top-ranked slots across their rows.

    Selects the primary slot with the latest ``p_nine_date`` and the secondary slot with the lowest
    ``s_pct``. Multiple secondary schools are labeled ``merged_name``; if there is no primary school,
    the slot with the highest ``s_pct`` at one of the other secondary schools is promoted. Ties are
    broken by the slot's columns in ascending order.
    """

    def select_slot(
        slot_columns: Sequence[str], condition: str, order_by: str
    ) -> Column:
        return F.min_by(
            F.struct(*slot_columns),
            F.when(F.expr(condition), nulls_last_key(order_by, *slot_columns)),
        )

    rows = extracted.filter(F.isnotnull(STUDENT_NUMBER))
    selected_slots = rows.groupBy(STUDENT_NUMBER).agg(
        F.min_by(F.struct(*NAME_COLUMNS), nulls_last_key(*NAME_COLUMNS)).alias("names"),
        select_slot(
            PRIMARY_SLOT_COLUMNS, "p_school IS NOT NULL", "-unix_date(p_nine_date)"
        ).alias("latest"),
        select_slot(SECONDARY_SLOT_COLUMNS, "s_school IS NOT NULL", "s_pct").alias(
            "lowest"
        ),
        F.expr("min(s_school) <> max(s_school) AS merges"),
    )
    promotion_candidates = selected_slots.filter(
        "merges AND latest IS NULL"
    ).selectExpr(STUDENT_NUMBER, "lowest.s_school AS staying")
    promoted_slots = (
        lookup_join(rows, promotion_candidates, STUDENT_KEY)
        .groupBy(STUDENT_NUMBER)
        .agg(
            select_slot(SECONDARY_SLOT_COLUMNS, "s_school <> staying", "-s_pct").alias(
                "highest"
            )
        )
    )
    column_pairs = list(zip(PRIMARY_SLOT_COLUMNS[1:], SECONDARY_SLOT_COLUMNS[1:]))
    return (
        selected_slots.join(promoted_slots, STUDENT_NUMBER, "left")
        .withColumn(
            "merged_name", F.lit(merged_name).cast(rows.schema["s_school"].dataType)
        )
        .selectExpr(
            STUDENT_NUMBER,
            "names.*",
            "IF(highest IS NULL, latest.p_school, merged_name) AS p_school",
            *(
                f"IF(highest IS NULL, latest.{p}, highest.{s}) AS {p}"
                for p, s in column_pairs
            ),
            "IF(merges, merged_name, lowest.s_school) AS s_school",
            *(f"lowest.{s}" for _, s in column_pairs),
        )
    )


def _build_conflict_rules(
    programs: Programs, promotion_rule: Callable[..., DataFrame]
) -> list[Rule]:
    return [
        pick_later_primary,
        partial(pick_lower_secondary, programs=programs),
        partial(promotion_rule, programs=programs),
    ]
