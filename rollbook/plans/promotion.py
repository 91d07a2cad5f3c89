"""Promote a program to the primary slot for students with two listed programs and no primary school.

A *lead* is a program row without a primary school. A *partner* is a row for the same student in
another listed program, with a lower ``s_pct``. Each such pair produces one summary row: the
lead's program fills the primary slot and the partner's fills the secondary slot.

A typical student has one pair, but the count grows quadratically for a placeholder number shared
by many students. ``promote_secondary`` generates all pairs, distributed across tasks. Jobs that
only need the distinct values use ``cover_promotions``, which scales linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join, sliced_join
from rollbook.settings import Programs
from rollbook.sources.schemas import NAME_COLUMNS

# pct comes first so that the lead and partner structs sort by it.
_SLOT_FIELDS = ["pct", "school_id", "nine_date", "absent_days", "sched_days"]

# Programs are numbered from 1. A lead or partner that occurs in several programs can pair with a
# row from any program, so it gets a sentinel value that never appears on the other side of the join.
_MULTI_PROGRAM_LEAD = 0
_MULTI_PROGRAM_PARTNER = -1
_IS_PAIR = "lead_program <> partner_program AND lead.pct > partner.pct"


def promote_secondary(
    rows: DataFrame, keys: Sequence[str], programs: Programs
) -> DataFrame:
    """Return one summary row for each distinct lead-partner pair."""
    leads, partners = _deduplicate_join_sides(rows, keys, programs)
    return _to_summary_rows(
        sliced_join(leads, partners, keys).filter(_IS_PAIR), rows, keys, programs
    )


def cover_promotions(
    rows: DataFrame, keys: Sequence[str], programs: Programs
) -> DataFrame:
    """Return a subset of the ``promote_secondary`` rows that covers every lead and every partner.

    Each lead is paired with its lowest partner and each partner with its highest lead, so the
    result may contain duplicates.
    """
    program_rows = _select_program_rows(rows, keys, programs)
    other_program_bounds = (
        program_rows.withColumn(
            "rival", F.expr(f"explode(sequence(1L, {len(programs.names)}))")
        )
        .filter("rival <> program")
        .groupBy(*keys, F.expr("rival AS program"))
        .agg(
            F.expr("max(lead) AS highest_lead"),
            F.expr("min(partner) AS lowest_partner"),
        )
    )
    pairs_expr = (
        "inline(array(struct(lead, lowest_partner AS partner), "
        "struct(highest_lead AS lead, partner)))"
    )
    pairs = lookup_join(
        program_rows, other_program_bounds, [*keys, "program"]
    ).selectExpr(*keys, pairs_expr)
    return _to_summary_rows(
        pairs.filter("lead.pct > partner.pct"), rows, keys, programs
    )


def _side(prefix: str, extra_columns: Sequence[str] = ()) -> str:
    return f"struct({', '.join([*(f'{prefix}_{name} AS {name}' for name in _SLOT_FIELDS), *extra_columns])})"


def _select_program_rows(
    rows: DataFrame, keys: Sequence[str], programs: Programs
) -> DataFrame:
    school = F.col("s_school")
    return (
        rows.filter(school.isin(*programs.names) & F.isnotnull("s_pct"))
        .withColumn("program", F.array_position(F.lit(list(programs.names)), school))
        .selectExpr(
            *keys,
            "program",
            f"IF(p_school IS NULL, {_side('s', NAME_COLUMNS)}, NULL) AS lead",
            f"{_side('s')} AS partner",
        )
    )


def _deduplicate_join_sides(
    rows: DataFrame, keys: Sequence[str], programs: Programs
) -> tuple[DataFrame, DataFrame]:
    program_rows = _select_program_rows(rows, keys, programs)

    def deduplicate(side: str, sentinel: int) -> DataFrame:
        program_expr = f"IF(min(program) = max(program), min(program), {sentinel}) AS {side}_program"
        return (
            program_rows.filter(f"{side} IS NOT NULL")
            .groupBy(*keys, side)
            .agg(F.expr(program_expr))
        )

    return deduplicate("lead", _MULTI_PROGRAM_LEAD), deduplicate(
        "partner", _MULTI_PROGRAM_PARTNER
    )


def _to_summary_rows(
    pairs: DataFrame, template: DataFrame, keys: Sequence[str], programs: Programs
) -> DataFrame:
    column_mapping = {
        **{key: key for key in keys},
        **{name: f"lead.{name}" for name in NAME_COLUMNS},
        **{f"p_{name}": f"lead.{name}" for name in _SLOT_FIELDS},
        **{f"s_{name}": f"partner.{name}" for name in _SLOT_FIELDS},
        "p_school": "merged_name",
        "s_school": "merged_name",
    }
    merged_name = F.lit(programs.merged_name).cast(template.schema["s_school"].dataType)
    named_pairs = pairs.withColumn("merged_name", merged_name)
    return named_pairs.selectExpr(
        *(f"{column_mapping[column]} AS {column}" for column in template.columns)
    )
