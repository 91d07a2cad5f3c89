"""Entity resolution: identify the records that belong to the same student."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_name
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.operators.near_text import match_within_one_edit
from rollbook.plans.people import with_identity
from rollbook.sources import scratch
from rollbook.sources.schemas import NAME_COLUMNS, STUDENT_NUMBER


def with_name_keys(rows: DataFrame) -> DataFrame:
    """Add ``last_key`` and ``first_key``, the normalized names used for matching."""
    keys = {
        "last_key": normalize_name("last_name"),
        "first_key": normalize_name("first_name"),
    }
    return rows.withColumns(keys)


def person_groups(
    person: DataFrame,
    person_identity: DataFrame,
    materialize: scratch.Materialize = scratch.materialize,
) -> DataFrame:
    """Assign each person the ``group_id`` and ``group_size`` of their connected component.

    Two records are linked if they share a student number or one's current identity belongs to the
    other. Records that share a number are linked to their lowest ``person_id``, not pairwise.
    """
    min_ids = person.groupBy(STUDENT_NUMBER).agg(F.expr("min(person_id) AS other_id"))
    number_edges = lookup_join(person, min_ids, [STUDENT_NUMBER]).select(
        "person_id", "other_id"
    )
    identity_edges = (
        with_identity(person, person_identity)
        .filter("owner_id <> person_id")
        .join(person.selectExpr("person_id AS owner_id"), "owner_id", "left_semi")
        .select("person_id", "owner_id")
    )
    roots = connected_components(number_edges.union(identity_edges), materialize)
    members = roots.selectExpr("node AS person_id", "root AS group_id")
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    grouped = person.join(members, "person_id", "left").selectExpr(
        "person_id", "coalesce(group_id, person_id) AS group_id"
    )
    return lookup_join(grouped, group_sizes, ["group_id"], "left").selectExpr(
        "person_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def match_by_name(
    extracted: DataFrame, person: DataFrame, people: DataFrame
) -> DataFrame:
    """Suggest a fuzzy match in ``people`` for each name whose student number is not in ``person``.

    Candidates have the same first name and a last name within edit distance 1. The closest is
    chosen, with ties broken by lowest id. People are aggregated by normalized name first to avoid
    join fan-out.
    """
    students = extracted.select(STUDENT_NUMBER, *NAME_COLUMNS).dropna().distinct()
    unmatched = with_name_keys(
        lookup_join(
            students,
            person.select(STUDENT_NUMBER).distinct(),
            [STUDENT_NUMBER],
            "left_anti",
        )
    )
    name_keys = ["first_key", "last_key"]
    name_counts = (
        with_name_keys(people)
        .groupBy(name_keys)
        .agg(F.expr("min(person_id) AS person_id"), F.expr("count(*) AS bearers"))
    )
    candidates = lookup_join(
        name_counts, unmatched.select("first_key").distinct(), ["first_key"]
    )
    suggestions = (
        match_within_one_edit(unmatched, candidates, ["first_key"], "last_key")
        .join(
            candidates.withColumnRenamed("last_key", "near_text"),
            ["first_key", "near_text"],
        )
        .groupBy(name_keys)
        .agg(
            F.expr("min(struct(edits, person_id)) AS best"),
            F.expr("sum(bearers) AS bearers"),
        )
    )
    return lookup_join(unmatched, suggestions, name_keys, "left").selectExpr(
        STUDENT_NUMBER,
        *NAME_COLUMNS,
        "best.person_id",
        "best.edits",
        "coalesce(bearers, 0) AS candidate_count",
    )
