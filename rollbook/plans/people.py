"""Resolve student numbers to person records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import sliced_join
from rollbook.sources.schemas import NAME_COLUMNS, STUDENT_NUMBER


def with_identity(
    person: DataFrame, person_identity: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each person to their current identity, adding ``identity_id``, names and ``owner_id``.

    ``owner_id`` is the person that the identity references, usually but not always the same person.
    An inner join keeps only the people that a sync can update.
    """
    identity = person_identity.selectExpr(
        "identity_id", "person_id AS owner_id", *NAME_COLUMNS
    )
    joined = person.join(identity, F.expr("current_identity_id = identity_id"), how)
    return joined.drop("current_identity_id")


def resolve_people(attributes: DataFrame, people: DataFrame) -> DataFrame:
    """Join each row to every person with its student number, adding ``person_id`` and ``owner_id``."""
    return sliced_join(
        attributes,
        people.select(STUDENT_NUMBER, "person_id", "owner_id"),
        [STUDENT_NUMBER],
    )


def find_unresolved_student_numbers(
    reconciled: DataFrame, person: DataFrame, person_identity: DataFrame
) -> DataFrame:
    """Return student numbers that do not resolve to exactly one person who owns their identity."""
    counts = (
        with_identity(person, person_identity, "left")
        .groupBy(STUDENT_NUMBER)
        .agg(
            F.expr("count(*) AS person_count"),
            F.expr("count(identity_id) AS usable_count"),
            F.expr(
                "count(identity_id) FILTER (WHERE NOT owner_id <=> person_id) AS foreign_count"
            ),
        )
    )
    problem_expr = """
        CASE WHEN person_count = 0 THEN 'unknown'
             WHEN usable_count = 0 THEN 'no_identity'
             WHEN foreign_count > 0 THEN 'foreign_identity'
             WHEN person_count > 1 THEN 'several_people' END"""
    students = (
        reconciled.select(STUDENT_NUMBER).filter(F.isnotnull(STUDENT_NUMBER)).distinct()
    )
    classified = (
        students.join(counts, STUDENT_NUMBER, "left")
        .fillna(0)
        .withColumn("problem", F.expr(problem_expr))
    )
    return classified.filter("problem IS NOT NULL")
