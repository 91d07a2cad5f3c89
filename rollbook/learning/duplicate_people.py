"""Detect duplicate student records that are not linked by a shared number or identity.

Linked records serve as positive examples of duplicate registrations, and the model uses only name
and enrollment features. Two records are match candidates if any of their names, current or former,
have the same first name and last names within an edit distance of one.

Candidate record pairs are never enumerated. Records with the same spelling and attributes have
identical features and form one *cohort*. Training and scoring run on cohort pairs, so a name
shared by a million records costs no more than a rare one, and no candidate is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.learning.models import fit_logistic, with_features
from rollbook.operators.groups import first_per_key, top_per_key, union_all
from rollbook.operators.joins import lookup_join
from rollbook.operators.near_text import match_within_one_edit
from rollbook.plans.identity import person_groups, with_name_keys
from rollbook.plans.people import with_identity
from rollbook.session import run_concurrently
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources import scratch
from rollbook.sources.inputs import Sources

NAME_KEY_COLUMNS = ["first_key", "last_key"]

# Model features for a pair of records, one from cohort ``own`` and one from cohort ``other``.
FEATURES = [
    "1",
    "edits",
    "int(own.cohort.is_former) + int(other.cohort.is_former)",
    "own.cohort.is_enrolled AND other.cohort.is_enrolled",
    "own.cohort.is_enrolled OR other.cohort.is_enrolled",
    "own.cohort.is_attending AND other.cohort.is_attending",
    "NOT (own.cohort.is_student AND other.cohort.is_student)",
    "ln(own.last_names_with_first)",
    "ln(greatest(own.first_names_with_last, other.first_names_with_last))",
]


def learn_duplicate_people(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    likely_from: float = 0.5,
) -> DataFrame:
    """Write ``duplicate_suggestions``: each record's most likely duplicate among unlinked records.

    Each row has the ``person_id``, the ``match_person_id``, the matching names, the ``probability``
    that both are the same student, and whether it is at least ``likely_from``. Undetected
    duplicates are labelled as non-matches in training, so the probability is biased low.
    """
    run = JobRun(spark, sources, target, settings)
    person = run.read("person")
    identity = run.read("person_identity")
    with scratch.scratch_space(spark) as materialize:
        groups = person_groups(person, identity, materialize)
        records = build_name_records(person, identity, run.read("enrollment"), groups)
        suggestions = suggest_duplicates(materialize(records), materialize)
        flagged = suggestions.withColumn("likely", F.col("probability") >= likely_from)
        return run.stage("duplicate_suggestions", flagged)


def build_name_records(
    person: DataFrame,
    person_identity: DataFrame,
    enrollment: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    """Return one row per person and name spelling, with its ``cohort`` and ``group_id``.

    Only a person's own names are used, since another record's identity would leak the label. A
    record with no student number and no enrollment is treated as a non-student: most are adults.
    """
    current_identities = with_name_keys(
        with_identity(person, person_identity).filter("owner_id = person_id")
    )
    enrollment_status = enrollment.groupBy("person_id").agg(
        F.expr("bool_or(end_date IS NULL) AS is_open")
    )
    cohort_sql = """struct(
        first_key, last_key,
        (current_name <> struct(first_key, last_key)) IS TRUE AS is_former,
        is_open IS NOT NULL OR student_number IS NOT NULL AS is_student,
        is_open IS NOT NULL AS is_enrolled,
        is_open IS TRUE AS is_attending) AS cohort"""
    current_names = current_identities.selectExpr(
        "person_id", "struct(first_key, last_key) AS current_name"
    )
    attributes = (
        person.join(groups, "person_id")
        .join(enrollment_status, "person_id", "left")
        .join(current_names, "person_id", "left")
    )
    names = with_name_keys(person_identity).filter("first_key <> '' AND last_key <> ''")
    records = lookup_join(
        names.select("person_id", *NAME_KEY_COLUMNS).distinct(),
        attributes,
        ["person_id"],
    )
    return records.selectExpr("person_id", "group_id", cohort_sql)


def suggest_duplicates(
    records: DataFrame, materialize: scratch.Materialize = scratch.materialize
) -> DataFrame:
    """Train on ``build_name_records`` output and return each person's best match in another group."""
    members = materialize(
        records.groupBy("cohort", "group_id").agg(
            F.expr("count(*) AS size"), F.expr("min(person_id) AS person_id")
        )
    )
    pairs = materialize(_find_cohort_pairs(materialize(_build_cohorts(members))))
    examples = materialize(_build_training_examples(pairs, members, records))
    scored = _score_out_of_fold(pairs, examples).selectExpr(
        "own.cohort",
        "other.cohort.last_key AS match_last_name",
        "prediction AS probability",
        "inline(other.delegates) AS (match_person_id, match_group_id)",
    )
    matches = records.join(scored, "cohort").filter("group_id <> match_group_id")
    order_by = [F.desc("probability"), "match_person_id", "cohort", "match_last_name"]
    return first_per_key(matches, ["person_id"], order_by).selectExpr(
        "person_id",
        "match_person_id",
        "cohort.first_key AS first_name",
        "cohort.last_key AS last_name",
        "match_last_name",
        "probability",
    )


def _score_out_of_fold(pairs: DataFrame, examples: DataFrame) -> DataFrame:
    """Split the pairs into two folds by name and score each with a model trained on the other.

    Undetected duplicates are labelled as non-matches, so a model trained on them could overfit
    those labels and miss them.
    """
    fold_sql = "pmod(hash(own.cohort.first_key, least(own.cohort.last_key, other.cohort.last_key)), 2)"
    examples, pairs = with_features(examples, FEATURES), with_features(pairs, FEATURES)

    def score_fold(fold: int) -> DataFrame:
        model = fit_logistic(examples.filter(f"{fold_sql} <> {fold}"), len(FEATURES))
        return model.transform(pairs.filter(f"{fold_sql} = {fold}"))

    return union_all(
        run_concurrently(
            pairs.sparkSession, lambda: score_fold(0), lambda: score_fold(1)
        )
    )


def _build_cohorts(members: DataFrame) -> DataFrame:
    """Compute each cohort's size, name frequencies and representative records (``delegates``).

    The representatives come from up to two distinct groups, so any record is linked to at most one.
    A name's frequency counts the distinct names it is paired with, so duplicates do not inflate it.
    """
    sizes = members.groupBy("cohort").agg(F.expr("sum(size) AS size"))
    representatives = (
        top_per_key(members, ["cohort"], ["person_id"], 2, "place")
        .selectExpr("cohort", "struct(person_id, group_id) AS member")
        .groupBy("cohort")
        .agg(F.expr("array_distinct(array(min(member), max(member))) AS delegates"))
    )
    distinct_names = members.select("cohort.first_key", "cohort.last_key").distinct()
    first_name_counts = distinct_names.groupBy("first_key").agg(
        F.expr("count(*) AS last_names_with_first")
    )
    last_name_counts = distinct_names.groupBy("last_key").agg(
        F.expr("count(*) AS first_names_with_last")
    )
    cohorts = sizes.join(representatives, "cohort").select(
        "*", "cohort.first_key", "cohort.last_key"
    )
    return lookup_join(
        lookup_join(cohorts, first_name_counts, ["first_key"]),
        last_name_counts,
        ["last_key"],
    )


def _find_cohort_pairs(cohorts: DataFrame) -> DataFrame:
    """Return ordered cohort pairs with names within one edit. A spelling has at most eight cohorts."""
    cohorts_by_name = cohorts.select(
        *NAME_KEY_COLUMNS,
        F.struct(*cohorts.drop(*NAME_KEY_COLUMNS).columns).alias("own"),
    )
    return (
        match_within_one_edit(cohorts, cohorts, ["first_key"], "last_key")
        .join(cohorts_by_name, NAME_KEY_COLUMNS)
        .join(
            cohorts_by_name.toDF("first_key", "near_text", "other"),
            ["first_key", "near_text"],
        )
        .filter("own.cohort <> other.cohort OR own.size > 1")
        .select("own", "other", "edits")
    )


def _build_training_examples(
    pairs: DataFrame, members: DataFrame, records: DataFrame
) -> DataFrame:
    """Build one example per cohort pair, labelled with its fraction of linked person pairs.

    All examples have equal weight. Weighting by pair count would let one common name dominate.
    """
    pair_keys = ["own_cohort", "other_cohort"]
    keyed_pairs = pairs.selectExpr(
        "*", "own.cohort AS own_cohort", "other.cohort AS other_cohort"
    )

    def count_pairs_sharing_key(sizes: DataFrame, output_column: str) -> DataFrame:
        return (
            keyed_pairs.join(
                sizes.toDF("own_cohort", "shared", "own_size"), "own_cohort"
            )
            .join(
                sizes.toDF("other_cohort", "shared", "other_size"),
                ["other_cohort", "shared"],
            )
            .groupBy(pair_keys)
            .agg(F.expr(f"sum(double(own_size) * other_size) AS {output_column}"))
        )

    same_group = count_pairs_sharing_key(
        members.select("cohort", "group_id", "size"), "same_group"
    )
    same_person = count_pairs_sharing_key(
        records.selectExpr("cohort", "person_id", "1"), "same_person"
    )
    return (
        keyed_pairs.join(same_group, pair_keys, "left")
        .join(same_person, pair_keys, "left")
        .fillna(0, ["same_group", "same_person"])
        .withColumn("pairs", F.expr("double(own.size) * other.size - same_person"))
        .filter("pairs > 0")
        .selectExpr(
            *pairs.columns,
            "(same_group - same_person) / pairs AS label",
            "1D AS weight",
        )
    )
