"""Predict which students will miss at least 10% of school days in the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.learning.models import Model, fit_logistic, with_features
from rollbook.plans.attendance import CHRONIC_ABSENCE_THRESHOLD
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.scratch import new_scratch_path

RECENCY_HALF_LIFE_DAYS = 14

# All features are ratios, so a model trained on a shorter history generalizes to a longer one.
# Additive smoothing (two pseudo-days of low absence) avoids overconfidence on very short histories.
_SHARE = "(record.absence + 0.1) / (record.days + 2)"
FEATURES = [
    "1",
    f"ln({_SHARE} + 0.02)",
    "sqrt(record.recent_share)",
    "sqrt(record.days_with_absence / (record.days + 2))",
]


def predict_chronic_absence(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    cutoff: date = date(2024, 10, 7),
    horizon_days: int = 21,
) -> DataFrame:
    """Score each student's ``risk`` of chronic absence from ``cutoff`` on, so letters can be sent early.

    The model uses only facts before the cutoff: the last ``horizon_days`` provide the training
    labels and the earlier weeks provide the features. It is saved under ``<target>/models``. Where
    facts exist on or after the cutoff, ``chronic`` holds the actual outcome.
    """
    run = JobRun(spark, sources, target, settings)
    records = run.stage(
        "absence_records", absence_records(run.facts(), cutoff, horizon_days)
    )
    model_path = new_scratch_path(spark, f"{run.folder}/models/chronic_absence")
    train(records).save(model_path)
    return score(records, Model.load(model_path))


def absence_records(facts: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Aggregate each person's facts, in one pass, over the four training and scoring periods.

    ``past`` covers dates before the cutoff and ``future`` covers the rest. For training, ``past`` is
    further split into ``early`` (features) and ``late`` (label).
    """
    cutoff_sql = f"DATE'{cutoff}'"
    split_sql = f"DATE'{cutoff - timedelta(days=horizon_days)}'"
    records = facts.groupBy("person_id").agg(
        _aggregate_history_before(split_sql).alias("early"),
        _chronic_absence_label(
            f"school_date >= {split_sql} AND school_date < {cutoff_sql}"
        ).alias("late"),
        _aggregate_history_before(cutoff_sql).alias("past"),
        _chronic_absence_label(f"school_date >= {cutoff_sql}").alias("future"),
    )
    return records.filter("past.days > 0")


def train(records: DataFrame) -> Model:
    examples = records.filter("early.days > 0 AND late IS NOT NULL").selectExpr(
        "early AS record", "double(late) AS label", "1D AS weight"
    )
    return fit_logistic(with_features(examples, FEATURES), len(FEATURES))


def score(records: DataFrame, model: Model) -> DataFrame:
    scored = model.transform(
        with_features(records.withColumnRenamed("past", "record"), FEATURES)
    )
    return scored.selectExpr(
        "person_id",
        "record.absence / record.days AS past_share",
        "future AS chronic",
        "prediction AS risk",
    )


def _aggregate_history_before(end_date: str) -> Column:
    date_filter = f"FILTER (WHERE school_date < {end_date})"
    recency_weight = f"pow(0.5, least(datediff({end_date}, school_date) / {RECENCY_HALF_LIFE_DAYS}, 100))"
    return F.expr(
        f"""struct(
            count(*) {date_filter} AS days,
            double(sum(absence) {date_filter}) AS absence,
            count_if(absence > 0) {date_filter} AS days_with_absence,
            sum(absence * {recency_weight}) {date_filter} / sum({recency_weight}) {date_filter} AS recent_share)"""
    )


def _chronic_absence_label(period_condition: str) -> Column:
    date_filter = f"FILTER (WHERE {period_condition})"
    return F.expr(
        f"sum(absence) {date_filter} >= {CHRONIC_ABSENCE_THRESHOLD} * count(*) {date_filter}"
    )
