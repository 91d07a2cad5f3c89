"""Evaluate the models on held-out data."""

from datetime import date
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest

from rollbook.jobs.facts_sql import FACT_CTES
from rollbook.learning import duplicate_people
from rollbook.learning.absence_patterns import SHARES, cluster, cluster_absence_patterns
from rollbook.learning.chronic_absence import predict_chronic_absence
from rollbook.learning.school_forecast import forecast_school_absence
from rollbook.plans.identity import person_groups
from rollbook.session import run_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.scratch import materialize
from tests.support import connect_duckdb, write_tables


def query_facts(source_dir, sql):
    return connect_duckdb(source_dir).sql(f"WITH {FACT_CTES} {sql}").df()


def copy_feed_with_inverted_absences(cutoff, source_dir, tmp_path):
    """Copy the daily absence feed, using ``1 - absence`` for dates on or after ``cutoff``."""
    inverted_expr = f"if(school_date >= DATE '{cutoff}', 1 - absence, absence)::DECIMAL(9, 4) AS absence"
    rows = (
        connect_duckdb(source_dir)
        .sql(f"SELECT * REPLACE ({inverted_expr}) FROM daily_absence")
        .fetchall()
    )
    return write_tables(tmp_path, daily_absence=rows)


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_risk_matches_past_absence_auc_and_beats_constant_brier_score(
    spark, data_dir, size
):
    pdf = (
        predict_chronic_absence(spark, data_dir / size)
        .toPandas()
        .dropna(subset="chronic")
    )
    labels = pdf.chronic.astype(bool)
    assert (
        area_under_curve(pdf.risk, labels)
        >= area_under_curve(pdf.past_share, labels) - 0.01
    )
    assert ((pdf.risk - labels) ** 2).mean() < 0.9 * labels.var(ddof=0)


def test_risk_covers_every_person_with_historical_facts(spark, messy):
    pdf = predict_chronic_absence(spark, messy).orderBy("person_id").toPandas()
    expected = query_facts(
        messy,
        """SELECT person_id, avg(absence) FILTER (past) AS share,
                  sum(10 * absence - 1) FILTER (NOT past) AS excess
           FROM (SELECT *, school_date < DATE '2024-10-07' AS past FROM facts)
           GROUP BY ALL HAVING bool_or(past) ORDER BY ALL""",
    )
    assert list(pdf.person_id) == list(expected.person_id)
    assert np.allclose(pdf.past_share, expected.share)
    assert list(pdf.chronic) == [
        None if pd.isna(x) else x >= 0 for x in expected.excess
    ]
    assert pdf.risk.between(0, 1).all()


def test_future_absences_do_not_leak_into_risk(spark, sample, tmp_path):
    risks = [
        predict_chronic_absence(spark, source_dir).orderBy("person_id").toPandas().risk
        for source_dir in (
            sample,
            copy_feed_with_inverted_absences("2024-10-07", sample, tmp_path),
        )
    ]
    assert np.allclose(*risks)


@pytest.mark.parametrize(
    ("size", "limit"), [("sf0.001", 1.1), ("sf0.01", 1.0), ("sf0.1", 0.9)]
)
def test_forecast_error_relative_to_historical_mean_is_within_limit(
    spark, data_dir, size, limit
):
    pdf = forecast_school_absence(spark, data_dir / size).toPandas()

    def weighted_mae(predicted_rate):
        return np.average(abs(predicted_rate - pdf.actual_rate), weights=pdf.fact_rows)

    assert weighted_mae(pdf.forecast_rate) <= limit * weighted_mae(pdf.baseline_rate)


def test_forecast_covers_every_holdout_date_for_known_calendars(spark, messy):
    pdf = (
        forecast_school_absence(spark, messy)
        .orderBy("calendar_id", "school_date")
        .toPandas()
    )
    expected = query_facts(
        messy,
        """SELECT calendar_id, count(*) AS fact_rows, avg(absence) AS actual_rate, baseline_rate
           FROM facts JOIN (
               SELECT calendar_id, avg(absence) AS baseline_rate FROM facts
               WHERE school_date < DATE '2024-10-17' GROUP BY ALL) USING (calendar_id)
           WHERE school_date >= DATE '2024-10-17'
           GROUP BY calendar_id, school_date, baseline_rate ORDER BY calendar_id, school_date""",
    )
    assert np.allclose(pdf[expected.columns], expected)
    assert pdf.forecast_rate.between(0, 1).all()


def test_future_absences_do_not_leak_into_forecast(spark, sample, tmp_path):
    forecasts = [
        forecast_school_absence(spark, source_dir)
        .orderBy("calendar_id", "school_date")
        .toPandas()
        for source_dir in (
            sample,
            copy_feed_with_inverted_absences("2024-10-17", sample, tmp_path),
        )
    ]
    assert np.allclose(*(pdf.forecast_rate for pdf in forecasts))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_independent_of_row_order(spark, data_dir, size):
    clustered_df = cluster_absence_patterns(spark, data_dir / size)
    pdf = clustered_df.orderBy("midweek_share", "person_id").toPandas()
    features = pdf[SHARES]

    def within_cluster_sse(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(pdf.cluster).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    nearest = (
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest == pdf.cluster).mean() >= 0.99
    assert within_cluster_sse(pdf.cluster) < within_cluster_sse(
        4 * np.arange(len(pdf)) // len(pdf)
    )

    reclustered_df = cluster(
        clustered_df.drop("cluster").repartition(5), clusters=4, seed=0
    )
    assert sorted(reclustered_df.collect()) == sorted(clustered_df.collect())


def test_cluster_features_are_proportions_of_each_persons_facts(spark, messy):
    pdf = cluster_absence_patterns(spark, messy).orderBy("person_id").toPandas()
    expected = query_facts(
        messy,
        """SELECT person_id, avg((absence = 1 AND edge)::INT), avg((absence = 1 AND NOT edge)::INT),
                  avg((absence NOT IN (0, 1))::INT)
           FROM (SELECT *, dayname(school_date) IN ('Monday', 'Friday') AS edge FROM facts)
           GROUP BY ALL HAVING count(*) >= 10 ORDER BY ALL""",
    )
    assert np.allclose(pdf[["person_id", *SHARES]], expected)


def test_duplicate_detection_recovers_held_out_links(spark, data_dir):
    read = Inputs(spark, data_dir / "sf0.1").read
    person_df = read("person")
    identity_df = read("person_identity")
    groups_df = materialize(person_groups(person_df, identity_df))
    ground_truth = groups_df.toPandas().set_index("person_id").group_id
    # This also builds the index's hash table up front; pandas cannot build it thread-safely.
    assert ground_truth.index.is_unique

    def evaluate_fold(fold):
        held_out = f"pmod(hash(group_id), 5) = {fold}"
        train_groups_df = groups_df.selectExpr(
            "person_id", f"IF({held_out}, person_id, group_id) AS group_id"
        )
        records_df = duplicate_people.build_name_records(
            person_df, identity_df, read("enrollment"), train_groups_df
        )
        candidates_df = duplicate_people.suggest_duplicates(materialize(records_df))
        matches = candidates_df.where("probability >= 0.5").toPandas()
        return matches.person_id.map(ground_truth) == matches.match_person_id.map(
            ground_truth
        )

    fold_tasks = (partial(evaluate_fold, fold) for fold in range(5))
    is_correct = pd.concat(run_concurrently(spark, *fold_tasks))
    assert is_correct.sum() >= 0.9 * groups_df.where("group_size > 1").count()
    assert is_correct.mean() >= 0.8


def test_distinguishes_duplicate_registration_from_enrolled_people_with_same_name(
    spark, tmp_path
):
    # Synthetic data. The first 100 people each have a duplicate record with no enrollment, and all
    # but one of these keep the student number. The next 100 are enrolled and share names in pairs.
    rng = Random(7)
    names = ["".join(rng.choices("abcdefghij", k=9)) for _ in range(150)]
    records = [(n, f"K{n}", names[n]) for n in range(100)]
    records += [(n, f"K{n}", names[50 + n // 2]) for n in range(100, 200)]
    records += [
        (1000 + n, f"K{n}" if n else None, f" {names[n].upper()}") for n in range(100)
    ]
    records += [(2000, None, None), (2001, None, None)]
    sources = write_tables(
        tmp_path,
        person=[
            (person_id, student_number, person_id)
            for person_id, student_number, _ in records
        ],
        person_identity=[
            (person_id, person_id, name, "Kit") for person_id, _, name in records
        ],
        enrollment=[(person_id, 1, "P", date(2024, 8, 19)) for person_id in range(200)],
    )
    rows = duplicate_people.learn_duplicate_people(spark, sources).collect()
    assert {row[:2] for row in rows if row.likely} == {(0, 1000), (1000, 0)}
    assert {row[:2] for row in rows if not row.likely} == {
        (n, n ^ 1) for n in range(100, 200)
    }
