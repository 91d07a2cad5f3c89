"""Check estimates and samples against exact results, within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest

from rollbook.jobs import estimates as jobs
from rollbook.plans import estimates
from tests.support import connect_duckdb


@pytest.fixture(params=["messy", "sf0.1"])
def folder(request, messy, data_dir):
    return messy if request.param == "messy" else data_dir / request.param


def test_distinct_student_counts_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql(
        """SELECT calendar_id, date_trunc('month', school_date)::DATE AS month, count(*),
                  count(DISTINCT person_id)
           FROM daily_absence
           WHERE absence > 0 AND COLUMNS('person_id|calendar_id|school_date') IS NOT NULL
           GROUP BY ROLLUP (calendar_id, month)"""
    )
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    rows = jobs.approx_students_per_school(spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        fact_count, student_count = expected[row.calendar_id, row.month_start]
        scope = (
            "month"
            if row.month_start
            else "calendar" if row.calendar_id else "district"
        )
        assert (row.scope, row.fact_rows) == (scope, fact_count)
        assert abs(row.students - student_count) <= max(3, 0.05 * student_count)


def test_merged_sketches_deduplicate_students_across_months(spark):
    daily_df = spark.range(600_000).selectExpr(
        "id % 400000 AS person_id",
        "1L AS calendar_id",
        "add_months(DATE'2024-09-02', int(id div 300000)) AS school_date",
        "1 AS absence",
    )
    rows = estimates.estimate_absent_students(
        estimates.build_monthly_sketches(daily_df)
    ).collect()
    expected = {None: 400_000, date(2024, 9, 1): 300_000, date(2024, 10, 1): 300_000}
    assert {row.month_start: row.students for row in rows} == pytest.approx(
        expected, rel=0.05
    )


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    totals = defaultdict(list)
    totals_sql = """SELECT calendar_id, sum(absence) FROM daily_absence
              WHERE absence BETWEEN 0 AND 1 AND person_id + calendar_id IS NOT NULL
              GROUP BY calendar_id, person_id"""
    for calendar_id, total in connect_duckdb(folder).sql(totals_sql).fetchall():
        totals[calendar_id].append(total)
    rows = jobs.approx_absence_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(product(totals, (50, 75, 90, 99)))
    for calendar_id, percentile, count, days in rows:
        assert count == len(totals[calendar_id]) and days in totals[calendar_id]
        assert (
            100 * sum(total <= days for total in totals[calendar_id])
            >= (percentile - 1) * count
        )
        assert (
            100 * sum(total < days for total in totals[calendar_id])
            <= (percentile + 1) * count
        )


def assert_frequent_values(rows, pairs):
    counts = Counter(pairs)
    totals = Counter(attribute_id for attribute_id, _ in pairs)
    actual = {row[:2]: row for row in rows}
    assert len(actual) == len(rows)
    assert {pair for pair, n in counts.items() if 50 * n >= totals[pair[0]]} <= set(
        actual
    )
    for pair, row in actual.items():
        assert row.attribute_rows == totals[pair[0]] <= 100 * counts[pair]
        assert 100 * abs(row.value_rows - counts[pair]) <= row.attribute_rows


def test_finds_frequent_values_and_excludes_rare_values(spark, folder):
    values_sql = """SELECT attribute_id, value FROM attribute_value
                WHERE attribute_id IS NOT NULL AND value IS NOT NULL"""
    rows = jobs.approx_frequent_attribute_values(spark, folder).collect()
    assert_frequent_values(rows, connect_duckdb(folder).sql(values_sql).fetchall())


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 50 = 0 THEN 'stuck' WHEN id % 101 = 1 THEN 'rare' ELSE string(id) END"
    store_df = spark.range(300_000).selectExpr(
        "1L AS attribute_id", f"{value_expr} AS value"
    )
    rows = estimates.estimate_frequent_values(store_df, 0.02).collect()
    assert_frequent_values(rows, [tuple(row) for row in store_df.collect()])


def test_samples_are_complete_and_reproducible(spark, folder):
    populations = defaultdict(set)
    summary_df = spark.read.parquet(str(folder / "attendance_summary.parquet"))
    for school_id, number in (
        summary_df.select("p_school_id", "student_number").dropna().collect()
    ):
        populations[school_id].add(number)

    rows = sorted(jobs.sample_students_for_review(spark, folder).collect())
    assert {row.p_school_id for row in rows} == set(populations)
    for school_id, students in populations.items():
        sampled_rows = [row for row in rows if row.p_school_id == school_id]
        assert [row.draw_no for row in sampled_rows] == list(
            range(1, min(20, len(students)) + 1)
        )
        assert len({row.student_number for row in sampled_rows} & students) == len(
            sampled_rows
        )
        assert {row.population for row in sampled_rows} == {len(students)}

    reordered_df = summary_df.union(summary_df).repartition(5)
    assert (
        sorted(estimates.sample_students_per_school(reordered_df, 20, seed=0).collect())
        == rows
    )
    assert (
        sorted(estimates.sample_students_per_school(summary_df, 20, seed=1).collect())
        != rows
    )


def test_sampling_is_not_biased_by_student_row_count(spark):
    # Each school has 100 students: the first 50 have nine rows each and the rest have one.
    students_df = spark.range(10_000).selectExpr(
        "int(id div 100) AS p_school_id", "id % 100 AS n"
    )
    summary_df = students_df.selectExpr(
        "p_school_id",
        "lpad(n, 2, '0') AS student_number",
        "explode(sequence(1, IF(n < 50, 9, 1)))",
    )
    sampled_rows = estimates.sample_students_per_school(
        summary_df, 20, seed=0
    ).collect()
    multi_row_students = [row for row in sampled_rows if row.student_number < "50"]
    assert len(multi_row_students) / len(sampled_rows) == pytest.approx(0.5, abs=0.04)
