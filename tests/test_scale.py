"""Tests for the query plan properties required to run at scale."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rollbook.jobs import attendance, facts, fallback, summary, sync
from rollbook.operators import cleanup, conflicts, joins, merge
from rollbook.operators.attributes import Field
from rollbook.operators.groups import two_lowest
from rollbook.operators.joins import (
    lookup_null_safe,
    compute_salt_counts,
    salted_lookup_join,
)
from rollbook.plans.people import resolve_people
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import VersionedTable
from tests.support import (
    get_final_plan,
    make_input_df,
    get_physical_plan,
    rows_per_task,
    write_tables,
    written_plans,
)


@pytest.fixture
def hot(spark, configure):
    """Disable auto-broadcast and return a table with a third of its rows on one person-attribute key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(0, 120_000, numPartitions=12).selectExpr(
        "id AS custom_id",
        "IF(id % 3 = 0, 0, nullif(id div 4, 5)) AS person_id",
        "1L AS attribute_id",
        "md5(string(id)) AS value",
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: conflicts.find_conflicts(df, cleanup.PERSON_ATTRIBUTE_KEY),
        lambda df: conflicts.drop_conflicts(df, ["person_id"]),
        lambda df: conflicts.beats_a_rival(df, ["person_id"], "value", "custom_id"),
        lambda df: two_lowest(df, "person_id", ["value"]),
        lambda df: lookup_null_safe(df, df.groupBy("person_id").count(), ["person_id"]),
    ],
    ids=[
        "find_conflicts",
        "drop_conflicts",
        "beats_a_rival",
        "two_lowest",
        "lookup_null_safe",
    ],
)
def test_aqe_splits_hot_key_when_joining_rows_to_their_aggregate(hot, operation):
    assert "skew=true" in get_final_plan(operation(hot))


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_salting_balances_hot_key_without_aqe_skew_join(hot, configure, hot_key):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    lookup_df = hot.groupBy("person_id").count()
    skewed_df = hot.withColumn(
        "person_id", F.expr(f"IF(person_id = 0, {hot_key}, person_id)")
    )
    salt_counts = compute_salt_counts(
        skewed_df.groupBy("person_id").count(), "person_id", "count"
    )
    joined_df = salted_lookup_join(skewed_df, lookup_df, "person_id", salt_counts)
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = skewed_df.join(lookup_df, "person_id", "left").collect()
    assert Counter(row[:-1] for row in actual) == Counter(map(tuple, expected))
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 10


def test_salting_spreads_each_of_many_hot_keys_across_partitions(
    spark, hot, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    df = spark.range(1_500 * 100).selectExpr("id % 1500 AS key", "id")
    lookup_df = df.groupBy("key").count()
    joined_df = salted_lookup_join(
        df, lookup_df, "key", compute_salt_counts(lookup_df, "key", "count")
    )
    key_partitions_df = (
        joined_df.filter("count <=> 100")
        .select("key", F.spark_partition_id())
        .distinct()
    )
    partitions_per_key = Counter(row.key for row in key_partitions_df.collect())
    assert len(partitions_per_key) == 1_500 and min(partitions_per_key.values()) >= 4


def test_many_to_many_join_on_hot_key_is_spread_across_tasks(spark, monkeypatch):
    hot_key_df = materialize(
        spark.range(2_000).selectExpr("'PENDING' AS student_number", "id")
    )
    people_df = hot_key_df.selectExpr(
        "student_number", "id AS person_id", "id AS owner_id"
    )
    values_df = hot_key_df.selectExpr("student_number", "string(id) AS value")
    joined_dfs = [resolve_people(values_df, people_df)]

    def sliced_join_spy(*args):
        joined_dfs.append(joins.sliced_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(merge, "sliced_join", sliced_join_spy)
    passes = [merge.MergePass("summary", values_df, [Field(1, "value")])]
    target_df = make_input_df(spark, "attribute_value", [])
    merge.merge_attributes(
        target_df, passes, people_df, "student_number", stamp=F.lit(None), update=False
    )
    for row_counts in map(rows_per_task, joined_dfs):
        assert sum(row_counts) == 2_000**2 and max(row_counts) < sum(row_counts) / 4
    assert len(joined_dfs) == 2


def test_hot_key_fallback_metrics_are_staged_across_tasks(spark, tmp_path):
    start_date = date(2024, 9, 1)
    sources = write_tables(
        tmp_path,
        attendance_summary=[
            ("PENDING", f"name {n}", "Kit", f"school {n}", n, start_date + timedelta(n))
            for n in range(601)
        ],
        enrollment=[(n, 1, "S", start_date) for n in range(600)],
        daily_absence=[(n, "PENDING", 1, "West", 1, 1) for n in range(600)],
    )
    sync.sync_attendance(spark, sources, tmp_path)
    staged_df = VersionedTable(spark, str(tmp_path / "secondary_metrics")).read()
    row_counts = [
        row["count"] for row in staged_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(row_counts) == 600**2 and max(row_counts) < sum(row_counts) / 3


def test_merge_joins_only_updatable_attributes(spark, sample):
    with written_plans() as plans:
        sync.sync_enrollment_attributes(spark, sample)
    join_plan, passthrough_plan = plans[-1].split("\n+- ")
    assert re.search(r"Filter attribute_id#\d+L IN \(5001,5002\)", join_plan)
    assert "Join" not in passthrough_plan and "NOT attribute_id" in passthrough_plan


def test_semi_join_filters_facts_or_totals_before_enrollment_join(
    spark, sample, configure
):
    for threshold, expected in [
        ("10m", "Inner Totals LeftSemi"),
        ("-1", "Inner LeftSemi Totals"),
    ]:
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        with written_plans() as plans:
            fallback.primary_fallback_metrics(spark, sample)
        (plan,) = (plan for plan in plans if "absence#" in plan)
        operators = re.findall(
            "Inner|LeftSemi|Totals", plan.replace("count(1) AS fact_rows", "Totals")
        )
        assert operators[:3] == expected.split()


@pytest.mark.parametrize(
    "job", [summary.summary_attributes, summary.reconcile_students]
)
def test_reconciliation_rules_read_only_conflicting_rows(spark, sample, job):
    with written_plans() as plans:
        job(spark, sample)
    usable_filter_pattern = r"isnotnull\(p_school_id#\d+\) OR isnotnull\(s_school_id"
    assert [len(re.findall(usable_filter_pattern, plan)) for plan in plans[:2]] == [
        2,
        2,
    ]


def test_daily_facts_are_partially_deduplicated_before_shuffle(spark, sample):
    plan = get_physical_plan(attendance.absence_streaks(spark, sample))
    assert (
        re.search("WindowGroupLimit .*, Partial", plan) and plan.count("Exchange") == 2
    )


def test_batch_is_merged_and_partitioned_by_day_in_one_shuffle(spark, messy):
    with written_plans() as plans:
        facts.upsert_absence_totals(spark, messy)
    shuffles = [
        re.findall("Join|Rebalance|Repartition", plan)
        for plan in plans
        if " day#" in plan
    ]
    assert shuffles == [["Repartition"]] * 3


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    fact_scan = re.search(
        r"FileScan .*", get_physical_plan(attendance.absence_streaks(spark, sample))
    )[0]
    assert (
        "GreaterThanOrEqual(day_no,1)" in fact_scan
        and "student_number" not in fact_scan
    )
    pushed_filter = "Or(IsNotNull(p_school_id),IsNotNull(s_school_id))"
    assert pushed_filter in get_physical_plan(summary.drop_conflicts(spark, sample))
