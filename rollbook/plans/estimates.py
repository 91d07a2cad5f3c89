"""Approximate statistics from sketches and samples whose size is independent of group size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import top_per_key
from rollbook.plans.facts import ATTENDEE_KEY
from rollbook.sources.schemas import STUDENT_NUMBER

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def build_monthly_sketches(daily: DataFrame) -> DataFrame:
    """Count absence records and build an HLL sketch of absent people per calendar and month."""
    absences = daily.filter("absence > 0").dropna(subset=[*ATTENDEE_KEY, "school_date"])
    month = F.trunc("school_date", "month").alias("month_start")
    return absences.groupBy("calendar_id", month).agg(
        F.expr("count(*) AS fact_rows"),
        F.hll_sketch_agg("person_id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_absent_students(sketches: DataFrame) -> DataFrame:
    """Merge ``build_monthly_sketches`` output into distinct counts by month, calendar and district."""
    scopes_expr = """stack(3,
        'month', calendar_id, month_start,
        'calendar', calendar_id, NULL,
        'district', NULL, NULL) AS (scope, calendar_id, month_start)"""
    return (
        sketches.selectExpr(scopes_expr, "fact_rows", "sketch")
        .groupBy("scope", "calendar_id", "month_start")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS students"),
        )
    )


def estimate_absence_percentiles(
    daily: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of reported absent days per person, for each calendar."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        daily.filter("absence >= 0 AND absence <= 1")
        .dropna(subset=ATTENDEE_KEY)
        .groupBy(ATTENDEE_KEY)
        .agg(F.expr("sum(absence) AS total"))
        .groupBy("calendar_id")
        .agg(
            F.expr("count(*) AS students"),
            F.percentile_approx("total", fractions, PERCENTILE_ACCURACY).alias(
                "absent_days"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .selectExpr(
            "calendar_id", "students", "inline(arrays_zip(percentile, absent_days))"
        )
        .select("calendar_id", "percentile", "students", "absent_days")
    )


def estimate_frequent_values(store: DataFrame, min_share: float) -> DataFrame:
    """Estimate the frequent values (heavy hitters) of each attribute.

    Returns every value with a relative frequency of at least ``min_share``, and none below half
    that. The sketch's error stays under ``min_share / 20``, and the cutoff is midway between
    the two bounds. Only sketches are shuffled, never the raw values.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.001 and 1")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    return (
        store.filter("attribute_id IS NOT NULL AND value IS NOT NULL")
        .groupBy("attribute_id")
        .agg(
            F.expr("count(*) AS attribute_rows"),
            F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr(
            "attribute_id", "attribute_rows", "inline(top) AS (value, value_rows)"
        )
        .filter(f"value_rows >= {0.75 * min_share} * attribute_rows")
        .select("attribute_id", "value", "attribute_rows", "value_rows")
    )


def sample_students_per_school(
    summary: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct students from each primary school.

    Students are ordered by a seeded hash, so the sample does not depend on row order or retries.
    """
    students = summary.select("p_school_id", STUDENT_NUMBER).dropna().distinct()
    seeded_hash = F.xxhash64(F.lit(seed), "p_school_id", STUDENT_NUMBER)
    sample = top_per_key(
        students, ["p_school_id"], [seeded_hash, STUDENT_NUMBER], sample_size, "draw_no"
    )
    populations = students.groupBy("p_school_id").agg(F.expr("count(*) AS population"))
    return sample.join(populations, "p_school_id").select(
        "p_school_id", "draw_no", STUDENT_NUMBER, "population"
    )
