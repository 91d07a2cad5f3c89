"""Forecast each calendar's daily absence rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.learning.models import fit_linear, with_features
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources

LEVEL_HALF_LIFE_DAYS = 28
# Prior weight for the seasonal factor: the data outweighs it after about this many absence days.
SHAPE_PRIOR_DAYS = 100.0

# Absence varies by weekday and grows logarithmically in the weeks after a calendar starts.
SHAPE_TERMS = [
    *(f"double(weekday(school_date) = {day})" for day in range(5)),
    "ln(1 + datediff(school_date, first_date) / 7)",
]


def forecast_school_absence(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    cutoff: date = date(2024, 10, 17),
) -> DataFrame:
    """Return each calendar's forecast and actual absence rates from ``cutoff`` onwards.

    Useful for planning letter volume and for spotting days that deviate sharply from the forecast.
    """
    run = JobRun(spark, sources, target, settings)
    return forecast(run.stage("daily_rates", daily_rates(run.facts())), cutoff)


def daily_rates(facts: DataFrame) -> DataFrame:
    return facts.groupBy("calendar_id", "school_date").agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("double(sum(absence)) / count(*) AS actual_rate"),
    )


def forecast(rates: DataFrame, cutoff: date) -> DataFrame:
    """Forecast ``daily_rates`` from ``cutoff`` onwards, training on the earlier dates.

    A forecast is the calendar's level times a seasonal factor (``shape``). All calendars share one
    seasonal model, fitted to the daily deviations from each calendar's own mean. The level is an
    exponentially weighted mean of the calendar's seasonally adjusted historical rates.
    """
    is_past = F.col("school_date") < cutoff
    first_date = F.expr("min(school_date) AS first_date")
    start_dates = rates.filter(is_past).groupBy("calendar_id").agg(first_date)
    terms = {f"term_{i}": F.expr(term) for i, term in enumerate(SHAPE_TERMS)}
    days = rates.join(start_dates, "calendar_id").withColumns(terms)
    means = (
        days.filter(is_past)
        .groupBy("calendar_id")
        .agg(
            F.expr(
                f"{_weighted_mean_sql('actual_rate', 'fact_rows')} AS baseline_rate"
            ),
            *(
                F.expr(f"{_weighted_mean_sql(name, 'fact_rows')} AS mean_{name}")
                for name in terms
            ),
        )
    )
    days = with_features(
        days.join(means, "calendar_id"), [f"{name} - mean_{name}" for name in terms]
    )

    examples = days.filter(is_past & F.expr("baseline_rate > 0")).selectExpr(
        "features",
        "actual_rate / baseline_rate - 1 AS label",
        "fact_rows * baseline_rate AS weight",
    )
    predictions = fit_linear(examples, len(terms), SHAPE_PRIOR_DAYS).transform(days)
    predictions = predictions.withColumn(
        "shape", F.expr("greatest(1 + prediction, 0.1)")
    )

    age_sql = (
        f"least(datediff(DATE'{cutoff}', school_date) / {LEVEL_HALF_LIFE_DAYS}, 100)"
    )
    level_sql = _weighted_mean_sql(
        "actual_rate / shape", f"fact_rows * shape * pow(0.5, {age_sql})"
    )
    levels = (
        predictions.filter(is_past)
        .groupBy("calendar_id")
        .agg(F.expr(f"{level_sql} AS level"))
    )
    return (
        predictions.filter(~is_past)
        .join(levels, "calendar_id")
        .selectExpr(
            *rates.columns, "baseline_rate", "least(level * shape, 1) AS forecast_rate"
        )
    )


def _weighted_mean_sql(value: str, weight: str) -> str:
    return f"sum(({value}) * {weight}) / sum({weight})"
