"""Streaming jobs for the daily absence feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.facts import append_batch_to_ledger
from rollbook.jobs.run import JobRun, Target
from rollbook.operators.groups import repartition_by_key_range
from rollbook.operators.joins import lookup_null_safe
from rollbook.plans import attendance, enrollment, fallback, ledger
from rollbook.plans.facts import ATTENDEE_KEY
from rollbook.plans.fallback import METRICS_KEY, TEXT_COLUMNS
from rollbook.session import run_concurrently
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import STUDENT_NUMBER
from rollbook.sources.scratch import scratch_space
from rollbook.streaming.runner import (
    Flow,
    append_once,
    read_input_stream,
    run_flows,
    upsert_groups,
)


def stream_daily_dedup(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate reports into ``daily_reports``, regardless of how late a duplicate arrives.

    Each batch is anti-joined against the output table, which avoids keeping a second copy of all
    facts in streaming state. Only the school dates present in the batch are read.
    """
    run = JobRun(spark, sources, target, settings)
    reports_table = run.table("daily_reports", day_column="school_date", ranged=True)

    def append_new_reports(batch: DataFrame, label: str) -> None:
        if reports_table.is_at(label):
            return
        new_rows = repartition_by_key_range(
            batch, ["school_date", *batch.drop("school_date").columns]
        ).distinct()
        if reports_table.head:
            new_rows = lookup_null_safe(
                new_rows, reports_table.read_days(batch), batch.columns, "left_anti"
            )
        reports_table.append(new_rows, label)

    stream_df = read_input_stream(run, "daily_absence").drop("loaded_at")
    run_flows(run, Flow("daily_reports", stream_df, append_new_reports))
    return reports_table.read()


def stream_school_weekly_absence(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    late_after_days: int = 7,
) -> DataFrame:
    """Maintain ``weekly_absence`` totals per calendar and route late facts to ``late_facts``.

    Lateness is the delay between a row's school date and load date, independent of arrival order.
    Streaming state holds one row per calendar and week.
    """
    run = JobRun(spark, sources, target, settings)
    valid_df = read_input_stream(run, "daily_absence").filter(
        "calendar_id IS NOT NULL AND school_date IS NOT NULL AND absence >= 0 AND absence <= 1"
    )
    is_late = f"datediff(date(loaded_at), school_date) > {late_after_days:d}"
    with_week = valid_df.withColumn(
        "week_start", F.expr("date_sub(school_date, weekday(school_date))")
    )
    keys = ["calendar_id", "week_start"]
    totals = with_week.groupBy(keys).agg(
        F.expr(f"count_if(NOT {is_late}) AS fact_rows"),
        F.expr(f"coalesce(sum(IF({is_late}, NULL, absence)), 0) AS absent_days"),
        F.expr(f"count_if({is_late}) AS late_rows"),
    )
    weekly_table = run.keyed_table("weekly_absence", keys)
    run_flows(
        run,
        Flow("weekly_absence", totals, partial(upsert_groups, weekly_table)),
        Flow(
            "late_facts",
            valid_df.filter(is_late),
            partial(append_once, run.table("late_facts")),
        ),
    )
    return weekly_table.read()


def stream_absence_alerts(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    thresholds: Sequence[int] = (3, 6, 9),
) -> DataFrame:
    """Maintain ``absence_alerts``: the day a student's cumulative absences reach each threshold.

    A late fact can move an alert earlier and a correction can retract it, so alerts are recomputed
    for every student whose absences a batch affects. Absences are stored separately from the full
    fact ledger, so each batch reads the ledger only for the days it contains.
    """
    run = JobRun(spark, sources, target, settings)
    ledger_table = run.table("alert_ledger", day_column="day_no", ranged=True)
    absences_table = run.keyed_table("standing_absences", ATTENDEE_KEY)
    alerts_table = run.keyed_table("absence_alerts", ATTENDEE_KEY)

    def update_alerts(batch: DataFrame, label: str) -> None:
        if not ledger_table.is_at(label):
            append_batch_to_ledger(batch, label, ledger_table)
        changes = ledger.filter_absence_changes(ledger_table.read_added())
        affected_keys = changes.select(ATTENDEE_KEY)
        existing = (
            absences_table.read(only=affected_keys)
            if absences_table.table.head
            else None
        )
        absences_table.upsert(
            ledger.standing_absences(changes, existing), label, cleared=affected_keys
        )
        crossings = attendance.find_threshold_crossings(
            absences_table.read_upserted(), thresholds
        )
        alerts_table.upsert(crossings, label, cleared=affected_keys)

    stream_df = read_input_stream(run, "daily_absence").drop(STUDENT_NUMBER, "school")
    run_flows(run, Flow("absence_alerts", stream_df, update_alerts))
    return alerts_table.read()


def stream_fallback_metrics(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update ``running_metrics`` for both fallbacks as daily facts arrive.

    Each batch is aggregated and merged into the stored totals, and only changed metrics are
    written. The summary and enrollments are assumed to be static for the lifetime of the target.
    """
    run = JobRun(spark, sources, target, settings)
    metrics_table = run.keyed_table("running_metrics", METRICS_KEY)
    service_types = [f.service_type for f in settings.fallbacks]

    with run.scratch() as materialize:
        reconciled = materialize(run.reconciled(materialize))
        enrollments, students = run_concurrently(
            spark,
            lambda: materialize(
                enrollment.count_current_enrollments(
                    run.read("enrollment"), service_types
                )
            ),
            lambda: materialize(
                fallback.find_eligible_students(reconciled, settings.fallbacks)
            ),
        )

        def update_metrics(batch: DataFrame, label: str) -> None:
            with scratch_space(spark) as materialize_batch:
                totals = fallback.aggregate_fact_totals(batch)
                enrolled = materialize_batch(
                    fallback.aggregate_enrolled_totals(totals, students, enrollments)
                )
                aggregates = fallback.figures(enrolled, students)
                if metrics_table.table.head:
                    affected_keys = enrolled.select(
                        *fallback.CASE, "person_id", "school"
                    )
                    aggregates = fallback.merge_totals(
                        aggregates, metrics_table.read(only=affected_keys)
                    )
                metrics_table.upsert(fallback.with_metrics(aggregates), label)

        stream_df = read_input_stream(run, "daily_absence").drop(
            "school_date", "loaded_at"
        )
        run_flows(run, Flow("running_metrics", stream_df, update_metrics))
    return metrics_table.read().select(*METRICS_KEY, *TEXT_COLUMNS)
