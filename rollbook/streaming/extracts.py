"""Streaming jobs for incoming summary extracts.

A single late row can introduce a conflict in a student's extract, changing or retracting earlier
results. Both jobs therefore retain the relevant rows and reconcile affected keys on every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import lookup_join
from rollbook.plans import history, summary
from rollbook.plans.people import resolve_people
from rollbook.plans.summary import EXTRACT_KEY, STUDENT_KEY
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import STUDENT_NUMBER, SUMMARY_COLUMNS
from rollbook.sources.scratch import scratch_space
from rollbook.streaming.runner import Flow, append_once, read_input_stream, run_flows


def stream_reconcile_students(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``current_summary``: the reconciled rows from each student's latest extract."""
    run = JobRun(spark, sources, target, settings)
    latest_table = run.keyed_table("newest_extract_rows", STUDENT_KEY)
    summary_table = run.keyed_table("current_summary", STUDENT_KEY)

    def update_summary(batch: DataFrame, label: str) -> None:
        if latest_table.table.head:
            batch = latest_table.read(only=batch.select(STUDENT_NUMBER)).unionByName(
                batch
            )
        latest_table.upsert(latest_per_key(batch, STUDENT_KEY, "extract_date"), label)
        latest_rows = latest_table.read_upserted()
        reconciled = summary.reconciled(latest_rows, settings.programs, EXTRACT_KEY)
        summary_table.upsert(reconciled, label, cleared=latest_rows)

    run_flows(run, Flow("current_summary", _read_usable_rows(run), update_summary))
    return summary_table.read().select(*SUMMARY_COLUMNS, "extract_date")


def stream_summary_sync(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``current_values``: the latest non-null text value per person and attribute.

    Values from every extract are retained in ``extract_values``, so an older value can be restored
    when a newer one is retracted.
    """
    run = JobRun(spark, sources, target, settings)
    extracts_table = run.table("extract_rows", day_column="extract_date")
    history_table = run.keyed_table("extract_values", EXTRACT_KEY)
    current_table = run.keyed_table("current_values", ["person_id"])
    people = run.people()

    def update_current_values(batch: DataFrame, label: str) -> None:
        new_rows = append_once(extracts_table, batch, label)
        affected_keys = new_rows.select(*EXTRACT_KEY).distinct()
        with scratch_space(spark) as materialize:
            rows = materialize(
                lookup_join(
                    extracts_table.read_days(new_rows),
                    affected_keys,
                    EXTRACT_KEY,
                    "left_semi",
                )
            )
            history_table.upsert(
                history.observations(rows, settings), label, cleared=affected_keys
            )
        students = new_rows.select(STUDENT_NUMBER).distinct()
        values = resolve_people(
            history.get_latest_values(history_table.read(only=students)), people
        )
        current_table.upsert(
            values.select("person_id", "attribute_id", "value", "extract_date"),
            label,
            cleared=lookup_join(people, students, STUDENT_KEY, "left_semi"),
        )

    run_flows(
        run, Flow("current_values", _read_usable_rows(run), update_current_values)
    )
    return current_table.read()


def _read_usable_rows(run: JobRun) -> DataFrame:
    stream_df = read_input_stream(run, "summary_history").filter(
        F.isnotnull(STUDENT_NUMBER)
    )
    return summary.filter_usable_rows(stream_df, EXTRACT_KEY)
