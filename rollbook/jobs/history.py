"""Jobs that process historical extracts of the attendance summary."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import audit_timestamp
from rollbook.jobs.run import JobRun, Target
from rollbook.jobs.sync_steps import SUMMARY_PASS
from rollbook.operators.attributes import unfit_figures
from rollbook.operators.merge import MergePass, merge_attributes
from rollbook.operators.row_ids import next_id
from rollbook.plans import history, summary
from rollbook.plans.summary import EXTRACT_KEY
from rollbook.session import run_concurrently
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import STORE_COLUMNS, STUDENT_NUMBER
from rollbook.sources.scratch import scratch_space

_REPLAY_LABEL_PREFIX = "replay of extract "


def summary_extract_changes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return field-level changes between the latest historical extract and the current summary."""
    run = JobRun(spark, sources, target, settings)
    extracts = run.read("summary_history")
    (latest_date,) = extracts.agg(F.max("extract_date")).first()
    latest_extract = extracts.filter(F.col("extract_date") == latest_date)
    return history.get_field_changes(
        latest_extract, run.read("attendance_summary"), settings
    )


def attribute_history(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``attribute_history``, an SCD Type 2 table for point-in-time lookups of letter fields."""
    run = JobRun(spark, sources, target, settings)
    observations = history.observations(run.read("summary_history"), settings)
    return run.stage("attribute_history", history.build_validity_periods(observations))


def replay_summary_extracts(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    time_of_day: time = time(7),
) -> DataFrame:
    """Backfill the attribute table after an outage by merging historical extracts, oldest first.

    Each extract is timestamped with its own date at ``time_of_day`` and published as a version
    labeled with that date, so a restart resumes after the last one applied. Returns the table,
    with a null id for rows inserted by any replayed extract.
    """
    run = JobRun(spark, sources, target, settings)
    table = run.open_store()
    replay_versions = [
        version
        for version in table.history()
        if (version.label or "").startswith(_REPLAY_LABEL_PREFIX)
    ]
    extracts = run.read("summary_history")
    if replay_versions:
        last_replayed_date = date.fromisoformat(
            replay_versions[0].label.removeprefix(_REPLAY_LABEL_PREFIX)
        )
        extracts = extracts.filter(F.col("extract_date") > last_replayed_date)
    base_version = (
        table.version(replay_versions[-1].number - 1) if replay_versions else table.head
    )
    first_new_id = next_id(table.read(base_version), "custom_id")

    _merge_extracts_in_order(run, extracts, time_of_day)
    masked_id = F.expr(f"IF(custom_id < {first_new_id}, custom_id, NULL)")
    return table.read().withColumn("custom_id", masked_id).select(STORE_COLUMNS)


def _merge_extracts_in_order(
    run: JobRun, extracts: DataFrame, time_of_day: time
) -> None:
    settings = run.settings
    # Only the merges must run sequentially, so reconcile all extracts in a single batch.
    condensed_df = summary.condensed(
        summary.filter_usable_rows(extracts, EXTRACT_KEY),
        settings.programs,
        EXTRACT_KEY,
    )
    with scratch_space(run.spark) as materialize:
        reconciled_df, people, district_id, extract_dates = run_concurrently(
            run.spark,
            lambda: materialize(condensed_df.sortWithinPartitions("extract_date")),
            lambda: materialize(run.people()),
            run.district_id,
            extracts.select("extract_date").distinct().collect,
        )
        run.report_unfit(
            unfit_figures(reconciled_df, EXTRACT_KEY, settings.summary_fields)
        )
        for (extract_date,) in sorted(extract_dates):
            extract = reconciled_df.filter(F.col("extract_date") == extract_date)
            merged_df = merge_attributes(
                run.store(),
                [MergePass(SUMMARY_PASS, extract, settings.letter_fields)],
                people,
                STUDENT_NUMBER,
                stamp=audit_timestamp(datetime.combine(extract_date, time_of_day)),
                district_id=district_id,
                first_id=next_id(run.store(), "custom_id"),
                materialize=materialize,
            )
            run.publish_store(
                merged_df, f"{_REPLAY_LABEL_PREFIX}{extract_date.isoformat()}"
            )
