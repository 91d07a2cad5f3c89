"""Streaming job for new rows in the attribute table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.operators import cleanup
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.streaming.runner import Flow, read_input_stream, run_flows, upsert_groups


def stream_duplicate_audit(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag a (person, attribute) key in ``duplicate_watch`` as soon as it has a second row.

    State per key has a fixed size, since conflicts are detected by comparing min and max values.
    """
    run = JobRun(spark, sources, target, settings)
    stream_df = read_input_stream(run, "attribute_value").filter(
        "person_id IS NOT NULL"
    )
    key_stats = (
        cleanup.in_scope(stream_df, run.attribute_scope())
        .groupBy(cleanup.PERSON_ATTRIBUTE_KEY)
        .agg(
            F.expr("count(*) AS att_count"),
            F.expr("min(custom_id) AS first_id"),
            F.expr("(min(value) <> max(value)) IS TRUE AS conflicting"),
        )
    )
    audit_table = run.keyed_table("duplicate_watch", cleanup.PERSON_ATTRIBUTE_KEY)
    duplicates = key_stats.filter("att_count > 1")
    run_flows(
        run, Flow("duplicate_watch", duplicates, partial(upsert_groups, audit_table))
    )
    return audit_table.read()
