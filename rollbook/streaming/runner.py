"""Run streaming queries with ``foreachBatch`` handlers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.text import with_collation
from rollbook.jobs.run import JobRun
from rollbook.sources.keyed_table import KeyedTable
from rollbook.sources.tables import VersionedTable


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its micro-batch handler.

    ``handle`` receives the batch and a label that is stable across retries. For a streaming
    aggregation, each batch contains only the updated groups.
    """

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, str], object]


def read_input_stream(run: JobRun, name: str) -> DataFrame:
    """Read the named input as a streaming DataFrame with the configured collation."""
    stream_df = run.inputs.stream(name, run.settings.files_per_batch)
    return with_collation(stream_df, run.settings.collation)


def run_flows(run: JobRun, *flows: Flow) -> None:
    """Run the flows concurrently until all terminate. If one fails, stop the others."""
    queries = []
    try:
        queries.extend(_start_query(run, flow) for flow in flows)
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def append_once(table: VersionedTable, batch: DataFrame, label: str) -> DataFrame:
    """Append a batch unless it is already committed, and return its stored rows."""
    if not table.is_at(label):
        table.append(batch, label)
    return table.read_added()


def upsert_groups(table: KeyedTable, changed: DataFrame, label: str) -> None:
    """Upsert the changed groups of a streaming aggregation."""
    if table.table.is_at(label):
        # The batch is already committed, but Spark's state store only advances if it is evaluated.
        changed.write.format("noop").mode("append").save()
    else:
        table.upsert(changed, label)


def _start_query(run: JobRun, flow: Flow) -> StreamingQuery:
    interval = run.settings.trigger_interval
    return (
        flow.rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{run.folder}/checkpoints/{flow.name}")
        .foreachBatch(lambda batch, batch_id: flow.handle(batch, f"batch {batch_id}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
