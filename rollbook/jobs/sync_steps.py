"""Shared steps for the sync job and its variants."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import TableError
from rollbook.functions.text import EXACT, with_collation
from rollbook.jobs.run import JobRun
from rollbook.operators import cleanup
from rollbook.operators.attributes import unfit_figures
from rollbook.operators.groups import union_all
from rollbook.operators.merge import MergePass, merge_attributes
from rollbook.operators.row_ids import next_id
from rollbook.plans import enrollment, fallback
from rollbook.session import run_concurrently
from rollbook.settings import Fallback
from rollbook.sources import scratch
from rollbook.sources.schemas import STORE_COLUMNS, STUDENT_NUMBER

log = logging.getLogger(__name__)

SUMMARY_PASS = "summary"
AFTER_SUMMARY = "after_summary_pass"


def compute_fallback_metrics(
    run: JobRun,
    reconcile: Callable[[], DataFrame],
    fallbacks: Sequence[Fallback],
    materialize: scratch.Materialize,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized output of ``reconcile`` and the metrics for all ``fallbacks``.

    The daily facts are scanned once, concurrently with the summary reconciliation.
    """

    def compute_enrolled_totals() -> DataFrame:
        # Pre-aggregate on exact strings to avoid applying an expensive collation to the largest table.
        totals = fallback.aggregate_fact_totals(run.inputs.read("daily_absence"))
        totals = with_collation(totals, run.settings.collation)
        candidates = fallback.find_fallback_candidates(run.extracted(), fallbacks)
        service_types = [f.service_type for f in fallbacks]
        enrollment_counts = enrollment.count_current_enrollments(
            run.read("enrollment"), service_types
        )
        return materialize(
            fallback.aggregate_enrolled_totals(totals, candidates, enrollment_counts)
        )

    reconciled, enrolled_totals = run_concurrently(
        run.spark, reconcile, compute_enrolled_totals
    )
    eligible_students = materialize(
        fallback.find_eligible_students(reconciled, fallbacks)
    )
    return reconciled, fallback.figures(enrolled_totals, eligible_students)


def build_summary_pass(run: JobRun, reconciled: DataFrame) -> MergePass:
    return MergePass(SUMMARY_PASS, reconciled, run.settings.letter_fields)


def build_fallback_pass(run: JobRun, config: Fallback, metrics: DataFrame) -> MergePass:
    return MergePass(config.name, metrics, (*config.fields, run.settings.term_field))


def build_dry_run_passes(
    run: JobRun, materialize: scratch.Materialize
) -> list[MergePass]:
    """Build all three merge passes without writing to the target."""
    fallbacks = run.settings.fallbacks
    reconciled, metrics = compute_fallback_metrics(
        run, lambda: materialize(run.reconciled(materialize)), fallbacks, materialize
    )
    metrics = materialize(metrics)
    fallback_passes = [
        build_fallback_pass(run, f, fallback.metrics_of(metrics, f)) for f in fallbacks
    ]
    return [build_summary_pass(run, reconciled), *fallback_passes]


def dry_run_merge(
    run: JobRun,
    passes: Sequence[MergePass],
    materialize: scratch.Materialize,
    first_id: int | None = None,
) -> DataFrame:
    """Return the table that a sync would publish, with its change-tracking columns."""
    return merge_attributes(
        run.store(),
        passes,
        run.people(),
        STUDENT_NUMBER,
        stamp=run.stamp(),
        district_id=run.district_id(),
        first_id=first_id,
        materialize=materialize,
    )


def clean_merged(run: JobRun, merged: DataFrame) -> DataFrame:
    """Remove duplicates and nulls from a merged table, preferring existing rows to newly inserted ones."""
    dedup_order = """struct(
        inserted_by IS NOT NULL,
        IF(inserted_by IS NULL, NULL, struct(person_id, attribute_id)),
        custom_id)"""
    scope = run.attribute_scope()
    duplicates = cleanup.find_duplicate_rows(merged, scope, run.people())
    return cleanup.remove_duplicates_and_nulls(merged, scope, duplicates, dedup_order)


def nullify_new_ids(merged: DataFrame) -> DataFrame:
    """Format a merged table as job output, setting ``custom_id`` to null on newly inserted rows."""
    output_id = F.expr("IF(inserted_by IS NULL, custom_id, NULL)")
    return merged.withColumn("custom_id", output_id).select(STORE_COLUMNS)


class AttributeSync:
    """A single sync run for the target's attribute table.

    Stages ``reconciled`` and a ``<name>_metrics`` table per fallback, then applies all passes in a
    single merge. Call ``save_summary_pass`` first to checkpoint the summary pass, so that a restart
    does not have to repeat the whole merge.

    Args:
        job_name: Identifies the run, together with the run time. A published run is not repeated.
        with_summary: Whether to merge the summary values.
        fallbacks: The fallback passes to apply after the summary. Defaults to both.
        update, insert: Whether each pass applies updates and inserts, respectively.
        resume: Whether to reuse the tables staged by an interrupted attempt of the same run.
    """

    def __init__(
        self,
        run: JobRun,
        job_name: str = "sync",
        *,
        with_summary: bool = True,
        fallbacks: Sequence[Fallback] | None = None,
        update: bool = True,
        insert: bool = True,
        resume: bool = False,
    ):
        self.label = run.label(job_name)
        self._run = run
        self._with_summary = with_summary
        self._fallbacks = run.settings.fallbacks if fallbacks is None else fallbacks
        self._update = update
        self._insert = insert
        self._resume = resume

    def save_summary_pass(self) -> None:
        """Merge the summary pass and stage the result as a checkpoint that this run resumes from."""
        self._run.open_store()
        with self._run.scratch() as materialize:
            merge = self._prepare_merge(self._run.store(), materialize)
            passes = [build_summary_pass(self._run, self._reconciled(materialize))]
            self._stage(AFTER_SUMMARY, lambda: merge(passes))
        self._resume = True

    def publish(
        self, post_process: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Publish the merge atomically and return the written rows with their change-tracking columns.

        The result is the full table, or only the appended rows for an insert-only sync.
        ``post_process`` optionally transforms the table before it is published. A completed run
        returns the rows it wrote, or raises ``TableError`` if the table has changed since, because
        those rows are stale.
        """
        with self._run.scratch() as materialize:
            table = self._run.open_store()
            if table.is_at(self.label):
                log.info("%s is already published", self.label)
                return table.read_added()
            if version := table.find(self.label):
                raise TableError(
                    f"{self.label} was published as version {version.number} of {table.root}, which "
                    "has changed since; give another run time to sync again"
                )
            merged = self.merged(materialize)
            if post_process:
                merged = post_process(materialize(merged))
            if self._update:
                return self._run.publish_store(merged, self.label)
            inserted = with_collation(merged.filter("inserted_by IS NOT NULL"), EXACT)
            return table.read_added(table.append(inserted, self.label))

    def merged(self, materialize: scratch.Materialize) -> DataFrame:
        """Validate the inputs, stage the passes and return the merged table without publishing it."""
        run = self._run
        checkpoint = self._staged(AFTER_SUMMARY)
        merge = self._prepare_merge(
            run.store() if checkpoint is None else checkpoint, materialize
        )
        reconciled, *fallback_metrics = self._stage_passes(materialize)
        passes, metric_checks = [], []
        if self._with_summary:
            metric_checks.append(
                partial(
                    unfit_figures,
                    reconciled,
                    [STUDENT_NUMBER],
                    run.settings.letter_fields,
                )
            )
            if checkpoint is None:
                passes.append(build_summary_pass(run, reconciled))
        for config, metrics in zip(self._fallbacks, fallback_metrics):
            metric_checks.append(partial(fallback.unfit_metrics, metrics, config))
            passes.append(build_fallback_pass(run, config, metrics))
        _, merged = run_concurrently(
            run.spark,
            lambda: run.report_unfit(union_all(check() for check in metric_checks)),
            lambda: merge(passes) if passes else checkpoint,
        )
        return merged

    def _prepare_merge(
        self, store: DataFrame, materialize: scratch.Materialize
    ) -> Callable[[Sequence[MergePass]], DataFrame]:
        """Validate the inputs and return a function that merges the given passes into ``store``."""
        run = self._run
        fallback_inputs = ["daily_absence", "enrollment"] if self._fallbacks else []
        _, district_id, first_id = run_concurrently(
            run.spark,
            lambda: run.inputs.check(
                "attendance_summary", "person", "person_identity", *fallback_inputs
            ),
            lambda: run.district_id() if self._insert else None,
            lambda: next_id(store, "custom_id") if self._insert else None,
        )
        return partial(
            merge_attributes,
            store,
            people=run.people(),
            key=STUDENT_NUMBER,
            stamp=run.stamp(),
            district_id=district_id,
            first_id=first_id,
            update=self._update,
            insert=self._insert,
            materialize=materialize,
        )

    def _reconciled(self, materialize: scratch.Materialize) -> DataFrame:
        return self._stage("reconciled", partial(self._run.reconciled, materialize))

    def _stage_passes(self, materialize: scratch.Materialize) -> list[DataFrame]:
        """Stage and return the reconciled summary, followed by the metrics of each fallback."""
        fallback_by_table = {
            f"{config.name}_metrics": config for config in self._fallbacks
        }
        unstaged = [
            config
            for name, config in fallback_by_table.items()
            if self._staged(name) is None
        ]
        reconcile = partial(self._reconciled, materialize)
        if unstaged:
            reconciled, metrics = compute_fallback_metrics(
                self._run, reconcile, unstaged, materialize
            )
        else:
            reconciled, metrics = reconcile(), None
        staging_tasks = (
            partial(self._stage, name, partial(fallback.metrics_of, metrics, config))
            for name, config in fallback_by_table.items()
        )
        return [reconciled, *run_concurrently(self._run.spark, *staging_tasks)]

    def _staged(self, name: str) -> DataFrame | None:
        """Return the table ``name`` if resuming and this run has already staged it, otherwise None."""
        if self._resume and (table := self._run.table(name)).is_at(self.label):
            return self._run.read_back(table)
        return None

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if (staged := self._staged(name)) is not None:
            return staged
        return self._run.stage(name, build(), self.label)
