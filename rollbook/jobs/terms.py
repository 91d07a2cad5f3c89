"""Job that closes a school term. A sync cannot, as it never clears metrics or updates the term."""

from __future__ import annotations

import logging
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.functions.text import EXACT
from rollbook.jobs.run import JobRun, Target
from rollbook.plans import terms
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import STORE_COLUMNS
from rollbook.sources.tables import VersionedTable

log = logging.getLogger(__name__)


def close_term(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    closing_term: str = "1",
    next_term: str = "2",
    school_year: str = "",
    archive: str = "",
) -> DataFrame:
    """Archive the letter fields, remove the term's metrics and advance the current term.

    The letter rows are first published unchanged to ``<archive>/term-<closing_term>``, by default
    under ``<target>/term_archive``. The live table is published afterwards, in the same commit that
    marks the term as closed. The job is therefore idempotent: an interrupted run can be resubmitted,
    and a completed one writes nothing, regardless of its run time or any later syncs. Use
    ``school_year`` to distinguish term names that repeat across years.

    Returns the union of both tables, with a ``place`` column of ``live`` or ``archive``.
    """
    if closing_term == next_term:
        raise RollbookError(f"term {closing_term} cannot follow itself")
    run = JobRun(spark, sources, target, replace(settings, collation=EXACT))
    path = _build_archive_path(closing_term, school_year)
    archive_table = (
        VersionedTable(spark, f"{archive}/{path}")
        if archive
        else run.table(f"term_archive/{path}")
    )
    label = f"closing of {path}"
    if run.store_table.find(label):
        log.info("the %s is already published", label)
    else:
        store = run.open_store().read().select(STORE_COLUMNS)
        archive_table.replace(
            terms.filter_by_fields(store, settings.letter_fields), label
        )
        retained_rows = terms.exclude_fields(store, settings.summary_fields)
        live_rows = terms.advance_term(
            retained_rows, settings.term_field, closing_term, next_term, run.stamp()
        )
        run.publish_store(live_rows, label)
    archived_rows = archive_table.read().selectExpr("'archive' AS place", "*")
    return run.store().selectExpr("'live' AS place", "*").unionByName(archived_rows)


def _build_archive_path(term: str, school_year: str) -> str:
    """Build a unique relative path for a term and year, URL-encoding any special characters."""
    year_prefix = f"year-{quote(school_year, safe='')}/" if school_year else ""
    return f"{year_prefix}term-{quote(term, safe='')}"
