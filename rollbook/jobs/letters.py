"""Jobs that read the attribute table for letter exports and data quality checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.plans import letters
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.csv_files import export_csv
from rollbook.sources.inputs import Sources


def letter_fields_wide(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot the stored attributes to one row per student and one column per letter field."""
    return _pivot_letter_fields(JobRun(spark, sources, target, settings))


def export_letter_files(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    threshold: Decimal = Decimal(9),
) -> DataFrame:
    """Write mail-merge CSV files for students whose primary absences reach ``threshold`` days.

    Files are written to ``<target>/letters/school=<id>/``, and any previous export is moved to
    ``<target>/letters_archive``. Returns the exported rows, read back from the files.
    """
    run = JobRun(spark, sources, target, settings)
    recipients = letters.find_students_due_letters(_pivot_letter_fields(run), threshold)
    # Rebalancing produces one file per small school while still splitting skewed partitions.
    rebalanced_df = recipients.hint("rebalance", "p_school_id")
    return export_csv(
        rebalanced_df, f"{run.folder}/letters", {"school": F.col("p_school_id")}
    )


def parse_attribute_values(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse stored attribute values as numbers and dates, flagging malformed values."""
    attributes = JobRun(spark, sources, target, settings).store()
    return letters.parsed_values(attributes, settings.summary_fields)


def attribute_coverage(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Profile each attribute: person coverage and counts of nulls, empty values and duplicates."""
    run = JobRun(spark, sources, target, settings)
    return letters.compute_attribute_coverage(run.store(), run.read("attribute_def"))


def _pivot_letter_fields(run: JobRun) -> DataFrame:
    return letters.pivot_fields(
        run.store(), run.people("left"), run.settings.letter_fields
    )
