"""Jobs that extract, reconcile and format the current attendance summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.operators import conflicts
from rollbook.operators.attributes import to_attributes, unfit_figures
from rollbook.plans import people, promotion, summary
from rollbook.plans.summary import STUDENT_KEY
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.schemas import NAME_COLUMNS


def extract_summary(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the summary rows with at least one school id as ``extracted``."""
    run = JobRun(spark, sources, target, settings)
    return run.stage("extracted", run.extracted())


def find_conflicts(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ``conflicts`` report: all rows with a duplicate student number, ordered by name."""
    run = JobRun(spark, sources, target, settings)
    # Break ties by input partition so that even many exact duplicates spread across multiple files.
    extracted_df = run.extracted().withColumn("split", F.spark_partition_id())
    report = (
        conflicts.find_conflicts(extracted_df, STUDENT_KEY)
        .orderBy(*NAME_COLUMNS, "split")
        .drop("split")
    )
    return run.stage("conflicts", report)


def drop_conflicts(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return rows with a unique or null student number, which need no reconciliation."""
    return conflicts.drop_conflicts(
        JobRun(spark, sources, target, settings).extracted(), STUDENT_KEY
    )


def pick_later_primary(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Preview the rule for students who changed school: keep rows with a later ``p_nine_date``."""
    extracted_df = JobRun(spark, sources, target, settings).extracted()
    return summary.pick_later_primary(extracted_df, STUDENT_KEY).distinct()


def pick_lower_secondary(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Preview the rule for students in two programs: keep the lower ``s_pct`` under the merged name."""
    extracted_df = JobRun(spark, sources, target, settings).extracted()
    return summary.pick_lower_secondary(
        extracted_df, STUDENT_KEY, settings.programs
    ).distinct()


def promote_secondary(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Preview the rule for two programs and no primary school: the higher ``s_pct`` becomes primary."""
    extracted_df = JobRun(spark, sources, target, settings).extracted()
    return promotion.promote_secondary(extracted_df, STUDENT_KEY, settings.programs)


def reconcile_students(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resolve conflicting student rows with the three rules; stage ``conflicts`` and ``reconciled``."""
    run = JobRun(spark, sources, target, settings)
    return run.stage("reconciled", run.reconciled(partial(run.stage, "conflicts")))


def reconcile_one_row_per_student(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Consolidate to exactly one row per student, following the intent of the reconciliation rules."""
    extracted_df = JobRun(spark, sources, target, settings).extracted()
    return summary.consolidate_student_rows(extracted_df, settings.programs.merged_name)


def students_lost_in_reconciliation(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return students dropped by reconciliation, whose letter fields are therefore not refreshed."""
    run = JobRun(spark, sources, target, settings)
    return summary.find_dropped_students(
        run.extracted(), run.condensed(), settings.programs
    )


def summary_attributes(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Unpivot the reconciled summary into formatted letter attributes; stage ``unfit_figures``."""
    run = JobRun(spark, sources, target, settings)
    condensed_df = run.condensed(partial(run.stage, "reconciled_condensed"))
    run.report_unfit(unfit_figures(condensed_df, STUDENT_KEY, settings.summary_fields))
    return to_attributes(condensed_df, STUDENT_KEY, settings.summary_fields)


def unformattable_figures(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return reconciled values that overflow their field and are stored as ``*`` or skipped."""
    condensed_df = JobRun(spark, sources, target, settings).condensed()
    unformattable_df = unfit_figures(condensed_df, STUDENT_KEY, settings.summary_fields)
    return unformattable_df.withColumn(
        "figure", F.expr("CAST(figure AS DECIMAL(18, 6))")
    )


def resolve_entities(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resolve each summary value to its matching ``person_id`` and the ``owner_id`` used for inserts."""
    run = JobRun(spark, sources, target, settings)
    attributes = to_attributes(run.condensed(), STUDENT_KEY, settings.summary_fields)
    return people.resolve_people(attributes.filter("value IS NOT NULL"), run.people())


def unresolved_students(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return reconciled student numbers that match no person, multiple people or the wrong identity."""
    run = JobRun(spark, sources, target, settings)
    person = run.read("person")
    person_identity = run.read("person_identity")
    return people.find_unresolved_student_numbers(
        run.condensed(), person, person_identity
    )
