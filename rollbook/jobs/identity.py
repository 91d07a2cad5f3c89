"""Entity resolution jobs that identify records belonging to the same student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.run import JobRun, Target
from rollbook.plans import identity
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.scratch import scratch_space


def link_person_records(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``person_groups``: connected components of records linked by student number or identity."""
    run = JobRun(spark, sources, target, settings)
    person = run.read("person")
    person_identity = run.read("person_identity")
    with scratch_space(spark) as materialize:
        groups = identity.person_groups(person, person_identity, materialize)
        return run.stage("person_groups", groups)


def match_unknown_students(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Suggest a person by fuzzy name match for summary students with an unknown student number."""
    run = JobRun(spark, sources, target, settings)
    return identity.match_by_name(run.extracted(), run.read("person"), run.people())
