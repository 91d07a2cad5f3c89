"""Cluster students by absence pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.run import JobRun, Target
from rollbook.learning.models import with_features
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.inputs import Sources
from rollbook.sources.scratch import scratch_space

# Each share is the fraction of fact rows that match its condition. Monday is weekday 0.
PATTERNS = {
    "edge_share": "absence = 1 AND weekday(school_date) IN (0, 4)",
    "midweek_share": "absence = 1 AND weekday(school_date) NOT IN (0, 4)",
    "partial_share": "absence > 0 AND absence < 1",
}
SHARES = list(PATTERNS)

POINTS_PER_TASK = 50_000


def cluster_absence_patterns(
    spark: SparkSession,
    sources: Sources,
    target: Target = None,
    settings: Settings = DEFAULTS,
    *,
    clusters: int = 4,
    min_facts: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster students by absence pattern, so that letters can be tailored to each cluster."""
    run = JobRun(spark, sources, target, settings)
    profiles = run.stage("absence_profiles", absence_profiles(run.facts(), min_facts))
    return cluster(profiles, clusters, seed)


def absence_profiles(facts: DataFrame, min_facts: int) -> DataFrame:
    shares = [
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in PATTERNS.items()
    ]
    profiles = facts.groupBy("person_id").agg(F.expr("count(*) AS facts"), *shares)
    return profiles.filter(F.col("facts") >= min_facts).drop("facts")


def cluster(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster`` column, numbered from lowest to highest absence.

    Shares are ratios of small counts, so many people have identical features. The model is trained
    on the distinct points, weighted by person count and sorted so that reruns are deterministic.
    """
    with scratch_space(profiles.sparkSession) as materialize:
        points = materialize(
            profiles.groupBy(SHARES).agg(F.expr("double(count(*)) AS people"))
        )
        point_count = points.count()
        if point_count == 0:
            return profiles.withColumn("cluster", F.lit(0))
        partitioned = points.repartition(1 + point_count // POINTS_PER_TASK, *SHARES)
        estimator = KMeans(
            k=clusters, seed=seed, weightCol="people", maxIter=100, tol=1e-4
        )
        model = estimator.fit(
            with_features(partitioned.sortWithinPartitions(SHARES), SHARES)
        )
    centroid_sums = [float(center.sum()) for center in model.clusterCenters()]
    sorted_cluster_ids = sorted(
        range(len(centroid_sums)), key=centroid_sums.__getitem__
    )
    cluster_rank = (
        F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")).cast("int") - 1
    )
    predictions = model.transform(with_features(profiles, SHARES))
    return predictions.select(*profiles.columns, cluster_rank.alias("cluster"))
