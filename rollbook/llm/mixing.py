"""Resample sources to target mixture weights using only built-in Spark functions.

Documents are never shuffled by source. Word counts are partially aggregated before the shuffle, and
everything else is computed on a table with one row per source, which Spark broadcasts if small.

A single Bernoulli sample can miss its target widely when a few long documents dominate a source.
Each half of a source is therefore sampled with several seeds, and the pair of seeds whose total is
closest to the target is used. This is rejective sampling; see Fuller, "Some Design Properties of a
Rejective Sampling Procedure" (Biometrika 2009).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.runtime import workspace
from rollbook.llm.sampling import hash_uniform
from rollbook.llm.words import split_words
from rollbook.sources.scratch import Materialize, materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for the number of words to sample from each source.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is assigned to
    sources round-robin, in code-point order with nulls last. The total budget is ``volume`` times
    the corpus word count, allocated by weight. Each source is capped at ``max_repeats`` times its
    own word count, and any shortfall is redistributed to the other sources by weight.

    ``trials`` is the number of candidate seeds. With one, documents are sampled independently. With
    more, the sampling probability shifts for a document long enough to decide if the target is met.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    trials: int = 64

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its figures may be negative"
            )
        if self.trials < 1:
            raise ValueError("a mixture needs at least one trial")


def compute_source_rates(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the word count (``source_size``), ``target`` and sampling ``rate`` per ``source``.

    The rate is ``target / source_size``. Sources with no words or weight get a target and rate of 0.
    """
    return _compute_rates(_with_sampling_metadata(docs_df, mixture), mixture)


def assign_copies(
    docs_df: DataFrame, mixture: Mixture, materialize_plan: Materialize = materialize
) -> DataFrame:
    """Add a ``mix`` struct column, replacing any existing column with that name.

    It contains the document's word count (``size``), its source's ``source_size``, ``target`` and
    ``rate``, and ``copies``: the rate rounded down, plus one with probability equal to its fractional
    part. Sampling hashes the source's seed, the id and the text, so it is deterministic across
    retries and duplicate rows get the same result. Ties between seeds go to the first.

    Null is treated as a regular source, null text has zero words, and rows with a null id are
    sampled by their text. Texts are never truncated. Empty input returns an empty result.
    """
    annotated_df = _with_sampling_metadata(docs_df, mixture)
    with workspace(docs_df.sparkSession) as materialize_temp:
        metadata_df = materialize_temp(annotated_df.drop("row"))
        plan_df = materialize_plan(
            _with_best_trials(
                materialize_temp(_compute_rates(metadata_df, mixture)),
                metadata_df,
                mixture.trials,
            )
        )
    mix = F.struct("size", "source_size", "target", "rate", _copies().alias("copies"))
    joined_df = _join_on_source(annotated_df, plan_df).withColumn(
        "trial", F.expr("trials[int(ticket & 1)]")
    )
    return joined_df.select(F.col("row").withField("mix", mix).alias("row")).select(
        "row.*"
    )


def mix_sources(
    docs_df: DataFrame, mixture: Mixture, materialize_plan: Materialize = materialize
) -> DataFrame:
    """Repeat each row by its copy count from ``assign_copies``, preserving the original columns."""
    packed_df = docs_df.select(
        "doc_id", "text", "source", F.struct("*").alias("original")
    )
    repeated = F.explode(F.array_repeat("original", F.col("mix.copies").cast("int")))
    return (
        assign_copies(packed_df, mixture, materialize_plan)
        .select(repeated.alias("copy"))
        .select("copy.*")
    )


def _with_sampling_metadata(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each ``row`` with its ``source``, word count (``size``) and sampling hash (``ticket``)."""
    return docs_df.select(
        F.struct("*").alias("row"),
        "source",
        F.size(split_words("text")).cast("long").alias("size"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("ticket"),
    )


def _compute_rates(metadata_df: DataFrame, mixture: Mixture) -> DataFrame:
    source_sizes_df = metadata_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    size = F.col("source_size")
    weight = F.col("weight")

    # Sources reach their cap in order of size / weight. Assuming that exactly the preceding sources
    # are capped gives a lower bound on the words allocated per unit weight; the maximum is exact.
    global_window = Window.partitionBy()
    preceding_window = global_window.orderBy(
        F.try_divide(size, weight).asc_nulls_last(), "source"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    capped_words = mixture.max_repeats * F.zeroifnull(
        F.sum(size).over(preceding_window)
    )
    remaining_words = mixture.volume * F.sum(size).over(global_window) - capped_words
    remaining_weight = F.sum(weight).over(global_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    lower_bound = F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))

    uncapped_rate = F.try_divide(weight * F.max("bound").over(global_window), size)
    return (
        _with_weights(source_sizes_df, mixture.weights)
        .withColumn("bound", lower_bound)
        .withColumn(
            "rate",
            F.least(F.zeroifnull(uncapped_rate), F.lit(float(mixture.max_repeats))),
        )
        .select("source", "source_size", (F.col("rate") * size).alias("target"), "rate")
    )


def _copies() -> Column:
    return F.floor("rate") + (hash_uniform("ticket", "trial") < F.col("rate") % 1).cast(
        "long"
    )


def _join_on_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    lookup_df = sources_df.withColumnRenamed("source", "name")
    return df.join(lookup_df, F.expr("source <=> name"), "left").drop("name")


def _with_best_trials(
    rates_df: DataFrame, metadata_df: DataFrame, n_trials: int
) -> DataFrame:
    """Add ``trials``: the seeds for even and odd sampling hashes that best meet each source's target."""
    outcomes_df = (
        _join_on_source(metadata_df, rates_df)
        .withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(n_trials))))
        .withColumn("taken", F.col("size") * _copies())
        .groupBy(*rates_df.columns, "trial")
        .agg(
            F.expr("sum(IF(ticket & 1 = 0, taken, 0)) AS even"),
            F.expr("sum(IF(ticket & 1 = 1, taken, 0)) AS odd"),
        )
        .groupBy(*rates_df.columns)
        .agg(F.expr("collect_list(struct(trial, even, odd)) AS outcomes"))
    )
    pair_sql = "struct(abs(a.even + b.odd - target) AS miss, array(a.trial, b.trial) AS trials)"
    best_pair_sql = f"array_min(transform(outcomes, a -> array_min(transform(outcomes, b -> {pair_sql}))))"
    return outcomes_df.selectExpr(
        *rates_df.columns, f"{best_pair_sql}.trials AS trials"
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_map = F.map_from_arrays(
            F.lit(names).cast("array<string>"),
            F.lit([float(weights[name]) for name in names]).cast("array<double>"),
        )
        weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
        weight = weight.otherwise(F.zeroifnull(F.try_element_at(weight_map, "source")))
    else:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]), source_index % len(weights)
        )
    return sources_df.withColumn("weight", weight)
