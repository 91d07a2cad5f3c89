import math
import random
from collections import Counter

import pytest

from rollbook.llm.mixing import (
    Mixture,
    assign_copies,
    mix_sources,
    compute_source_rates,
)
from rollbook.llm.queries import compute_source_mix
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan


def make_docs_with_source(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def reference_targets(sizes, weight_cycle):
    """Allocate the word budget by weight, iteratively capping sources and reallocating the rest."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(names)
    }
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_iterative_reallocation(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "B", "a", "é", "￿", "😀", "s10", "s2"]
    sizes = {name: rng.choice([0, 1, 7, 40, 300, 5_000]) for name in names}
    docs = make_docs_with_source(
        spark, [(1, "w " * size, name) for name, size in sizes.items()]
    )
    targets = {
        row.source: row.target
        for row in compute_source_rates(docs, Mixture((5, 2, 1))).collect()
    }
    assert targets == pytest.approx(reference_targets(sizes, (5, 2, 1)))


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    docs = make_docs_with_source(
        spark, [(n, "x y z", "small" if n % 5 == 0 else "hot") for n in range(10_000)]
    )
    mixture = Mixture({"hot": 1, "small": 1})
    copies = Counter(mix_sources(docs, mixture).collect())
    assert copies == Counter(mix_sources(docs.repartition(3), mixture).collect())
    assert copies != Counter(
        mix_sources(docs, Mixture(mixture.weights, seed=1)).collect()
    )
    for source, expected_counts in [("hot", {1}), ("small", {2, 3})]:
        counts = [n for row, n in copies.items() if row.source == source]
        assert set(counts) == expected_counts and sum(counts) == pytest.approx(
            5_000, rel=0.03
        )


def test_small_skewed_sources_approach_targets_without_length_bias(spark):
    rng = random.Random(0)
    sizes = [1 + int(rng.lognormvariate(3, 1)) for _ in range(4_000)]
    docs = make_docs_with_source(
        spark, [(n, "w " * size, str(n % 100)) for n, size in enumerate(sizes)]
    )
    max_relative_error = {}
    for trials in (1, 64):
        mix = assign_copies(docs, Mixture((1,), volume=0.4, trials=trials))
        rows = mix.select("source", "mix.*").collect()
        target_ratios = Counter()
        for row in rows:
            target_ratios[row.source] += row.size * row.copies / row.target
        max_relative_error[trials] = max(
            abs(ratio - 1) for ratio in target_ratios.values()
        )
        for bucket in (
            [r for r in rows if r.size <= 20],
            [r for r in rows if r.size > 20],
        ):
            assert sum(r.copies for r in bucket) == pytest.approx(
                sum(r.rate for r in bucket), rel=0.08
            )
    assert max_relative_error[64] < 0.06 and max_relative_error[1] > 0.3


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        (2, "", "blank"),
        (3, "w " * 90_000, "unlisted"),
    ]
    docs = with_conflicting_columns(
        make_docs_with_source(spark, rows + rows[:1]), "mix", "rate", "original", "copy"
    )
    mixed = mix_sources(docs, Mixture({None: 1, "blank": 1}))
    assert mixed.dtypes == docs.dtypes
    copies = Counter((row.doc_id, row.mix) for row in mixed.collect())
    assert copies == {(None, "mine"): 6, (1, "mine"): 3}
    assert (
        assign_copies(make_docs_with_source(spark, []), Mixture((1,))).collect() == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture((1, -1))


def test_mixes_sample_without_python_udfs_or_hash_partitioning(spark, sample):
    mix = compute_source_mix(spark, str(sample))
    assert not any(
        node in get_physical_plan(mix)
        for node in ("Python", "Arrow", "hashpartitioning")
    )
    rows = mix.collect()
    for row in rows:
        rate = row.target / row.source_size
        assert (
            row.taken in {row.size * math.floor(rate), row.size * math.ceil(rate)}
            and rate <= 3
        )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.1
    )
