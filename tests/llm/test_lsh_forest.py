import random
from fractions import Fraction
from itertools import combinations

import pytest

from rollbook.llm import graph, lsh_forest
from rollbook.llm.lsh_forest import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rollbook.llm.queries import find_near_duplicate_documents
from rollbook.llm.queries_sql import NEAR_DUPLICATE_DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connect_duckdb_corpus,
    documents,
    mutate_words,
    reference_components,
    random_words,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import assert_same_rows


def reference_clusters(texts, config):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.shingle_words + 1, min(len(words), 1)))
        return {tuple(words[i : i + config.shingle_words]) for i in starts}

    shingle_sets = [build_shingles(text) for text in texts]
    threshold = Fraction(str(config.threshold))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]
    roots = reference_components(range(len(texts)), edges)
    return [(n, len(shingle_sets[n]), root, root == n) for n, root in roots.items()]


@pytest.mark.parametrize(
    "forest", [LSHForestConfig(), LSHForestConfig(3, 0.85, neighbours=1)]
)
def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, forest
):
    monkeypatch.setattr(lsh_forest, "DOCUMENTS_PER_BLOCK", 40)
    monkeypatch.setattr(lsh_forest, "ROWS_PER_SORT", 5)
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 100)
    rng = random.Random(0)
    cluster_base = random_words(0, 150)
    chain_base = random_words(1, 200)
    cluster = [
        mutate_words(cluster_base, rng.sample(range(150), rng.randint(1, 6)), n)
        for n in range(300)
    ]
    chain = [mutate_words(chain_base, range(0, 15 * steps, 6)) for steps in range(13)]
    long_docs = [random_words(2, 60_000), mutate_words(random_words(2, 60_000), [5])]
    shared_prefix = [random_words(2, 30_000) + random_words(3, 30_000)]
    texts = [
        " ".join(words)
        for words in cluster + chain + long_docs + shared_prefix + cluster[:9]
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "äö ü 😀 x\x00y"]
    rng.shuffle(texts)
    actual = cluster_near_duplicates(documents(spark, texts), forest)
    assert sorted(actual.collect()) == reference_clusters(texts, forest)


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = random_words(0, 102)
    below_threshold = random_words(1, 102)
    docs = documents(
        spark,
        map(
            " ".join,
            [at_threshold, at_threshold[:87], below_threshold, below_threshold[:86]],
        ),
    )
    rows = sorted(cluster_near_duplicates(docs, LSHForestConfig(3, 0.85)).collect())
    assert [row.component_id for row in rows] == [0, 0, 2, 3]


def test_dedup_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "other"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, rows), "kept", "text_hash", "component_id", "_place"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(1, "a b"), (2, "other"), (3, None), (4, None), (None, "a b")]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    actual = find_near_duplicate_documents(spark, str(sample))
    assert assert_same_rows(
        actual, connect_duckdb_corpus(sample), NEAR_DUPLICATE_DOCUMENTS
    )
