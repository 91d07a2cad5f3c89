import math

import numpy as np
import pytest

from rollbook.llm import embedding_dedup
from rollbook.llm.cover_tree import build_tree, distance, find_similar_node_pairs
from rollbook.llm.embedding_dedup import cluster_duplicate_embeddings
from rollbook.llm.queries import find_near_duplicate_embeddings
from rollbook.llm.queries_sql import NEAR_DUPLICATE_EMBEDDINGS
from tests.llm.support import (
    connect_duckdb_corpus,
    reference_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def make_clustered_vectors(seed, dimensions):
    """Generate unit vectors in clusters ranging from widely scattered to nearly identical."""
    rng = np.random.default_rng(seed)
    cluster_specs = [(300, 10), (150, 0.35), (100, 0.1), (300, 1e-4)]
    vectors = np.vstack(
        [
            rng.normal(rng.normal(size=dimensions), std, (n, dimensions))
            for n, std in cluster_specs
        ]
    )
    return rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def tree_of(points):
    return build_tree(points, np.arange(len(points)), np.ones(len(points), int))


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def test_children_are_nested_and_radius_bound_halves_per_level():
    tree = tree_of(make_clustered_vectors(0, 3))
    level = np.array([0])
    max_radius = 2.0
    while len(level := tree.split(level)[1]):
        for node in level:
            members = tree.points[tree.start[node] : tree.stop[node]]
            max_distance = distance(members @ members[0]).max()
            assert (
                max_radius >= tree.radius[node] == pytest.approx(max_distance, abs=1e-7)
            )
            assert tree.start[tree.first_child[node]] == tree.start[node]
        level = tree.descend(level)
        max_radius = max_radius / 2
    assert max_radius < 0.1


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.9), (3, 0.999), (8, 0.9), (64, 0.2)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, threshold):
    left, right = map(tree_of, np.array_split(make_clustered_vectors(1, dimensions), 2))
    pair_counts = np.zeros((len(left.ids), len(right.ids)), int)
    n_node_pairs = 0
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        n_node_pairs += len(left_nodes)
        for a, b in zip(left_nodes, right_nodes):
            pair_counts[
                left.start[a] : left.stop[a], right.start[b] : right.stop[b]
            ] += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= threshold)
    assert n_node_pairs < pair_counts.sum() / 2


def test_cosine_threshold_is_accurate_beyond_single_precision():
    axes = np.linalg.qr(np.random.default_rng(3).normal(size=(400, 400)))[0]
    cosines = 0.9 + np.where(np.arange(200) % 2, 1e-12, -1e-12)[:, None]
    left = tree_of(axes[:200])
    right = tree_of(cosines * axes[:200] + np.sqrt(1 - cosines**2) * axes[200:])
    matched_ids = [
        left.ids[left.start[nodes]]
        for nodes, _ in find_similar_node_pairs(left, right, 0.9)
    ]
    assert sorted(np.concatenate(matched_ids)) == list(range(1, 200, 2))


@pytest.mark.parametrize(("dimensions", "block_size"), [(3, 90), (24, 200)])
def test_clusters_and_neighbour_counts_match_brute_force(spark, dimensions, block_size):
    vectors = np.vstack(
        [
            distinct := make_clustered_vectors(2, dimensions),
            distinct[:20],
            distinct[[0] * 400],
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    scaled = vectors * 2.0 ** (np.arange(len(vectors)) % 3)[:, None]
    actual = cluster_duplicate_embeddings(
        embeddings(spark, enumerate(scaled.tolist())), 0.9, block_size
    )
    assert sorted(actual.collect()) == [
        (n, adjacency[n].sum(), r, n == r) for n, r in roots.items()
    ]


def test_block_traversal_does_not_shuffle(spark, monkeypatch):
    traverse, plans = embedding_dedup._traverse, []

    def traverse_and_capture_plan(*args):
        plans.append(get_physical_plan(edges := traverse(*args)))
        return edges

    monkeypatch.setattr(embedding_dedup, "_traverse", traverse_and_capture_plan)
    actual = cluster_duplicate_embeddings(
        embeddings(spark, enumerate([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]]))
    )
    assert sorted(actual.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]
    assert "Exchange" not in plans[0]


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [(20, [1e300, 1e300]), (21, [1e-300, 1.1e-300]), (22, [1.0, 1.0, 0.0])]
    duplicate_rows = [(23, [-1.0, 0.0]), (23, [-1.0, -0.0])]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        *duplicate_rows,
        (None, [1.0, 1.0]),
    ]
    actual = cluster_duplicate_embeddings(
        with_conflicting_columns(embeddings(spark, rows), "vector", "node", "kept")
    )
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 22, None]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert cluster_duplicate_embeddings(embeddings(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    actual = find_near_duplicate_embeddings(spark, str(sample))
    assert assert_same_rows(
        actual, connect_duckdb_corpus(sample), NEAR_DUPLICATE_EMBEDDINGS
    )
