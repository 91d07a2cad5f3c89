"""Near-duplicate embeddings: an exact cosine-threshold join by dual traversal of a cover tree.

The tree's upper levels are DataFrames. Each level halves the radius and splits the nodes that are
too large for one block. Joins expand node pairs into child pairs and prune them by covering radius.
The remaining block pairs are traversed in tasks (``cover_tree``), which emit a link count per
vector and a spanning set of edges instead of all pairs. Each block is stored once and read by the
tasks that need it, so disk usage scales with the number of vectors rather than block pairs.

Centres are chosen from a sample of ``SAMPLE_PER_NODE`` vectors per node. Radii are computed over
all vectors, so sampling affects performance but never the result. Exact duplicates, and nodes
whose vectors all match each other, take linear time. Uniformly distributed high-dimensional vectors
allow little pruning; the cost then approaches a blocked all-pairs product, as for any exact method.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import to_list_array, to_matrix
from rollbook.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree,
    partition_by_radius,
    distance,
    find_similar_node_pairs,
    tree_from_bytes,
)
from rollbook.llm.graph import (
    find_connected_components,
    union_components,
    with_component_id,
)
from rollbook.llm.runtime import workspace
from rollbook.llm.sampling import hash_uniform
from rollbook.operators.groups import first_per_key, top_per_key, union_all
from rollbook.operators.joins import lookup_join
from rollbook.sources import scratch

BLOCK_SIZE = 8_192
SAMPLE_PER_NODE = 512
MAX_CHILDREN = 64
UPPER_LEVELS = 8

# Composite key of a distinct vector: its minimum id, plus its hash in case ids are not unique.
_POINT = ["point_id", "point_hash"]


def cluster_duplicate_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows are
    linked if the cosine similarity of their ``embedding`` is at least ``threshold``, in double
    precision. ``n_links`` counts a row's direct links, ``component_id`` is the minimum id in its
    connected component, and the row with that id is marked ``kept``. Each task holds two blocks of
    about ``block_size`` vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different dimensions are never linked. A row with a null id has no links and a
    null component. Duplicate rows are linked to each other. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1 - TOLERANCE**2:
        raise ValueError("the threshold must be a cosine below 1")
    with workspace(embeddings.sparkSession) as materialize:
        normalized = materialize(_normalize_embeddings(embeddings))
        points = materialize(
            normalized.filter("vector IS NOT NULL")
            .groupBy("vector")
            .agg(F.min("vec_id").alias("point_id"), F.count("*").alias("weight"))
            .withColumn("point_hash", F.xxhash64("vector"))
            .withColumn("node", F.size("vector").cast("string"))
        )
        assigned_points, pairs = _build_upper_levels(
            points, float(distance(threshold)), block_size, materialize
        )
        traversal_links = _traverse(
            assigned_points,
            pairs.filter("NOT whole"),
            threshold,
            block_size,
            materialize,
        )
        links = materialize(
            traversal_links.unionByName(
                _link_fully_matched_nodes(assigned_points, pairs.filter("whole"))
            )
        )
        roots = find_connected_components(
            links.select("point_id", "peer").filter("point_id <> peer"), materialize
        )
        link_counts = links.groupBy(*_POINT).agg(
            (F.sum("reached") - 1).alias("n_links")
        )
        clusters = with_component_id(
            points.join(link_counts, _POINT), "point_id", roots
        )
        return scratch.materialize(
            normalized.join(clusters, "vector", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "coalesce(component_id = vec_id, true) AS kept",
            )
        )


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return each row's L2-normalized ``vector``, or null for a null id or invalid embedding."""

    @F.arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [_normalize_vector(vector.values) for vector in vectors],
            pa.list_(pa.float64()),
        )

    embedding_col = F.when(
        F.isnotnull("vec_id"), F.col("embedding").cast("array<double>")
    )
    return embeddings.select(
        F.col("vec_id").cast("long"), normalize(embedding_col).alias("vector")
    )


def _normalize_vector(values: pa.Array | None) -> np.ndarray | None:
    if values is None or values.null_count:
        return None
    vector = values.to_numpy()
    max_abs = np.abs(vector).max(initial=0)
    if not 0 < max_abs < math.inf:
        return None
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    return (scaled := vector / max_abs) / np.linalg.norm(scaled)


def _build_upper_levels(
    points: DataFrame,
    max_distance: float,
    block_size: int,
    materialize: scratch.Materialize,
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their final ``node`` and its ``size``, and the candidate node pairs.

    Each unordered pair appears once, as the structs ``a`` and ``b`` and the flag ``whole``, which
    marks a fully matched pair. There is one root per vector dimension.
    """
    centres = first_per_key(points, ["node"], ["point_hash"]).selectExpr(
        "node", "vector AS centre"
    )
    nodes = materialize(
        _compute_node_stats(points.withColumn("distance", F.lit(2.0)), centres)
    )
    pairs = nodes.selectExpr("struct(*) AS a", "struct(*) AS b", "false AS whole")
    needs_split = (F.col("size") > block_size) & (
        2 * F.col("radius") + TOLERANCE > max_distance
    )
    leaf_points = []
    for level in range(UPPER_LEVELS):
        nodes_to_split = nodes.filter(needs_split)
        leaf_nodes = nodes.filter(~needs_split)
        if nodes_to_split.isEmpty():
            break
        leaf_points.append(points.join(leaf_nodes.select("node", "size"), "node"))
        members = points.join(nodes_to_split, "node", "left_semi")
        reassigned = materialize(
            _split_nodes(members, nodes_to_split, 0.5**level, block_size)
        )
        centres = reassigned.select("node", "parent", "centre").dropna().distinct()
        children = _compute_node_stats(reassigned, centres).unionByName(
            leaf_nodes.withColumn("parent", F.col("node"))
        )
        children = materialize(children)
        pairs = materialize(_expand_node_pairs(pairs, children, max_distance))
        points = reassigned.select(*points.columns)
        nodes = children.drop("parent")
    return (
        union_all([*leaf_points, points.join(nodes.select("node", "size"), "node")]),
        pairs,
    )


def _compute_node_stats(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each node's distinct vector count, row count, covering radius and minimum id."""
    stats = points.groupBy("node").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("distance").alias("radius"),
        F.min("point_id").alias("leader"),
    )
    return stats.join(centres, "node")


def _split_nodes(
    points: DataFrame, nodes: DataFrame, radius: float, block_size: int
) -> DataFrame:
    """Assign each point to the nearest of its node's child centres, which are ``radius`` apart.

    The parent's centre is the first child centre. If the sample shows a dense cluster within
    ``radius`` of a centre, points outside that radius go to a separate node to keep the cluster's
    covering radius small.
    """

    def assign_to_children(members: pa.Table, node: pa.Table) -> pa.Table:
        (parent,) = node.to_pylist()
        sample = np.array([parent["centre"], *parent["sample"]])
        max_centres = min(math.ceil(2 * parent["size"] / block_size), MAX_CHILDREN)
        groups = list(islice(partition_by_radius(sample, radius), max_centres))
        centres = sample[[group[0] for group in groups]]
        is_dense = np.array(
            [len(group) * max_centres * 4 > len(sample) for group in groups]
        )

        cosines = to_matrix(members["vector"], sample.shape[1]) @ centres.T
        nearest = cosines.argmax(axis=1)
        distances = distance(cosines.max(axis=1))
        child_ids = 2 * nearest + (is_dense[nearest] & (distances > radius))
        is_duplicate = np.ones(len(child_ids), bool)
        is_duplicate[np.unique(child_ids, return_index=True)[1]] = False
        return pa.table(
            {name: members[name] for name in [*_POINT, "weight", "vector"]}
            | {
                "parent": members["node"],
                "node": pa.array(
                    [f"{parent['node']}.{child_id}" for child_id in child_ids],
                    pa.string(),
                ),
                "distance": distances,
                "centre": to_list_array(centres).take(
                    pa.array(nearest, mask=is_duplicate)
                ),
            }
        )

    points_with_size = points.join(nodes.select("node", "size"), "node")
    sampled_points = points_with_size.filter(
        hash_uniform("point_hash") * F.col("size") < 2 * SAMPLE_PER_NODE
    )
    samples = (
        top_per_key(
            sampled_points,
            ["node"],
            ["point_hash", "point_id"],
            SAMPLE_PER_NODE,
            "place",
        )
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(place, vector))).vector AS sample"))
    )
    n_salts_sql = f"ceil(size / {block_size})"
    salted_nodes = nodes.join(samples, "node").selectExpr(
        "node",
        "size",
        "centre",
        "sample",
        f"explode(sequence(0, {n_salts_sql} - 1)) AS share",
    )
    salted_points = points_with_size.selectExpr(
        *points.columns, f"pmod(point_hash, {n_salts_sql}) AS share"
    )
    return (
        salted_points.groupBy("node", "share")
        .cogroup(salted_nodes.groupBy("node", "share"))
        .applyInArrow(
            assign_to_children,
            "point_id long, point_hash long, weight long, vector array<double>, "
            "parent string, node string, distance double, centre array<double>",
        )
    )


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: float
) -> DataFrame:
    """Expand each node pair into child pairs, pruning those too far apart to contain a match."""
    child_structs = children.select(
        "parent", F.struct(*children.drop("parent").columns)
    )
    squared_diffs_sql = "zip_with(a.centre, b.centre, (x, y) -> (x - y) * (x - y))"
    centre_distance = F.expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    radius_sum = F.col("a.radius") + F.col("b.radius") + TOLERANCE
    return (
        pairs.selectExpr("a.node AS a_parent", "b.node AS b_parent")
        .join(child_structs.toDF("a_parent", "a"), "a_parent")
        .join(child_structs.toDF("b_parent", "b"), "b_parent")
        .filter(
            F.expr("a_parent <> b_parent OR a.node <= b.node")
            & (centre_distance - radius_sum <= max_distance)
        )
        .select("a", "b", (centre_distance + radius_sum <= max_distance).alias("whole"))
    )


def _link_fully_matched_nodes(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return per-point match counts (``reached``) and ``peer`` edges for fully matched pairs."""
    symmetric_pairs = pairs.select("a", "b").union(
        pairs.filter("a.node <> b.node").select("b", "a")
    )
    node_matches = symmetric_pairs.groupBy(F.col("a.node").alias("node")).agg(
        F.sum("b.weight").alias("reached"), F.min("a.leader").alias("peer")
    )
    point_matches = lookup_join(points, node_matches, ["node"]).select(
        *_POINT, "reached", "peer"
    )
    return union_all(
        [point_matches, pairs.selectExpr("a.leader AS point_id", "b.leader AS peer")]
    )


def _traverse(
    points: DataFrame,
    pairs: DataFrame,
    threshold: float,
    block_size: int,
    materialize: scratch.Materialize,
) -> DataFrame:
    """Find links in the remaining node pairs by traversing their blocks' cover trees.

    The output has the same form as ``_link_fully_matched_nodes``. An equi-join would shuffle a copy
    of each tree for every block it is paired with. Instead, each task reads two partitions of the
    stored trees and selects the candidate block pairs with a nested loop join.
    """

    def build_block_tree(block: pa.Table) -> pa.Table:
        vectors = to_matrix(block["vector"], len(block["vector"][0]))
        ids = np.column_stack([block[name].to_numpy() for name in _POINT])
        tree = build_tree(vectors, ids, block["weight"].to_numpy())
        return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})

    def traverse_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                left = tree_from_bytes(pair["a_tree"])
                right = (
                    left if pair["a"] == pair["b"] else tree_from_bytes(pair["b_tree"])
                )
                yield _summarise_links(left, right, threshold)

    def explode_blocks_sql(side: str) -> str:
        return f"explode(sequence(0, ceil({side}.size / {block_size}) - 1)) AS {side}_block"

    block_key = F.expr(
        f"concat(node, '#', pmod(point_hash, ceil(size / {block_size})))"
    )
    trees = points.withColumn("block", block_key).groupBy("block")
    trees = trees.applyInArrow(build_block_tree, "block string, tree binary")
    candidate_blocks = (
        pairs.selectExpr("a", "b", explode_blocks_sql("a"), explode_blocks_sql("b"))
        .filter("a.node <> b.node OR a_block <= b_block")
        .groupBy(F.expr("concat(a.node, '#', a_block) AS block"))
        .agg(F.expr("collect_list(concat(b.node, '#', b_block)) AS partners"))
    )
    stored_trees = materialize(trees.join(candidate_blocks, "block", "left"))
    right_trees = stored_trees.selectExpr("block AS b", "tree AS b_tree")
    return (
        stored_trees.filter("partners IS NOT NULL")
        .selectExpr("block AS a", "tree AS a_tree", "partners")
        .hint("shuffle_replicate_nl")
        .join(right_trees, F.expr("array_contains(partners, b)"))
        .drop("partners")
        .mapInArrow(
            traverse_block_pairs,
            "point_id long, point_hash long, reached long, peer long",
        )
    )


def _summarise_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> pa.RecordBatch:
    """Return each linked point's matching row count in the other block and local component root."""
    trees = [left] if left is right else [left, right]
    ids = np.concatenate([tree.ids for tree in trees])
    weight_prefix_sums = np.cumsum(
        [0, *np.concatenate([tree.weights for tree in trees])]
    )
    offset = len(ids) - len(right.ids)
    # Both are difference arrays, so a node's entire range of points is updated in one step.
    match_counts, adjacent_links = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        a = left.start[left_nodes], left.stop[left_nodes]
        b = right.start[right_nodes] + offset, right.stop[right_nodes] + offset
        roots = union_components(roots, a[0], b[0])
        for (start, stop), (other_start, other_stop) in [(a, b), (b, a)][: len(trees)]:
            weight = weight_prefix_sums[other_stop] - weight_prefix_sums[other_start]
            np.add.at(match_counts, np.append(start, stop), np.append(weight, -weight))
            np.add.at(adjacent_links, start + 1, 1)
            np.add.at(adjacent_links, stop, -1)
    linked_to_previous = np.flatnonzero(np.cumsum(adjacent_links))
    roots = union_components(roots, linked_to_previous, linked_to_previous - 1)
    linked = np.flatnonzero(match_counts := np.cumsum(match_counts))
    columns = [
        ids[linked, 0],
        ids[linked, 1],
        match_counts[linked],
        ids[roots[linked], 0],
    ]
    return pa.record_batch(columns, [*_POINT, "reached", "peer"])
