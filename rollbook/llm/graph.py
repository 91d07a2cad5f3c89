"""Group linked near duplicates into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import Materialize

LINKS_PER_TASK = 500_000
LINK_SCHEMA = "a long, b long"


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return each node's new root (minimum index)."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the edges to a forest with the same connectivity and fewer edges than ids."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[
        union_components(
            np.arange(len(ids)), endpoints[: len(left)], endpoints[len(left) :]
        )
    ]
    return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})


def find_connected_components(edges: DataFrame, materialize: Materialize) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component.

    Each task first contracts a bounded partition of the edges, which shortens the paths that the
    distributed iteration has to halve.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            left, right = pa.Table.from_batches(partition).columns
            yield from build_spanning_forest(
                left.to_numpy(), right.to_numpy()
            ).to_batches()

    stored_edges = materialize(edges)
    partitioned_edges = stored_edges.repartition(
        stored_edges.count() // LINKS_PER_TASK + 1
    )
    return connected_components(
        partitioned_edges.mapInArrow(contract_partition, LINK_SCHEMA), materialize
    )


def with_component_id(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` for ``column``, using ``roots`` from ``find_connected_components``."""
    joined = lookup_join(rows, roots.toDF(column, "root"), [column], "left")
    return joined.selectExpr(*rows.columns, f"coalesce(root, {column}) AS component_id")
