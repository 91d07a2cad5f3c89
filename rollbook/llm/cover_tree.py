"""The lower levels of a cover tree over one block of unit vectors, with dual-tree traversal.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (ICML 2006). Distances are
Euclidean; for unit vectors, distance increases as cosine similarity decreases.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import expand_ranges

# Safety margin for pruning or accepting a pair by its bounds, well above their rounding error.
TOLERANCE = 1e-6
# Brute force is faster than bounds for smaller groups, so their points become leaves of the parent.
MIN_NODE_SIZE = 16
MIN_RADIUS = 2**-10
_ROWS_PER_BATCH = 128


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def partition_by_radius(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Partition the point indices into groups, each within ``radius`` of its first member.

    These centres are more than ``radius`` apart, and the first point is always a centre.
    """
    is_unassigned = np.ones(len(points), bool)
    while len(centres := np.flatnonzero(is_unassigned)[:_ROWS_PER_BATCH]):
        for centre, in_radius in zip(
            centres, points[centres] @ points.T >= 1 - radius**2 / 2
        ):
            if is_unassigned[centre]:
                in_radius[centre] = True
                yield np.flatnonzero(in_radius & is_unassigned)
                is_unassigned &= ~in_radius


class CoverTree(NamedTuple):
    """Node ``n`` holds ``points[start[n]:stop[n]]``, all within ``radius[n]`` of the first one.

    Its children are the nodes in ``[first_child[n], first_child[n + 1])``, and the first child
    shares its centre. Node 0 is the root. ``ids`` and ``weights`` are aligned with ``points``.
    """

    points: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def split(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``nodes`` into leaves (single points) and inner nodes."""
        is_leaf = self.stop[nodes] - self.start[nodes] == 1
        return nodes[is_leaf], nodes[~is_leaf]

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Replace the inner nodes with their children."""
        leaves, inner = self.split(nodes)
        return np.append(
            leaves,
            expand_ranges(self.first_child[inner], self.first_child[inner + 1])[1],
        )


def tree_from_bytes(data: bytes) -> CoverTree:
    return CoverTree(**np.load(io.BytesIO(data)))


def build_tree(points: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> CoverTree:
    """Build a cover tree breadth-first, starting at radius 1 and halving it at each level."""
    order = np.arange(len(points))
    nodes = [(0, len(points), 1.0)]
    radii = []
    first_child = []
    for start, stop, child_radius in nodes:
        first_child.append(len(nodes))
        if stop - start == 1:
            radii.append(0.0)
            continue
        members = points[order[start:stop]]
        radii.append(distance((members @ members[0]).min()))
        groups = list(partition_by_radius(members, child_radius))
        order[start:stop] = order[start:stop][np.concatenate(groups)]
        for size in map(len, groups):
            step = size if size >= MIN_NODE_SIZE and child_radius > MIN_RADIUS else 1
            nodes += [
                (i, i + step, child_radius / 2)
                for i in range(start, start + size, step)
            ]
            start += size
    starts, stops, _ = zip(*nodes)
    node_arrays = map(np.array, (starts, stops, radii, [*first_child, len(nodes)]))
    return CoverTree(points[order], ids[order], weights[order], *node_arrays)


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield left/right node pairs whose point pairs all have cosine similarity >= ``threshold``.

    Each similar point pair belongs to exactly one node pair. Centre distance and covering radii give
    distance bounds: a node pair is pruned if no point pair can match, and accepted if all must.
    """
    max_distance = distance(threshold)
    # float32 is twice as fast, and this bounds its error on the cosine of two unit vectors.
    float32_error = (left.points.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def compare_leaves(
        left_leaves: np.ndarray, right_leaves: np.ndarray, right_vectors_f32: np.ndarray
    ):
        left_vectors = left.centres(left_leaves)
        max_similarity = (left_vectors.astype(np.float32) @ right_vectors_f32).max(
            axis=0, initial=-np.inf
        )
        right_leaves = right_leaves[max_similarity >= threshold - float32_error]
        rows, columns = np.nonzero(
            left_vectors @ right.centres(right_leaves).T >= threshold
        )
        return left_leaves[rows], right_leaves[columns]

    def check_bounds(left_nodes: np.ndarray, right_nodes: np.ndarray):
        centre_distance = distance(
            left.centres(left_nodes) @ right.centres(right_nodes).T
        )
        radius_sum = (
            left.radius[left_nodes, None] + right.radius[right_nodes] + TOLERANCE
        )
        rows, columns = np.nonzero(
            all_match := centre_distance + radius_sum <= max_distance
        )
        return (left_nodes[rows], right_nodes[columns]), ~all_match & (
            centre_distance - radius_sum <= max_distance
        )

    def visit(left_nodes: np.ndarray, right_nodes: np.ndarray):
        right_leaves, right_inner = right.split(right_nodes)
        right_vectors_f32 = right.centres(right_leaves).astype(np.float32).T
        for offset in range(0, len(left_nodes), _ROWS_PER_BATCH):
            left_leaves, left_inner = left.split(
                left_nodes[offset : offset + _ROWS_PER_BATCH]
            )
            yield compare_leaves(left_leaves, right_leaves, right_vectors_f32)

            accepted, undecided = check_bounds(left_leaves, right_inner)
            yield accepted
            for column in np.flatnonzero(undecided.any(axis=0)):
                yield from visit(
                    left_leaves[undecided[:, column]],
                    right.descend(right_inner[[column]]),
                )

            if len(left_inner):
                accepted, undecided = check_bounds(left_inner, right_nodes)
                yield accepted
                for row in np.flatnonzero(undecided.any(axis=1)):
                    candidates = right.descend(right_nodes[undecided[row]])
                    yield from visit(left.descend(left_inner[[row]]), candidates)

    root = np.zeros(1, np.int64)
    return (pairs for pairs in visit(root, root) if len(pairs[0]))
