"""Helpers for converting between Arrow columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, stop)`` into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def find_first_occurrences(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row of ``columns``."""
    ids, _ = pd.factorize(columns[0])
    for column in columns[1:]:
        ids, _ = pd.factorize(ids * len(ids) + pd.factorize(column)[0])
    return np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))[ids]


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]
