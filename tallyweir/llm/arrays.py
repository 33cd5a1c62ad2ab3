"""Array helpers for executor-side code. A ragged array is represented as a flat array plus its row lengths."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = sys.maxsize
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` within the byte and row limits. An oversized text gets its own slice."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = max(start + 1, min(max_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element of a ragged array within its row."""
    row_offsets = offsets(lengths)
    return np.arange(row_offsets[-1]) - np.repeat(row_offsets[:-1], lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node ``0 .. num_nodes - 1`` with the smallest node in its component, given edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
