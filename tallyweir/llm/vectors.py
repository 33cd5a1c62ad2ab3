"""Shared helpers for embedding operators: vector validation and dense linear algebra inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components. The result is never null."""
    # Spark sorts NaN above infinity, so this one comparison rules out both.
    is_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda component: component != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def as_directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid vectors of equal dimension, avoiding overflow."""
    matrix = as_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows of ``left`` and ``right``, up to rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered column indices of each row's ``k`` smallest values, or all indices if there are fewer."""
    k = min(k, values.shape[1])
    return np.argpartition(values, k - 1, axis=1)[:, :k]


def cluster_centres(points: np.ndarray, k: int, num_iterations: int = 8) -> np.ndarray:
    """Compute at most ``k`` centroids with k-means (Lloyd's algorithm). Deterministic for a given input order."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(num_iterations):
        membership = (
            squared_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0,
            membership.astype(points.dtype) @ points / sizes.clip(min=1),
            centroids,
        )
    return centroids
