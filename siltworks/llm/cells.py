"""Partition the unit sphere into cells with spherical k-means."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from siltworks.llm.ragged import lengths_to_offsets, concat_ranges

_KMEANS_ITERATIONS = 8
_DOT_PRODUCTS_PER_BATCH = 4_000_000


def normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or zero-pad them to ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    # Scale by the largest component first so that squaring does not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = concat_ranges(0, lengths)
    matrix = np.zeros((len(lengths), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def nearest_cells(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return each vector's top ``k`` centroid indices in descending order of cosine similarity."""
    k = min(k, len(centroids))
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    cells = np.empty((len(vectors), k), np.int32)
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ centroids.T
        for nearest in cells[start : start + batch_size].T:
            nearest[:] = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), nearest] = -np.inf
    return cells


def fit_centroids(sample: np.ndarray, num_cells: int, max_cosine: float) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids to a randomly ordered ``sample`` of unit vectors.

    No two centroids have a cosine similarity of ``max_cosine`` or more. Otherwise a large cluster
    of near duplicates would attract many centroids and be split across cells.
    """
    centroids = sample[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    num_distinct = 0
    for centroid in centroids:
        if not (centroids[:num_distinct] @ centroid >= max_cosine).any():
            centroids[num_distinct] = centroid
            num_distinct += 1
    return centroids[:num_distinct]
