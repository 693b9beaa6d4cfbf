"""Spherical k-means on Spark, using Lloyd's algorithm to partition vectors into cells by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.llm import arrays
from wattpanel.llm.execution import Columns, map_stream, store

# Cap the size of the centroid matrix, since every task holds a copy.
MAX_CENTROID_BYTES = 32 * 1024 * 1024

_DOT_PRODUCTS_PER_BATCH = 1 << 21


def fit_centroids(
    vectors: DataFrame, sample_per_cell: int, n_iterations: int, max_cosine: float
) -> np.ndarray:
    """Fit unit centroids to ``(vec_id, embedding)`` rows, sampling about ``sample_per_cell`` vectors per cell by hash.

    Using about sqrt(n) cells balances the cost of assigning vectors to cells against the cost of searching them.
    Centroids are kept below ``max_cosine`` similarity to each other, so a dense cluster is not split across many cells.
    """
    n_vectors, n_dims = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_vectors:
        return np.ones((1, 1), dtype=np.float32)
    n_cells = max(min(math.isqrt(n_vectors), MAX_CENTROID_BYTES // (4 * n_dims)), 1)
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors))
    sample = store(
        vectors.where(hash_bucket < n_cells * sample_per_cell).select(
            "vec_id", "embedding"
        )
    )
    seeds = (
        vectors.orderBy(hash_bucket, "vec_id")
        .limit(n_cells)
        .select("embedding")
        .toArrow()
    )
    centroids = normalize_embeddings(
        seeds["embedding"].combine_chunks(), n_dims
    ).astype(np.float32)
    for _ in range(n_iterations):
        centroids = _update_centroids(
            sample, _drop_close_centroids(centroids, max_cosine)
        )
    return _drop_close_centroids(centroids, max_cosine)


def nearest_cells(
    embeddings: pa.Array, centroids: np.ndarray, top_k: int
) -> np.ndarray:
    """Return each vector's ``top_k`` nearest cells by cosine similarity to their centroids, in arbitrary order."""
    top_k = min(top_k, len(centroids))
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // len(centroids), 1)
    unit_vectors = normalize_embeddings(embeddings, centroids.shape[1]).astype(
        np.float32
    )
    cells = np.empty((len(unit_vectors), top_k), dtype=np.int32)
    for start in range(0, len(unit_vectors), batch_size):
        cosines = unit_vectors[start : start + batch_size] @ centroids.T
        cells[start : start + batch_size] = np.argpartition(
            -cosines, top_k - 1, axis=1
        )[:, :top_k]
    return cells


def normalize_embeddings(embeddings: pa.Array, n_dims: int | None = None) -> np.ndarray:
    """Zero-pad and L2-normalize vectors in double precision. The vectors must be finite and nonzero."""
    sizes = arrays.list_lengths(embeddings)
    has_value = np.arange(n_dims or sizes.max()) < sizes[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = arrays.to_numpy(embeddings.flatten())
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _drop_close_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop each centroid whose similarity to an earlier retained centroid is at least ``max_cosine``."""
    keep_mask = np.ones(len(centroids), dtype=bool)
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // len(centroids), 1)
    for start in range(0, len(centroids), batch_size):
        for cell, is_close in enumerate(
            centroids[start : start + batch_size] @ centroids.T >= max_cosine, start
        ):
            keep_mask[cell] = not (is_close & keep_mask)[:cell].any()
    return centroids[keep_mask]


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move each centroid to the mean direction of its cell, leaving it unchanged if the cell is empty or sums to zero."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(centroids.shape)
        for batch in batches:
            cells = nearest_cells(batch["embedding"], centroids, 1)[:, 0]
            np.add.at(
                sums,
                cells,
                normalize_embeddings(batch["embedding"], centroids.shape[1]),
            )
        yield np.flatnonzero(sums), sums[sums != 0]

    totals = (
        map_stream(sample, compute_partial_sums, "entry bigint, total double")
        .groupBy("entry")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros(centroids.shape)
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.astype(float), where=norms > 0).astype(
        np.float32
    )
