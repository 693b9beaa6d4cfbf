"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    find_component_roots,
    with_conflicting_columns,
)
from tests.support import values
from wattpanel.llm import kmeans
from wattpanel.llm.embeddings import CellSearchConfig, find_near_duplicate_vectors
from wattpanel.session import create_local_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_local_dataframe(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    ).repartition(3)


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = vectors @ vectors.T / np.outer(norms, norms) >= 0.93
    return is_similar & (labels[:, None] == labels) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("block_rows", [1024, 25])
def test_probing_every_cell_counts_each_pair_once(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = np.concatenate(
        [rng.normal(size=(150, 4)), 1 + rng.normal(size=(120, 4)) / 5]
    )
    vectors = rng.permutation(np.concatenate([vectors, vectors[-30:], vectors[-30:]]))
    labels = rng.integers(0, 2, len(vectors))
    adjacency = brute_force_adjacency(vectors, labels)
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    search_config = CellSearchConfig(probes=99, block_rows=block_rows)
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, vectors, labels), "label", search_config
    )
    assert values(result) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_finds_all_pairs_in_large_dense_cluster(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64))
    labels = np.zeros(3000, int)
    vectors[:1000] = vectors[-1] + vectors[:1000] * rng.choice(
        [0.03, 0.03, 0.03, 0.25], (1000, 1)
    )
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, vectors, labels), search=CellSearchConfig(block_rows=200)
    )
    assert values(result, "vec_id", "n_links") == list(
        enumerate(brute_force_adjacency(vectors, labels).sum(axis=1))
    )


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.moveaxis(
        np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0], 2, 0
    )
    cosines = rng.uniform(0.92, 0.95, (2000, 1))
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    labels = np.zeros(4000, int)
    actual = np.array(
        values(
            find_near_duplicate_vectors(make_vectors_df(spark, vectors, labels)),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_kmeans_iterations_improve_centroid_similarity(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 8))
    vectors_df = make_vectors_df(spark, vectors, np.zeros(400, int))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    initial, fitted = (
        kmeans.fit_centroids(vectors_df, 64, n_iterations, 0.99)
        for n_iterations in (0, 3)
    )
    assert np.allclose(np.linalg.norm(fitted, axis=1), 1)
    assert (unit_vectors @ fitted.T).max(axis=1).mean() > (
        unit_vectors @ initial.T
    ).max(axis=1).mean() + 0.03


def test_handles_edge_case_vectors_labels_ids_and_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1.0, 1.0], 1)] * 2 + [
        (2, [1e300, 1e300], 1),
        (3, [1e-310, 1e-310], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [
        (4, [1.0, 1.0], 2),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0, 0.0], 1),
    ]
    actual = collect_by_id(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA)),
            "label",
        ),
        "vec_id",
    )
    assert [tuple(actual.pop(vec_id)) for vec_id in (1, 2, 3)] == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert sorted(map(tuple, actual.values())) == [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7, *range(10, 22))
    ]


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(
            create_local_dataframe(spark, [], SCHEMA), "label"
        ).collect()
        == []
    )
