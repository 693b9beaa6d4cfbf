"""Tests for MinHash near-duplicate detection and connected components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    load_sample_texts,
    find_component_roots,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)
from wattpanel.llm import queries
from wattpanel.llm.components import connected_components
from wattpanel.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wattpanel.session import session_settings, create_local_dataframe


def brute_force_near_duplicates(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 180 * len(shingles[a] & shingles[b])
        >= 80 * (len(shingles[a]) + len(shingles[b]))
    )
    return {
        doc_id: (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_component_roots(shingles, edges).items()
    }


def as_tuples(df) -> dict[int, tuple]:
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(df).items()}


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(width=2),
        SimilarityConfig(width=2, block_rows=6),
    ],
)
def test_clusters_match_brute_force_above_and_below_threshold(spark, similarity):
    rng = random.Random(2)
    synthetic_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for n_words, n_copies, max_edits in [
        (12, 15, 2),
        (60, 25, 5),
        (200, 70, 16),
        (900, 20, 70),
    ]:
        original = random_words(rng, n_words)
        synthetic_texts += [
            " ".join(replace_random_words(rng, original, rng.randint(1, max_edits)))
            for _ in range(n_copies)
        ]
    window_source = random_words(rng, 500)
    shared_prefix = random_words(rng, 80)
    synthetic_texts += [
        " ".join(window_source[start : start + 150]) for start in range(0, 350, 12)
    ]
    synthetic_texts += [
        " ".join(shared_prefix + random_words(rng, rng.randrange(30)))
        for _ in range(40)
    ]
    synthetic_texts += [
        " ".join(random_words(rng, rng.randrange(60), vocabulary=4)) for _ in range(40)
    ]
    rng.shuffle(synthetic_texts)
    texts = {7 * i - 300: text for i, text in enumerate(synthetic_texts)}
    assert as_tuples(
        find_near_duplicates(make_corpus(spark, texts), similarity)
    ) == brute_force_near_duplicates(texts, similarity.width)


def test_matches_pairs_at_threshold_but_not_just_below(spark):
    texts = []
    for scale in range(1, 120):
        for case, n_shared in (("at", 4 * scale), ("below", 4 * scale - 1)):
            words = [f"{case}{scale}_{i}" for i in range(5 * scale)]
            texts += [" ".join(words), " ".join(words[:n_shared])]
    actual = collect_by_id(
        find_near_duplicates(make_corpus(spark, texts), SimilarityConfig(width=1))
    )
    assert [actual[doc_id].kept for doc_id in range(len(texts))] == [
        True,
        False,
        True,
        True,
    ] * 119


def test_very_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(3)
    words = random_words(rng, 300_000)
    texts = [
        words,
        replace_random_words(rng, words, 500),
        words[:200_000] + random_words(rng, 100_000),
    ]
    actual = collect_by_id(
        find_near_duplicates(
            make_corpus(spark, [" ".join(text) for text in texts]),
            SimilarityConfig(block_rows=100),
        )
    )
    assert [actual[doc_id].component_id for doc_id in range(3)] == [0, 0, 2]


def test_query_matches_brute_force(spark, sample_dir):
    assert as_tuples(
        queries.minhash_dedup(spark, sample_dir)
    ) == brute_force_near_duplicates(load_sample_texts(sample_dir), 2)


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "a b"),
        (3, "c"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert {doc_id: row.text for doc_id, row in collect_by_id(result).items()} == {
        1: "a b",
        3: "c",
        4: None,
        5: None,
    }


def test_empty_table(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs_split_across_tasks(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 200)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:150]),
        *zip(nodes[150::2], nodes[151::2]),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        result = connected_components(
            create_local_dataframe(spark, edges, "one bigint, other bigint"), len(nodes)
        )
    expected = find_component_roots(nodes, edges)
    assert sorted(map(tuple, result.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
