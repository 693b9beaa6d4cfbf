"""Tests for bin packing against exhaustive search, and for packed sequences against the reference tokenizer."""

from __future__ import annotations

import functools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    load_sample_texts,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)
from wattpanel.llm import queries
from wattpanel.llm.bin_packing import best_fit, plan_bins, reduce_by_dominance
from wattpanel.llm.packing import pack_documents, assign_sequences, plan_sequences
from wattpanel.llm.vocabulary import read_vocabulary
from wattpanel.llm.word_encoder import WordEncoder
from wattpanel.session import create_local_dataframe


def length_histogram(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(np.array(lengths, dtype=int), minlength=capacity + 1)


def expand_bins(plan) -> list[list[int]]:
    patterns = (
        ([length for length, copies in contents for _ in range(copies)], n_bins)
        for contents, n_bins, _ in plan
    )
    return [lengths for lengths, n_bins in patterns for _ in range(n_bins)]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @functools.cache
    def search(n_placed: int, loads: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(loads)
        candidates = (
            (*loads[:i], load + lengths[n_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        )
        return min(
            search(n_placed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def reference_token_ids(
    texts: dict[int, str | None], tokenizer_name: str
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 40) | st.integers(9, 20), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining_counts = reduce_by_dominance(length_histogram(lengths, 40))
    remaining_lengths = np.repeat(np.arange(41), remaining_counts).tolist()
    assert len(expand_bins(fixed_bins)) + optimal_bin_count(
        remaining_lengths, 40
    ) == optimal_bin_count(lengths, 40)
    planned_bins = expand_bins(plan_bins(length_histogram(lengths, 40)))
    assert Counter(sum(planned_bins, [])) == Counter(lengths) and all(
        sum(items) <= 40 for items in planned_bins
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_batched_best_fit_matches_sequential_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        loads = list(
            (
                Counter(loads) - Counter([best_load]) + Counter([best_load + length])
            ).elements()
        )
    assert sorted(
        map(sum, expand_bins(best_fit(length_histogram(lengths, 20))))
    ) == sorted(loads)


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    counts = length_histogram([17, 16, 16, 15, 14, 10, 9, 7], 36)
    assert (
        len(expand_bins(plan_bins(counts))),
        len(expand_bins(best_fit(counts))),
    ) == (3, 4)


def test_pattern_count_is_bounded_for_a_trillion_items():
    counts = np.append(
        0, np.random.default_rng(0).integers(0, 10**10, 512) // np.arange(1, 513) ** 0.2
    ).astype(int)
    plan = plan_bins(counts)
    assert len(plan) < 5 * 512
    assert (
        sum(pattern.n_bins for pattern in plan)
        < 1.005 * (counts @ np.arange(513)) / 512
    )


@pytest.mark.parametrize(
    ("name", "goes_by_word"),
    [(queries.PACKING_TOKENIZER, True), (queries.COUNTING_TOKENIZER, False)],
)
def test_per_word_encoding_matches_reference_and_is_enabled_only_when_equivalent(
    name, goes_by_word
):
    rng = random.Random(0)
    encoder = WordEncoder(read_vocabulary(name))
    edge_cases = [
        *"aAsStl''..,!? \n\x1c\x85\xa0İΣé1<=😀",
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    pools = [edge_cases, list(map(chr, range(0x600)))] * 10_000
    texts = [
        "".join(rng.choices(pool, k=rng.randrange(8))) + rng.choice(["", ".", "'"])
        for pool in pools
    ]
    expected = [
        token_ids[:-1]
        for token_ids in reference_token_ids(dict(enumerate(texts)), name).values()
    ]
    assert (
        encoder.goes_by_word == goes_by_word
        and encoder(pa.array(texts)).to_pylist() == expected
    )


@pytest.mark.parametrize(
    "tokenizer", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer):
    rng = random.Random(1)
    synthetic_texts = [
        " ".join(random_words(rng, rng.randrange(40))) for _ in range(60)
    ]
    boundary_texts = [
        "a " * 62 + "a",
        "a " * 63 + "a",
        "x<|endoftext|>y <|endoftext|>",
        " ".join(random_words(rng, 20_000)),
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, *synthetic_texts, *synthetic_texts[:5]]
        )
    )
    sequences = pack_documents(
        make_corpus(spark, texts), tokenizer, end_id=1, capacity=64
    ).collect()

    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    actual_pieces = {}
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) == row.length <= 64
        chunks = np.split(token_ids, [piece.offset for piece in row.pieces[1:]])
        actual_pieces |= {
            (piece.doc_id, piece.piece): chunk.tolist()
            for piece, chunk in zip(row.pieces, chunks)
        }
    expected = reference_token_ids(texts, tokenizer)
    expected_pieces = {
        (doc_id, start // 64): token_ids[start : start + 64]
        for doc_id, token_ids in expected.items()
        for start in range(0, len(token_ids), 64)
    }
    assert actual_pieces == expected_pieces


def test_query_packing_is_contiguous_and_near_optimal(spark, larger_sample_dir):
    expected = reference_token_ids(
        load_sample_texts(larger_sample_dir), queries.PACKING_TOKENIZER
    )
    sequence_lengths = Counter()
    for row in (
        queries.best_fit_packing(spark, larger_sample_dir).orderBy("offset").collect()
    ):
        token_ids = expected[row.doc_id][4096 * row.piece :][:4096]
        assert (row.start, row.length, row.ids_crc32) == (
            4096 * row.piece,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096 and sequence_lengths.total() == sum(
        map(len, expected.values())
    )
    assert len(sequence_lengths) <= sequence_lengths.total() // 4096 + 2


def test_plan_is_unaffected_by_invalid_ids_extra_columns_and_partitioning(spark):
    rows = [
        (None, "lost"),
        (1, "a b"),
        (1, "a b"),
        (2, "a"),
        (2, "b c"),
        (3, None),
        (4, "c d"),
    ]
    build_plan = functools.partial(
        plan_sequences, tokenizer=queries.PACKING_TOKENIZER, end_id=1, capacity=4
    )
    result = build_plan(with_conflicting_columns(make_documents_df(spark, rows)))
    assert sorted(result.collect()) == sorted(
        build_plan(
            make_corpus(spark, {4: "c d", 3: "", 2: "b c", 1: "a b"}, 1)
        ).collect()
    )


def test_assign_sequences_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces = with_conflicting_columns(
        create_local_dataframe(
            spark, [(1, 0, 5)], "doc_id bigint, piece int, length bigint"
        )
    )
    assert assign_sequences(pieces, 5).first()[: len(pieces.columns)] == tuple(
        pieces.first()
    )
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_sequences(pieces, 4)


def test_empty_table(spark):
    assert (
        pack_documents(make_corpus(spark, []), queries.PACKING_TOKENIZER, 1).collect()
        == []
    )
