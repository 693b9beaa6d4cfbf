"""Test the compiled tokenizer against the reference ``tokenizers`` library."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    load_sample_texts,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import values
from wattpanel.llm import queries, vocabulary
from wattpanel.llm.token_counts import TokenCounter, count_tokens
from wattpanel.llm.transducers import MergeCounter

TOKENIZER_NAME = queries.COUNTING_TOKENIZER
EDGE_CASE_FRAGMENTS = [
    *"'''  \n\tstrevlmdS1.é٣ \x85\x1c😀",
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
    "--",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_buffer(vocabulary.read_vocabulary(TOKENIZER_NAME))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(vocabulary.read_vocabulary(TOKENIZER_NAME))


def reference_token_counts(tokenizer: Tokenizer, texts) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
        | st.text(),
        min_size=1,
        max_size=12,
    )
)
def test_counts_match_reference_on_arbitrary_text(library, counter, texts):
    assert counter(pa.array(texts)).tolist() == reference_token_counts(library, texts)


def test_counts_match_reference_on_concatenated_tokens(library, counter):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(50_256), k=6)).replace(" ", "")
        for _ in range(3000)
    ]
    assert counter(pa.array(texts)).tolist() == reference_token_counts(library, texts)


def test_full_caches_reset_without_changing_counts(library, monkeypatch):
    merges = map(
        tuple, json.loads(vocabulary.read_vocabulary(TOKENIZER_NAME))["model"]["merges"]
    )
    transducer = MergeCounter(
        merges, {byte: chr(byte) for byte in range(128)}, max_transitions=5
    )
    monkeypatch.setattr(vocabulary, "_CACHE_BYTES", 60)
    cache = vocabulary.WordCache(transducer.count, pa.binary(), pa.int32())
    for words in (
        ["unbelievably", "a" * 99, "the"],
        ["the", "antidisestablishment"],
        ["unbelievably", "the", "the"],
    ):
        assert cache(
            pa.array(words, pa.binary())
        ).to_pylist() == reference_token_counts(library, words)
    assert len(transducer.transitions) <= 5 and len(cache.words) <= 3


@pytest.mark.parametrize("chunk_chars", [1, 7])
def test_counts_are_independent_of_chunk_boundaries(spark, library, chunk_chars):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(60)))
            for _ in range(150)
        ),
    ]
    actual = collect_by_id(
        count_tokens(make_corpus(spark, texts), TOKENIZER_NAME, chunk_chars)
    )
    assert [
        actual[doc_id].n_tokens for doc_id in range(len(texts))
    ] == reference_token_counts(library, texts)


def test_very_long_texts(spark, library):
    texts = [
        " ".join(random_words(random.Random(3), 150_000)),
        "ab" * 100_001,
        " " * 70_000 + "x",
    ]
    actual = collect_by_id(count_tokens(make_corpus(spark, texts), TOKENIZER_NAME))
    assert [actual[doc_id].n_tokens for doc_id in range(3)] == reference_token_counts(
        library, texts
    )


def test_mixed_length_texts_at_end_of_large_batch(spark, library):
    texts = ["é " * 20_000] * 40 + ["short", "né " * 30_000, "the end"]
    actual = collect_by_id(
        count_tokens(
            make_documents_df(spark, enumerate(texts)).coalesce(1), TOKENIZER_NAME
        )
    )
    assert [
        actual[doc_id].n_tokens for doc_id in range(len(texts))
    ] == reference_token_counts(library, texts)


def test_query_matches_reference(spark, library, sample_dir):
    texts = load_sample_texts(sample_dir)
    rows = zip(texts.items(), reference_token_counts(library, texts.values()))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in rows
    ]
    assert values(queries.document_lengths(spark, sample_dir)) == sorted(expected)


def test_counts_every_row_regardless_of_id_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a b c"), (1, "a b"), (1, "a b"), (2, None)])
    )
    assert values(count_tokens(docs_df, TOKENIZER_NAME, chunk_chars=2)) == [
        (None, 5, 3),
        (1, 3, 2),
        (1, 3, 2),
        (2, 0, 0),
    ]


def test_empty_table_and_unsupported_tokenizer(spark):
    assert count_tokens(make_corpus(spark, []), TOKENIZER_NAME).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_corpus(spark, []), queries.PACKING_TOKENIZER)
