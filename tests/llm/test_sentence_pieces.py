"""Test encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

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
from wattpanel.llm import queries, viterbi
from wattpanel.llm.sentence_pieces import PieceModel, decode, encode
from wattpanel.llm.vocabulary import read_vocabulary
from wattpanel.session import create_local_dataframe

MODEL_NAME = queries.PIECE_MODEL
EDGE_CASE_FRAGMENTS = [
    *"   ▁\n\taaabbc1=-é語😀\U0010fffd",
    "the",
    "ing",
    "<s>",
    " " * 9,
]


def make_unigram_model() -> bytes:
    """Serialize a unigram model with synthetic pieces and scores, no byte fallback, and a space-trimming normalizer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    multichar_pieces = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product("▁ab", *["abc"] * size)
    ]
    pieces = [
        encode_piece(text, -rng.randrange(1, 9))
        for text in ["▁", "a", "b", *rng.sample(multichar_pieces, 50)]
    ]
    return b"".join(
        [
            encode_piece("<unk>", 0, 2),
            encode_piece("<s>", 0, 3),
            *pieces,
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def models(request) -> tuple[PieceModel, SentencePieceProcessor]:
    model_proto = (
        read_vocabulary(MODEL_NAME) if request.param == "bpe" else make_unigram_model()
    )
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_reference(models, texts):
    model, reference = models
    assert model.encode(
        pa.array(texts), model.word_cache()
    ).to_pylist() == reference.encode(texts, num_threads=1)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@pytest.mark.parametrize(("n_alone", "n_abreast"), [(0, 7), (0, 10_000), (10_000, 1)])
def test_per_word_and_batched_encoding_produce_same_ids(
    monkeypatch, kind, n_alone, n_abreast
):
    monkeypatch.setattr(viterbi, "_FEWEST_ABREAST", n_alone)
    monkeypatch.setattr(viterbi, "_MOST_ABREAST", n_abreast)
    # Shrink the table to force frequent eviction of cached transitions.
    monkeypatch.setattr(viterbi, "_TABLE_BITS", 4)
    model_proto = read_vocabulary(MODEL_NAME) if kind == "bpe" else make_unigram_model()
    rng = random.Random(3)
    texts = [
        "",
        "ab" * 300,
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(40)))
            for _ in range(1000)
        ),
    ]
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    cache = model.word_cache()
    for batch in (texts, texts, [""]):
        assert model.encode(pa.array(batch), cache).to_pylist() == reference.encode(
            batch, num_threads=1
        )


def test_decoding_and_reencoding_random_ids_matches_reference(models):
    model, reference = models
    rng = random.Random(1)
    id_ranges = [range(len(reference)), range(min(len(reference), 270)), range(5)]
    id_sequences = [
        [rng.choice(rng.choice(id_ranges)) for _ in range(rng.randint(1, 8))]
        for _ in range(5000)
    ]
    texts = [reference.decode(ids) for ids in id_sequences]
    assert model.decode(pa.array(id_sequences)).to_pylist() == texts
    assert model.encode(
        pa.array(texts), model.word_cache()
    ).to_pylist() == reference.encode(texts, num_threads=1)


def test_edge_case_and_very_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(2), 200_000)),
        "ab" * 50_000,
        " " * 5000,
    ]
    actual = collect_by_id(
        decode(encode(make_corpus(spark, texts), MODEL_NAME), MODEL_NAME)
    )
    assert [actual[doc_id].text for doc_id in range(len(texts))] == texts


def test_query_matches_reference(spark, sample_dir):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(MODEL_NAME))
    expected = sorted(
        (doc_id, reference.encode(text))
        for doc_id, text in load_sample_texts(sample_dir).items()
    )
    assert values(queries.piece_encoding(spark, sample_dir)) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    ]


def test_encodes_every_row_regardless_of_id_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a"), (1, ""), (1, ""), (2, None), (3, "a▁b")])
    )
    actual = values(encode(docs_df, MODEL_NAME, verify=True), "doc_id", "is_lossless")
    assert actual == [(None, True), (1, True), (1, True), (2, None), (3, False)]


def test_invalid_token_ids_decode_to_null(spark):
    id_sequences = [[264, 2], [264, None], [-1], [32_000], []]
    ids_df = create_local_dataframe(
        spark, list(enumerate(id_sequences)), "doc_id bigint, ids array<int>"
    )
    assert values(decode(ids_df, MODEL_NAME)) == [
        (0, "a"),
        (1, None),
        (2, None),
        (3, None),
        (4, ""),
    ]


def test_empty_table(spark):
    assert (
        decode(encode(make_corpus(spark, []), MODEL_NAME), MODEL_NAME).collect() == []
    )
