"""Test suffix-array deduplication against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    load_sample_texts,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)
from wattpanel.llm import arrays, queries
from wattpanel.llm.repeat_groups import repeat_groups
from wattpanel.llm.repeats import (
    remove_repeated_bytes,
    drop_repeats,
    find_repeated_spans,
)
from wattpanel.llm.segments import partition_segments
from wattpanel.llm.suffix_array import SuffixArray


def spans_by_brute_force(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def maximal_repeats_by_brute_force(
    texts: list[bytes], min_length: int
) -> set[tuple[int, frozenset]]:
    occurrences = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((doc_id, start))

    def is_maximal_at(positions: set, offset: int) -> bool:
        adjacent_bytes = {
            (
                texts[doc_id][start + offset]
                if 0 <= start + offset < len(texts[doc_id])
                else None
            )
            for doc_id, start in positions
        }
        return None in adjacent_bytes or len(adjacent_bytes) > 1

    repeats = (
        (len(substring), frozenset(positions))
        for substring, positions in occurrences.items()
        if len(positions) > 1
    )
    return {
        (length, positions)
        for length, positions in repeats
        if is_maximal_at(positions, -1) and is_maximal_at(positions, length)
    }


def make_overlapping_texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    base_words = random_words(rng, 120)
    phrase = " ".join(random_words(rng, 16))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 350,
        "ab" * 51,
        "é" * 60,
        "\x00" * 101,
        "z" * 99,
        "z" * 100,
    ]
    texts += [
        " ".join(
            replace_random_words(rng, base_words, rng.randrange(6))[rng.randrange(3) :]
        )
        for _ in range(25)
    ]
    texts += [
        " ".join([*random_words(rng, 9, 2), phrase, *random_words(rng, 9, 2)])
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(20)]
    rng.shuffle(texts)
    return {5 * i - 90: text for i, text in enumerate(texts)}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\x00", min_size=3, max_size=14), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_stack_scan_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    suffix_array = SuffixArray.build(*arrays.to_bytes(pa.array(texts)), min_length)
    positions = list(zip(suffix_array.segment.tolist(), suffix_array.offset.tolist()))
    actual = [
        (length, frozenset(positions[start:end]))
        for length, start, end in suffix_array.maximal_repeats()
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == maximal_repeats_by_brute_force(
        [text.encode() for text in texts], min_length
    )


@pytest.mark.parametrize(
    ("length", "bucket_segments"), [(100, 2000), (100, 2), (12, 3), (1, 5)]
)
def test_spans_match_brute_force(spark, length, bucket_segments):
    texts = make_overlapping_texts(length)
    actual = collect_by_id(
        find_repeated_spans(make_corpus(spark, texts), length, bucket_segments)
    )
    expected = {
        doc_id: spans
        for doc_id, spans in spans_by_brute_force(texts, length).items()
        if spans
    }
    assert {
        doc_id: list(map(tuple, row.spans)) for doc_id, row in actual.items()
    } == expected


def test_repeat_groups_match_full_length_maximal_repeats(spark):
    rng = random.Random(8)
    base_words = random_words(rng, 40, vocabulary=9)
    near_duplicates = [
        " ".join(
            replace_random_words(rng, base_words, rng.randrange(3))[rng.randrange(3) :]
        )
        for _ in range(12)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a" * 40, "ab" * 30, *near_duplicates]
    groups = defaultdict(list)
    for row in repeat_groups(make_corpus(spark, texts), min_length=12).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    expected = maximal_repeats_by_brute_force(
        [(text or "").encode() for text in texts], 12
    )
    actual = sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    )
    assert actual == sorted(
        (length, sorted(positions)) for length, positions in expected
    )


def test_common_phrase_in_varying_contexts_does_not_skew_buckets(spark):
    texts = {doc_id: text or "" for doc_id, text in make_overlapping_texts(0).items()}
    bucket_sizes = (
        partition_segments(make_corpus(spark, texts), 100, bucket_segments=8)
        .distinct.groupBy("bucket")
        .count()
    )
    assert max(row["count"] for row in bucket_sizes.collect()) <= 8


def test_repeats_do_not_cross_document_boundaries(spark):
    text = " ".join(random_words(random.Random(5), 40))[:150]
    docs_df = make_documents_df(
        spark, [(0, text), (1, text[:75]), (2, text[75:])]
    ).coalesce(1)
    assert find_repeated_spans(docs_df).collect() == []


def test_very_long_texts(spark):
    text = " ".join(random_words(random.Random(6), 200_000))
    actual = collect_by_id(
        remove_repeated_bytes(
            make_corpus(
                spark, [f"{text}|{text[500:900]}|", f"<{text}>", "a" * 300_000, None]
            )
        )
    )
    assert [actual[doc_id].kept for doc_id in range(4)] == [
        f"{text}||".encode(),
        b"<>",
        b"a",
        b"",
    ]


def test_query_matches_brute_force(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    actual = collect_by_id(queries.substring_dedup(spark, sample_dir))
    assert actual.keys() == texts.keys()
    for doc_id, spans in spans_by_brute_force(texts, 100).items():
        deduplicated = bytearray(data := texts[doc_id].encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        digest = hashlib.sha256(deduplicated).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(data),
            len(data) - len(deduplicated),
            len(spans),
            digest,
        )


def test_preserves_character_boundaries_with_edge_case_ids_and_extra_columns(spark):
    passage = " ".join(random_words(random.Random(7), 40))
    # In UTF-8, é and © share their last byte, and ä and ö share their first byte.
    rows = [
        (None, passage),
        (1, f"é{passage}ä"),
        (1, f"é{passage}ä"),
        (2, f"©{passage}ö"),
        (3, passage),
        (4, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = drop_repeats(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert {doc_id: row.text for doc_id, row in collect_by_id(result_df).items()} == {
        1: f"é{passage}ä",
        2: "©ö",
        3: "",
        4: None,
    }


def test_empty_table(spark):
    assert (
        remove_repeated_bytes(make_corpus(spark, [])).collect()
        == repeat_groups(make_corpus(spark, [])).collect()
        == []
    )
