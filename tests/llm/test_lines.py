"""Tests for line deduplication against a brute-force reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_documents_df,
    with_conflicting_columns,
)
from wattpanel.llm.lines import (
    LineRule,
    apply_bitmaps,
    drop_boilerplate_lines,
    build_keep_bitmaps,
    unpack_bitmap,
)
from wattpanel.session import session_settings

BOILERPLATE_LINE = "This notice stands on every page of the made-up site."


def expected_keep_masks(
    texts: dict[int, str | None], rule: LineRule
) -> dict[int, list[bool]]:
    keys_by_doc = {
        doc_id: [line.strip().lower() for line in (text or "").encode().split(b"\n")]
        for doc_id, text in texts.items()
    }
    doc_ids_by_key = defaultdict(set)
    for doc_id, line_keys in keys_by_doc.items():
        for key in line_keys:
            doc_ids_by_key[key].add(doc_id)

    def should_keep(doc_id: int, key: bytes) -> bool:
        is_boilerplate = (
            len(key.decode()) >= rule.min_chars
            and len(doc_ids_by_key[key]) >= rule.min_docs
        )
        return not is_boilerplate or doc_id == (max if rule.keep_last else min)(
            doc_ids_by_key[key]
        )

    return {
        doc_id: [should_keep(doc_id, key) for key in line_keys]
        for doc_id, line_keys in keys_by_doc.items()
    }


@pytest.mark.parametrize(
    "rule", [LineRule(), LineRule(0, 2, keep_last=False), LineRule(3, 1)]
)
@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_bitmaps_match_brute_force_across_batch_boundaries(spark, rule, batch_rows):
    rng = random.Random(1)
    line_pool = [f"{'line ' * 8}{i}" for i in range(60)]
    line_pool += [
        BOILERPLATE_LINE,
        f"\t{BOILERPLATE_LINE.upper()}\r",
        "é" * 39,
        "É" * 40,
    ] * 8
    synthetic_texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(7))) for _ in range(150)
    ]
    texts = {
        3 * i - 100: text for i, text in enumerate([*EDGE_CASE_TEXTS, *synthetic_texts])
    }
    docs = make_corpus(spark, texts)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        bitmaps = build_keep_bitmaps(docs, rule)
    bitmap_rows = collect_by_id(bitmaps)
    deduplicated_rows = collect_by_id(apply_bitmaps(docs, bitmaps))

    assert bitmap_rows.keys() == texts.keys()
    for doc_id, keep_mask in expected_keep_masks(texts, rule).items():
        assert (
            unpack_bitmap(
                bitmap_rows[doc_id].keep, bitmap_rows[doc_id].n_lines
            ).tolist()
            == keep_mask
        )
        assert bitmap_rows[doc_id].n_dropped == keep_mask.count(False)
        expected_text = texts[doc_id] and "\n".join(
            line for line, keep in zip(texts[doc_id].split("\n"), keep_mask) if keep
        )
        assert deduplicated_rows[doc_id].text == expected_text


def test_repeated_lines_count_once_per_document_and_last_document_keeps_all(spark):
    repeated_text = f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"
    assert (
        not build_keep_bitmaps(make_corpus(spark, [repeated_text] * 4))
        .where("n_dropped > 0")
        .count()
    )
    actual = collect_by_id(build_keep_bitmaps(make_corpus(spark, [repeated_text] * 5)))
    assert [actual[doc_id].n_dropped for doc_id in range(5)] == [2, 2, 2, 2, 0]


def test_bitmap_is_compact_for_very_long_text(spark):
    actual = collect_by_id(
        build_keep_bitmaps(
            make_corpus(
                spark, [f"{BOILERPLATE_LINE}\n" * 100_000, *[BOILERPLATE_LINE] * 4]
            )
        )
    )[0]
    assert (actual.n_lines, actual.n_dropped) == (100_001, 100_000)
    assert len(actual.keep) < 100


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, BOILERPLATE_LINE),
        (1, f"a\n{BOILERPLATE_LINE}"),
        (1, f"b\n{BOILERPLATE_LINE}"),
        (2, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1).cast("bigint"))
    )
    result = drop_boilerplate_lines(docs, LineRule(min_docs=2))
    assert result.dtypes == docs.dtypes
    actual = {
        doc_id: (row.text, row.n_chars, row.keep)
        for doc_id, row in collect_by_id(result).items()
    }
    assert actual == {
        1: ("b", 1, "mine"),
        2: (BOILERPLATE_LINE, -1, "mine"),
        3: (None, -1, "mine"),
    }


def test_empty_table(spark):
    assert drop_boilerplate_lines(make_corpus(spark, [])).collect() == []
