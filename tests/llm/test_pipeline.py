"""End-to-end tests for the corpus pipeline on synthetic documents with known defects."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)
from wattpanel.llm.execution import store
from wattpanel.session import create_local_dataframe


def test_each_stage_removes_its_target_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)

    def make_text(n_words: int = 200) -> str:
        return " ".join(random_words(rng, n_words))

    boilerplate = make_text(12)
    passage = make_text(60)
    original = make_text()
    texts = {doc_id: make_text() for doc_id in range(20)} | {
        doc_id: make_text().replace(" ", "### ") for doc_id in range(20, 30)
    }
    texts |= {doc_id: f"{make_text()}\n{boilerplate}" for doc_id in range(30, 35)}
    texts |= {
        40: original,
        41: original,
        42: " ".join(replace_random_words(rng, original.split(), 2)),
    }
    texts |= {
        50: f"{passage} {make_text()}",
        51: f"{make_text()}|{passage}",
        60: None,
        61: "too short",
    }
    docs = make_corpus(spark, texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id < 20)) for doc_id in range(10, 27)],
        "doc_id bigint, quality int",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    expected_changes = [
        dict.fromkeys([*range(20, 30), 60, 61]),
        {doc_id: texts[doc_id].split("\n")[0] for doc_id in range(30, 34)},
        dict.fromkeys([41, 42]),
        {51: texts[51].removesuffix(passage)},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = store(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text
            for doc_id, text in (texts | changes).items()
            if text is not None
        }
        assert sorted(map(tuple, docs.collect())) == [
            (doc_id, text, len(text)) for doc_id, text in sorted(texts.items())
        ]

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_by_id(packed_df) == collect_by_id(
        corpus_pipeline.pack(spark, docs, str(tmp_path))
    )
    assert collect_by_id(packed_df).keys() == texts.keys()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = " ".join(random_words(random.Random(2), 50_000))
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (-1, long_text),
                (-1, long_text),
                (None, "no id"),
            ],
        )
    )
    result = stage(spark, docs, sample_dir)
    dropped_ids = {
        "quality_rules": range(len(EDGE_CASE_TEXTS)),
        "minhash_dedup": [EDGE_CASE_TEXTS.index("One")],
    }.get(name, [])
    assert {row.doc_id for row in result.collect()} == set(
        range(-1, len(EDGE_CASE_TEXTS))
    ).difference(dropped_ids)
    assert stage is corpus_pipeline.pack or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
