"""Tests for the co-trained classifier on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import values
from wattpanel.llm.corpus import read_table
from wattpanel.llm.cotraining import CoTrainingConfig, co_train, score_documents
from wattpanel.llm.execution import store
from wattpanel.llm.logistic import LogisticModel, sigmoid
from wattpanel.llm.views import extract_feature_views
from wattpanel.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy_and_calibration(spark, larger_sample_dir):
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    scores = score_documents(docs, labels.where("doc_id % 2 = 0"))
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id")
    metrics = held_out.selectExpr(
        "avg(int(int(kept) = quality))", "avg(pow(score - quality, 2))"
    )
    accuracy, brier_score = metrics.first()
    assert scores.count() == docs.count()
    assert accuracy > 0.97 and brier_score < 0.025


def test_views_learn_unlabelled_patterns_from_each_other(spark):
    # Synthetic pages. Only the first two types are labelled; the next two share their source, the last two their style.
    page_types = [
        ("abcd", "fine", 1),
        ("WXYZ", "spam", 0),
        ("STUV", "fine", 1),
        ("efgh", "spam", 0),
    ]
    page_types += [("abcd", "new", 1), ("WXYZ", "newer", 0)]
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "".join(rng.choices(page_types[doc_id % 6][0], k=200)),
            page_types[doc_id % 6][1],
            None,
        )
        for doc_id in range(900)
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    labels = create_local_dataframe(
        spark,
        [
            (doc_id, page_types[doc_id % 6][2])
            for doc_id in range(900)
            if doc_id % 6 < 2
        ],
        LABELS_SCHEMA,
    )
    views = store(extract_feature_views(docs, CoTrainingConfig().metadata))

    def compute_high_confidence_accuracy(n_rounds: int) -> tuple[float, ...]:
        scores = co_train(views, labels, CoTrainingConfig(n_rounds=n_rounds)).score(
            docs
        )
        errors = (
            F.abs(F.col(name) - (1 - F.col("doc_id") % 2))
            for name in ("content_score", "page_score")
        )
        return scores.select(
            *(F.avg((error < 0.2).cast("int")) for error in errors)
        ).first()

    assert max(compute_high_confidence_accuracy(0)) < 0.85
    assert min(compute_high_confidence_accuracy(2)) > 0.99


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    is_good = rng.random(20_000) < sigmoid(features @ [1, -2] + 0.5)
    overconfident_model = LogisticModel(np.array([5.0, -10.0]), -3)
    for model in (
        LogisticModel.fit(features, is_good, 1.0),
        overconfident_model.calibrated(features, is_good),
    ):
        assert [*model.weights, model.intercept] == pytest.approx([1, -2, 0.5], abs=0.1)


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1)], [(5, 1), (6, 0), (7, None), (None, 1), (8, 0), (8, 1), (0, 1)]],
)
def test_handles_edge_case_rows_and_sparse_labels(spark, labels):
    rows = [
        (doc_id, text, None, "en")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long text " * 300_000])
    ]
    rows += [rows[5], (None, "no id", "somewhere", None)]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    scores = score_documents(
        docs,
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        CoTrainingConfig(n_rounds=1),
    )
    actual = values(scores, "doc_id", "score", "kept")
    assert [doc_id for doc_id, _, _ in actual] == values(docs, "doc_id")
    assert all(
        0 <= score <= 1 and (score == 0) == (doc_id in range(5))
        for doc_id, score, _ in actual
    )
    assert len(labels) > 1 or all(
        is_kept == (score > 0) for _, score, is_kept in actual
    )


def test_empty_table(spark):
    assert (
        score_documents(
            create_local_dataframe(spark, [], DOCUMENTS_SCHEMA),
            create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
        ).collect()
        == []
    )
