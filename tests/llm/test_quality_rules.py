"""Tests for text statistics against a brute-force reference, and for learned rules on held-out examples."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from wattpanel.llm.corpus import sample_labelled, read_table
from wattpanel.llm.decision_list import Condition, SequentialCovering, DecisionList
from wattpanel.llm.quality_rules import drop_rejected, evaluate_rules, learn_rules
from wattpanel.session import create_local_dataframe

TEN_WORDS = "one two three four five six seven eight nine ten"


def base_by_brute_force(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " ", "#<> ", "é\t", "A "]
    synthetic_texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randrange(90)))
        for _ in range(200)
    ]
    long_text = " ".join(random_words(rng, 200_000, vocabulary=20))
    threshold_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        *synthetic_texts,
        TEN_WORDS,
        long_text,
        threshold_text,
        threshold_text.replace(" 7", ""),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = collect_by_id(evaluate_rules(make_corpus(spark, texts), DecisionList()))
    expected = list(map(base_by_brute_force, texts))
    assert [
        tuple(actual[doc_id][name] for name in columns) for doc_id in sorted(actual)
    ] == expected
    assert all(row.kept != row.base_failed for row in actual.values())


def test_sequential_covering_recovers_dnf_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    is_bad = (features["a"] > 0.9) | ((features["b"] > 0.6) & (features["c"] <= 0.3))
    model = SequentialCovering().learn(features, is_bad ^ (rng.random(6000) < 0.02))
    rounded_rules = {
        frozenset(
            (name, is_above, round(threshold, 1)) for name, is_above, threshold in rule
        )
        for rule in model.rules[:2]
    }
    assert rounded_rules == {
        frozenset({("a", True, 0.9)}),
        frozenset({("b", True, 0.6), ("c", False, 0.3)}),
    }
    assert DecisionList.from_json(model.to_json()) == model


def test_learns_no_rules_from_constant_feature_or_single_class():
    assert (
        not SequentialCovering().learn({"a": np.ones(30)}, np.arange(30) % 2 == 0).rules
    )
    assert (
        not SequentialCovering()
        .learn({"a": np.arange(30.0)}, np.ones(30, dtype=bool))
        .rules
    )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("symbol_share", True, 0.01),),
            (Condition("capital_share", True, 0.5),),
        )
    )
    actual = collect_by_id(
        evaluate_rules(
            make_corpus(spark, [TEN_WORDS, TEN_WORDS.upper(), TEN_WORDS.upper() + "#"]),
            rules,
        )
    )
    predictions = [(actual[doc_id].kept, actual[doc_id].rule) for doc_id in range(3)]
    assert predictions == [
        (True, None),
        (False, "capital_share > 0.5"),
        (False, "symbol_share > 0.01"),
    ]


def test_held_out_accuracy_without_python_udfs_or_shuffle(spark, larger_sample_dir):
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    predictions = evaluate_rules(
        docs, learn_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(predictions))
    held_out = predictions.where("n_words >= 10").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.15


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 0),
        (4, 7),
        (99, 1),
    ]
    labels = create_local_dataframe(spark, rows, "doc_id bigint, quality int")
    docs = make_corpus(spark, [TEN_WORDS] * 5)
    assert sorted(map(tuple, sample_labelled(docs, labels, 10).collect())) == [
        (0, True),
        (3, False),
    ]
    assert sample_labelled(docs, labels, 1).count() == 1


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(None, TEN_WORDS), (1, TEN_WORDS), (1, TEN_WORDS), (2, None)]
        )
    )
    labels = with_conflicting_columns(
        create_local_dataframe(spark, [(1, 1), (2, 0)], "doc_id bigint, quality int")
    )
    result = drop_rejected(docs, learn_rules(docs, labels))
    assert result.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result.collect()) == {None: 1, 1: 2}


def test_empty_tables(spark):
    docs = make_corpus(spark, [])
    assert (
        evaluate_rules(
            docs,
            learn_rules(
                docs, create_local_dataframe(spark, [], "doc_id bigint, quality int")
            ),
        ).collect()
        == []
    )
