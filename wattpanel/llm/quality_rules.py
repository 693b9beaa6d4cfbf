"""Filter documents with interpretable rules learned from labelled examples.

Statistics and rules use built-in Spark expressions, so evaluation takes one scan with no Python UDFs or shuffles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm.corpus import unique_column_name, sample_labelled, select_texts
from wattpanel.llm.decision_list import SequentialCovering, DecisionList
from wattpanel.llm.text_statistics import text_counts, text_measures

MAX_EXAMPLES = 20_000

# Base rules, applied regardless of the learned rules: minimum word count and maximum percentage of words in repeated runs.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    learner: SequentialCovering = SequentialCovering(),
) -> DecisionList:
    """Learn rules that reject documents labelled with a ``quality`` of 0, using at most ``max_examples`` examples.

    Only the examples' statistics are collected to the driver. Null labels, conflicting labels and documents that fail
    the base rules are ignored. Duplicate ids count as one example. Returns no rules if there is no usable training data.
    """
    texts = select_texts(docs)
    sample = texts.join(
        F.broadcast(sample_labelled(texts, labels, max_examples)), "doc_id"
    )
    counts_df, counts = _with_counts(sample)
    features = text_measures(counts)
    examples = (
        counts_df.where(~_fails_base_rules(counts))
        .groupBy("doc_id", "is_good")
        .agg(F.max(F.array(*features.values())))
    )
    rows = sorted(examples.select(F.hash("doc_id"), "*").collect())
    feature_matrix = np.array([row[-1] for row in rows]).reshape(-1, len(features))
    return learner.learn(
        dict(zip(features, feature_matrix.T)),
        np.array([not row.is_good for row in rows], dtype=bool),
    )


def evaluate_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate the base and learned rules for each document.

    Returns ``doc_id``, the ``text_counts``, ``base_failed``, ``kept`` and the first learned ``rule`` that rejects the
    text. Rows are evaluated independently, even with null or duplicate ids. Null or empty text fails the base rules.
    """
    counts_df, counts = _with_counts(select_texts(docs))
    result_cols = alias_columns(
        base_failed=_fails_base_rules(counts), kept=_passes_rules(counts, rules)
    )
    return counts_df.select(
        "doc_id",
        "counts.*",
        *result_cols,
        rules.first_match(text_measures(counts)).alias("rule"),
    )


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_rules`` marks as ``kept``, preserving all input columns."""
    counts_df, counts = _with_counts(docs)
    return counts_df.where(_passes_rules(counts, rules)).drop(counts)


def _with_counts(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Add the counts column through a generator, which stops Spark from inlining the expression at each reference."""
    col_name = unique_column_name(docs, "counts")
    return docs.withColumn(
        col_name, F.explode(F.array(text_counts(F.col("text"))))
    ), F.col(col_name)


def _fails_base_rules(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )


def _passes_rules(counts: Column, rules: DecisionList) -> Column:
    return (
        ~_fails_base_rules(counts) & rules.first_match(text_measures(counts)).isNull()
    )
