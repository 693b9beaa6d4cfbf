"""Corpus pipeline: quality filtering, three deduplication passes, and packing into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, updating ``n_chars`` when the text changes. Null or empty texts are dropped by the first
stage and pass unchanged through the others. From the second stage on, rows with a null id are dropped, and duplicate
ids are resolved by keeping the row with the greatest text. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.llm import lines, minhash, packing, quality_rules, repeats
from wattpanel.llm.corpus import read_table
from wattpanel.llm.execution import store, store_result
from wattpanel.llm.queries import END_ID, PACKING_TOKENIZER


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check or a rule learned from the ``labels`` table."""
    return quality_rules.drop_rejected(
        docs, quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents, keeping them only in the last one."""
    return lines.drop_boilerplate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return minhash.drop_near_duplicates(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated substrings of at least 100 bytes, keeping the first occurrence."""
    return repeats.drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a 4096-token sequence."""
    return packing.plan_sequences(docs, PACKING_TOKENIZER, END_ID)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", drop_shared_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return docs

    return store_result(spark, run_stages)
