"""Predefined queries over a data directory containing the ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import (
    cotraining,
    embeddings,
    lines,
    minhash,
    packing,
    quality_rules,
    repeats,
    sentence_pieces,
    token_counts,
)
from wattpanel.llm.corpus import with_join_hint, read_table, select_texts

# Vocabulary files in ``$TOKENIZER_DIR``, the end-of-document token id, and the context length limit.
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
TOKEN_LIMIT = 1024


def statement(name: str) -> str:
    """Read the DuckDB reference SQL used to independently validate a query. Not every query has a SQL file."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.SimilarityConfig(width=2)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a hash of the remaining text."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    bitmaps = lines.build_keep_bitmaps(docs)
    digests = lines.apply_bitmaps(docs, bitmaps).select(
        "doc_id", *alias_columns(kept_sha256="sha2(text, 256)")
    )
    return digests.join(with_join_hint(bitmaps), "doc_id").select(
        "doc_id", "n_lines", "n_dropped", "kept_sha256"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and return each document's removed byte count and a hash of the remainder."""
    deduplicated = repeats.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    summary_cols = alias_columns(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )
    return deduplicated.select("doc_id", "n_bytes", *summary_cols)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return packing.plan_sequences(
        read_table(spark, data_dir, "documents"), PACKING_TOKENIZER, END_ID
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.evaluate_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts.withColumn("over_limit", counts.n_tokens > TOKEN_LIMIT)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), PIECE_MODEL, verify=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        *alias_columns(n_tokens="bigint(array_size(ids))"),
        "is_lossless",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity threshold of 0.93."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using co-trained content and page classifiers."""
    return cotraining.score_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
