"""Helpers for reading, normalising and deduplicating the document tables that operators take as input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm.execution import store_with_metrics


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        *alias_columns(
            doc_id="cast(doc_id AS bigint)", text="coalesce(cast(text AS string), '')"
        )
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping the row with the greatest ``content_col`` value.

    Only the id column is scanned to find duplicates, and only rows with duplicate ids are aggregated.
    """
    df = df.where(F.col(id_col).isNotNull())
    join_key = unique_column_name(df, "repeated_id")
    id_counts = df.groupBy(F.col(id_col).alias(join_key)).count()
    duplicate_ids = store_with_metrics(id_counts.where("count > 1").select(join_key))
    if not duplicate_ids.n_bytes:
        return df
    unique_df, duplicates_df = (
        df.join(duplicate_ids.join_side(), F.col(id_col) == F.col(join_key), how)
        for how in ("anti", "semi")
    )
    candidates_df = duplicates_df.select(
        *alias_columns(id=F.col(id_col), content=F.col(content_col), row=F.struct("*"))
    )
    deduplicated_df = candidates_df.groupBy("id").agg(
        *alias_columns(row="max_by(row, struct(content, to_json(row)))")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table that grows with the corpus and is joined to the texts.

    Spark estimates table size from file size, and ids compress so well that it would broadcast far too much data.
    A shuffle hash join builds one hash table per partition instead, and also avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def rewrite_texts(
    docs: DataFrame, edits: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply ``rewrite(text, edit)`` to each document that has a ``(doc_id, edit)`` row in ``edits``.

    If present, ``n_chars`` is recomputed from the new text. Documents without an edit are unchanged.
    """
    join_key, edit_col, new_text_col = (
        unique_column_name(docs, name) for name in ("edited_id", "edit", "new_text")
    )
    joined_df = docs.join(
        with_join_hint(edits.toDF(join_key, edit_col)),
        F.col("doc_id") == F.col(join_key),
        "left",
    )
    is_edited = F.col(join_key).isNotNull()
    rewritten_df = joined_df.withColumn(
        new_text_col, rewrite(F.when(is_edited, F.col("text")), F.col(edit_col))
    )
    new_values = {"text": F.col(new_text_col), "n_chars": F.length(new_text_col)}
    updates = {
        name: F.when(is_edited, new_values[name].cast(dtype)).otherwise(F.col(name))
        for name, dtype in docs.dtypes
        if name in new_values
    }
    return rewritten_df.withColumns(updates).drop(join_key, edit_col, new_text_col)


def sample_labelled(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``(doc_id, is_good)`` for up to ``max_rows`` labelled documents, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values and conflicting labels are ignored.
    """
    typed_labels = labels.select(
        *alias_columns(doc_id="cast(doc_id AS bigint)", quality="cast(quality AS int)")
    )
    label_ranges = (
        typed_labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(low="min(quality)", high="max(quality)"))
    )
    valid_labels = label_ranges.where("low = high").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    return (
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", *alias_columns(is_good="low = 1"))
    )
