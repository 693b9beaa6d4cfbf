"""Distributed row numbering. Avoids a ``row_number`` window, which would shuffle all its rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.sources.scratch import materialize, measure

_COPIES_PER_CHUNK = 100_000


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition, then offset using the partition row counts.
    """
    position_cols = alias_columns(
        part=F.spark_partition_id(), serial=F.monotonically_increasing_id()
    )
    sorted_df = materialize(df.orderBy(*order_by).select("*", *position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.count("*"), F.min("serial")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1].part + 1 if partition_stats else 1, dtype=np.int64
    )
    n_preceding = 0
    for partition_id, n_rows, min_serial in partition_stats:
        offsets[partition_id] = n_preceding - min_serial
        n_preceding += n_rows
    return sorted_df.select(
        *df.columns, (F.col("serial") + F.get(F.lit(offsets), "part")).alias(output_col)
    )


def with_duplicate_index(
    df: DataFrame, output_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``output_col``, a zero-based index among rows that match on ``columns`` (all columns by default).

    Only row hashes are shuffled to detect duplicates. If few hashes repeat, the unique rows are not shuffled.
    """
    columns = list(columns or df.columns)
    row_hash = F.xxhash64(*columns)
    duplicate_hashes = measure(
        df.groupBy(row_hash.alias("digest")).count().where("count > 1").select("digest")
    )
    if not duplicate_hashes.is_small:
        return materialize(_index_duplicates(df, output_col, columns))
    unique, duplicates = (
        df.join(duplicate_hashes.join_side(), row_hash == F.col("digest"), how)
        for how in ("anti", "semi")
    )
    return unique.withColumn(output_col, F.lit(0).cast("bigint")).union(
        materialize(_index_duplicates(duplicates, output_col, columns))
    )


def _index_duplicates(
    df: DataFrame, output_col: str, columns: Sequence[str]
) -> DataFrame:
    """Aggregate identical rows to a count, then explode them with an index, splitting large groups across tasks."""
    start, end = F.col("start"), F.col("end")
    running_window = (
        Window.partitionBy(*columns)
        .orderBy(*df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    distinct = df.groupBy(*df.columns).agg(*alias_columns(copies="count(*)"))
    distinct = distinct.withColumn("end", F.sum("copies").over(running_window))
    chunk_starts = F.sequence(end - F.col("copies"), end - 1, F.lit(_COPIES_PER_CHUNK))
    chunks = distinct.select("*", F.posexplode(chunk_starts).alias("chunk", "start"))
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    overflow_chunks = chunks.where("chunk > 0").repartition(
        n_partitions, *columns, "start"
    )
    indices = F.sequence(start, F.least(start + _COPIES_PER_CHUNK, end) - 1)
    return (
        chunks.where("chunk = 0")
        .union(overflow_chunks)
        .select(*df.columns, F.explode(indices).alias(output_col))
    )
