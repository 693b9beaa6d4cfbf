"""Exactly-once streaming sinks for warehouse tables.

A query's checkpoint is stored in the warehouse alongside its table, so restarting the same job resumes it.
``every`` is the trigger interval, such as '5 minutes'. Without it, the query processes all available data and stops.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattpanel.session import session_settings
from wattpanel.sources.scratch import scratch_scope
from wattpanel.sources.warehouse import Table, Warehouse

# These streams accept arbitrarily late data, so their state never expires and must be kept off the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def start_append_sink(
    warehouse: Warehouse, table: Table, df: DataFrame, every: str | None
) -> StreamingQuery:
    """Append each row exactly once. The file sink's metadata log ensures that readers see only committed batches."""
    warehouse.create(table)
    writer = (
        table.align(df).writeStream.format("parquet").partitionBy(*table.partition_by)
    )
    return _start_query(
        warehouse, table, writer.option("path", warehouse.path(table)), every
    )


def start_overwrite_sink(
    warehouse: Warehouse, table: Table, aggregated_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Overwrite the table on each micro-batch with the full result of a low-cardinality streaming aggregation."""
    return start_foreach_batch_sink(
        warehouse,
        table,
        aggregated_df,
        lambda batch_df, _: warehouse.replace(table, batch_df),
        every,
        "complete",
    )


def start_foreach_batch_sink(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``write_batch``, which must be idempotent: interrupted batches are replayed."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    return _start_query(
        warehouse,
        table,
        df.writeStream.outputMode(output_mode).foreachBatch(write_and_clean_up),
        every,
    )


def _start_query(
    warehouse: Warehouse, table: Table, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    spark = warehouse.spark
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings at startup, so they only need to be overridden while it starts.
    with _QUERY_START_LOCK, session_settings(
        spark, _filter_unset_settings(spark, _ROCKSDB_STATE_STORE_CONF)
    ):
        return writer.start(
            queryName=f"{warehouse.database}.{table.name}",
            checkpointLocation=f"{warehouse.location}/_checkpoints/{table.name}",
        )


def _filter_unset_settings(
    spark: SparkSession, settings: dict[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
