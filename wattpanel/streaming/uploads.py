"""Streaming ingestion of CSV files from the landing folder into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattpanel.operators.staging import stage, with_ingestion_ts
from wattpanel.schema import BILL_SCHEMA, STUDY_WINDOW, StudyWindow
from wattpanel.sources.csv_records import parsed_once
from wattpanel.sources.landing import FILES_PER_BATCH, read_arrivals, stream_arrivals
from wattpanel.sources.tables import STAGING, STREAMED_QUARANTINE, STREAMED_STAGING
from wattpanel.sources.warehouse import Warehouse
from wattpanel.streaming.sinks import start_foreach_batch_sink


def stage_uploads(
    warehouse: Warehouse,
    landing_path: str,
    schema: StructType = BILL_SCHEMA,
    window: StudyWindow = STUDY_WINDOW,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Load each file in the landing folder into staging exactly once, and quarantine its bad records.

    Batch jobs can read the resulting staging table like any other, but this stream must be its only writer.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with parsed_once(read_arrivals(batch_df), schema) as (bills_df, bad_records_df):
            warehouse.replace(
                STREAMED_QUARANTINE, with_ingestion_ts(bad_records_df), batch_id
            )
            warehouse.replace(
                STREAMED_STAGING,
                STAGING.cluster(with_ingestion_ts(stage(bills_df, window))),
                batch_id,
            )

    warehouse.create(STREAMED_STAGING)
    files_df = stream_arrivals(warehouse.spark, landing_path, files_per_batch)
    return start_foreach_batch_sink(
        warehouse, STREAMED_STAGING, files_df, load_batch, every
    )
