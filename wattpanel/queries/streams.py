"""Streaming queries that process all available input and return the resulting sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.models.linear import PREDICTION
from wattpanel.plans.modelling import train_ridge_model
from wattpanel.queries.common import (
    IMPUTED_COLUMNS,
    STAGED_COLUMNS,
    create_landing_folder,
    read_staged_bills,
)
from wattpanel.schema import KEY_AND_PLACE
from wattpanel.session import SMALL_FILES_CONF, session_settings
from wattpanel.sources import tables
from wattpanel.sources.inputs import stream_deliveries
from wattpanel.sources.warehouse import Warehouse
from wattpanel.streaming import deliveries
from wattpanel.streaming.uploads import stage_uploads


def stream_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload once as it lands and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    with session_settings(spark, SMALL_FILES_CONF):
        stage_uploads(
            warehouse, create_landing_folder(spark, data_dir)
        ).awaitTermination()
    return warehouse.read(tables.STREAMED_STAGING).select("file_id", *STAGED_COLUMNS)


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality counts for the delivered bills, by issue date."""
    warehouse = Warehouse.scratch(spark)
    deliveries.monitor_quality(
        warehouse, _read_delivery_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(tables.DELIVERY_QUALITY)


def stream_latest_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bill per household and month, handling late, duplicate and corrected deliveries."""
    return _create_warehouse_with_latest_bills(spark, data_dir).read(
        tables.LATEST_BILLS
    )


def stream_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly usage report for the latest bills, excluding superseded versions."""
    return _create_warehouse_with_latest_bills(spark, data_dir).read(
        tables.LATEST_USAGE
    )


def stream_baseline_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered bills with missing usage imputed from the medians of the staged bills."""
    warehouse = Warehouse.scratch(spark)
    deliveries.fill_from_medians(
        warehouse,
        _read_delivery_stream(spark, data_dir),
        read_staged_bills(spark, data_dir),
    ).awaitTermination()
    return warehouse.read(tables.DELIVERIES_BASELINE).select(
        "delivery_id", *IMPUTED_COLUMNS
    )


def stream_model_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and impute the delivered bills with a saved ridge model trained on the staged bills."""
    warehouse = _create_warehouse_with_ridge_model(spark, data_dir)
    deliveries.fill_from_saved_model(
        warehouse, _read_delivery_stream(spark, data_dir)
    ).awaitTermination()
    imputed_df = warehouse.read(tables.DELIVERIES_MODEL)
    return imputed_df.select(
        "delivery_id",
        *KEY_AND_PLACE,
        PREDICTION,
        "lusage",
        "was_imputed",
        "impute_strategy",
    )


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved ridge model's prediction error on the delivered readings, by issue month."""
    warehouse = _create_warehouse_with_ridge_model(spark, data_dir)
    deliveries.monitor_model(
        warehouse, _read_delivery_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(tables.DELIVERY_ERRORS)


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A file stream takes a folder or a glob. This glob matches the table whether it is a file or a folder.
    return stream_deliveries(spark, f"{data_dir}/{{usage_feed.parquet}}")


def _create_warehouse_with_latest_bills(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    deliveries.keep_latest_bills(
        warehouse, _read_delivery_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse


def _create_warehouse_with_ridge_model(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    train_ridge_model(warehouse, read_staged_bills(spark, data_dir))
    return warehouse
