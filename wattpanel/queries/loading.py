"""Queries that ingest bills and maintain the warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.models.imputer import train_and_impute
from wattpanel.operators import insights, staging
from wattpanel.operators.baseline import fill_usage
from wattpanel.operators.upload_audit import audit_uploads
from wattpanel.plans import history, ingest, layers, updates
from wattpanel.plans.workflow import run_workflow
from wattpanel.queries.common import (
    STAGED_COLUMNS,
    create_curated_warehouse,
    create_landing_folder,
    read_raw_bills,
    create_staged_warehouse,
)
from wattpanel.schema import BILL_COLUMNS
from wattpanel.session import run_in_parallel
from wattpanel.sources.csv_records import parse_records_from_uploads
from wattpanel.sources.inputs import read_input
from wattpanel.sources.tables import CURATED, RAW, STAGING
from wattpanel.sources.warehouse import Warehouse


def ingest_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads from a landing folder into the raw table, and return the staging table built from it."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest(warehouse, create_landing_folder(spark, data_dir))
    return warehouse.read(STAGING).select(*STAGED_COLUMNS)


def csv_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded records that match the schema, even those with too few fields, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_records(warehouse, _read_uploaded_records(spark, data_dir))
    return warehouse.read(RAW).select(*BILL_COLUMNS)


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files with no malformed records and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_records(warehouse, _read_uploaded_records(spark, data_dir), strict=True)
    return warehouse.read(RAW).select("file_id", *BILL_COLUMNS)


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected record's file, record number and rejection reason so that the sender can fix it."""
    quarantine = ingest.quarantine_records(
        Warehouse.scratch(spark), _read_uploaded_records(spark, data_dir)
    )
    return quarantine.select(
        "file_id", "record_no", "reason", "bad_columns", "first_bad_value"
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's valid, short and malformed record counts, header validity and any file it duplicates."""
    return audit_uploads(read_input(spark, data_dir, "usage_files"))


def build_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the raw, staging and curated tables, and return staging."""
    warehouse = Warehouse.scratch(spark)
    layers.build_layers(warehouse, read_raw_bills(spark, data_dir))
    return warehouse.read(STAGING).select(*STAGED_COLUMNS)


def staging_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a staging table that keeps every raw row unchanged, adding the billing date where available."""
    warehouse = Warehouse.scratch(spark)
    layers.load_staging(
        warehouse, read_raw_bills(spark, data_dir), window=None, cluster=False
    )
    return warehouse.read(STAGING).select(*STAGED_COLUMNS)


def raw_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, partitioned by month and clustered by location and household; summarize each partition."""
    warehouse = Warehouse.scratch(spark)
    layers.load_raw(warehouse, read_raw_bills(spark, data_dir))
    return staging.summarize_partitions(warehouse.read(RAW))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rows across layers by outcome: curated, or dropped by a specific rule."""
    return staging.reconcile_layers(read_raw_bills(spark, data_dir))


def curated_append_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the output of both imputers, rewrite the baseline run, and return curated totals by run and month."""
    warehouse = create_staged_warehouse(spark, data_dir)
    staged = layers.read_staging(warehouse)
    median_imputed, model_imputed = run_in_parallel(
        spark, lambda: fill_usage(staged), lambda: train_and_impute(staged)
    )
    layers.append_curated(warehouse, median_imputed, layers.BASELINE_RUN)
    layers.append_curated(warehouse, model_imputed, layers.MODEL_RUN)
    layers.append_curated(warehouse, median_imputed, layers.BASELINE_RUN)
    return insights.run_totals(warehouse.read(CURATED))


def merge_late_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving bills and return staging with each row marked 'kept', 'updated' or 'inserted'."""
    warehouse = create_staged_warehouse(spark, data_dir)
    updates.merge_deliveries(warehouse, read_input(spark, data_dir, "usage_feed"))
    return (
        warehouse.read(STAGING)
        .select(*STAGED_COLUMNS, "delivery_id", "action")
        .fillna({"action": "kept"})
    )


def bill_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries in two batches and return every bill version with its validity interval (SCD Type 2)."""
    warehouse = Warehouse.scratch(spark)
    feed = read_input(spark, data_dir, "usage_feed")
    history.initialize_history(warehouse, read_raw_bills(spark, data_dir))
    (split_point,) = feed.selectExpr("coalesce(avg(delivery_id), 0)").first()
    for batch_filter in (
        feed.delivery_id <= split_point,
        feed.delivery_id > split_point,
    ):
        history.add_versions(warehouse, feed.where(batch_filter))
    return history.read_history(warehouse)


def refresh_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated table with late-arriving bills and return its totals by month and zipcode."""
    warehouse = create_curated_warehouse(spark, data_dir)
    updates.merge_deliveries(warehouse, read_input(spark, data_dir, "usage_feed"))
    updates.refresh_curated(warehouse)
    return insights.curated_totals(
        layers.read_curated(warehouse), "period_date", "zipcode"
    )


def full_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow on the uploads and count the staged, curated and imputed bills per month."""
    warehouse = Warehouse.scratch(spark)
    run_workflow(warehouse, create_landing_folder(spark, data_dir), run_id="uploads")
    return insights.layer_totals(
        warehouse.read(STAGING), layers.read_curated(warehouse)
    )


def _read_uploaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records_from_uploads(read_input(spark, data_dir, "usage_files"))
