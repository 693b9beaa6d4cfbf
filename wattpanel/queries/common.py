"""Shared input and setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.operators.baseline import fill_usage
from wattpanel.operators.staging import stage, filter_known_household
from wattpanel.plans.layers import (
    BASELINE_RUN,
    append_curated,
    load_staging,
    read_staging,
)
from wattpanel.schema import BILL_COLUMNS
from wattpanel.sources.inputs import read_input
from wattpanel.sources.landing import land_uploads
from wattpanel.sources.scratch import new_scratch_path
from wattpanel.sources.warehouse import Warehouse

# Results exclude ingestion_ts, the only column that differs between runs.
STAGED_COLUMNS = (*BILL_COLUMNS, "period_date")
IMPUTED_COLUMNS = (*STAGED_COLUMNS, "was_imputed", "impute_strategy")


def read_raw_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw bills."""
    return read_input(spark, data_dir, "raw_usage")


def read_staged_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bills in the study window. Staging is only a filter, so read-only queries need not materialize it."""
    return stage(read_raw_bills(spark, data_dir))


def build_curated_bills(staged: DataFrame) -> DataFrame:
    """Compute the curated rows of the baseline run without writing them."""
    return filter_known_household(fill_usage(staged))


def create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a staging table, left unclustered because it is always scanned in full."""
    warehouse = Warehouse.scratch(spark)
    load_staging(warehouse, read_raw_bills(spark, data_dir), cluster=False)
    return warehouse


def create_curated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a staging table and the curated rows of the baseline run."""
    warehouse = create_staged_warehouse(spark, data_dir)
    append_curated(warehouse, fill_usage(read_staging(warehouse)), BASELINE_RUN)
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write each upload as a CSV file to a scratch folder and return the folder's path."""
    landing_dir = new_scratch_path(spark)
    land_uploads(read_input(spark, data_dir, "usage_files"), landing_dir)
    return landing_dir
