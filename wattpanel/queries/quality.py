"""Queries that run data quality checks on the bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.operators import consistency, quality
from wattpanel.operators.drift import build_drift_report
from wattpanel.operators.staging import stage
from wattpanel.plans import checks
from wattpanel.queries.common import (
    read_raw_bills,
    read_staged_bills,
    create_staged_warehouse,
)
from wattpanel.sources.inputs import read_input
from wattpanel.sources.warehouse import Warehouse


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staging table check results in one row: row count, missing values, ranges, one-hot flags and usage."""
    return checks.check_staging(create_staged_warehouse(spark, data_dir))


def dq_range_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw bills outside the study window by year and month."""
    return quality.count_out_of_range(read_raw_bills(spark, data_dir))


def dq_missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column before and after staging."""
    return quality.missing_by_column(read_raw_bills(spark, data_dir))


def dq_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid raw bills separately and return the invalid ones with the rules they violate."""
    return checks.quarantine_failed_bills(
        Warehouse.scratch(spark), read_raw_bills(spark, data_dir)
    )


def dq_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks per zipcode and month, the grain at which outages and bad deliveries are visible."""
    return quality.run_checks_by_location(read_staged_bills(spark, data_dir))


def dq_duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bills per household and month and report whether their values match."""
    return consistency.find_duplicate_bills(read_staged_bills(spark, data_dir))


def dq_mozip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location keys that map to multiple (zipcode, month) pairs, which distorts medians and model coefficients."""
    return consistency.find_mozip_conflicts(read_staged_bills(spark, data_dir))


def dq_household_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households whose traits or 2009 usage history are inconsistent across bills."""
    return consistency.find_household_conflicts(read_staged_bills(spark, data_dir))


def dq_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each household's billed months, missing readings and missing bills. No imputer covers missing bills."""
    return consistency.find_panel_gaps(read_staged_bills(spark, data_dir))


def dq_usage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings far outside the interquartile range for their location and month."""
    return consistency.find_usage_outliers(read_staged_bills(spark, data_dir))


def dq_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that were probably billed in Wh instead of kWh and return them with corrected values."""
    return consistency.find_unit_errors(read_staged_bills(spark, data_dir))


def dq_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find household IDs and zipcodes that differ from a more frequent value only in case or padding."""
    return consistency.find_key_variants(read_staged_bills(spark, data_dir))


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between delivered bills and existing bills for the same month."""
    return build_drift_report(
        read_staged_bills(spark, data_dir),
        stage(read_input(spark, data_dir, "usage_feed")),
    )
