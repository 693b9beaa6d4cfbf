"""Queries that impute missing usage and evaluate the imputed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.models import imputer
from wattpanel.models.chained import fill_chained
from wattpanel.models.linear import PREDICTION
from wattpanel.models.panel import compute_panel_fills
from wattpanel.operators import baseline, baseline_checks
from wattpanel.operators.staging import stage, with_ingestion_ts
from wattpanel.plans import imputation
from wattpanel.plans.layers import read_curated
from wattpanel.queries.common import (
    IMPUTED_COLUMNS,
    read_staged_bills,
    create_staged_warehouse,
)
from wattpanel.schema import KEY_AND_PLACE, USAGE
from wattpanel.sources.inputs import read_input
from wattpanel.sources.tables import IMPUTED_MODEL
from wattpanel.sources.warehouse import Warehouse


def impute_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing usage from hierarchical group medians and return the curated table."""
    warehouse = create_staged_warehouse(spark, data_dir)
    imputation.impute_with_medians(warehouse)
    return read_curated(warehouse).select(*IMPUTED_COLUMNS)


def impute_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ridge imputer and return every staged bill with its split assignment and prediction."""
    warehouse = create_staged_warehouse(spark, data_dir)
    imputation.impute_with_model(warehouse)
    return warehouse.read(IMPUTED_MODEL).select(*IMPUTED_COLUMNS, "split", PREDICTION)


def location_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exact median usage per location and month."""
    return imputation.publish_location_medians(
        Warehouse.scratch(spark), read_staged_bills(spark, data_dir)
    )


def fallback_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exact median usage per zipcode and calendar month, plus the global median."""
    return imputation.publish_fallback_medians(
        Warehouse.scratch(spark), read_staged_bills(spark, data_dir)
    )


def impute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each baseline-imputed value with its hierarchy level and number of donor readings."""
    traced = baseline.trace_fills(read_staged_bills(spark, data_dir))
    return traced.select(*KEY_AND_PLACE, "fill", "impute_level", "n_donors")


def impute_baseline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bills imputed with approximate medians and return the imputed values by location."""
    return imputation.impute_with_sketches(
        Warehouse.scratch(spark), with_ingestion_ts(read_staged_bills(spark, data_dir))
    )


def impute_all_usage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each current and historical usage column from its own group medians."""
    imputed = baseline.fill_columns(read_staged_bills(spark, data_dir))
    return imputed.select(*KEY_AND_PLACE, *USAGE, "imputed_columns", "was_imputed")


def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute current and historical usage with chained equations, regressing each column on the others."""
    return fill_chained(
        read_staged_bills(spark, data_dir).select(*KEY_AND_PLACE, *USAGE)
    )


def impute_panel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing reading from household and location effects."""
    return compute_panel_fills(read_staged_bills(spark, data_dir)).select(
        *KEY_AND_PLACE, "n_household", "fill"
    )


def baseline_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline imputer's leave-one-out error on the observed readings."""
    return baseline_checks.leave_one_out_errors(read_staged_bills(spark, data_dir))


def imputation_impact_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how baseline imputation shifts the centre and reduces the spread of each zipcode's usage distribution."""
    return baseline_checks.impact_by_zipcode(read_staged_bills(spark, data_dir))


def fills_vs_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate baseline-imputed values against late-arriving actual readings."""
    deliveries = stage(read_input(spark, data_dir, "usage_feed"))
    return baseline_checks.errors_against_deliveries(
        read_staged_bills(spark, data_dir), deliveries
    )


def strategy_fill_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median-imputed and ridge-imputed values for each missing reading."""
    return imputer.compare_fills(read_staged_bills(spark, data_dir))


def imputer_holdout_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of both imputers on the same 20% holdout set."""
    return imputer.compare_on_holdout(read_staged_bills(spark, data_dir))


def build_household_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated, gap-filled panel with one usage value per household and month."""
    return imputation.build_panel(create_staged_warehouse(spark, data_dir))
