"""Queries that compute descriptive statistics on usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.operators import distributions, insights, sampling
from wattpanel.operators.staging import filter_known_household
from wattpanel.plans import reports
from wattpanel.queries.common import (
    build_curated_bills,
    create_curated_warehouse,
    read_staged_bills,
    create_staged_warehouse,
)
from wattpanel.schema import USAGE


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the insight reports and return pre- and post-imputation stats. ``miss`` counts missing or imputed rows."""
    summary = reports.report_insights(create_curated_warehouse(spark, data_dir)).tables[
        "imputation_summary"
    ]
    return summary.selectExpr(
        "stage", "median", "avg", "n", "if(stage = 'pre', gaps, fills) AS miss"
    )


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory reports and return the counts, histogram and monthly means in long format."""
    tables = reports.explore_staging(create_staged_warehouse(spark, data_dir)).tables
    counts = tables["staging_counts"].unpivot([], None, "item", "n")
    return (
        counts.selectExpr("'counts' AS section", "item", "double(n) AS value")
        .union(
            tables["staging_histogram"].selectExpr(
                "'histogram'", "string(bin)", "double(n)"
            )
        )
        .union(
            tables["staging_by_month"].selectExpr(
                "'month_avg'", "string(month)", "avg_lusage"
            )
        )
    )


def imputation_compare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputation reports and return the usage histograms before and after imputation."""
    return reports.compare_imputation(create_curated_warehouse(spark, data_dir)).tables[
        "imputation_histograms"
    ]


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize curated usage by month to show seasonality."""
    return insights.monthly_usage(
        build_curated_bills(read_staged_bills(spark, data_dir))
    )


def imputed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated bills that need imputation per calendar month, without computing any medians."""
    return insights.imputed_by_month(
        filter_known_household(read_staged_bills(spark, data_dir)), "lusage IS NULL"
    )


def history_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of curated usage with usage in April, May and June 2009."""
    return insights.history_correlation(
        build_curated_bills(read_staged_bills(spark, data_dir))
    )


def history_corr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each billing month's readings with each 2009 usage column."""
    return insights.history_correlation_by_month(read_staged_bills(spark, data_dir))


def usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all usage percentiles before and after imputation."""
    staged = read_staged_bills(spark, data_dir)
    return insights.imputation_percentiles(staged, build_curated_bills(staged))


def usage_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and exact quartiles of current usage, historical usage and floor area."""
    return distributions.describe(
        read_staged_bills(spark, data_dir), [*USAGE, "size_sqft"]
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of bills for plotting current usage against April 2009 usage."""
    return sampling.scatter_sample(read_staged_bills(spark, data_dir))


def eda_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of staged rows with all columns for interactive analysis."""
    return sampling.preview(read_staged_bills(spark, data_dir))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of current usage against April 2009 usage over all bills."""
    return distributions.density_grid(
        read_staged_bills(spark, data_dir), "lusage1", "lusage"
    )


def usage_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage and missing readings by household size and income band."""
    return insights.usage_by_segment(read_staged_bills(spark, data_dir))


def same_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-over-year usage from 2009 to 2011 for the same households and calendar month, by zipcode."""
    return insights.same_month_trend(read_staged_bills(spark, data_dir))


def approx_household_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct household counts per zipcode, by month and overall."""
    return insights.household_counts(read_staged_bills(spark, data_dir))


def missingness_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which household traits are associated with significantly higher rates of missing readings."""
    return insights.missingness_by_trait(read_staged_bills(spark, data_dir))
