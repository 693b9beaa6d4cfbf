"""Evaluate the baseline imputer's accuracy and its impact on the usage distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.aggregates import mean_absolute_error, root_mean_squared_error
from wattpanel.functions.columns import alias_columns
from wattpanel.operators.baseline import (
    GROUP_KEYS,
    GroupLookup,
    fill_usage,
    explode_group_levels,
    trace_fills,
)
from wattpanel.operators.deliveries import VERSION_COLUMNS, get_latest_records
from wattpanel.operators.quantiles import column_medians, order_statistics
from wattpanel.operators.staging import filter_known_usage
from wattpanel.schema import BILL_KEY
from wattpanel.sources.scratch import measure


def leave_one_out_errors(staged: DataFrame) -> DataFrame:
    """Compute leave-one-out MAE and RMSE by month and imputation level.

    Medians are not recomputed per row. Removing a value from a sorted group shifts the later values down
    one position, so the three middle order statistics determine every leave-one-out median.
    """
    observed = filter_known_usage(staged)
    mid_rank = F.expr("n DIV 2")
    order_stats = order_statistics(
        explode_group_levels(observed, "lusage"),
        GROUP_KEYS,
        "lusage",
        low=mid_rank - 1,
        mid=mid_rank,
        high=mid_rank + 1,
    )
    lookup = GroupLookup(order_stats.where("n > 1"))
    estimates = (
        lookup.attach(
            observed, impute_level="level", n="n", low="low", mid="mid", high="high"
        )
        .where("impute_level IS NOT NULL")
        .selectExpr(
            "*",
            "if(lusage > low, low, mid) AS lower",
            "if(lusage > mid, mid, high) AS upper",
        )
        .selectExpr("*", "if(n % 2 = 0, lower, (lower + upper) / 2) AS estimate")
    )
    return estimates.groupBy("month", "impute_level").agg(
        *alias_columns(
            n="count(*)",
            mae=mean_absolute_error("lusage", "estimate"),
            rmse=root_mean_squared_error("lusage", "estimate"),
        )
    )


def impact_by_zipcode(staged: DataFrame) -> DataFrame:
    """Compute the mean, median and standard deviation of usage per zipcode, before and after imputation."""
    phases = ("before", "after")
    usage = fill_usage(staged).selectExpr(
        "zipcode", "if(was_imputed, NULL, lusage) AS before", "lusage AS after"
    )
    moments = usage.groupBy("zipcode").agg(
        *alias_columns(n="count(*)", imputed_n="count_if(before IS NULL)"),
        *(F.avg(phase).alias(f"avg_{phase}") for phase in phases),
        *(F.stddev_samp(phase).alias(f"std_{phase}") for phase in phases),
    )
    medians = (
        column_medians(usage, ["zipcode"], phases)
        .groupBy("zipcode")
        .pivot("column_name", list(phases))
        .max("median")
        .withColumnsRenamed({phase: f"median_{phase}" for phase in phases})
    )
    stat_columns = (
        f"{statistic}_{phase}"
        for phase in phases
        for statistic in ("avg", "median", "std")
    )
    return moments.join(medians, "zipcode", "left").select(
        "zipcode", "n", "imputed_n", *stat_columns
    )


def errors_against_deliveries(
    staged: DataFrame, staged_deliveries: DataFrame
) -> DataFrame:
    """Compare imputed values with the latest actual readings delivered for the same bills, by month."""
    readings = filter_known_usage(staged_deliveries).select(
        *BILL_KEY, *VERSION_COLUMNS, F.col("lusage").alias("actual")
    )
    actuals = measure(get_latest_records(readings).drop(*VERSION_COLUMNS))
    comparison = trace_fills(staged).join(actuals.join_side(), list(BILL_KEY), "left")
    return comparison.groupBy("period_date").agg(
        *alias_columns(
            n_filled="count(*)",
            n_matched="count(actual)",
            avg_fill="avg(if(actual IS NULL, NULL, fill))",
            avg_actual="avg(actual)",
            mae=mean_absolute_error("actual", "fill"),
        )
    )
