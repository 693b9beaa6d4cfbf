"""Usage analytics: seasonality, correlation with past usage, segments, and the impact of imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.aggregates import approx_median, pearson
from wattpanel.functions.columns import as_column, alias_columns
from wattpanel.functions.scalars import decode_dummies, period_label
from wattpanel.operators.distributions import histogram, percentiles
from wattpanel.operators.quality import run_checks
from wattpanel.operators.quantiles import medians
from wattpanel.operators.staging import filter_known_household
from wattpanel.schema import (
    HISTORY,
    HISTORY_BY_MONTH,
    INCOME_FLAGS,
    SIZE_FLAGS,
    STUDY_WINDOW,
    StudyWindow,
)

# The theta sketch keeps the 2**14 smallest hashes: exact up to that many households, about 0.8% error beyond.
_SKETCH_BITS = 14


def _union_pre_and_post(pre_df: DataFrame, post_df: DataFrame) -> DataFrame:
    return pre_df.selectExpr("'pre' AS stage", "*").unionByName(
        post_df.selectExpr("'post' AS stage", "*")
    )


def imputation_summary(staged: DataFrame, curated: DataFrame) -> DataFrame:
    """Summarize usage before and after imputation: approximate median, mean, and total, missing and imputed counts."""
    summary = alias_columns(
        median=approx_median("lusage"),
        avg="avg(lusage)",
        n="count(*)",
        gaps="count_if(lusage IS NULL)",
    )
    return _union_pre_and_post(
        staged.agg(*summary, *alias_columns(fills="0L")),
        curated.agg(*summary, *alias_columns(fills="count_if(was_imputed)")),
    )


def imputation_histograms(staged: DataFrame, curated: DataFrame) -> DataFrame:
    """Return usage histograms before and after imputation, with the imputed count per bin."""
    return _union_pre_and_post(
        histogram(staged, "lusage", imputed_n=F.lit(False)),
        histogram(curated, "lusage", imputed_n=F.col("was_imputed")),
    )


def imputation_percentiles(staged: DataFrame, curated: DataFrame) -> DataFrame:
    """Return all usage percentiles before and after imputation."""
    return _union_pre_and_post(
        percentiles(staged, "lusage"), percentiles(curated, "lusage")
    )


def missing_counts(staged: DataFrame) -> DataFrame:
    """Return one row with the bill count and the missing counts for usage, floor area and the children flag."""
    return run_checks(staged).selectExpr(
        "n AS n_rows", "miss_lusage", "miss_size", "miss_children"
    )


def monthly_usage(df: DataFrame) -> DataFrame:
    """Return the seasonal profile: mean log usage and bill count by calendar month."""
    return (
        df.groupBy("month")
        .agg(*alias_columns(avg_lusage="avg(lusage)", n="count(*)"))
        .orderBy("month")
    )


def readings_by_period(bills: DataFrame) -> DataFrame:
    """Return the bill count, missing reading count, and mean and maximum usage per billing month."""
    return bills.groupBy("period_date").agg(
        *alias_columns(
            n="count(*)",
            miss_lusage="count_if(lusage IS NULL)",
            avg_lusage="avg(lusage)",
            max_lusage="max(lusage)",
        )
    )


def imputed_by_month(
    df: DataFrame, is_imputed: Column | str = "was_imputed"
) -> DataFrame:
    """Return the count and fraction of imputed bills per calendar month."""
    counts = df.groupBy("month").agg(
        *alias_columns(n="count(*)", imputed_n=F.count_if(as_column(is_imputed)))
    )
    return counts.withColumn("imputed_share", F.expr("imputed_n / n")).orderBy("month")


def curated_totals(curated: DataFrame, *keys: str) -> DataFrame:
    """Return the bill count, imputed count and mean usage, grouped by ``keys``."""
    return curated.groupBy(*keys).agg(
        *alias_columns(
            n="count(*)", imputed_n="count_if(was_imputed)", avg_lusage="avg(lusage)"
        )
    )


def layer_totals(staged: DataFrame, curated: DataFrame) -> DataFrame:
    """Count staged, curated and imputed bills for each staged month."""
    counts = staged.groupBy("period_date").agg(*alias_columns(staged_n="count(*)"))
    return counts.join(
        curated_totals(curated, "period_date"), "period_date", "left"
    ).selectExpr(
        "period_date",
        "staged_n",
        "coalesce(n, 0) AS curated_n",
        "coalesce(imputed_n, 0) AS imputed_n",
        "avg_lusage",
    )


def run_totals(curated_runs: DataFrame) -> DataFrame:
    """Return the imputed count and mean observed usage per imputation run and month."""
    return curated_runs.groupBy("run", "period_date").agg(
        *alias_columns(
            n="count(*)",
            imputed_n="count_if(was_imputed)",
            impute_strategy="max(impute_strategy)",
            avg_known="avg(if(was_imputed, NULL, lusage))",
        )
    )


def history_correlation(curated: DataFrame, n_months: int = 3) -> DataFrame:
    """Return one row with the correlation between usage and each of the first ``n_months`` history columns."""
    columns = enumerate(HISTORY[:n_months], start=1)
    return curated.agg(
        *(
            pearson("lusage", column).alias(f"corr_l{index}")
            for index, column in columns
        )
    )


def history_correlation_by_month(staged: DataFrame) -> DataFrame:
    """Return the correlation between observed usage and each history column, per billing month."""
    pairs = staged.unpivot(
        ["year", "month", "lusage"], list(HISTORY), "history_column", "past"
    )
    return pairs.groupBy("year", "month", "history_column").agg(
        *alias_columns(n_pairs="count(lusage, past)", corr=pearson("lusage", "past"))
    )


def with_segment(bills: DataFrame) -> DataFrame:
    """Add ``persons`` and ``income_band``, decoded from the household size and income dummies."""
    return bills.withColumns(
        {
            "persons": decode_dummies(SIZE_FLAGS, "hhsize"),
            "income_band": decode_dummies(INCOME_FLAGS, "income"),
        }
    )


def usage_by_segment(staged: DataFrame) -> DataFrame:
    """Summarize usage and missing readings by household size and income band."""
    segment_keys = ["persons", "income_band"]
    bills = with_segment(staged)
    totals = bills.groupBy(*segment_keys).agg(
        *alias_columns(
            n="count(*)",
            n_households="count(DISTINCT hh_id)",
            miss_lusage="count_if(lusage IS NULL)",
            avg_lusage="avg(lusage)",
        )
    )
    segment_medians = medians(bills, segment_keys, "lusage").select(
        *segment_keys, *alias_columns(median_lusage="median")
    )
    return totals.join(segment_medians, segment_keys, "left")


def missingness_by_trait(staged: DataFrame) -> DataFrame:
    """Return the missing-usage rate per household ``trait`` and ``level``, to test whether missingness is random.

    ``z_score`` compares that rate with the rate among all other bills. A magnitude above about 3 means that
    missingness is associated with the trait, so medians that ignore the trait are biased.
    """
    traits = {
        "owner": "string(owner)",
        "children": "string(children)",
        "persons": "persons",
        "income_band": "income_band",
        "has_history": F.coalesce(*HISTORY).isNotNull().cast("string"),
    }
    level_counts = (
        with_segment(staged)
        .unpivot("lusage", alias_columns(**traits), "trait", "level")
        .fillna({"level": "unknown"})
        .groupBy("trait", "level")
        .agg(*alias_columns(n="count(*)", miss_lusage="count_if(lusage IS NULL)"))
    )
    n, missing = F.col("n"), F.col("miss_lusage")
    total_n, total_missing = (
        F.sum(count).over(Window.partitionBy("trait")) for count in (n, missing)
    )
    pooled_rate = total_missing / total_n
    stddev = F.sqrt(n * pooled_rate * (1 - pooled_rate) * (1 - n / total_n))
    return level_counts.withColumns(
        {
            "miss_share": missing / n,
            "z_score": F.try_divide(missing - n * pooled_rate, stddev),
        }
    )


def same_month_trend(
    staged: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Return mean usage by zipcode and calendar month for each year from 2009, for households seen in all years.

    Using a balanced panel of equally weighted households stops relocations and duplicate bills from biasing the trend.
    """
    history = (
        F.when(F.col("month") == month, F.col(column))
        for month, column in HISTORY_BY_MONTH.items()
    )
    means = {
        "avg_2009": F.avg(F.coalesce(*history)),
        **{
            f"avg_{year}": F.avg(F.when(F.col("year") == year, F.col("lusage")))
            for year in window.years
        },
    }
    households = (
        filter_known_household(staged)
        .groupBy("hh_id", "zipcode", "month")
        .agg(*alias_columns(**means))
    )
    return (
        households.dropna(subset=list(means))
        .groupBy("zipcode", "month")
        .agg(
            *alias_columns(
                n_households="count(*)", **{name: F.avg(name) for name in means}
            )
        )
    )


def household_counts(staged: DataFrame) -> DataFrame:
    """Return bill counts and approximate distinct household counts by zipcode, per month and for period 'all'.

    Monthly sketches are merged into the overall one, so bills are scanned once. The estimate depends only
    on the set of IDs. IDs are hashed first because the sketch would ignore an empty string.
    """
    sketch = F.theta_sketch_agg(
        F.when(F.isnotnull("hh_id"), F.xxhash64("hh_id")), _SKETCH_BITS
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return (
        staged.groupBy("zipcode", "year", "month")
        .agg(*alias_columns(bills="count(*)", sketch=sketch))
        .withColumn("period", F.explode(F.array(period_label(), F.lit("all"))))
        .groupBy("zipcode", "period")
        .agg(*alias_columns(n="sum(bills)", n_households=estimate))
    )
