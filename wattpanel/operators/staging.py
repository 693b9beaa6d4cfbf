"""Transformations from raw to staged and curated bills, and row count reconciliation between the layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import (
    all_of,
    any_of,
    alias_columns,
    true_condition_names,
    not_true,
)
from wattpanel.functions.scalars import finite_or_null, period_date, period_label
from wattpanel.schema import REQUIRED_COLUMNS, STUDY_WINDOW, USAGE, StudyWindow


def staging_rules(window: StudyWindow = STUDY_WINDOW) -> dict[str, Column]:
    """Return the conditions a bill must satisfy to be staged, keyed by rejection reason."""
    return {
        "bad_year": window.has_year(),
        "bad_month": window.has_month(),
        "no_zipcode": F.isnotnull("zipcode"),
        "no_mozip": F.isnotnull("mozip"),
    }


def is_staged(window: StudyWindow = STUDY_WINDOW) -> Column:
    """Return a predicate for bills that pass every staging rule. It can be fully pushed down to a Parquet scan."""
    return all_of(staging_rules(window).values())


def stage(bills: DataFrame, window: StudyWindow = STUDY_WINDOW) -> DataFrame:
    """Keep bills in the study window that have a location, set non-finite usage to null, and add ``period_date``.

    Duplicates are kept, strings are unchanged, and extra columns pass through.
    """
    return with_period_date(with_finite_usage(bills.where(is_staged(window))))


def with_finite_usage(bills: DataFrame) -> DataFrame:
    """Replace NaN and infinite usage (the log of zero) with null, the only missing-value marker downstream."""
    return bills.withColumns({name: finite_or_null(name) for name in USAGE})


def with_period_date(bills: DataFrame) -> DataFrame:
    """Add the first day of the billing month, or null if year and month do not form a valid date."""
    return bills.withColumn("period_date", period_date())


def with_period(bills: DataFrame) -> DataFrame:
    """Add the billing month as 'YYYY-MM', or 'undated'."""
    return bills.withColumn("period", period_label())


def with_ingestion_ts(df: DataFrame) -> DataFrame:
    """Add ``ingestion_ts``. Spark evaluates the timestamp once per write, so all rows of a load share it."""
    return df.withColumn("ingestion_ts", F.current_timestamp())


def filter_known_household(df: DataFrame) -> DataFrame:
    """Return rows with a non-null household ID. Staged rows need one to be curated."""
    return df.where("hh_id IS NOT NULL")


def filter_known_usage(df: DataFrame) -> DataFrame:
    """Return rows with non-null usage."""
    return df.where("lusage IS NOT NULL")


def filter_missing_usage(df: DataFrame) -> DataFrame:
    """Return rows with null usage, which need imputation."""
    return df.where("lusage IS NULL")


def split_by_required(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected for curation. Rejected rows list null required columns in ``lacking``."""
    null_checks = {name: F.isnull(name) for name in REQUIRED_COLUMNS}
    is_rejected = any_of(null_checks.values())
    return df.where(~is_rejected), df.where(is_rejected).withColumn(
        "lacking", true_condition_names(null_checks)
    )


def summarize_partitions(raw: DataFrame) -> DataFrame:
    """Return the row count and zipcode statistics for each ``period`` partition of the raw table."""
    by_zipcode = raw.groupBy("period", "zipcode").count()
    return by_zipcode.groupBy("period").agg(
        *alias_columns(
            n="sum(count)",
            n_zipcodes="count(zipcode)",
            min_zipcode="min(zipcode)",
            max_zipcode="max(zipcode)",
        )
    )


def reconcile_layers(raw: DataFrame, window: StudyWindow = STUDY_WINDOW) -> DataFrame:
    """Return a raw-to-curated funnel with the number of rows dropped by each rule and remaining after it."""
    rules = {**staging_rules(window), "no_hh_id": F.isnotnull("hh_id")}
    failures = (
        F.when(not_true(rule), step)
        for step, rule in enumerate(rules.values(), start=1)
    )
    steps = raw.select(F.coalesce(*failures, F.lit(len(rules) + 1)).alias("step"))
    funnel = (
        F.struct(
            *alias_columns(fate=F.lit(outcome), step=F.lit(step)),
            *alias_columns(
                n=F.count_if(steps.step == step), n_left=F.count_if(steps.step > step)
            ),
        )
        for step, outcome in enumerate([*rules, "curated"], start=1)
    )
    return steps.agg(F.array(*funnel).alias("funnel")).select(F.inline("funnel"))
