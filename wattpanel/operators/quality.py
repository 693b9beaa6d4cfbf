"""Row-level data quality checks on bills. Each takes one scan, and violations never raise an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from wattpanel.functions.columns import (
    any_of,
    alias_columns,
    true_condition_names,
    not_true,
)
from wattpanel.functions.scalars import count_true, finite_or_null, is_finite
from wattpanel.operators.staging import is_staged
from wattpanel.schema import (
    BILL_SCHEMA,
    INCOME_FLAGS,
    KEY_AND_PLACE,
    SIZE_FLAGS,
    STUDY_WINDOW,
    USAGE,
    StudyWindow,
)

# The columns that run_checks reads.
CHECKED_COLUMNS = (
    "year",
    "month",
    "lusage",
    "children",
    "size_sqft",
    *SIZE_FLAGS,
    *INCOME_FLAGS,
)


def build_violation_conditions(window: StudyWindow = STUDY_WINDOW) -> dict[str, Column]:
    """Return conditions that flag invalid values, keyed by rule name. Nulls are not violations."""
    return {
        "bad_year": ~window.has_year(),
        "bad_month": ~window.has_month(),
        "bad_hhsize": count_true(SIZE_FLAGS) > 1,
        "bad_income": count_true(INCOME_FLAGS) > 1,
    }


def run_checks(
    bills: DataFrame, *keys: str, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute all quality metrics, grouped by ``keys``. Works on raw, staged and streaming bills."""
    violations = build_violation_conditions(window)
    usage = finite_or_null("lusage")
    return bills.groupBy(*keys).agg(
        *alias_columns(
            n="count(*)",
            miss_lusage=F.count_if(usage.isNull()),
            miss_children="count_if(children IS NULL)",
            miss_size="count_if(size_sqft IS NULL)",
            **{
                rule: F.count_if(violations[rule])
                for rule in ("bad_month", "bad_year", "bad_hhsize", "bad_income")
            },
            min_lusage=F.min(usage),
            max_lusage=F.max(usage),
            avg_lusage=F.avg(usage),
        )
    )


def run_checks_by_location(staged: DataFrame) -> DataFrame:
    """Run the checks per zipcode and month; ``outage`` flags groups with no readings."""
    checks = run_checks(staged, "zipcode", "period_date").drop("bad_month", "bad_year")
    return checks.withColumn("outage", F.expr("miss_lusage = n"))


def count_out_of_range(raw: DataFrame, window: StudyWindow = STUDY_WINDOW) -> DataFrame:
    """Count rows for each year or month value outside the study window, with a total per check."""
    bad_month = ~window.has_month()
    bad_year = ~window.has_year()
    counts = (
        raw.where(bad_month | bad_year)
        .select(
            *alias_columns(
                bad_month=F.when(bad_month, F.col("month")),
                bad_year=F.when(bad_year, F.col("year")),
            )
        )
        .unpivot([], ["bad_month", "bad_year"], "check_name", "value")
        .where("value IS NOT NULL")
        .groupBy("check_name", "value")
        .agg(*alias_columns(n="count(*)"))
    )
    check_totals = counts.groupBy("check_name").agg(
        *alias_columns(check_total="sum(n)")
    )
    return counts.join(F.broadcast(check_totals), "check_name")


def missing_by_column(raw: DataFrame, window: StudyWindow = STUDY_WINDOW) -> DataFrame:
    """Count missing values per bill column: null, non-finite and empty in the raw data, and in total after staging."""
    totals = raw.withColumn("staged", is_staged(window)).agg(
        *alias_columns(
            raw_n="count(*)",
            staged_n="count_if(staged)",
            columns=F.array(*map(_missing_counts, BILL_SCHEMA)),
        )
    )
    return totals.select("raw_n", "staged_n", F.inline("columns")).selectExpr(
        "column_name",
        "raw_n",
        "raw_n - raw_known AS raw_null",
        "raw_nonfinite",
        "raw_empty",
        "staged_n",
        "staged_missing",
        "try_divide(staged_missing, staged_n) AS staged_share",
    )


def _missing_counts(field: StructField) -> Column:
    value = F.col(field.name)
    is_usage = field.name in USAGE
    return F.struct(
        *alias_columns(
            column_name=F.lit(field.name),
            raw_known=F.count(value),
            raw_nonfinite=F.count_if(~is_finite(value)) if is_usage else "0L",
            raw_empty=(
                F.count_if(value == "")
                if isinstance(field.dataType, StringType)
                else "0L"
            ),
            staged_missing=F.count_if(
                F.col("staged") & F.isnull(finite_or_null(value) if is_usage else value)
            ),
        )
    )


def split_by_rules(
    raw: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> tuple[DataFrame, DataFrame]:
    """Split bills into valid and invalid rows. Invalid rows list the rules they violate in ``failed``."""
    violations = {
        "missing_key": any_of(map(F.isnull, KEY_AND_PLACE)),
        **build_violation_conditions(window),
    }
    is_invalid = any_of(violations.values())
    return raw.where(not_true(is_invalid)), raw.where(is_invalid).withColumn(
        "failed", true_condition_names(violations)
    )
