"""Cross-record data quality checks for staged bills.

Placeholder ids such as ``UNKNOWN`` can cause heavy key skew, so these checks never collect all the
rows of a household or location. Counts use map-side partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns, total
from wattpanel.functions.scalars import bit_mask
from wattpanel.operators.quantiles import medians, quantiles
from wattpanel.operators.staging import filter_known_household
from wattpanel.schema import (
    BILL_COLUMNS,
    BILL_KEY,
    FLAGS,
    HISTORY,
    KEY_AND_PLACE,
    LOCATION,
    STUDY_WINDOW,
    StudyWindow,
)
from wattpanel.sources.scratch import materialize, measure

# A reading must exceed an IQR fence by more than this, to avoid false positives from floating-point error.
_FENCE_TOLERANCE = 1e-9
_LOG_WH_PER_KWH = math.log(1000)
_PADDING = " \t\r\n\N{NO-BREAK SPACE}"


def find_duplicate_bills(staged: DataFrame) -> DataFrame:
    """Find households with multiple bills in a month; ``n_versions`` is 1 for exact duplicates."""
    bills = filter_known_household(staged)
    duplicate_keys = measure(bills.groupBy(*BILL_KEY).count().where("count > 1"))
    duplicates = duplicate_keys.select_from(bills, BILL_KEY, "left_semi")
    if not duplicate_keys.is_small:
        # Otherwise the aggregations would reuse the join's partitioning, leaving a hot key in a single task.
        duplicates = materialize(duplicates)
    versions = duplicates.groupBy(*BILL_COLUMNS).count()
    readings = versions.groupBy(*BILL_KEY, "lusage").agg(
        *alias_columns(bills="sum(count)", versions="count(*)")
    )
    return readings.groupBy(*BILL_KEY).agg(
        *alias_columns(
            n="sum(bills)",
            n_versions="sum(versions)",
            n_readings="count(lusage)",
            min_lusage="min(lusage)",
            max_lusage="max(lusage)",
        )
    )


def find_mozip_conflicts(staged: DataFrame) -> DataFrame:
    """Find mozip keys that map to multiple (zipcode, year, month) combinations, and report the most frequent one."""
    place_counts = staged.groupBy("mozip", "zipcode", "year", "month").count()
    mozip_stats = place_counts.groupBy("mozip").agg(
        *alias_columns(
            n="sum(count)",
            n_places="count(*)",
            main="min(struct(-count AS rarity, zipcode, year, month))",
        )
    )
    return mozip_stats.where("n_places > 1").selectExpr(
        "mozip",
        "n",
        "n_places",
        "main.zipcode AS main_zipcode",
        "main.year AS main_year",
        "main.month AS main_month",
        "n + main.rarity AS n_off",
    )


def find_household_conflicts(staged: DataFrame) -> DataFrame:
    """Return one row per household and column that should be constant but has multiple distinct non-null values."""
    # Most of a household's bills share the same values, so pre-aggregate them before unpivoting.
    flag_masks = alias_columns(
        true_flags=bit_mask(map(F.col, FLAGS)),
        false_flags=bit_mask(~F.col(flag) for flag in FLAGS),
    )
    profiles = (
        filter_known_household(staged)
        .groupBy("hh_id", "zipcode", "size_sqft", *HISTORY, *flag_masks)
        .count()
    )
    return (
        _value_counts(profiles)
        .where("n_values > 1")
        .unionByName(_find_flag_conflicts(profiles))
    )


def _value_counts(profiles: DataFrame) -> DataFrame:
    null_fields = {"label": "string(NULL)", "amount": "double(NULL)"}
    values = {
        name: {**null_fields, "label": F.col(name).cast("string")}
        for name in ("zipcode", "size_sqft")
    }
    values |= {name: {**null_fields, "amount": name} for name in HISTORY}
    structs = F.array(
        *(
            F.struct(*alias_columns(column_name=F.lit(name), **value))
            for name, value in values.items()
        )
    )
    return (
        profiles.select("hh_id", "count", F.inline(structs))
        .where("label IS NOT NULL OR amount IS NOT NULL")
        .groupBy("hh_id", "column_name", "label", "amount")
        .agg(*alias_columns(bills="sum(count)"))
        .groupBy("hh_id", "column_name")
        .agg(*alias_columns(n_values="count(*)", n_known="sum(bills)"))
    )


def _find_flag_conflicts(profiles: DataFrame) -> DataFrame:
    """Find flags that are true in some of a household's bills and false in others."""
    non_null_mask = F.expr("true_flags | false_flags")
    non_null_counts = F.array(
        *(
            F.sum(F.getbit(non_null_mask, F.lit(bit)) * F.col("count"))
            for bit in range(len(FLAGS))
        )
    )
    return (
        profiles.groupBy("hh_id")
        .agg(
            *alias_columns(
                conflicts="bit_or(true_flags) & bit_or(false_flags)",
                known=non_null_counts,
            )
        )
        .where("conflicts != 0")
        .select("*", F.posexplode(F.lit(list(FLAGS))).alias("bit", "column_name"))
        .where("getbit(conflicts, bit) = 1")
        .selectExpr("hh_id", "column_name", "2L AS n_values", "known[bit] AS n_known")
    )


def find_panel_gaps(
    staged: DataFrame, study_window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Report each household's coverage of the study months, which are treated as consecutive across years."""
    calendar = F.lit([year * 100 + month for year, month in study_window.months])
    month_index = (F.array_position(calendar, F.expr("year * 100 + month")) - 1).cast(
        "int"
    )

    def build_month_bitmap(condition: str) -> Column:
        """Build a bit string of study months, latest first: 1 if a bill matches. Uses one mask per 64 months."""
        words = reversed(range(math.ceil(len(study_window.months) / 64)))
        masks = (
            f"bit_or(if(position div 64 = {word} AND {condition}, shiftleft(1L, position), 0))"
            for word in words
        )
        return F.concat(*(F.lpad(F.bin(F.expr(mask)), 64, "0") for mask in masks))

    period_bounds = alias_columns(
        first_period="min(period_date)", last_period="max(period_date)"
    )
    by_household = (
        filter_known_household(staged)
        .withColumn("position", month_index)
        .groupBy("hh_id")
    )
    coverage = by_household.agg(
        *period_bounds,
        *alias_columns(
            billed=build_month_bitmap("true"),
            metered=build_month_bitmap("lusage IS NOT NULL"),
        ),
    )
    spans = coverage.selectExpr(
        "*", "btrim(billed, '0') AS span", "length(replace(billed, '0')) AS n_months"
    )
    return spans.selectExpr(
        "hh_id",
        "first_period",
        "last_period",
        "n_months",
        "n_months - length(replace(metered, '0')) AS n_unread",
        "length(span) - n_months AS n_absent",
        "length(array_max(split(span, '1'))) AS longest_gap",
    )


def find_usage_outliers(staged: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find readings more than ``iqr_multiplier`` IQRs outside the quartiles of their location and month."""
    quartiles = measure(quantiles(staged, LOCATION, "lusage", q1=0.25, q3=0.75))
    usage = F.col("lusage")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_low = q1 - iqr_multiplier * (q3 - q1) - usage > _FENCE_TOLERANCE
    is_high = usage - (q3 + iqr_multiplier * (q3 - q1)) > _FENCE_TOLERANCE
    outliers = staged.join(quartiles.join_side(), list(LOCATION)).where(
        is_low | is_high
    )
    return outliers.select(
        *KEY_AND_PLACE,
        usage,
        q1,
        q3,
        F.when(is_low, "low").otherwise("high").alias("side"),
    )


def find_unit_errors(staged: DataFrame) -> DataFrame:
    """Find readings likely recorded in Wh instead of kWh, and suggest a ``corrected`` value without applying it.

    A reading is flagged if, on the log scale, it is closer to 1000 times the ``expected`` usage than to that usage.
    Expected usage is the mean of the bill's own history, falling back to the median of its location and month.
    """
    location_medians = measure(medians(staged, LOCATION, "lusage"))
    history_mean = F.try_divide(
        total(map(F.zeroifnull, HISTORY)),
        total(F.isnotnull(name).cast("int") for name in HISTORY),
    )
    return (
        staged.join(location_medians.join_side(), list(LOCATION))
        .select(
            *KEY_AND_PLACE,
            "lusage",
            F.coalesce(history_mean, "median").alias("expected"),
        )
        .where(F.expr("lusage - expected") > _LOG_WH_PER_KWH / 2)
        .withColumn("corrected", F.col("lusage") - _LOG_WH_PER_KWH)
    )


def find_key_variants(
    staged: DataFrame, columns: Sequence[str] = ("hh_id", "zipcode")
) -> DataFrame:
    """Find key values that differ from the canonical (most frequent) spelling only in case or surrounding whitespace.

    Strings are matched exactly everywhere else, so each variant ``spelling`` splits a household or area in two. Ties
    for the canonical spelling prefer trimmed values, then upper case, then the first in sort order.
    """
    spellings = materialize(
        staged.unpivot([], list(columns), "column_name", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(*alias_columns(n="count(*)"))
        .withColumn("plain", F.lower(F.btrim("spelling", F.lit(_PADDING))))
    )
    is_padded = F.col("spelling") != F.btrim("spelling", F.lit(_PADDING))
    sort_key = F.struct(
        *alias_columns(
            rarity="-n", is_padded=is_padded, has_lower="spelling != upper(spelling)"
        ),
        "spelling",
    )
    key_stats = spellings.groupBy("column_name", "plain").agg(
        *alias_columns(variants="count(*)", main=F.min(sort_key))
    )
    ambiguous_keys = key_stats.where("variants > 1").selectExpr(
        "column_name",
        "plain",
        "main.spelling AS main_spelling",
        "-main.rarity AS main_n",
    )
    variants = spellings.join(
        measure(ambiguous_keys).join_side(), ["column_name", "plain"]
    )
    return variants.where("spelling != main_spelling").drop("plain")
