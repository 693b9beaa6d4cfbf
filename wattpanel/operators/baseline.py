"""Baseline imputer: fill each missing reading with the median of the most specific group that has readings.

The fallback order is level 1, the bill's (year, month, mozip); level 2, its (zipcode, month)
across all years; and level 3, all bills. A bill with a null key skips the levels that use that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.aggregates import approx_median
from wattpanel.functions.columns import (
    all_of,
    any_of,
    alias_columns,
    true_condition_names,
)
from wattpanel.functions.scalars import bit_mask
from wattpanel.operators.quantiles import column_medians, medians
from wattpanel.operators.staging import filter_known_usage, filter_missing_usage
from wattpanel.schema import LOCATION, USAGE
from wattpanel.sources.scratch import measure

# The impute_strategy recorded for every imputed value, regardless of level.
STRATEGY = "median_by_mozip_zipcode_month"

# Grouping keys for level 2. Level 1 uses LOCATION.
SEASON_KEYS = ("zipcode", "month")

# Composite grouping key shared by all levels. Columns that a level does not use are zero or empty.
GROUP_KEYS = ("level", "year", "month", "place")


def explode_group_levels(
    rows: DataFrame, *columns: str, levels: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Emit ``columns`` once per row and level, keyed by ``GROUP_KEYS``, so that one scan covers all levels."""
    key_exprs = alias_columns(
        year="if(level = 1, year, 0)",
        month="if(level < 3, month, 0)",
        place="CASE level WHEN 1 THEN mozip WHEN 2 THEN zipcode ELSE '' END",
    )
    return rows.withColumn("level", F.explode(F.lit(list(levels)))).select(
        "level", *key_exprs, *columns
    )


class GroupLookup:
    """Precomputed group statistics for all levels, ready to be joined to bills."""

    def __init__(self, group_stats: DataFrame) -> None:
        fields = [
            field for field in group_stats.schema if field.name not in GROUP_KEYS[1:]
        ]
        is_overall = F.expr("level = 3")
        self._groups = measure(
            group_stats,
            **{
                field.name: F.max(F.when(is_overall, F.col(field.name)))
                for field in fields
            },
        )
        self.overall = {
            field.name: F.lit(self._groups.metrics[field.name]).cast(field.dataType)
            for field in fields
        }

    def attach(self, rows: DataFrame, **statistics: str) -> DataFrame:
        """Add a column per keyword argument, taking the statistic from the most specific level where it is non-null."""
        joined = rows.join(self.by_location(), list(LOCATION), "left").join(
            self.by_zipcode(), list(SEASON_KEYS), "left"
        )
        coalesced_stats = {
            name: F.coalesce(
                f"level1.{statistic}", f"level2.{statistic}", self.overall[statistic]
            )
            for name, statistic in statistics.items()
        }
        return joined.select(*rows.columns, *alias_columns(**coalesced_stats))

    def attach_where(
        self, rows: DataFrame, condition: Column, **statistics: str
    ) -> DataFrame:
        """Like ``attach``, for when only rows matching ``condition`` need the new columns.

        If the lookup is too large to broadcast, the other rows bypass the joins and their shuffles.
        Streaming DataFrames are never split, since that would double their state.
        """
        if self._groups.is_small or rows.isStreaming:
            return self.attach(rows, **statistics)
        enriched = self.attach(rows.where(condition), **statistics)
        return enriched.unionByName(rows.where(~condition), allowMissingColumns=True)

    def by_location(self) -> DataFrame:
        """Return the level 1 lookup table for joining, with its statistics in the ``level1`` struct."""
        return self._level(1, "year", "month", "place AS mozip")

    def by_zipcode(self) -> DataFrame:
        """Return the level 2 lookup table for joining, with its statistics in the ``level2`` struct."""
        return self._level(2, "place AS zipcode", "month")

    def _level(self, level: int, *key_exprs: str) -> DataFrame:
        group_stats = self._groups.where(F.col("level") == level).join_side()
        return group_stats.select(
            *map(F.expr, key_exprs), F.struct(*self.overall).alias(f"level{level}")
        )


def exact_medians(staged: DataFrame, levels: Sequence[int] = (1, 2, 3)) -> GroupLookup:
    """Build a lookup of each group's reading count ``n`` and exact ``median``."""
    return GroupLookup(group_medians(staged, levels))


def group_medians(staged: DataFrame, levels: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Return the ``exact_medians`` statistics as a DataFrame that can later be used to build a ``GroupLookup``."""
    return medians(
        explode_group_levels(filter_known_usage(staged), "lusage", levels=levels),
        GROUP_KEYS,
        "lusage",
    )


def approximate_medians(staged: DataFrame) -> GroupLookup:
    """Like ``exact_medians``, but approximated with a quantile sketch in a single scan."""
    groups = explode_group_levels(filter_known_usage(staged), "lusage").groupBy(
        *GROUP_KEYS
    )
    return GroupLookup(
        groups.agg(*alias_columns(n="count(*)", median=approx_median("lusage")))
    )


def _select_donor_readings(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``explode_group_levels``, pruning levels 2 and 3 to values needed as fallbacks. Most groups need none.

    Column sets are encoded as bit masks, computed in one scan that aggregates to a row per location and zipcode.
    """

    def build_no_donor_mask(keys: Sequence[str]) -> Column:
        non_null_mask = F.bit_or("known").over(Window.partitionBy(*keys))
        return F.bitwise_not(
            F.when(all_of(map(F.isnotnull, keys)), non_null_mask).otherwise(0)
        )

    masks = {
        "known": bit_mask(map(F.isnotnull, columns)),
        "gaps": bit_mask(map(F.isnull, columns)),
    }
    place_masks = staged.groupBy(*LOCATION, "zipcode").agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )
    place_masks = place_masks.withColumn(
        "second", F.col("gaps").bitwiseAND(build_no_donor_mask(LOCATION))
    )
    place_masks = place_masks.withColumn(
        "third", F.col("second").bitwiseAND(build_no_donor_mask(SEASON_KEYS))
    )
    season_masks = (
        place_masks.where("second != 0")
        .groupBy(*SEASON_KEYS)
        .agg(*alias_columns(second="bit_or(second)", third="bit_or(third)"))
    )
    season_masks = measure(season_masks, third="coalesce(bit_or(third), 0)")

    exploded = explode_group_levels(
        staged.join(season_masks.join_side(), list(SEASON_KEYS), "left"),
        *columns,
        "second",
    )
    required_mask = F.expr(
        f"CASE level WHEN 1 THEN -1 WHEN 2 THEN second ELSE {season_masks.metrics['third']} END"
    )
    values = {
        name: F.when(F.getbit(required_mask, F.lit(bit)) == 1, F.col(name))
        for bit, name in enumerate(columns)
    }
    return exploded.where(required_mask != 0).withColumns(values)


def apply_fill(rows: DataFrame, fill_column: str, strategy: str) -> DataFrame:
    """Fill null ``lusage`` from ``fill_column``, and add ``was_imputed`` and ``impute_strategy``."""
    is_missing = F.isnull("lusage")
    return rows.withColumns(
        {
            "was_imputed": is_missing,
            "impute_strategy": F.when(is_missing, strategy),
            "lusage": F.coalesce("lusage", fill_column),
        }
    )


def fill_usage(staged: DataFrame, lookup: GroupLookup | None = None) -> DataFrame:
    """Impute missing ``lusage`` from ``lookup``, which defaults to the exact medians of ``staged``."""
    estimated = (lookup or exact_medians(staged)).attach_where(
        staged, F.isnull("lusage"), fill="median"
    )
    return apply_fill(estimated, "fill", STRATEGY).drop("fill")


def trace_fills(staged: DataFrame, lookup: GroupLookup | None = None) -> DataFrame:
    """Return the bills with missing readings, adding their ``fill`` value, ``impute_level`` and ``n_donors``."""
    lookup = lookup or exact_medians(staged)
    imputations = lookup.attach(
        filter_missing_usage(staged), fill="median", impute_level="level", n_donors="n"
    )
    return imputations.fillna({"impute_level": 3, "n_donors": 0})


def fills_by_place(staged: DataFrame, lookup: GroupLookup) -> DataFrame:
    """Like ``trace_fills``, but with one row per location and zipcode, since those bills share an imputed value."""
    missing_counts = (
        filter_missing_usage(staged)
        .groupBy(*LOCATION, "zipcode", "lusage")
        .agg(*alias_columns(n_filled="count(*)"))
    )
    return trace_fills(missing_counts, lookup).select(
        *LOCATION, "zipcode", "n_filled", "impute_level", "n_donors", "fill"
    )


def fill_columns(staged: DataFrame, columns: Sequence[str] = USAGE) -> DataFrame:
    """Impute each of ``columns`` from its own medians, and list the affected columns in ``imputed_columns``."""
    medians_by_column = column_medians(
        _select_donor_readings(staged, columns), GROUP_KEYS, columns
    )
    lookup = GroupLookup(
        medians_by_column.groupBy(*GROUP_KEYS)
        .pivot("column_name", list(columns))
        .max("median")
    )

    null_checks = {name: F.isnull(name) for name in columns}
    has_null = any_of(null_checks.values())
    fill_mapping = {f"{name}_fill": name for name in columns}
    return (
        lookup.attach_where(staged, has_null, **fill_mapping)
        .withColumns(
            {
                "imputed_columns": true_condition_names(null_checks),
                "was_imputed": has_null,
            }
        )
        .withColumns(
            {
                name: F.coalesce(name, fill_column)
                for fill_column, name in fill_mapping.items()
            }
        )
        .drop(*fill_mapping)
    )


def location_medians(staged: DataFrame) -> DataFrame:
    """Return level 1 counts and medians for reporting, including locations with no readings."""
    counts = staged.groupBy(*LOCATION).agg(
        *alias_columns(n_known="count(lusage)", n_missing="count_if(lusage IS NULL)")
    )
    return counts.join(
        medians(staged, LOCATION, "lusage").drop("n"), list(LOCATION), "left"
    )


def fallback_medians(staged: DataFrame) -> DataFrame:
    """Return the level 2 and 3 medians per zipcode and month, used when a bill's location has no readings."""
    lookup = exact_medians(staged, levels=(2, 3))
    season_stats = (
        staged.select(*SEASON_KEYS)
        .distinct()
        .join(lookup.by_zipcode(), list(SEASON_KEYS), "left")
    )
    return season_stats.select(
        *SEASON_KEYS,
        *alias_columns(
            n_known="coalesce(level2.n, 0)",
            median="level2.median",
            global_median=lookup.overall["median"],
        ),
    ).withColumn("fallback", F.coalesce("median", "global_median"))
