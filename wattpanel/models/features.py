"""Definitions and training statistics for the 24 features of the usage models.

Numeric nulls are imputed with the training median, and categorical nulls with the training mode (the lowest
value on ties). Features that are null in every training row are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.models.moments import Terms
from wattpanel.operators.quantiles import column_medians
from wattpanel.schema import FLAGS, HISTORY
from wattpanel.session import run_in_parallel
from wattpanel.sources.scratch import (
    MaterializedFrame,
    estimate_hash_table_bytes,
    materialize,
    measure,
)

TARGET = "lusage"

# Numeric and categorical features, each in feature vector order.
NUMBERS = ("month", "size_sqft", *HISTORY)
PLACES = ("mozip", "zipcode")
CATEGORIES = (*PLACES, *FLAGS)
FEATURES = (*NUMBERS, *CATEGORIES)
FEATURE_GROUPS = {
    "location": (*PLACES, "month"),
    "history": HISTORY,
    "household": ("size_sqft", *FLAGS),
}

TERMS = Terms((*NUMBERS, *FLAGS, TARGET))

FillValues = Mapping[str, float | bool | str]


@dataclass(frozen=True)
class TrainingStatistics:
    """Training data aggregated by the place features, mozip and zipcode.

    ``cells`` holds the sums of ``TERMS`` per mozip and zipcode, with null places imputed; ``totals`` holds the
    grand totals, plus ``known_mozip`` and ``known_zipcode``; ``modes`` holds the categorical fill values.
    """

    cells: MaterializedFrame
    totals: Mapping[str, float]
    modes: FillValues

    @classmethod
    def of(cls, train_df: DataFrame) -> TrainingStatistics:
        """Compute the statistics in one scan of bills with a non-null target."""
        cells = measure(TERMS.sums(train_df, PLACES), **_build_total_aggregates())
        return cls._filled(cells, dict(_most_frequent_places(cells.rows).collect()))

    @classmethod
    def of_sets(
        cls, sums: DataFrame, id_col: str, n_sets: int
    ) -> list[TrainingStatistics]:
        """Compute statistics for several training sets at once, from sums grouped by place and set index (``id_col``)."""
        sums_df = materialize(sums)
        total_aggs = _build_total_aggregates()
        by_set = sums_df.groupBy(id_col).agg(
            *alias_columns(
                n_bytes=estimate_hash_table_bytes(sums_df.drop(id_col)), **total_aggs
            )
        )
        summaries, modes = run_in_parallel(
            sums.sparkSession,
            by_set.collect,
            _most_frequent_places(sums_df, id_col).collect,
        )
        summary_by_set = {row[id_col]: row.asDict() for row in summaries}

        def build_statistics(set_id: int) -> TrainingStatistics:
            summary = summary_by_set.get(set_id, {})
            set_df = sums_df.where(F.col(id_col) == set_id).drop(id_col)
            cells = MaterializedFrame(
                set_df,
                summary.get("n_bytes", 0),
                {name: summary.get(name) for name in total_aggs},
            )
            return cls._filled(
                cells,
                {
                    feature: level
                    for mode_set_id, feature, level in modes
                    if mode_set_id == set_id
                },
            )

        return list(map(build_statistics, range(n_sets)))

    @classmethod
    def _filled(
        cls, cells: MaterializedFrame, place_modes: Mapping[str, str]
    ) -> TrainingStatistics:
        totals = {name: value or 0 for name, value in cells.metrics.items()}
        if any(totals[f"known_{name}"] < totals["n"] for name in place_modes):
            cells = measure(TERMS.merge(cells.rows.fillna(place_modes), PLACES))
        flag_modes = {
            name: 2 * totals[f"sum_{name}"] > totals[f"known_{name}"]
            for name in FLAGS
            if totals[f"known_{name}"]
        }
        return cls(cells, totals, {**place_modes, **flag_modes})

    @property
    def n(self) -> int:
        """The number of training rows."""
        return self.totals["n"]

    def n_null(self, feature: str) -> int:
        """Return the number of training rows where ``feature`` is null."""
        return self.n - self.totals[f"known_{feature}"]

    def flag_levels(self, flag: str) -> dict[bool, int]:
        """Return the training row count after imputation for each observed value of a flag, false first."""
        if flag not in self.modes:
            return {}
        n_true = int(self.totals[f"sum_{flag}"]) + self.n_null(flag) * self.modes[flag]
        return {
            level: n for level, n in {False: self.n - n_true, True: n_true}.items() if n
        }


@dataclass(frozen=True)
class FeatureProfile:
    """The statistics needed to encode a bill consistently with the training data."""

    census: TrainingStatistics
    medians: Mapping[str, float]

    @classmethod
    def of(cls, train_df: DataFrame) -> FeatureProfile:
        """Compute the profile from bills with a non-null target."""
        stats, median_rows = run_in_parallel(
            train_df.sparkSession,
            lambda: TrainingStatistics.of(train_df),
            lambda: column_medians(train_df, [], NUMBERS).collect(),
        )
        return cls(stats, dict(median_rows))

    @property
    def fills(self) -> FillValues:
        """The fill value for each feature that has at least one non-null training value."""
        return {**self.medians, **self.census.modes}


def count_place_levels(cells: DataFrame, *keys: str) -> DataFrame:
    """Count training rows (``n``) per place ``feature``, ``level`` and any additional grouping ``keys``."""
    levels = cells.unpivot([*keys, "n"], list(PLACES), "feature", "level").where(
        "level IS NOT NULL"
    )
    return levels.groupBy(*keys, "feature", "level").agg(*alias_columns(n="sum(n)"))


def _most_frequent_places(cells: DataFrame, *keys: str) -> DataFrame:
    return (
        count_place_levels(cells, *keys)
        .groupBy(*keys, "feature")
        .agg(F.expr("min(struct(-n, level)).level"))
    )


def _build_total_aggregates() -> dict[str, Column]:
    non_null_counts = {
        f"known_{name}": F.sum(F.when(F.isnotnull(name), F.col("n"))) for name in PLACES
    }
    return {**{name: F.sum(name) for name in TERMS.names}, **non_null_counts}


def join_by_place(
    df: DataFrame,
    lookup: MaterializedFrame,
    value_col: str,
    fills: Mapping[str, Column],
    *keys: str,
) -> DataFrame:
    """Left join ``value_col`` for each place from a lookup keyed by ``feature``, ``level`` and any additional ``keys``.

    Adds ``mozip_<value_col>`` and ``zipcode_<value_col>``, which are null for unmatched places.
    """
    for name in PLACES:
        level_col = f"{name}_level"
        lookup_df = lookup.where(F.col("feature") == name).join_side()
        lookup_df = lookup_df.select(
            *keys,
            F.col("level").alias(level_col),
            F.col(value_col).alias(f"{name}_{value_col}"),
        )
        df = (
            df.withColumn(level_col, F.coalesce(name, fills[name]))
            .join(lookup_df, [*keys, level_col], "left")
            .drop(level_col)
        )
    return df


def format_level(value: bool | str) -> str:
    """Format a categorical value as the string stored in tables."""
    return str(value).lower() if isinstance(value, bool) else value
