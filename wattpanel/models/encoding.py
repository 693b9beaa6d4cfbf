"""Explicit feature vectors for training custom models with the same encoding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.models.features import (
    CATEGORIES,
    NUMBERS,
    PLACES,
    FeatureProfile,
    join_by_place,
    format_level,
    count_place_levels,
)
from wattpanel.operators.numbering import with_row_number
from wattpanel.schema import FLAGS
from wattpanel.session import create_local_dataframe
from wattpanel.sources.scratch import measure


@dataclass(frozen=True)
class FeatureEncoding:
    """Two lookup tables for encoding bills as feature vectors. Both can be saved without conversion.

    ``fills`` comes from ``build_fill_table``. ``slots`` maps each categorical ``feature`` and ``level`` to its
    one-hot index, ``slot``.
    """

    fills: DataFrame
    slots: DataFrame

    @classmethod
    def of(cls, profile: FeatureProfile) -> FeatureEncoding:
        """Assign zero-based indices to the categorical levels seen in training, ordered by feature and then level."""
        stats = profile.census
        location_levels_df = count_place_levels(stats.cells.rows)
        flag_rows = [
            (flag, format_level(level), n)
            for flag in FLAGS
            for level, n in stats.flag_levels(flag).items()
        ]
        levels_df = location_levels_df.union(
            create_local_dataframe(
                location_levels_df.sparkSession,
                flag_rows,
                "feature string, level string, n bigint",
            )
        )
        ranked_df = levels_df.withColumn(
            "rank", F.array_position(F.lit(list(CATEGORIES)), F.col("feature"))
        )
        slots_df = with_row_number(ranked_df, ["rank", "level"], "slot").selectExpr(
            "feature", "level", "int(slot) AS slot"
        )
        return cls(build_fill_table(profile), slots_df)

    def encode(self, bills_df: DataFrame) -> DataFrame:
        """Add the imputed ``numbers``, the one-hot size ``n_slots`` and the ``active`` indices, skipping unseen levels."""
        fill_rows = self.fills.where(
            "fill_number IS NOT NULL OR fill_text IS NOT NULL"
        ).collect()
        fill_values = {
            row.feature: F.lit(
                row.fill_text if row.fill_number is None else row.fill_number
            )
            for row in fill_rows
        }
        flag_rows = self.slots.where(F.col("feature").isin(*FLAGS)).collect()
        flag_slots = {(row.feature, row.level): row.slot for row in flag_rows}
        slots = measure(self.slots, n_slots="count(*)")

        def get_slot(name: str) -> Column:
            if name in PLACES:
                return F.col(f"{name}_slot")
            is_set = F.coalesce(name, fill_values[name].cast("boolean"))
            return F.when(is_set, flag_slots.get((name, "true"))).otherwise(
                flag_slots.get((name, "false"))
            )

        joined_df = join_by_place(
            bills_df,
            slots,
            "slot",
            {name: fill_values.get(name, F.lit(None)) for name in PLACES},
        )
        numeric_features = F.array(
            *(
                F.coalesce(name, fill_values[name])
                for name in NUMBERS
                if name in fill_values
            )
        )
        active_slots = F.array(
            *(get_slot(name) for name in CATEGORIES if name in fill_values)
        )
        return joined_df.select(
            *bills_df.columns,
            *alias_columns(
                numbers=numeric_features.cast("array<double>"),
                n_slots=F.lit(slots.metrics["n_slots"]).cast("int"),
                active=F.array_compact(active_slots.cast("array<int>")),
            ),
        )


def build_fill_table(profile: FeatureProfile) -> DataFrame:
    """Return one row per feature with its ``kind``, numeric or text imputation value, and training null count."""
    stats = profile.census
    modes = {name: format_level(mode) for name, mode in stats.modes.items()}
    rows = [
        (name, "numeric", profile.medians.get(name), None, stats.n_null(name))
        for name in NUMBERS
    ]
    rows += [
        (name, "categorical", None, modes.get(name), stats.n_null(name))
        for name in CATEGORIES
    ]
    schema = "feature string, kind string, fill_number double, fill_text string, n_null bigint"
    return create_local_dataframe(stats.cells.rows.sparkSession, rows, schema)
