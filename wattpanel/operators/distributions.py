"""Distribution summaries, always computed over all rows without sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.aggregates import SKETCH_ACCURACY
from wattpanel.functions.columns import alias_columns
from wattpanel.functions.scalars import bin_number
from wattpanel.operators.quantiles import column_quantiles

# Default number of bins per histogram or grid axis.
BINS = 50


@dataclass(frozen=True)
class _Axis:
    """Equal-width bins between a column's minimum and maximum."""

    column: str
    low: float
    high: float
    bins: int

    def bin(self) -> Column:
        return bin_number(self.column, self.low, self.high, self.bins)

    def value_at(self, bin_offset: Column) -> Column:
        return self.low + bin_offset * (self.high - self.low) / max(self.bins, 1)


def _compute_axes(df: DataFrame, columns: Sequence[str], bins: int) -> list[_Axis]:
    """Compute one axis per column in a single scan. Constant columns get one bin; empty or all-null ones get none."""
    bounds = df.agg(*(F.array(F.min(name), F.max(name)) for name in columns)).first()
    return [
        (
            _Axis(name, 0.0, 0.0, 0)
            if low is None
            else _Axis(name, float(low), float(high), bins if low < high else 1)
        )
        for name, (low, high) in zip(columns, bounds)
    ]


def describe(df: DataFrame, columns: Sequence[str], **aggregates: Column) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles.

    Each keyword argument adds a global aggregate, repeated on every output row.
    """
    numeric_df = df.withColumns({name: F.col(name).cast("double") for name in columns})
    summaries = (
        F.struct(
            *alias_columns(
                column_name=F.lit(name),
                n=F.count(name),
                mean=F.avg(name),
                std=F.stddev_samp(name),
            ),
            *alias_columns(min=F.min(name), max=F.max(name)),
        )
        for name in columns
    )
    moments = numeric_df.agg(
        *alias_columns(summaries=F.array(*summaries), **aggregates)
    ).select("*", F.inline("summaries"))
    quartiles = column_quantiles(df, [], columns, p25=0.25, p50=0.5, p75=0.75)
    return moments.join(quartiles, "column_name", "left").select(
        "column_name",
        "n",
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        *aggregates,
    )


def histogram(
    df: DataFrame, column: str, bins: int = BINS, **conditions: Column
) -> DataFrame:
    """Return the edges and count ``n`` of equal-width bins over a column's range, including empty bins.

    Each keyword argument adds a per-bin count of the rows matching that condition.
    """
    non_null_df = df.where(F.isnotnull(column))
    (axis,) = _compute_axes(non_null_df, [column], bins)
    count_exprs = {
        "n": F.count("*"),
        **{name: F.count_if(condition) for name, condition in conditions.items()},
    }
    counts = non_null_df.groupBy(axis.bin().alias("bin")).agg(
        *alias_columns(**count_exprs)
    )
    bin_index = F.col("id").cast("int")
    edges = df.sparkSession.range(1, axis.bins + 1, numPartitions=1).select(
        *alias_columns(
            bin=bin_index,
            lower_edge=axis.value_at(bin_index - 1),
            upper_edge=F.when(bin_index == axis.bins, axis.high).otherwise(
                axis.value_at(bin_index)
            ),
        )
    )
    return edges.join(counts, "bin", "left").fillna(0, list(count_exprs))


def density_grid(df: DataFrame, x: str, y: str, bins: int = BINS) -> DataFrame:
    """Compute a 2D histogram of two columns, returning the non-empty cells with their counts and centres."""
    points = df.where(F.isnotnull(x) & F.isnotnull(y))
    x_axis, y_axis = _compute_axes(points, [x, y], bins)
    cells = points.groupBy(*alias_columns(x_bin=x_axis.bin(), y_bin=y_axis.bin())).agg(
        *alias_columns(n="count(*)")
    )
    return cells.withColumns(
        {
            "x_center": x_axis.value_at(F.col("x_bin") - 0.5),
            "y_center": y_axis.value_at(F.col("y_bin") - 0.5),
        }
    )


def percentiles(df: DataFrame, column: str) -> DataFrame:
    """Approximate percentiles 0 to 100 with one sketch; 0 and 100 are exact. Empty or all-null input yields no rows."""
    approx_percentiles = F.percentile_approx(
        column, [percent / 100 for percent in range(1, 100)], SKETCH_ACCURACY
    )
    all_percentiles = F.concat(
        F.array(F.min(column)), approx_percentiles, F.array(F.max(column))
    )
    summary = df.agg(*alias_columns(n=F.count(column), points=all_percentiles))
    return summary.select(
        "n", F.posexplode("points").alias("percentile", "value")
    ).select("percentile", "n", "value")
