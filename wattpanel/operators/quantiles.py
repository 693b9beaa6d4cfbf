"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all values of a group in the memory of one task. This
module uses histogram-based selection instead:

1. A histogram per group, aggregated map-side, identifies the *band* (value range) that contains the
   target rank and the number of values below that band.
2. Oversized bands are split into narrower ones by another histogram, as many times as needed.
3. Only the values in the remaining bands are shuffled and sorted.

A constant band needs no sort, whatever its size. The input is scanned twice, so it must be
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.columns import all_of, any_of, alias_columns
from wattpanel.functions.scalars import is_finite
from wattpanel.limits import MAX_SORTED_VALUES
from wattpanel.sources.scratch import MaterializedFrame, materialize, measure

# Buckets of the initial histogram. They are monotonic in the value, need no data statistics, and
# number at most 200,001 per group.
_BUCKET_EXPR = "int(signum(value) * least(sqrt(sqrt(abs(value))) * 512, 100000))"

# Equal-width sub-buckets of a band. Halving avoids overflow, and the maximum gets its own sub-bucket
# so that every split makes progress.
_SUB_BUCKET_EXPR = (
    "if(value = hi, -1, int(try_divide(value / 2 - lo / 2, hi / 2 - lo / 2) * 4096))"
)

_BUCKET_AGGREGATES = {"size": "count(*)", "lo": "min(value)", "hi": "max(value)"}


def order_statistics(
    rows: DataFrame, keys: Sequence[str], value: str, **ranks: Column
) -> DataFrame:
    """Return, per group, the count ``n`` of finite values and the value at each named rank.

    Ranks are zero-based expressions of ``n``; an out-of-range rank gives null. Rows with a null key
    are ignored, and groups with no finite values are omitted.
    """
    values = (
        rows.select(*keys, F.col(value).cast("double").alias("value"))
        .where(all_of([is_finite("value"), *map(F.isnotnull, keys)]))
        .withColumn("bucket", F.expr(_BUCKET_EXPR))
    )
    start = F.col("below")
    end = F.expr("below + size")
    contains_rank = {
        name: (rank >= start) & (rank < end) for name, rank in ranks.items()
    }
    values, bands = _locate_rank_bands(values, keys, any_of(contains_rank.values()))

    # A run is a sequence of equal values: an entire constant band, or a single value from any other band.
    constant_runs = bands.rows.where("lo = hi").select(
        *keys, "n", "below", "size", F.col("lo").alias("value")
    )
    singleton_runs = (
        _inside(values, bands, keys)
        .withColumn("size", F.lit(1))
        .select(*constant_runs.columns)
    )
    band_window = Window.partitionBy(*keys, "n", "below").orderBy("value")
    runs = (
        constant_runs.union(singleton_runs)
        .repartition(*keys, "n")
        .withColumn("below", start + F.row_number().over(band_window) - 1)
    )
    rank_values = {
        name: F.max(F.when(condition, F.col("value")))
        for name, condition in contains_rank.items()
    }
    return runs.groupBy(*keys, "n").agg(*alias_columns(**rank_values))


def quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **shares: float
) -> DataFrame:
    """Return, per group, ``n`` and one linearly interpolated quantile per keyword argument, e.g. ``q1=0.25``."""
    ranks, results = {}, {}
    for name, probability in shares.items():
        position = F.expr("n - 1") * probability
        ranks |= {f"{name}_floor": F.floor(position), f"{name}_ceil": F.ceil(position)}
        lower = F.col(f"{name}_floor")
        upper = F.col(f"{name}_ceil")
        weight = position % 1
        results[name] = F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )
    return order_statistics(rows, keys, value, **ranks).select(
        *keys, "n", *alias_columns(**results)
    )


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``n`` and the ``median`` per group, averaging the two middle values when ``n`` is even."""
    return quantiles(rows, keys, value, median=0.5)


def column_quantiles(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], **shares: float
) -> DataFrame:
    """Compute ``quantiles`` for several columns at once, returning one row per group and ``column_name``."""
    values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in columns))
    ).alias("position", "value")
    # Spark joins are much faster when the combined join key fits in 64 bits.
    stacked = rows.select(*keys, values).withColumn(
        "position", F.col("position").cast("smallint")
    )
    name = F.get(F.lit(list(columns)), "position").alias("column_name")
    return quantiles(stacked, [*keys, "position"], "value", **shares).select(
        *keys, name, *shares
    )


def column_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``median`` per group and ``column_name``."""
    return column_quantiles(rows, keys, columns, median=0.5)


def _locate_rank_bands(
    values: DataFrame, keys: Sequence[str], is_target: Column
) -> tuple[DataFrame, MaterializedFrame]:
    """Return values covering the target bands, and the bands themselves, each constant or small enough to sort."""
    is_oversized = F.expr("lo < hi") & (
        F.col("size") > MAX_SORTED_VALUES.of(values.sparkSession)
    )

    def select_target_bands(histogram: DataFrame) -> MaterializedFrame:
        return measure(histogram.where(is_target), crowded=F.max(is_oversized))

    bands = select_target_bands(_build_histogram(values, keys))
    if bands.metrics["crowded"]:
        values = materialize(_inside(values, bands, keys).select(*values.columns))
    while bands.metrics["crowded"]:
        refined = _refine_histogram(
            _inside(values, bands.where(is_oversized), keys), keys
        )
        bands = select_target_bands(
            bands.rows.where(~is_oversized).unionByName(refined)
        )
    return values, bands


def _build_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = values.groupBy(*keys, "bucket").agg(
        *alias_columns(**_BUCKET_AGGREGATES)
    )
    return histogram.withColumns(
        {
            "below": F.sum("size").over(running_window) - F.col("size"),
            "n": F.sum("size").over(group_window),
        }
    )


def _refine_histogram(band_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    band_window = Window.partitionBy(*keys, "below").orderBy("lo")
    histogram = band_values.groupBy(
        *keys, "bucket", "n", "below", *alias_columns(part=_SUB_BUCKET_EXPR)
    ).agg(*alias_columns(**_BUCKET_AGGREGATES))
    return histogram.withColumn(
        "below", F.expr("below - size") + F.sum("size").over(band_window)
    ).drop("part")


def _inside(
    values: DataFrame, bands: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values in non-constant bands. Adding the bucket to the join key reduces skew from large groups."""
    candidates = bands.where("lo < hi").select_from(values, [*keys, "bucket"])
    return candidates.where("value >= lo AND value <= hi").drop("size")
