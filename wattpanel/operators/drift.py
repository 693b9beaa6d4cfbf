"""Measure distribution drift between delivered and stored bills for the same month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattpanel.functions.columns import alias_columns
from wattpanel.schema import BILL_COLUMNS, BILL_KEY
from wattpanel.sources.scratch import materialize, measure

COMPARED_COLUMNS = tuple(name for name in BILL_COLUMNS if name not in BILL_KEY)

_GROUP_KEYS = ["period_date", "column_name"]
_VALUE_COLUMNS = ["number", "integer", "text"]

# Narrow, order-preserving buckets. Cumulative sums run across and within buckets to avoid a whole-column window.
_BUCKET_EXPR = "int(signum(number) * least(sqrt(sqrt(abs(number))), 64) * 65536)"


def build_drift_report(
    stored: DataFrame, delivered: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Report both inputs' row and null counts and their exact ``distance``, per column and month with deliveries.

    Numeric columns use the Kolmogorov-Smirnov distance and others the total variation distance, ignoring nulls.
    The distance is null if either input has no non-null values. Resent deliveries are deduplicated.
    """
    deduplicated = delivered.select("delivery_id", "period_date", *columns).distinct()
    values = _values(stored, columns, is_stored=True).union(
        _values(deduplicated, columns, is_stored=False)
    )
    count_exprs = alias_columns(
        stored="count_if(is_stored)", delivered="count_if(NOT is_stored)"
    )
    counts = materialize(
        values.groupBy(*_GROUP_KEYS, *_VALUE_COLUMNS).agg(*count_exprs)
    )

    is_not_null = "number IS NOT NULL OR text IS NOT NULL"
    row_counts = {f"n_{side}": f"sum({side})" for side in ("stored", "delivered")}
    null_counts = {
        f"miss_{side}": f"sum(if({is_not_null}, 0, {side}))"
        for side in ("stored", "delivered")
    }
    totals = measure(
        counts.groupBy(*_GROUP_KEYS)
        .agg(*alias_columns(**row_counts, **null_counts))
        .where("n_delivered > 0")
    )
    freq_diff_expr = "try_divide(stored, n_stored - miss_stored) - try_divide(delivered, n_delivered - miss_delivered)"
    freq_diffs = (
        counts.where(is_not_null)
        .join(totals.join_side(), _GROUP_KEYS)
        .select(*_GROUP_KEYS, *_VALUE_COLUMNS, *alias_columns(excess=freq_diff_expr))
    )

    categorical_distances = (
        freq_diffs.where("text IS NOT NULL")
        .groupBy(*_GROUP_KEYS)
        .agg(*alias_columns(distance="sum(abs(excess)) / 2"))
    )
    return totals.rows.join(
        categorical_distances.union(
            _max_cumulative_differences(freq_diffs.where("number IS NOT NULL"))
        ),
        _GROUP_KEYS,
        "left",
    )


def _values(bills: DataFrame, columns: Sequence[str], is_stored: bool) -> DataFrame:
    """Unpivot to one row per bill and column. Integers are also kept as bigint, since doubles can lose precision."""

    def build_cast_exprs(name: str) -> dict[str, str]:
        if not isinstance(bills.schema[name].dataType, NumericType):
            return {"text": f"string({name})"}
        return {"number": f"double({name})", "integer": f"try_cast({name} AS bigint)"}

    null_fields = {
        "number": "double(NULL)",
        "integer": "bigint(NULL)",
        "text": "string(NULL)",
    }
    structs = F.array(
        *(
            F.struct(
                *alias_columns(
                    column_name=F.lit(name), **null_fields | build_cast_exprs(name)
                )
            )
            for name in columns
        )
    )
    return bills.select(
        "period_date", F.inline(structs), F.lit(is_stored).alias("is_stored")
    )


def _max_cumulative_differences(freq_diffs: DataFrame) -> DataFrame:
    """Compute each group's KS distance: the maximum absolute cumulative sum of ``excess``, ordered by value."""
    bucketed = freq_diffs.withColumn("bucket", F.expr(_BUCKET_EXPR))
    preceding_window = (
        Window.partitionBy(*_GROUP_KEYS)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = bucketed.groupBy(*_GROUP_KEYS, "bucket").agg(
        *alias_columns(excess="sum(excess)")
    )
    bucket_offsets = bucket_totals.select(
        *_GROUP_KEYS,
        "bucket",
        F.zeroifnull(F.sum("excess").over(preceding_window)).alias("carried"),
    )
    bucket_window = Window.partitionBy(*_GROUP_KEYS, "bucket").orderBy(*_VALUE_COLUMNS)
    cumulative_sums = bucketed.withColumn(
        "within", F.sum("excess").over(bucket_window)
    ).join(bucket_offsets, [*_GROUP_KEYS, "bucket"])
    return cumulative_sums.groupBy(*_GROUP_KEYS).agg(
        *alias_columns(distance="max(abs(carried + within))")
    )
