"""Row-level expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpanel.functions.columns import any_of, as_column, total

_HAS_VALID_PERIOD = "year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12"


def period_date() -> Column:
    """Return the first day of the billing month, or null if ``year`` or ``month`` is invalid."""
    return F.when(
        F.expr(_HAS_VALID_PERIOD), F.expr("make_date(int(year), int(month), 1)")
    )


def period_label() -> Column:
    """Return the billing month as 'YYYY-MM', or 'undated' if it is invalid."""
    return F.when(
        F.expr(_HAS_VALID_PERIOD), F.expr("concat(year, '-', lpad(month, 2, '0'))")
    ).otherwise("undated")


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(column) < math.inf


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def count_true(flag_cols: Sequence[str]) -> Column:
    """Count the true flags in each row, treating null as false."""
    return total(F.col(name).eqNullSafe(True).cast("int") for name in flag_cols)


def bit_mask(conditions: Iterable[Column]) -> Column:
    """Return an integer bitmask with bit ``i`` set if condition ``i`` is true."""
    return total(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two numeric arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def decode_dummies(dummy_cols: Sequence[str], prefix: str) -> Column:
    """Decode dummy columns into a category: the true one's suffix, '1' if all are false, 'conflict' or 'unknown'."""
    category = F.when(count_true(dummy_cols) > 1, "conflict")
    for name in dummy_cols:
        category = category.when(F.col(name), name.removeprefix(prefix))
    return category.when(~any_of(map(F.col, dummy_cols)), "1").otherwise("unknown")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def bin_number(column: Column | str, low: float, high: float, n_bins: int) -> Column:
    """Return the 1-based equal-width bin index of a value in ``[low, high]``. The last bin includes ``high``."""
    if low == high:
        return F.lit(1)
    return F.least(
        F.lit(n_bins), F.floor((as_column(column) - low) / (high - low) * n_bins) + 1
    ).cast("int")


def deterministic_uniform(columns: Sequence[str], seed: int) -> Column:
    """Return a pseudorandom number in ``[0, 1)`` by hashing the seed and the given columns.

    Unlike ``rand``, it is stable across task retries, repartitioning and changes in row order.
    """
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), *columns), 11)
        / 2.0**53
    )
