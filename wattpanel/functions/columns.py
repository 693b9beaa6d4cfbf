"""Helpers for building column expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Parse a string as a column name or SQL expression, or return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def alias_columns(**values: Column | str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [as_column(value).alias(name) for name, value in values.items()]


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return functools.reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return functools.reduce(operator.or_, conditions)


def not_true(condition: Column) -> Column:
    """Return true where the condition is false or null, matching the rows that ``where(condition)`` drops."""
    return ~condition.eqNullSafe(True)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the keys whose condition is true, in input order."""
    empty_array = F.array().cast("array<string>")
    parts = (
        F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
        for name, condition in conditions.items()
    )
    return F.concat(empty_array, *parts)
