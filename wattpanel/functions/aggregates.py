"""Aggregate expressions. Each returns null instead of raising when its statistic is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def has_variation(column: Column | str) -> Column:
    """Check for at least two distinct values. Variance is unreliable for this due to floating-point error."""
    return F.min(column) < F.max(column)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null.

    The built-in ``corr`` fails in ANSI mode if either column is constant.
    """
    paired_x = F.when(F.isnotnull(y), F.col(x))
    paired_y = F.when(F.isnotnull(x), F.col(y))
    correlation = F.try_divide(
        F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    )
    return F.when(has_variation(paired_x) & has_variation(paired_y), correlation)


def approx_median(column: str) -> Column:
    """Return an approximate median, always one of the input values, using a mergeable sketch of bounded size."""
    return F.percentile_approx(column, 0.5, SKETCH_ACCURACY)


def mean_error(actual: str, predicted: str) -> Column:
    """Return the mean error (bias), which is positive if the predictions are too low."""
    return F.avg(_residual(actual, predicted))


def mean_absolute_error(actual: str, predicted: str) -> Column:
    """Return the mean absolute error (MAE)."""
    return F.avg(F.abs(_residual(actual, predicted)))


def mean_squared_error(actual: str, predicted: str) -> Column:
    """Return the mean squared error (MSE)."""
    error = _residual(actual, predicted)
    return F.avg(error * error)


def root_mean_squared_error(actual: str, predicted: str) -> Column:
    """Return the root mean squared error (RMSE), in the same unit as the inputs."""
    return F.sqrt(mean_squared_error(actual, predicted))


def r_squared(actual: str, predicted: str) -> Column:
    """Return the fraction of the variance in ``actual`` explained by the predictions."""
    return _explained_variance_ratio(actual, mean_squared_error(actual, predicted))


def explained_variance(actual: str, predicted: str) -> Column:
    """Return the explained variance score, which, unlike ``r_squared``, ignores constant bias."""
    return _explained_variance_ratio(actual, F.var_pop(_residual(actual, predicted)))


def _residual(actual: str, predicted: str) -> Column:
    return F.col(actual) - F.col(predicted)


def _explained_variance_ratio(actual: str, unexplained_variance: Column) -> Column:
    return F.when(
        has_variation(actual), 1 - F.try_divide(unexplained_variance, F.var_pop(actual))
    )
