"""One-month-ahead forecasts of household usage, from a ridge regression refitted monthly on an expanding window.

Each month's training rows are aggregated into a small Gram matrix, and each model is fitted on the cumulative sum
of the earlier matrices. All fits therefore share one scan, and future readings cannot leak into a forecast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.functions.scalars import dot
from wattpanel.models.moments import Terms
from wattpanel.models.regression import RIDGE_ALPHA
from wattpanel.operators.staging import filter_known_household, filter_known_usage
from wattpanel.schema import HISTORY_BY_MONTH
from wattpanel.session import create_local_dataframe
from wattpanel.sources.scratch import measure

_FEATURES = ("last_usage", "mean_usage", "change")


def forecast_next_month(staged: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Return the next month's ``forecast`` and ``actual`` usage for each household and month with a reading.

    The features are the month's usage, the household's running mean, and its usage change between the same two
    months of 2009. Each model is trained on the ``n_train`` earlier household-months that have a next-month reading.
    With no training data, the forecast falls back to the last usage.
    """
    features = measure(_build_monthly_features(staged), months="collect_set(serial)")
    grams = Terms((*_FEATURES, "actual")).gram_matrices(
        features.rows.where("actual IS NOT NULL"), F.col("serial")
    )
    model_rows, cumulative_gram = [], grams[None]
    for month in sorted(features.metrics["months"]):
        model_rows.append(
            (month, int(cumulative_gram[0, 0]), _fit_weights(cumulative_gram, alpha))
        )
        cumulative_gram = cumulative_gram + grams[month]

    weights = create_local_dataframe(
        staged.sparkSession,
        model_rows,
        "serial bigint, n_train bigint, weights array<double>",
    )
    forecast = dot("weights", F.array(F.lit(1.0), *_FEATURES)).alias("forecast")
    joined = features.rows.join(F.broadcast(weights), "serial")
    return joined.select(
        "hh_id", "period_date", "last_usage", "actual", "n_train", forecast
    )


def _build_monthly_features(staged: DataFrame) -> DataFrame:
    """Build one feature row per household and month, which bounds each window partition by the number of months."""
    seasonal_changes = (
        F.when(
            F.col("month") == month, F.col(HISTORY_BY_MONTH[month + 1]) - F.col(name)
        )
        for month, name in HISTORY_BY_MONTH.items()
        if month + 1 in HISTORY_BY_MONTH
    )
    keys = alias_columns(
        hh_id="hh_id",
        serial="year * 12 + month",
        period_date="add_months(period_date, 1)",
    )
    monthly = filter_known_household(filter_known_usage(staged)).groupBy(*keys)
    monthly = monthly.agg(
        *alias_columns(
            last_usage="avg(lusage)",
            change=F.zeroifnull(F.avg(F.coalesce(*seasonal_changes))),
        )
    )
    window = Window.partitionBy("hh_id").orderBy("serial")
    actual = F.when(
        F.lead("serial").over(window) == F.col("serial") + 1,
        F.lead("last_usage").over(window),
    )
    return monthly.withColumns(
        {"mean_usage": F.avg("last_usage").over(window), "actual": actual}
    )


def _fit_weights(gram: np.ndarray, alpha: float) -> list[float]:
    """Solve the ridge regression and return the unpenalised intercept followed by the feature weights."""
    n_weights = len(_FEATURES) + 1
    if not gram[0, 0]:
        return [0.0, *(float(name == "last_usage") for name in _FEATURES)]
    return np.linalg.solve(
        gram[:n_weights, :n_weights] + np.diag([0, *[alpha] * len(_FEATURES)]),
        gram[:n_weights, n_weights],
    ).tolist()
