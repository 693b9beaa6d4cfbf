"""Naive dense-matrix reference implementations of the models, used to validate the Spark jobs."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pandas as pd

from wattpanel.schema import FLAGS, HISTORY, USAGE

NUMBERS = ["month", "size_sqft", *HISTORY]
CATEGORIES = ["mozip", "zipcode", *FLAGS]


def ridge(
    features: np.ndarray, target: np.ndarray, alpha: float, intercept: bool = True
) -> np.ndarray:
    """Fit ridge regression as least squares with one extra row per penalised weight. Any intercept is returned first."""
    penalty = np.sqrt(alpha) * np.eye(features.shape[1])
    matrix = np.vstack([features, penalty])
    if intercept:
        matrix = np.column_stack([np.arange(len(matrix)) < len(features), matrix])
    return np.linalg.lstsq(
        matrix, np.append(target, np.zeros(len(penalty))), rcond=1e-12
    )[0]


class DenseRegressionModel:
    """Ridge regression on imputed numeric features and one-hot encoded categories seen in training."""

    def __init__(
        self, bills: pd.DataFrame, alpha: float = 1.0, without: Collection[str] = ()
    ) -> None:
        train_df = bills[bills.lusage.notna()]
        observed = {
            name: train_df[name].dropna()
            for name in NUMBERS + CATEGORIES
            if name not in without
        }
        observed = {name: values for name, values in observed.items() if len(values)}
        self.fills = {
            name: values.median() if name in NUMBERS else min(values.mode())
            for name, values in observed.items()
        }
        self.columns = [(name, None) for name in observed if name in NUMBERS]
        self.columns += [
            (name, level)
            for name in observed
            if name in CATEGORIES
            for level in sorted(set(observed[name]))
        ]
        self.intercept, *self.weights = ridge(
            self.encode(train_df), train_df.lusage.to_numpy(), alpha
        )

    def encode(self, bills: pd.DataFrame) -> np.ndarray:
        imputed = {
            name: bills[name].where(bills[name].notna(), fill_value)
            for name, fill_value in self.fills.items()
        }
        columns = [
            imputed[name] if level is None else imputed[name] == level
            for name, level in self.columns
        ]
        return np.column_stack(columns).astype(float)

    def predict(self, bills: pd.DataFrame) -> np.ndarray:
        return self.intercept + self.encode(bills) @ self.weights


def median_estimates(train_df: pd.DataFrame, bills: pd.DataFrame) -> np.ndarray:
    """Return the median training reading of each bill's donor group."""
    return np.array(
        [get_donor_readings(train_df, bill).median() for bill in bills.itertuples()]
    )


def get_donor_readings(train_df: pd.DataFrame, bill: tuple) -> pd.Series:
    """Return the readings of the most specific non-empty donor group."""
    observed = train_df[train_df.lusage.notna()]
    same_month = observed[observed.month == bill.month]
    same_location = same_month[
        (same_month.year == bill.year) & (same_month.mozip == bill.mozip)
    ]
    same_zipcode = same_month[same_month.zipcode == bill.zipcode]
    return next(
        group.lusage for group in (same_location, same_zipcode, observed) if len(group)
    )


def impute_chained(bills: pd.DataFrame, n_iterations: int = 10) -> pd.DataFrame:
    """Impute the usage columns with chained regressions, processing all rows at every step."""
    original = bills[list(USAGE)].astype(float)
    imputed = original.fillna(original.median())
    usable_cols = [name for name in USAGE if original[name].notna().any()]
    for target in usable_cols * n_iterations:
        features = imputed[[name for name in usable_cols if name != target]].to_numpy()
        is_observed = original[target].notna()
        weights = ridge(
            features[is_observed], imputed[target][is_observed].to_numpy(), alpha=1.0
        )
        imputed.loc[~is_observed, target] = (
            weights[0] + features[~is_observed] @ weights[1:]
        )
    return imputed


def panel_estimates(train_df: pd.DataFrame, bills: pd.DataFrame) -> np.ndarray:
    """Estimate usage as the training mean plus penalised household and location effects."""

    def one_hot_encode(df: pd.DataFrame) -> np.ndarray:
        levels = [
            (name, level)
            for name in ("hh_id", "mozip")
            for level in train_df[name].unique()
        ]
        return np.column_stack([df[name] == level for name, level in levels])

    mean = train_df.lusage.mean()
    return mean + one_hot_encode(bills) @ ridge(
        one_hot_encode(train_df), train_df.lusage - mean, 1.0, intercept=False
    )
