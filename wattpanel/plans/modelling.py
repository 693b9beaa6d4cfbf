"""Persist models and feature encodings as warehouse tables that any session can load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattpanel.models.encoding import FeatureEncoding
from wattpanel.models.evaluation import evaluate
from wattpanel.models.features import TARGET, FeatureProfile
from wattpanel.models.linear import LinearModel
from wattpanel.models.regression import RIDGE_ALPHA, fit_least_squares, fit_ridge
from wattpanel.operators.staging import with_finite_usage, filter_known_usage
from wattpanel.plans.layers import read_staging
from wattpanel.sources.tables import FEATURE_FILLS, FEATURE_SLOTS, STAGING, model_table
from wattpanel.sources.warehouse import Table, Warehouse

LINEAR_MODEL = "usage_least_squares"
RIDGE_MODEL = "usage_ridge"


def save_model(warehouse: Warehouse, name: str, model: LinearModel) -> None:
    """Save a model with its fill values and categories, overwriting any existing model with the same name."""
    warehouse.replace(model_table(name), model.to_table().hint("rebalance"))


def load_model(warehouse: Warehouse, name: str) -> LinearModel:
    """Load a saved model by name. Raises ``LookupError`` if it does not exist."""
    return LinearModel.from_table(warehouse.read(model_table(name)))


def has_model(warehouse: Warehouse, name: str) -> bool:
    """Return whether a trained model is saved under ``name``. An interrupted save leaves no model."""
    return warehouse.has_rows(model_table(name))


def train_linear_model(
    warehouse: Warehouse, staged: DataFrame, name: str = LINEAR_MODEL
) -> None:
    """Fit and save an ordinary least squares (OLS) regression of usage on all features, using all observed readings."""
    save_model(warehouse, name, fit_least_squares(staged))


def train_ridge_model(
    warehouse: Warehouse,
    staged: DataFrame,
    name: str = RIDGE_MODEL,
    alpha: float = RIDGE_ALPHA,
) -> None:
    """Fit a ridge regression on all observed readings and save it for streaming inference."""
    save_model(warehouse, name, fit_ridge(staged, alpha))


def evaluate_model(
    warehouse: Warehouse,
    name: str = LINEAR_MODEL,
    table: Table = STAGING,
    label: str = TARGET,
) -> DataFrame:
    """Compute error metrics for a saved model on a table of bills.

    Only the OLS model is trained on demand if it is missing. A saved model is never retrained.
    """
    if name == LINEAR_MODEL and not has_model(warehouse, name):
        train_linear_model(warehouse, read_staging(warehouse))
    return evaluate(
        load_model(warehouse, name), with_finite_usage(warehouse.read(table)), label
    )


def fit_encoding(warehouse: Warehouse, staged: DataFrame) -> None:
    """Fit the feature encoding on bills with observed usage and save its fill values and feature slots."""
    encoding = FeatureEncoding.of(FeatureProfile.of(filter_known_usage(staged)))
    warehouse.replace(FEATURE_FILLS, encoding.fills)
    warehouse.replace(FEATURE_SLOTS, encoding.slots)


def load_encoding(warehouse: Warehouse) -> FeatureEncoding:
    """Load the feature encoding saved by ``fit_encoding``."""
    return FeatureEncoding(warehouse.read(FEATURE_FILLS), warehouse.read(FEATURE_SLOTS))
