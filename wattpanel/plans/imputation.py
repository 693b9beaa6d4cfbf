"""Imputation jobs that read staging, write their own output tables, and load the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattpanel.models.imputer import holdout_metrics, train_and_impute
from wattpanel.models.regression import RIDGE_ALPHA
from wattpanel.operators import baseline
from wattpanel.operators.household_panel import build_household_panel
from wattpanel.operators.sampling import SEED
from wattpanel.plans.layers import BASELINE_RUN, MODEL_RUN, append_curated, read_staging
from wattpanel.schema import STUDY_WINDOW, StudyWindow
from wattpanel.session import run_in_parallel
from wattpanel.sources.tables import (
    FALLBACK_MEDIANS,
    HOUSEHOLD_PANEL,
    IMPUTED_APPROX,
    IMPUTED_BASELINE,
    IMPUTED_MODEL,
    LOCATION_MEDIANS,
    MODEL_METRICS,
)
from wattpanel.sources.warehouse import Warehouse


def impute_with_medians(warehouse: Warehouse) -> None:
    """Impute staged bills with exact group medians, store the result, and curate it as the baseline run."""
    imputed = warehouse.store(
        IMPUTED_BASELINE, baseline.fill_usage(read_staging(warehouse))
    )
    append_curated(warehouse, imputed, BASELINE_RUN)


def impute_with_model(
    warehouse: Warehouse, alpha: float = RIDGE_ALPHA, seed: int = SEED
) -> DataFrame:
    """Impute staged bills with ridge regression, store the result, and curate it as the model run.

    Returns the stored holdout metrics.
    """
    imputed = warehouse.store(
        IMPUTED_MODEL, train_and_impute(read_staging(warehouse), alpha, seed)
    )
    metrics, _ = run_in_parallel(
        warehouse.spark,
        lambda: store_holdout_metrics(warehouse, imputed),
        lambda: append_curated(warehouse, imputed, MODEL_RUN),
    )
    return metrics


def store_holdout_metrics(warehouse: Warehouse, imputed: DataFrame) -> DataFrame:
    """Overwrite the single-row table of the model imputer's holdout metrics."""
    return warehouse.store(MODEL_METRICS, holdout_metrics(imputed))


def impute_with_sketches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Store bills imputed with approximate medians and return an imputation summary by location. Nothing is curated."""
    lookup = baseline.approximate_medians(staged)
    warehouse.replace(IMPUTED_APPROX, baseline.fill_usage(staged, lookup))
    return baseline.fills_by_place(staged, lookup)


def build_panel(warehouse: Warehouse, window: StudyWindow = STUDY_WINDOW) -> DataFrame:
    """Rebuild the panel table from staging, with one usage value per household and month, and return it."""
    return warehouse.store(
        HOUSEHOLD_PANEL, build_household_panel(read_staging(warehouse), window)
    )


def publish_location_medians(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Overwrite the table of medians by location and month, the baseline imputer's primary lookup."""
    return warehouse.store(LOCATION_MEDIANS, baseline.location_medians(staged))


def publish_fallback_medians(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Overwrite the table of fallback medians, which the baseline imputer uses for locations with no readings."""
    return warehouse.store(FALLBACK_MEDIANS, baseline.fallback_medians(staged))
