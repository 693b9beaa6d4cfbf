"""Report jobs. Each writes the source tables for a set of charts as ``report_<name>``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wattpanel.models.evaluation import prediction_sample, prediction_summary
from wattpanel.operators import insights
from wattpanel.operators.distributions import histogram
from wattpanel.operators.sampling import scatter_sample
from wattpanel.plans.layers import BASELINE_RUN, read_curated, read_staging
from wattpanel.plans.modelling import LINEAR_MODEL, evaluate_model, has_model
from wattpanel.session import run_in_parallel
from wattpanel.sources.tables import IMPUTED_MODEL, report_table
from wattpanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_Builders = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class Reports:
    """The written report ``tables`` keyed by name, with ``notes`` explaining any skipped reports."""

    tables: Mapping[str, DataFrame]
    notes: Sequence[str]


def explore_staging(warehouse: Warehouse) -> Reports:
    """Write exploratory reports on staged bills: counts, a usage histogram, monthly usage and a scatter sample."""
    staged = read_staging(warehouse)
    builders = {
        "staging_counts": lambda: insights.missing_counts(staged),
        "staging_histogram": lambda: histogram(staged, "lusage"),
        "staging_by_month": lambda: insights.monthly_usage(staged),
        "staging_scatter": lambda: scatter_sample(staged),
    }
    return _write_reports(warehouse, builders)


def compare_imputation(warehouse: Warehouse, run: str = BASELINE_RUN) -> Reports:
    """Write imputation reports: before and after histograms, imputed counts by month and predicted vs. actual usage."""
    staged = read_staging(warehouse)
    curated = read_curated(warehouse, run)
    builders = {
        "imputation_histograms": lambda: insights.imputation_histograms(
            staged, curated
        ),
        "imputed_by_month": lambda: insights.imputed_by_month(curated),
    }
    if not warehouse.has_rows(IMPUTED_MODEL):
        return _write_reports(
            warehouse,
            builders,
            "no model predictions are stored, so they are not compared with usage",
        )
    return _write_reports(
        warehouse, builders | _prediction_report_builders(warehouse.read(IMPUTED_MODEL))
    )


def check_predictions(warehouse: Warehouse, imputed: DataFrame) -> Reports:
    """Write a summary and a plotting sample of predicted vs. actual usage for model-imputed bills."""
    return _write_reports(warehouse, _prediction_report_builders(imputed))


def report_insights(warehouse: Warehouse, run: str = BASELINE_RUN) -> Reports:
    """Write reports on usage before and after imputation, seasonality, correlation with past usage and model error."""
    staged = read_staging(warehouse)
    curated = read_curated(warehouse, run)
    builders = {
        "imputation_summary": lambda: insights.imputation_summary(staged, curated),
        "monthly_usage": lambda: insights.monthly_usage(curated),
        "history_correlation": lambda: insights.history_correlation(curated),
    }
    if not has_model(warehouse, LINEAR_MODEL):
        return _write_reports(
            warehouse,
            builders,
            "no linear model is stored, so its errors are not reported",
        )
    return _write_reports(
        warehouse, builders | {"model_errors": lambda: evaluate_model(warehouse)}
    )


def _prediction_report_builders(imputed: DataFrame) -> _Builders:
    return {
        "prediction_summary": lambda: prediction_summary(imputed),
        "prediction_sample": lambda: prediction_sample(imputed),
    }


def _write_reports(warehouse: Warehouse, builders: _Builders, *notes: str) -> Reports:
    def write_report(name: str) -> DataFrame:
        return warehouse.store(report_table(name), builders[name]())

    for note in notes:
        log.warning(note)
    tables = run_in_parallel(
        warehouse.spark, *(partial(write_report, name) for name in builders)
    )
    return Reports(dict(zip(builders, tables)), notes)
