"""Data quality jobs. Violations are recorded and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattpanel.operators.quality import run_checks, split_by_rules
from wattpanel.plans.layers import read_staging
from wattpanel.schema import STUDY_WINDOW, StudyWindow
from wattpanel.session import run_in_parallel
from wattpanel.sources.tables import FAILED_ROWS, PASSED_ROWS, QUALITY_REPORT
from wattpanel.sources.warehouse import Warehouse


def check_staging(
    warehouse: Warehouse, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Run the quality checks on the staging table, then store and return the single-row report."""
    return warehouse.store(
        QUALITY_REPORT, run_checks(read_staging(warehouse), window=window)
    )


def quarantine_failed_bills(
    warehouse: Warehouse, raw: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Write bills that pass and fail validation to separate tables, and return the failed bills."""
    passed, failed = split_by_rules(raw, window)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(PASSED_ROWS, passed),
        lambda: warehouse.replace(FAILED_ROWS, failed),
    )
    return warehouse.read(FAILED_ROWS)
