"""End-to-end workflow, from a landing folder of CSV files to the reports."""

from __future__ import annotations

import logging
from collections.abc import Callable

from wattpanel.plans.checks import check_staging
from wattpanel.plans.imputation import impute_with_medians, impute_with_model
from wattpanel.plans.ingest import load_records
from wattpanel.plans.layers import read_staging, rebuild_staging
from wattpanel.plans.modelling import train_linear_model
from wattpanel.plans.reports import report_insights
from wattpanel.schema import STUDY_WINDOW, StudyWindow
from wattpanel.session import SMALL_FILES_CONF, WIDE_ROWS_CONF, default_settings
from wattpanel.sources import folders
from wattpanel.sources.landing import read_records
from wattpanel.sources.scratch import scratch_scope
from wattpanel.sources.warehouse import Warehouse, validate_identifier

log = logging.getLogger(__name__)


def run_workflow(
    warehouse: Warehouse, landing: str, run_id: str, window: StudyWindow = STUDY_WINDOW
) -> list[str]:
    """Run the pending steps for ``run_id`` and return their names.

    To resume an interrupted run, call again with the same ``run_id``: completed steps are skipped, and the
    interrupted step overwrites its partial output. A new ``run_id`` restarts from the source files.
    """
    spark = warehouse.spark
    steps: dict[str, Callable[[], object]] = {
        "load": lambda: load_records(warehouse, read_records(spark, landing)),
        "stage": lambda: rebuild_staging(warehouse, window),
        "check": lambda: check_staging(warehouse, window),
        "impute_with_medians": lambda: impute_with_medians(warehouse),
        "impute_with_model": lambda: impute_with_model(warehouse),
        "train_linear_model": lambda: train_linear_model(
            warehouse, read_staging(warehouse)
        ),
        "report": lambda: report_insights(warehouse),
    }
    marker_dir = f"{warehouse.location}/_runs/{validate_identifier(run_id)}"
    completed_steps = set(folders.list_names(spark, marker_dir))
    pending_steps = [name for name in steps if name not in completed_steps]
    for name in pending_steps:
        log.info("run %s: %s", run_id, name)
        with default_settings(spark, SMALL_FILES_CONF | WIDE_ROWS_CONF), scratch_scope(
            spark
        ):
            steps[name]()
        folders.touch(spark, f"{marker_dir}/{name}")
    return pending_steps
