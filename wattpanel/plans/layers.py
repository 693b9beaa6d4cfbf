"""Read and write the three warehouse layers: raw, staging, and curated (with missing values imputed)."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.operators.staging import (
    split_by_required,
    stage,
    with_ingestion_ts,
    with_finite_usage,
    with_period,
    with_period_date,
)
from wattpanel.schema import STUDY_WINDOW, StudyWindow
from wattpanel.session import run_in_parallel
from wattpanel.sources.tables import CURATED, CURATED_QUARANTINE, RAW, STAGING
from wattpanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Names of the imputation runs stored in the curated table.
BASELINE_RUN = "baseline"
MODEL_RUN = "model"


def build_layers(
    warehouse: Warehouse, bills: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> None:
    """Load typed bills into the raw table, stage them, and create the curated table if it does not exist."""
    load_raw(warehouse, bills)
    rebuild_staging(warehouse, window)
    warehouse.create(CURATED)
    warehouse.create(CURATED_QUARANTINE)


def load_raw(warehouse: Warehouse, bills: DataFrame) -> int:
    """Overwrite the raw table and return the number of rows loaded."""
    n_loaded = warehouse.load(RAW, with_period(bills))
    log.info("loaded %d rows into %s.%s", n_loaded, warehouse.database, RAW.name)
    return n_loaded


def rebuild_staging(
    warehouse: Warehouse, window: StudyWindow | None = STUDY_WINDOW
) -> None:
    """Overwrite staging from the raw table. If ``window`` is None, add date columns but skip filtering and cleaning.

    Deliveries that were merged into the old staging table have to be merged again.
    """
    warehouse.replace(STAGING, _build_staging_rows(warehouse.read(RAW), window))


def load_staging(
    warehouse: Warehouse,
    bills: DataFrame,
    window: StudyWindow | None = STUDY_WINDOW,
    cluster: bool = True,
) -> None:
    """Overwrite staging like ``rebuild_staging``, but from raw bills stored outside the warehouse.

    Clustering adds a shuffle and a sort, which triple the write time. It is worthwhile if staging is queried
    directly by location.
    """
    table = STAGING if cluster else dataclasses.replace(STAGING, cluster_by=())
    warehouse.replace(table, table.cluster(_build_staging_rows(bills, window)))


def read_staging(warehouse: Warehouse) -> DataFrame:
    """Read the staged bills. Usage is finite or null, even if they were staged without a window."""
    return with_finite_usage(warehouse.read(STAGING))


def append_curated(warehouse: Warehouse, imputed: DataFrame, run: str) -> None:
    """Write a run's rows to the curated table, overwriting any existing rows for that run.

    Rows are clustered regardless of input order. Columns are matched by name, and nothing is written if one is
    missing. Parquet does not enforce NOT NULL, so rows with a null in a required column are quarantined instead.
    """
    valid, rejected = split_by_required(
        CURATED.align(imputed.withColumn("run", F.lit(run)))
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(CURATED, CURATED.cluster(valid), run),
        lambda: warehouse.replace(CURATED_QUARANTINE, rejected, run),
    )


def read_curated(warehouse: Warehouse, run: str = BASELINE_RUN) -> DataFrame:
    """Read the 31 curated columns for one run. The table stores each bill once per run."""
    return warehouse.read(CURATED).where(F.col("run") == run).drop("run")


def _build_staging_rows(bills: DataFrame, window: StudyWindow | None) -> DataFrame:
    return with_ingestion_ts(
        stage(bills, window) if window else with_period_date(bills)
    )
