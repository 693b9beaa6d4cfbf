"""Incrementally update warehouse tables with late-arriving bills. Upserts write only new or changed bills."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.operators.baseline import fill_usage
from wattpanel.operators.deliveries import find_changed_months, find_pending_changes
from wattpanel.operators.staging import (
    split_by_required,
    stage,
    with_ingestion_ts,
    filter_known_household,
)
from wattpanel.plans.layers import BASELINE_RUN, read_curated, read_staging
from wattpanel.schema import STUDY_WINDOW, StudyWindow
from wattpanel.session import run_in_parallel
from wattpanel.sources.scratch import measure
from wattpanel.sources.tables import (
    CURATED,
    CURATED_QUARANTINE,
    IMPUTED_BASELINE,
    STAGING,
)
from wattpanel.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def upsert_bills(warehouse: Warehouse, table: Table, bills: DataFrame) -> list[dt.date]:
    """Upsert bills into ``table``, keyed by household and month, and return the affected months."""
    changes = measure(bills, months="collect_set(period_date)")
    if changes.n_bytes:
        warehouse.upsert(table, changes)
    return sorted(changes.metrics["months"])


def merge_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> list[dt.date]:
    """Upsert delivered bills into staging and return the months that changed.

    Staging tracks the version of each merged bill, so the merge is idempotent and handles
    out-of-order deliveries.
    """
    changes = find_pending_changes(warehouse.read(STAGING), stage(deliveries, window))
    months = upsert_bills(warehouse, STAGING, with_ingestion_ts(changes))
    log.info("merged deliveries into %d months of staging", len(months))
    return months


def refresh_curated(warehouse: Warehouse) -> list[dt.date]:
    """Refresh the baseline run to match a full rebuild from staging and return the refreshed months.

    A late-arriving bill shifts the medians, which changes imputed values in other months. Stale months are
    detected by comparing content rather than tracking merges, so rerunning also repairs an interrupted refresh.
    """
    imputed = fill_usage(read_staging(warehouse))
    quarantined = warehouse.read(CURATED_QUARANTINE).where(F.col("run") == BASELINE_RUN)
    existing = read_curated(warehouse).unionByName(
        quarantined, allowMissingColumns=True
    )
    months = _collect_distinct_months(find_changed_months(imputed, existing))
    if months:
        _rewrite_months(warehouse, imputed, months)
    log.info("refreshed %d curated months", len(months))
    return months


def _rewrite_months(
    warehouse: Warehouse, imputed: DataFrame, months: list[dt.date]
) -> None:
    updates = imputed.where(F.col("period_date").isin(months))
    # Dynamic partition overwrite cannot empty a partition, so overwrite all months if one has no bills left.
    has_empty_month = (
        _collect_distinct_months(filter_known_household(updates)) != months
    )
    write, df = (
        (warehouse.replace, imputed)
        if has_empty_month
        else (warehouse.replace_partitions, updates)
    )
    if warehouse.exists(IMPUTED_BASELINE):
        write(IMPUTED_BASELINE, df)
    accepted, _ = split_by_required(df)
    _, rejected = split_by_required(imputed)
    run_in_parallel(
        warehouse.spark,
        lambda: write(
            CURATED,
            CURATED.cluster(accepted.withColumn("run", F.lit(BASELINE_RUN))),
            BASELINE_RUN,
        ),
        lambda: warehouse.replace(CURATED_QUARANTINE, rejected, BASELINE_RUN),
    )


def _collect_distinct_months(staged: DataFrame) -> list[dt.date]:
    """Collect the sorted distinct months to the driver. The result size is bounded by the study window."""
    return sorted(
        month for (month,) in staged.select("period_date").dropna().distinct().collect()
    )
