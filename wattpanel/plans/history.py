"""Bill version history with validity intervals (SCD Type 2), so that earlier reports can be reproduced.

The initial load is version 0 and is never rewritten. Delivered versions are keyed by delivery ID, and each batch
upserts only the versions of the affected bills.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns, not_true
from wattpanel.operators.deliveries import number_versions
from wattpanel.operators.staging import stage, filter_known_household
from wattpanel.schema import BILL_COLUMNS, BILL_KEY, STUDY_WINDOW, StudyWindow
from wattpanel.sources.scratch import materialize, measure
from wattpanel.sources.tables import DELIVERED_VERSIONS, LOADED_VERSIONS
from wattpanel.sources.warehouse import Warehouse


def initialize_history(
    warehouse: Warehouse, bills: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> None:
    """Store staged bills that have a household ID as version 0. Previously delivered versions are preserved."""
    warehouse.replace(LOADED_VERSIONS, filter_known_household(stage(bills, window)))
    warehouse.create(DELIVERED_VERSIONS)


def add_versions(
    warehouse: Warehouse, deliveries: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> None:
    """Atomically upsert new deliveries, renumbering the versions of the affected bills."""
    columns = ["delivery_id", "sent_at", *BILL_COLUMNS, "period_date"]
    existing = warehouse.read(DELIVERED_VERSIONS).select(*columns)
    incoming = (
        filter_known_household(stage(deliveries, window)).select(*columns).distinct()
    )
    new_deliveries = measure(incoming.join(existing, "delivery_id", "left_anti"))
    if new_deliveries.n_bytes:
        keys = measure(new_deliveries.rows.select(*BILL_KEY).distinct())
        affected = materialize(
            new_deliveries.rows.unionByName(
                keys.select_from(existing, BILL_KEY, "left_semi")
            )
        )
        warehouse.upsert(DELIVERED_VERSIONS, measure(number_versions(affected)))


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return all versions, each valid over ``[valid_from, valid_to)``. A null endpoint means unbounded."""
    delivered = warehouse.read(DELIVERED_VERSIONS).withColumnRenamed(
        "sent_at", "valid_from"
    )
    superseded = measure(
        delivered.where("version = 1").select(
            *BILL_KEY, *alias_columns(valid_to="valid_from")
        )
    )
    loaded = warehouse.read(LOADED_VERSIONS).join(
        superseded.join_side(), list(BILL_KEY), "left"
    )
    versions = delivered.unionByName(
        loaded.withColumn("version", F.lit(0)), allowMissingColumns=True
    )
    validity_cols = [
        "valid_from",
        "valid_to",
        *alias_columns(is_current="valid_to IS NULL"),
    ]
    return versions.select(*BILL_COLUMNS, "delivery_id", "version", *validity_cols)


def read_bills_as_of(warehouse: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Return the bill versions that were valid at ``as_of``."""
    return read_history(warehouse).where(
        not_true((F.col("valid_from") > as_of) | (F.col("valid_to") <= as_of))
    )
