"""Queries that publish curated bills with row- and column-level security and audit the resulting access."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.operators.access import Policies, audit_exposure
from wattpanel.operators.staging import filter_known_household
from wattpanel.plans import publishing
from wattpanel.queries.common import (
    IMPUTED_COLUMNS,
    create_curated_warehouse,
    read_staged_bills,
)

_ANALYSTS = "group:analysts"
_AUDITORS = "group:auditors"
_INCOME_TAG = "income_band"


def publish_analyst_view(
    spark: SparkSession, data_dir: str, reader: str = _ANALYSTS
) -> DataFrame:
    """Publish a view of the curated table for ``reader`` and return its rows."""
    warehouse = create_curated_warehouse(spark, data_dir)
    publishing.set_policies(warehouse, Policies.read(spark, data_dir))
    return publishing.publish_view(warehouse, reader, "analyst_usage").select(
        *IMPUTED_COLUMNS
    )


def apply_access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each view initially, after changing tag grants, and after dropping a row policy and tagging a column."""
    warehouse = create_curated_warehouse(spark, data_dir)
    publishing.set_policies(warehouse, Policies.read(spark, data_dir))
    views = publishing.publish_views(warehouse)
    audits = [publishing.audit_views(warehouse, views)]

    updated_policies = (
        publishing.load_policies(warehouse)
        .revoking(_AUDITORS)
        .granting(_ANALYSTS, _INCOME_TAG)
    )
    publishing.set_policies(warehouse, updated_policies)
    if _ANALYSTS in views:
        publishing.publish_view(warehouse, _ANALYSTS, views[_ANALYSTS])
    audits.append(publishing.audit_views(warehouse, views))

    stricter_policies = (
        publishing.load_policies(warehouse)
        .dropping("analyst_core")
        .tagging("size_sqft", _INCOME_TAG)
    )
    publishing.set_policies(warehouse, stricter_policies)
    audits.append(publishing.audit_views(warehouse, views))
    phases = (
        audit.select(F.lit(phase).alias("phase"), "*")
        for phase, audit in enumerate(audits, start=1)
    )
    return functools.reduce(DataFrame.union, phases)


def scoped_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract of the curated table for each principal and return per-principal totals."""
    return publishing.write_extracts(
        create_curated_warehouse(spark, data_dir), Policies.read(spark, data_dir)
    )


def income_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the households whose income each principal can read under the combined row and column policies."""
    return audit_exposure(
        filter_known_household(read_staged_bills(spark, data_dir)),
        Policies.read(spark, data_dir),
    )
