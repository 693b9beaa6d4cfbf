"""Publish curated bills as per-principal views or extracts.

Neither restricts access to the curated table itself. Grant each principal access to its own view or folder only.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import any_of
from wattpanel.operators.access import (
    Policies,
    totals_by_grantee,
    apply_access_policies,
)
from wattpanel.plans.layers import BASELINE_RUN, read_curated
from wattpanel.schema import CURATED_SCHEMA, INCOME_FLAGS
from wattpanel.session import run_in_parallel, create_local_dataframe
from wattpanel.sources import folders
from wattpanel.sources.scratch import materialize, measure
from wattpanel.sources.tables import (
    COLUMN_TAGS,
    CURATED,
    EXTRACTS,
    READER_RIGHTS,
    ROW_POLICIES,
    TAG_GRANTS,
)
from wattpanel.sources.warehouse import MAX_OPEN_FILES, Warehouse, quote_sql_string

_POLICY_TABLES = (ROW_POLICIES, COLUMN_TAGS, TAG_GRANTS)


def set_policies(warehouse: Warehouse, policies: Policies) -> None:
    """Activate access policies for all published views at once, without modifying the views or the curated rows.

    ``policies`` may be derived from ``load_policies``. If the job is interrupted, views may be overly restrictive,
    but never expose more than the old or the new policies allow.
    """
    policy_dfs = policies.row_policies, policies.column_tags, policies.tag_grants
    snapshots = run_in_parallel(
        warehouse.spark, *(functools.partial(materialize, df) for df in policy_dfs)
    )
    writes = [
        *zip(_POLICY_TABLES, snapshots),
        (READER_RIGHTS, Policies(*snapshots).reader_rights(CURATED_SCHEMA.names)),
    ]
    run_in_parallel(
        warehouse.spark,
        *(functools.partial(warehouse.replace, *args) for args in writes),
    )


def load_policies(warehouse: Warehouse) -> Policies:
    """Load the active access policies."""
    return Policies(*map(warehouse.read, _POLICY_TABLES))


def publish_view(
    warehouse: Warehouse, grantee: str, view: str, run: str = BASELINE_RUN
) -> DataFrame:
    """Create or replace a curated view filtered to the grantee's zipcodes, with restricted columns masked as null.

    Permissions are resolved at query time, so the view reflects later changes to the curated rows and the policies.
    """
    columns = (
        f"if(array_contains(hidden, '{name}'), NULL, bill.{name}) AS {name}"
        for name in CURATED_SCHEMA.names
    )
    warehouse.create(CURATED)
    warehouse.create(READER_RIGHTS.holding(warehouse.read(READER_RIGHTS)))
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {warehouse.full_name(view)} AS
        SELECT {", ".join(columns)}
        FROM {warehouse.full_name(CURATED.name)} bill
        JOIN {warehouse.full_name(READER_RIGHTS.name)} rights
            ON rights.zipcode = bill.zipcode AND rights.grantee = {quote_sql_string(grantee)}
        WHERE bill.run = {quote_sql_string(run)}
        """)
    return warehouse.spark.table(warehouse.full_name(view))


def publish_views(warehouse: Warehouse, run: str = BASELINE_RUN) -> dict[str, str]:
    """Publish a view for each principal with an active row policy and return the view names keyed by principal."""
    grantee_views = (
        load_policies(warehouse)
        .grantees()
        .select("grantee", F.concat(F.lit("usage_of_"), _safe_name()))
    )
    views = dict(grantee_views.collect())
    for grantee, view in views.items():
        publish_view(warehouse, grantee, view, run)
    return views


def audit_views(warehouse: Warehouse, views: Mapping[str, str]) -> DataFrame:
    """Count the rows currently in each principal's view: in total, with an income band, and with a floor area."""
    has_income = any_of(map(F.isnotnull, INCOME_FLAGS))
    count_exprs = [F.count("*"), F.count_if(has_income), F.count("size_sqft")]
    view_dfs = {
        grantee: warehouse.spark.table(warehouse.full_name(view))
        for grantee, view in views.items()
    }
    counts = [
        (grantee, *df.agg(*count_exprs).first()) for grantee, df in view_dfs.items()
    ]
    return create_local_dataframe(
        warehouse.spark,
        counts,
        "grantee string, n bigint, n_income bigint, n_size bigint",
    )


def write_extracts(
    warehouse: Warehouse, policies: Policies, run: str = BASELINE_RUN
) -> DataFrame:
    """Overwrite all extracts in a single write, partitioned by principal, and return totals for each principal.

    Each row fans out to one copy per principal, so tasks must not buffer their output. With few principals, rows are
    written directly to their files. With many, they are first rebalanced into evenly sized partitions.
    """
    curated = read_curated(warehouse, run)
    principals = measure(
        policies.grantees().withColumn("principal", _safe_name()), n="count(*)"
    )
    extracts = apply_access_policies(curated, policies).join(
        principals.join_side(), "grantee"
    )
    if principals.metrics["n"] >= MAX_OPEN_FILES:
        extracts = extracts.hint("rebalance", "principal")
    warehouse.replace(EXTRACTS, extracts)
    for (principal,) in principals.rows.select("principal").toLocalIterator():
        folders.create(
            warehouse.spark, f"{warehouse.path(EXTRACTS)}/principal={principal}"
        )
    return totals_by_grantee(curated, policies)


def _safe_name() -> Column:
    """Build a readable, filesystem-safe grantee name. The hash suffix disambiguates names that differ only in case."""
    return F.expr(
        "concat(left(regexp_replace(grantee, '[^A-Za-z0-9]+', '_'), 64), '_', left(sha2(grantee, 256), 16))"
    )
