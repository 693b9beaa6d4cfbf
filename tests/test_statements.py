"""Tests that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from wattpanel.limits import MAX_BROADCAST_BYTES
from wattpanel.queries.statements import get_sql_statements
from wattpanel.session import session_settings

STATEMENT_NAMES = sorted(get_sql_statements())

# Together, these queries cover every code path that depends on data size.
SIZE_DEPENDENT = [
    "baseline_leave_one_out",
    "bill_version_history",
    "csv_load_audit",
    "csv_strict_load",
    "dq_duplicate_bills",
    "dq_usage_outliers",
    "fills_vs_late_readings",
    "impute_all_usage_columns",
    "income_access_audit",
    "ingest_csv_to_staging",
    "merge_late_bills",
    "monthly_usage",
    "stream_baseline_fill",
    "stream_csv_to_staging",
]


@pytest.mark.parametrize("name", STATEMENT_NAMES)
def test_matches_duckdb_on_sample_data(run_query, name, sample_dir):
    assert_same_rows(run_query(name, sample_dir), run_duckdb_query(name, sample_dir))


@pytest.mark.parametrize("name", STATEMENT_NAMES)
def test_matches_duckdb_on_edge_cases(run_query, name, odd_dir):
    assert_same_rows(run_query(name, odd_dir), run_duckdb_query(name, odd_dir))


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_duckdb_with_large_table_strategies(
    run_query, name, odd_dir, as_if_huge
):
    assert_same_rows(run_query(name, odd_dir), run_duckdb_query(name, odd_dir))


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_duckdb_with_lookups_just_over_broadcast_limit(
    spark, run_query, name, odd_dir
):
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: 6000}):
        assert_same_rows(run_query(name, odd_dir), run_duckdb_query(name, odd_dir))
