"""Scalability tests: scan pruning, broadcast size limits, skew handling and safe task retries."""

from __future__ import annotations

import re
from contextlib import ExitStack

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_physical_plan, values
from wattpanel.limits import MAX_BROADCAST_BYTES, MAX_SORTED_VALUES
from wattpanel.operators import quantiles
from wattpanel.operators.access import Policies
from wattpanel.operators.baseline import fill_usage
from wattpanel.operators.quality import run_checks
from wattpanel.plans.layers import load_raw, read_curated
from wattpanel.plans.publishing import write_extracts
from wattpanel.queries import insights
from wattpanel.queries.common import (
    create_curated_warehouse,
    read_raw_bills,
    read_staged_bills,
)
from wattpanel.session import default_settings, session_settings, create_local_dataframe
from wattpanel.sources.inputs import SCHEMAS
from wattpanel.sources.scratch import measure
from wattpanel.sources.tables import EXTRACTS, RAW
from wattpanel.sources.warehouse import MAX_OPEN_FILES


def fail_first_attempt(df):
    """Return the same rows, making each task's first attempt fail after it emits all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def capture_extract_write_plan(warehouse, policies, monkeypatch):
    """Write the extracts and return the physical plan of the write, including any sort Spark adds."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if path == warehouse.path(EXTRACTS):
            explain_sql = f"EXPLAIN INSERT INTO {warehouse.full_name(EXTRACTS.name)} SELECT * FROM {{rows}}"
            plans.append(warehouse.spark.sql(explain_sql, rows=writer._df).first()[0])
        original_write(writer, path, **options)

    warehouse.create(EXTRACTS)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    write_extracts(warehouse, policies)
    return plans[0]


def test_scan_pushes_down_study_window_and_prunes_columns(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(insights.monthly_usage(spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"raw_usage.*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    ).groups()
    assert "In(year, [2010,2011])" in pushed_filters
    assert "GreaterThanOrEqual(month,4)" in pushed_filters
    assert re.findall(r"(\w+):", read_schema) == [
        "hh_id",
        "year",
        "month",
        "zipcode",
        "mozip",
        "lusage",
    ]


def test_quality_checks_use_single_scan(spark, sample_dir):
    assert (
        get_physical_plan(run_checks(read_staged_bills(spark, sample_dir))).count(
            "FileScan"
        )
        == 1
    )


def test_small_median_lookup_avoids_shuffle(spark, sample_dir):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        fill_usage(read_staged_bills(spark, sample_dir))
    )


def test_large_median_lookup_shuffles_only_rows_with_missing_usage(
    spark, sample_dir, as_if_huge
):
    plan = get_physical_plan(fill_usage(read_staged_bills(spark, sample_dir)))
    assert "Broadcast" not in plan
    assert plan.index("Union") < plan.index("SortMergeJoin")


def test_string_length_counts_toward_broadcast_limit(spark):
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: 10_000}):
        assert measure(spark.range(10).selectExpr("repeat('x', 10) AS key")).is_small
        assert not measure(
            spark.range(10).selectExpr("repeat('x', 5000) AS key")
        ).is_small


def test_keys_over_broadcast_limit_still_prefilter_before_shuffle(spark):
    df = spark.range(20_000).selectExpr("int(id) AS number", "string(id % 7) AS name")
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: 8000}):
        lookup_keys = measure(
            df.where("number % 100 = 0").selectExpr("bigint(number) AS number", "name")
        )
        assert not lookup_keys.is_small
        assert lookup_keys.where("number < 1000").is_small
        candidates_df = lookup_keys.prefilter(df, ["number", "name"])
        assert "SortMergeJoin" not in get_physical_plan(candidates_df)
        assert candidates_df.count() < 1200
        assert values(
            lookup_keys.select_from(df, ["number", "name"]), "number"
        ) == list(range(0, 20_000, 100))


@pytest.mark.parametrize(
    ("hot_value", "median"),
    [("6.5D", 6.5), ("6.5D + id * 1e-12D", 6.5 + 149_998.5e-12)],
)
def test_median_of_skewed_key_respects_sort_limit(
    spark, monkeypatch, hot_value, median
):
    captured_dfs = []
    original_inside = quantiles._inside

    def spy_inside(*args):
        captured_dfs.append(original_inside(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(quantiles, "_inside", spy_inside)
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 100 + 1) AS key", f"{hot_value} AS amount"
    )
    with session_settings(spark, {MAX_SORTED_VALUES.key: 5000}):
        actual = values(quantiles.medians(df, ["key"], "amount").where("key = 0"))
    assert actual == [(0, 100_000, pytest.approx(median, abs=1e-14))]
    assert captured_dfs[-1].where("key = 0").count() <= 5000


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(
    spark, warehouse, odd_dir
):
    raw_df = read_raw_bills(spark, odd_dir)
    measured = measure(fail_first_attempt(raw_df), n="count(*)")
    assert (
        measured.metrics["n"]
        == measured.rows.count()
        == load_raw(warehouse, fail_first_attempt(raw_df))
        == raw_df.count()
    )
    assert_same_rows(warehouse.read(RAW).select(*raw_df.columns), raw_df)


def test_extracts_for_few_principals_avoid_sort_and_shuffle(
    spark, sample_dir, monkeypatch
):
    plan = capture_extract_write_plan(
        create_curated_warehouse(spark, sample_dir),
        Policies.read(spark, sample_dir),
        monkeypatch,
    )
    assert "WriteFiles" in plan
    assert not re.search("Sort|Exchange hashpartitioning", plan)


def test_extracts_for_many_principals_are_rebalanced_across_tasks(
    spark, sample_dir, monkeypatch
):
    warehouse = create_curated_warehouse(spark, sample_dir)
    base_policies = Policies.read(spark, sample_dir)
    grantees = [f"reader{i:03}" for i in range(MAX_OPEN_FILES + 8)]
    row_policies_df = create_local_dataframe(
        spark, [("shared", grantees, ["Z001"])], SCHEMAS["row_policies"]
    )
    plan = capture_extract_write_plan(
        warehouse,
        Policies(row_policies_df, base_policies.column_tags, base_policies.tag_grants),
        monkeypatch,
    )
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    expected_count = read_curated(warehouse).where("zipcode = 'Z001'").count()
    assert values(warehouse.read(EXTRACTS).groupBy("grantee").count()) == [
        (grantee, expected_count) for grantee in grantees
    ]


def test_default_settings_persist_until_last_exit_and_respect_session_overrides(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_scope:
        first_scope.enter_context(default_settings(spark, {key: 5}))
        with default_settings(spark, {key: 5}):
            first_scope.close()
            assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
    with session_settings(spark, {key: 7}), default_settings(spark, {key: 5}):
        assert spark.conf.get(key) == "7"
