"""Tests for merging late-arriving bills and refreshing the curated table, including reruns and failure recovery."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    make_bill,
    make_delivery,
    list_data_files,
    make_df,
    count_file_rows,
    get_physical_plan,
    values,
)
from wattpanel.limits import MAX_BROADCAST_BYTES, MAX_CHANGE_BYTES, MAX_CHANGE_SETS
from wattpanel.plans import history, layers
from wattpanel.plans.imputation import impute_with_medians
from wattpanel.plans.updates import merge_deliveries, refresh_curated
from wattpanel.schema import StudyWindow
from wattpanel.session import session_settings
from wattpanel.sources.tables import IMPUTED_BASELINE, STAGING
from wattpanel.sources.versions import TableVersion

APRIL, MAY, JUNE = (dt.date(2010, month, 1) for month in (4, 5, 6))


@pytest.fixture
def loaded(spark, warehouse):
    bills = [
        make_bill(lusage=1.0),
        make_bill(lusage=1.0),
        make_bill(hh_id=None, lusage=2.0),
        make_bill(month=5),
        make_bill(month=6, lusage=3.0),
    ]
    layers.load_staging(warehouse, make_df(spark, bills))
    return warehouse


def merge(warehouse, *deliveries):
    return merge_deliveries(
        warehouse, make_df(warehouse.spark, deliveries, "usage_feed")
    )


def read_april_rows(warehouse):
    return values(
        warehouse.read(STAGING).where("month = 4"), "hh_id", "lusage", "action"
    )


def test_merge_is_idempotent_and_writes_only_changed_rows(loaded):
    deliveries = [
        make_delivery(1, 5, lusage=7.0),
        make_delivery(2, 5, hh_id="H2", lusage=8.0),
        make_delivery(3, 5, hh_id=None),
    ]
    files_before = list_data_files(loaded.path(STAGING))
    assert merge(loaded, *deliveries) == [APRIL]
    assert read_april_rows(loaded) == [
        (None, 2.0, None),
        ("H1", 7.0, "updated"),
        ("H2", 8.0, "inserted"),
    ]
    files_after = list_data_files(loaded.path(STAGING))
    assert (
        files_before < files_after and count_file_rows(files_after - files_before) == 2
    )

    assert merge(loaded, *deliveries) == []
    assert list_data_files(loaded.location) == files_after


def test_merge_ignores_late_arriving_older_version(loaded):
    merge(
        loaded,
        make_delivery(1, 5, lusage=7.0),
        make_delivery(2, 5, hh_id="H2", lusage=8.0),
    )
    merge(loaded, make_delivery(3, 4, lusage=0.5), make_delivery(4, 5, hh_id="H2"))
    assert read_april_rows(loaded) == [
        (None, 2.0, None),
        ("H1", 7.0, "updated"),
        ("H2", None, "inserted"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, {MAX_CHANGE_SETS.key: 1}, {MAX_CHANGE_BYTES.key: 0}]
)
def test_compaction_preserves_rows_for_warehouse_and_sql_reads(spark, loaded, settings):
    base_paths = {loaded.path(STAGING)}
    with session_settings(spark, settings):
        for i in range(1, 6):
            merge(loaded, make_delivery(i, i, hh_id=f"H{i % 3}", lusage=float(i)))
            assert_same_rows(
                spark.table(loaded.full_name(STAGING.name)), loaded.read(STAGING)
            )
            base_paths.add(loaded.path(STAGING))
    assert len(base_paths) == (2 if MAX_CHANGE_BYTES.key in settings else 1)
    expected = [
        (None, 2.0, None),
        ("H0", 3.0, "inserted"),
        ("H1", 4.0, "updated"),
        ("H2", 5.0, "inserted"),
    ]
    assert read_april_rows(loaded) == expected
    assert sum("_changes" in file for file in loaded.read(STAGING).inputFiles()) <= (
        1 if settings else 5
    )

    layers.load_staging(loaded, make_df(spark, [make_bill(lusage=9.0)]))
    assert read_april_rows(loaded) == [("H1", 9.0, None)]


@pytest.mark.parametrize(
    "job",
    [
        lambda warehouse: merge(warehouse, make_delivery(2, 6, lusage=9.0)),
        lambda warehouse: warehouse.compact(STAGING),
    ],
)
def test_interrupted_write_is_not_visible_and_loses_no_data(loaded, monkeypatch, job):
    def delete_new_file_and_fail(*_):
        (list_data_files(loaded.location) - files_before).pop().unlink()
        raise Stop

    impute_with_medians(loaded)
    merge(loaded, make_delivery(1, 5, lusage=7.0))
    files_before = list_data_files(loaded.location)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(TableVersion, "commit", delete_new_file_and_fail)
        job(loaded)
    assert read_april_rows(loaded) == [(None, 2.0, None), ("H1", 7.0, "updated")]
    refresh_curated(loaded)
    assert values(layers.read_curated(loaded), "period_date") == [APRIL, MAY, JUNE]

    job(loaded)
    merge(loaded, make_delivery(2, 6, lusage=9.0))
    merge(loaded)
    assert read_april_rows(loaded) == [(None, 2.0, None), ("H1", 9.0, "updated")]


def test_changes_over_broadcast_limit_do_not_rewrite_or_shuffle_unchanged_rows(
    spark, loaded
):
    deliveries = [make_delivery(i, 5, hh_id=f"H{i}", lusage=7.0) for i in range(1, 100)]
    base_path = loaded.path(STAGING)
    limits = {
        MAX_BROADCAST_BYTES.key: 160,
        MAX_CHANGE_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, limits):
        merge(loaded, *deliveries)
        assert loaded.path(STAGING) == base_path
        staged_df = loaded.read(STAGING)
        joins = [
            line
            for line in get_physical_plan(staged_df).splitlines()
            if "BroadcastHashJoin" in line
        ]
        assert any("LeftSemi" in join for join in joins) and any(
            "LeftAnti" in join for join in joins
        )
        assert staged_df.count() == len(deliveries) + 3
        assert_same_rows(spark.table(loaded.full_name(STAGING.name)), staged_df)


def test_refresh_updates_imputed_values_in_months_without_deliveries(loaded):
    impute_with_medians(loaded)
    assert values(layers.read_curated(loaded).where("month = 5"), "lusage") == [1.5]

    merge(loaded, make_delivery(1, 5, lusage=7.0))
    assert refresh_curated(loaded) == [APRIL, MAY]
    assert values(layers.read_curated(loaded), "period_date", "lusage") == [
        (APRIL, 7.0),
        (MAY, 3.0),
        (JUNE, 3.0),
    ]
    assert values(loaded.read(IMPUTED_BASELINE), "lusage") == [2.0, 3.0, 3.0, 7.0]

    files_before = list_data_files(loaded.location)
    assert refresh_curated(loaded) == []
    assert list_data_files(loaded.location) == files_before


def test_refresh_detects_correction_to_non_usage_column(loaded):
    impute_with_medians(loaded)
    merge(loaded, make_delivery(1, 5, month=6, lusage=3.0, owner=True))
    assert refresh_curated(loaded) == [JUNE]
    assert values(layers.read_curated(loaded).where("month = 6"), "owner") == [True]


def test_refresh_populates_empty_table_and_drops_months_removed_from_staging(
    spark, warehouse
):
    layers.build_layers(
        warehouse,
        make_df(spark, [make_bill(lusage=1.0), make_bill(month=5, lusage=2.0)]),
    )
    assert refresh_curated(warehouse) == [APRIL, MAY]
    layers.rebuild_staging(warehouse, StudyWindow(first_month=5))
    refresh_curated(warehouse)
    assert values(layers.read_curated(warehouse), "period_date") == [MAY]


def test_history_inserts_late_versions_in_order_without_duplicates(spark, warehouse):
    def add_deliveries(*deliveries):
        history.add_versions(warehouse, make_df(spark, deliveries, "usage_feed"))

    late_deliveries = [make_delivery(3, 4, lusage=4.0), make_delivery(4, 4, lusage=4.5)]
    history.initialize_history(warehouse, make_df(spark, [make_bill(lusage=1.0)] * 2))
    add_deliveries(make_delivery(1, 2, lusage=2.0), make_delivery(2, 6, lusage=6.0))
    add_deliveries(*late_deliveries, *late_deliveries)
    files_before = list_data_files(warehouse.location)
    add_deliveries(*late_deliveries)
    assert list_data_files(warehouse.location) == files_before
    assert values(history.read_history(warehouse), "version", "lusage")[2:] == [
        (1, 2.0),
        (2, 4.0),
        (3, 4.5),
        (4, 6.0),
    ]
    usage_by_day = {
        day: values(
            history.read_bills_as_of(warehouse, make_delivery(0, day)["sent_at"]),
            "lusage",
        )
        for day in (1, 4, 9)
    }
    assert usage_by_day == {1: [1.0, 1.0], 4: [4.5], 9: [6.0]}
