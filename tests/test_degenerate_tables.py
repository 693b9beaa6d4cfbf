"""Tests that queries handle degenerate tables without failing: no rows, no readings, or a constant value."""

from __future__ import annotations

import math

import pytest

from tests.support import (
    assert_same_rows,
    make_bill,
    make_delivery,
    run_duckdb_query,
    values,
    write_tables,
)
from wattpanel.models.linear import PREDICTION
from wattpanel.queries import imputation, insights, modelling, streams

# Expected row counts on empty input for queries with no reference SQL. Queries that return no rows are omitted.
EMPTY_INPUT_ROW_COUNTS = {
    "feature_group_ablation": 4,
    "imputer_holdout_compare": 2,
    "insights_report": 2,
    "linreg_evaluate": 1,
    "predicted_vs_actual": 2,
    "ridge_alpha_search": 5,
    "ridge_holdout_metrics": 1,
    "trait_effects": 15,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def unread_dir(tmp_path_factory):
    bills = [
        make_bill(lusage1=5.0),
        make_bill(hh_id=None, lusage=math.nan),
        make_bill(month=5, mozip="M2", lusage=-math.inf),
    ]
    return write_tables(
        tmp_path_factory.mktemp("unread"),
        raw_usage=bills,
        usage_feed=[make_delivery(1, 0, lusage=6.0)],
    )


@pytest.fixture(scope="module")
def constant_dir(tmp_path_factory):
    bills = [
        make_bill(hh_id=f"H{k}", lusage=6.1, lusage1=0.1, lusage2=k / 3)
        for k in range(7)
    ]
    return write_tables(
        tmp_path_factory.mktemp("constant"), raw_usage=[*bills, make_bill()]
    )


@pytest.mark.parametrize(
    "name", ["impute_baseline", "impute_levels", "fallback_medians", "eda_report"]
)
def test_all_readings_missing(run_query, name, unread_dir):
    assert_same_rows(run_query(name, unread_dir), run_duckdb_query(name, unread_dir))


def test_models_without_readings_predict_null(spark, unread_dir):
    imputed = imputation.impute_model(spark, unread_dir)
    assert (
        values(imputed, "lusage", PREDICTION, "was_imputed") == [(None, None, True)] * 3
    )
    assert (
        values(
            imputation.impute_panel_effects(spark, unread_dir), "n_household", "fill"
        )
        == [(0, None)] * 3
    )
    assert (
        values(
            modelling.feature_vectors(spark, unread_dir), "numbers", "n_slots", "active"
        )
        == [([], 0, [])] * 3
    )
    assert values(
        streams.stream_model_error(spark, unread_dir), "n", "n_unseen", "mae"
    ) == [(1, 1, None)]


@pytest.mark.parametrize(
    "name",
    ["history_corr", "scatter_density", "imputation_compare_report", "usage_describe"],
)
def test_constant_usage(run_query, name, constant_dir):
    assert_same_rows(
        run_query(name, constant_dir), run_duckdb_query(name, constant_dir)
    )


def test_constant_usage_has_null_r2_and_explained_variance(spark, constant_dir):
    zero = pytest.approx(0, abs=1e-9)
    assert values(modelling.linreg_evaluate(spark, constant_dir)) == [
        (7, zero, zero, zero, None, None)
    ]
    assert set(values(insights.usage_percentiles(spark, constant_dir), "value")) == {
        6.1
    }
