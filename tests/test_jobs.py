"""End-to-end tests for the batch jobs, covering output tables and resuming after a failure."""

from __future__ import annotations

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    make_bill,
    list_data_files,
    make_df,
    run_duckdb_query,
    values,
)
from wattpanel.cli import main
from wattpanel.models.linear import PREDICTION
from wattpanel.operators.insights import layer_totals
from wattpanel.operators.staging import with_ingestion_ts
from wattpanel.plans import checks, imputation, layers, modelling, reports, workflow
from wattpanel.queries.common import (
    create_curated_warehouse,
    create_landing_folder,
    read_raw_bills,
    read_staged_bills,
)
from wattpanel.schema import BILL_COLUMNS
from wattpanel.sources import tables
from wattpanel.sources.warehouse import Table, Warehouse


def test_workflow_resumes_from_failed_step(spark, warehouse, sample_dir, monkeypatch):
    def impute_then_fail(target_warehouse):
        imputation.impute_with_medians(target_warehouse)
        raise Stop

    landing_dir = create_landing_folder(spark, sample_dir)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(workflow, "impute_with_medians", impute_then_fail)
        workflow.run_workflow(warehouse, landing_dir, "night_1")
    raw_files = list_data_files(warehouse.path(tables.RAW))

    resumed_steps = workflow.run_workflow(warehouse, landing_dir, "night_1")
    assert resumed_steps[0] == "impute_with_medians"
    assert list_data_files(warehouse.path(tables.RAW)) == raw_files
    assert workflow.run_workflow(warehouse, landing_dir, "night_1") == []

    staged = warehouse.read(tables.STAGING)
    curated = layers.read_curated(warehouse)
    assert_same_rows(
        layer_totals(staged, curated), run_duckdb_query("full_run_from_csv", sample_dir)
    )
    assert layers.read_curated(warehouse, layers.MODEL_RUN).count() == curated.count()
    quality = warehouse.read(tables.QUALITY_REPORT).first()
    metrics = warehouse.read(tables.MODEL_METRICS).first()
    assert (
        quality.n
        == warehouse.read(tables.IMPUTED_BASELINE).count()
        == warehouse.read(tables.IMPUTED_MODEL).count()
    )
    assert quality.n - quality.miss_lusage == metrics.n_train + metrics.n_test
    assert (
        warehouse.read(tables.report_table("model_errors"))
        .first()
        .median_absolute_error
        > 0
    )

    comparison = reports.compare_imputation(warehouse)
    assert not comparison.notes
    assert comparison.tables["prediction_sample"].count() == quality.n
    assert values(comparison.tables["prediction_summary"], "series") == [
        "lusage",
        PREDICTION,
    ]


def test_reports_include_notes_for_skipped_sections(spark, odd_dir):
    warehouse = create_curated_warehouse(spark, odd_dir)
    insights = reports.report_insights(warehouse)
    comparison = reports.compare_imputation(warehouse)
    assert "no linear model is stored" in insights.notes[0]
    assert "no model predictions are stored" in comparison.notes[0]
    assert_same_rows(
        insights.tables["monthly_usage"], run_duckdb_query("monthly_usage", odd_dir)
    )
    assert_same_rows(
        insights.tables["history_correlation"],
        run_duckdb_query("history_corr", odd_dir),
    )
    assert_same_rows(
        comparison.tables["imputed_by_month"],
        run_duckdb_query("imputed_by_month", odd_dir),
    )


def test_evaluation_reuses_stored_model_and_training_overwrites_it(spark, warehouse):
    def make_linear_bills(slope):
        return make_df(
            spark,
            [
                make_bill(lusage1=float(x), lusage=1 + slope * x, lusage2=None)
                for x in range(4)
            ],
        )

    eval_table = Table("later_bills")
    warehouse.replace(
        eval_table, make_linear_bills(3.0).selectExpr("*", "lusage + 1 AS metered")
    )
    modelling.train_linear_model(warehouse, make_linear_bills(2.0))
    errors = modelling.evaluate_model(
        warehouse, table=eval_table, label="metered"
    ).first()
    assert (errors.n, errors.mean_absolute_error) == (4, pytest.approx(2.5))

    previous_model = modelling.load_model(warehouse, modelling.LINEAR_MODEL)
    modelling.train_linear_model(warehouse, make_linear_bills(3.0))
    errors = modelling.evaluate_model(
        warehouse, table=eval_table, label="metered"
    ).first()
    assert (errors.mean_absolute_error, errors.explained_variance) == pytest.approx(
        (1, 1)
    )
    assert values(
        previous_model.score(make_linear_bills(0.0)), PREDICTION
    ) == pytest.approx([1, 3, 5, 7])


def test_passed_and_quarantined_rows_reconcile_with_raw_table(
    spark, warehouse, odd_dir
):
    raw = read_raw_bills(spark, odd_dir)
    failed = checks.quarantine_failed_bills(warehouse, raw)
    assert_same_rows(
        warehouse.read(tables.PASSED_ROWS).union(failed.drop("failed")), raw
    )


def test_sketch_imputation_preserves_known_readings(spark, warehouse, odd_dir):
    staged = read_staged_bills(spark, odd_dir)
    imputation.impute_with_sketches(warehouse, with_ingestion_ts(staged))
    imputed = warehouse.read(tables.IMPUTED_APPROX)
    assert imputed.where("lusage IS NOT NULL").count() == staged.count()
    known = staged.where("lusage IS NOT NULL")
    assert_same_rows(
        imputed.where("NOT was_imputed").select(*BILL_COLUMNS),
        known.select(*BILL_COLUMNS),
    )


def test_unfiltered_staging_can_be_imputed(spark, warehouse):
    bills = [
        make_bill(lusage=2.0),
        make_bill(lusage=float("nan")),
        make_bill(month=13, zipcode=None),
    ]
    layers.load_staging(warehouse, make_df(spark, bills), window=None)
    imputation.impute_with_medians(warehouse)
    assert values(layers.read_curated(warehouse), "lusage", "was_imputed") == [
        (2.0, False),
        (2.0, True),
    ]
    assert values(warehouse.read(tables.CURATED_QUARANTINE), "lusage", "lacking") == [
        (2.0, ["zipcode", "period_date"])
    ]


def test_command_line(spark, sample_dir, tmp_path, capsys):
    def run_cli(*args):
        window_args = ["--years", "2011", "--months", "6", "7"]
        main(
            [
                "--database",
                "by_command",
                "--location",
                str(tmp_path),
                *window_args,
                *args,
            ]
        )
        return capsys.readouterr().out

    run_cli("build", f"{sample_dir}/raw_usage.parquet")
    assert "miss_lusage" in run_cli("check")
    run_cli("impute", "baseline")
    assert "miss_delivered" in run_cli("drift", f"{sample_dir}/usage_feed.parquet")
    run_cli("merge", f"{sample_dir}/usage_feed.parquet")
    run_cli("compact")
    run_cli("panel")
    run_cli("start-history")
    run_cli("add-versions", f"{sample_dir}/usage_feed.parquet")
    assert "valid_from" in run_cli("as-of", "2011-08-01T00:00+00:00")
    run_cli("refresh")
    assert "staging_histogram" in run_cli("report", "explore")
    run_cli(
        "publish", sample_dir, "--reader", "group:analysts", "--view", "for_analysts"
    )
    run_cli("follow", "quality", f"{sample_dir}/usage_feed.*")
    assert set(values(spark.table("by_command.for_analysts"), "year", "month")) == {
        (2011, 6),
        (2011, 7),
    }
    assert Warehouse(spark, "by_command").read(tables.DELIVERY_QUALITY).count() > 0
