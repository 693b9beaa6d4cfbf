"""Tests that streaming output is independent of input order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import DenseRegressionModel
from tests.support import (
    Stop,
    make_arrow_table,
    assert_same_rows,
    make_bill,
    make_delivery,
    list_data_files,
    make_df,
    count_file_rows,
    run_duckdb_query,
    get_expected_staging,
    values,
)
from wattpanel.models.linear import PREDICTION
from wattpanel.plans import checks, layers, updates
from wattpanel.plans.modelling import train_ridge_model
from wattpanel.queries import streams
from wattpanel.queries.common import read_staged_bills
from wattpanel.schema import KEY_AND_PLACE
from wattpanel.sources import tables
from wattpanel.sources.inputs import read_input, stream_deliveries
from wattpanel.sources.warehouse import Warehouse
from wattpanel.streaming import deliveries
from wattpanel.streaming.uploads import stage_uploads


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(warehouse.location.removeprefix("file:")).glob(
        "_checkpoints/*/commits"
    )
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def assert_table_equals(warehouse, table, expected):
    assert_same_rows(warehouse.read(table).select(*expected.column_names), expected)
    assert (
        warehouse.spark.table(warehouse.full_name(table.name)).count()
        == expected.num_rows
    )


@pytest.fixture
def deliver(spark, warehouse, odd_dir, tmp_path):
    """Run a job on three batches of randomly ordered deliveries, with a restart that replays the second."""

    def run(job):
        feed = pq.read_table(f"{odd_dir}/usage_feed.parquet")
        permutation = random.Random(0).sample(range(len(feed)), len(feed))
        for batch_id in range(3):
            pq.write_table(
                feed.take(permutation[batch_id::3]),
                tmp_path / f"part{batch_id}.parquet",
            )
            if batch_id > 0:
                job(
                    warehouse,
                    stream_deliveries(spark, str(tmp_path), bytes_per_batch=1),
                ).awaitTermination()
            if batch_id == 1:
                delete_last_commit(warehouse)

    return run


@pytest.fixture(scope="module")
def scored(odd_dir):
    """Return the staged deliveries with predictions from the brute-force reference model."""
    bills = run_duckdb_query("stream_baseline_fill", odd_dir).to_pandas()
    sent_times = pq.read_table(
        f"{odd_dir}/usage_feed.parquet", columns=["delivery_id", "sent_at"]
    ).to_pandas()
    bills = bills.merge(sent_times.drop_duplicates())
    return bills.assign(
        **{
            PREDICTION: DenseRegressionModel(get_expected_staging(odd_dir)).predict(
                bills
            )
        }
    )


def test_quality_monitor(warehouse, deliver, odd_dir):
    deliver(deliveries.monitor_quality)
    assert_table_equals(
        warehouse,
        tables.DELIVERY_QUALITY,
        run_duckdb_query("stream_dq_monitor", odd_dir),
    )


def test_latest_bills_and_usage_report(warehouse, deliver, odd_dir):
    deliver(deliveries.keep_latest_bills)
    assert_table_equals(
        warehouse, tables.LATEST_BILLS, run_duckdb_query("stream_latest_bills", odd_dir)
    )
    assert_table_equals(
        warehouse,
        tables.LATEST_USAGE,
        run_duckdb_query("stream_monthly_usage", odd_dir),
    )


def test_median_imputation(spark, warehouse, deliver, odd_dir):
    deliver(
        lambda target, feed_df: deliveries.fill_from_medians(
            target, feed_df, read_staged_bills(spark, odd_dir)
        )
    )
    assert_table_equals(
        warehouse,
        tables.DELIVERIES_BASELINE,
        run_duckdb_query("stream_baseline_fill", odd_dir),
    )


def test_restart_after_merge_reuses_original_medians(spark, warehouse, tmp_path):
    layers.load_staging(warehouse, make_df(spark, [make_bill(lusage=5.0)]))
    for delivery_id in (1, 2):
        pq.write_table(
            make_arrow_table("usage_feed", [make_delivery(delivery_id, 0, hh_id="H2")]),
            tmp_path / f"{delivery_id}.parquet",
        )
        feed_df = stream_deliveries(spark, str(tmp_path))
        deliveries.fill_from_medians(
            warehouse, feed_df, layers.read_staging(warehouse)
        ).awaitTermination()
        updates.merge_deliveries(
            warehouse, make_df(spark, [make_delivery(9, 0, lusage=7.0)], "usage_feed")
        )
    assert values(warehouse.read(tables.DELIVERIES_BASELINE), "lusage") == [5.0, 5.0]


def test_model_imputation(spark, warehouse, deliver, odd_dir, scored):
    expected = scored[["delivery_id", *KEY_AND_PLACE, PREDICTION]].assign(
        lusage=scored.lusage.mask(scored.was_imputed, scored[PREDICTION]),
        was_imputed=scored.was_imputed,
        impute_strategy=scored.was_imputed.map(
            {True: "ridge_linear_model", False: None}
        ),
    )
    assert_same_rows(streams.stream_model_fill(spark, odd_dir), expected, 1e-7)
    train_ridge_model(warehouse, read_staged_bills(spark, odd_dir))
    deliver(deliveries.fill_from_saved_model)
    assert_same_rows(
        warehouse.read(tables.DELIVERIES_MODEL).select(*expected.columns),
        expected,
        1e-7,
    )


def test_model_monitor(spark, warehouse, deliver, odd_dir, scored):
    observed = scored[~scored.was_imputed]
    errors = pd.DataFrame(
        {
            "sent_month": [
                sent_at.date().replace(day=1) for sent_at in observed.sent_at
            ],
            "unseen": ~observed.zipcode.isin(
                get_expected_staging(odd_dir).dropna(subset="lusage").zipcode
            ),
            "error": observed.lusage - observed[PREDICTION],
        }
    )
    expected = errors.groupby("sent_month", as_index=False).agg(
        n=("error", "size"),
        n_unseen=("unseen", "sum"),
        mae=("error", lambda e: e.abs().mean()),
        bias=("error", "mean"),
    )
    assert_same_rows(streams.stream_model_error(spark, odd_dir), expected, 1e-7)
    train_ridge_model(warehouse, read_staged_bills(spark, odd_dir))
    deliver(deliveries.monitor_model)
    assert_same_rows(warehouse.read(tables.DELIVERY_ERRORS), expected, 1e-7)


def test_correction_lowers_max_usage_after_batch_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        deliveries.keep_latest_bills(
            warehouse, stream_deliveries(spark, str(tmp_path))
        ).awaitTermination()

    def fail(_):
        raise Stop

    pq.write_table(
        make_arrow_table("usage_feed", [make_delivery(1, 0, lusage=13.0)]),
        tmp_path / "first.parquet",
    )
    run_stream()
    pq.write_table(
        make_arrow_table("usage_feed", [make_delivery(2, 1, lusage=6.0)]),
        tmp_path / "second.parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(deliveries, "readings_by_period", fail)
        run_stream()
    run_stream()
    assert values(warehouse.read(tables.LATEST_USAGE), "n", "max_lusage") == [(1, 6.0)]
    assert values(warehouse.read(tables.LATEST_BILLS), "delivery_id", "n_versions") == [
        (2, 2)
    ]


def test_small_batch_does_not_rewrite_existing_files(spark, warehouse, tmp_path):
    file_sets = []
    for batch_id, delivery_ids in enumerate([range(500), range(500, 510)]):
        bills = [
            make_delivery(i, batch_id, hh_id=f"H{i % 505}", month=4 + i % 5)
            for i in delivery_ids
        ]
        pq.write_table(
            make_arrow_table("usage_feed", bills), tmp_path / f"{batch_id}.parquet"
        )
        deliveries.keep_latest_bills(
            warehouse, stream_deliveries(spark, str(tmp_path))
        ).awaitTermination()
        file_sets.append(list_data_files(warehouse.path(tables.LATEST_BILLS)))
    assert (
        file_sets[0] < file_sets[1]
        and count_file_rows(file_sets[1] - file_sets[0]) == 10
    )
    assert values(warehouse.read(tables.LATEST_USAGE), "n") == [101] * 5


def test_uploaded_files_are_staged_exactly_once(spark, warehouse, odd_dir, tmp_path):
    uploads = pq.read_table(f"{odd_dir}/usage_files.parquet").to_pylist()
    landing_dir = tmp_path / "office [2]"
    landing_dir.mkdir()
    for run_index in (0, 1):
        for upload in uploads[run_index::2]:
            file = landing_dir / f"upload-{upload['file_id']}.csv"
            file.write_bytes(upload["csv_text"].encode())
            if run_index == 1:
                os.utime(file, (10**9, 10**9))
        stage_uploads(warehouse, str(tmp_path), files_per_batch=4).awaitTermination()
        if run_index == 0:
            delete_last_commit(warehouse)

    expected = run_duckdb_query("stream_csv_to_staging", odd_dir)
    assert_table_equals(warehouse, tables.STREAMED_STAGING, expected)
    assert_table_equals(
        warehouse,
        tables.STREAMED_QUARANTINE,
        run_duckdb_query("csv_rejected_records", odd_dir),
    )
    assert checks.check_staging(warehouse).first().n == expected.num_rows
    with pytest.raises(ValueError, match="another kind of job maintains it"):
        layers.load_staging(warehouse, make_df(spark, [make_bill()]))


def test_duplicate_deliveries_are_partially_deduplicated_before_shuffle(
    spark, warehouse, tmp_path
):
    pq.write_table(
        make_arrow_table(
            "usage_feed", [make_delivery(1, 0)] * 30_000 + [make_delivery(2, 0)]
        ),
        tmp_path / "flood.parquet",
    )
    query = deliveries.monitor_quality(
        warehouse, stream_deliveries(spark, str(tmp_path))
    )
    query.awaitTermination()
    (dedupe_operator,) = (
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert values(warehouse.read(tables.DELIVERY_QUALITY), "n") == [2]


def test_feed_can_be_read_from_directory(spark, odd_dir, tmp_path):
    read_input(spark, odd_dir, "usage_feed").repartition(3).write.parquet(
        str(tmp_path / "usage_feed.parquet")
    )
    assert_same_rows(
        streams.stream_dq_monitor(spark, str(tmp_path)),
        run_duckdb_query("stream_dq_monitor", odd_dir),
    )


def test_stream_with_processing_time_trigger_keeps_running(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    query = deliveries.monitor_quality(
        warehouse, stream_deliveries(spark, str(tmp_path)), every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            pq.write_table(
                make_arrow_table("usage_feed", [make_delivery(count, 0)]),
                tmp_path / "_writing",
            )
            (tmp_path / "_writing").rename(tmp_path / f"{count}.parquet")
            query.processAllAvailable()
            assert values(
                spark.table(warehouse.full_name(tables.DELIVERY_QUALITY.name)), "n"
            ) == [count]
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
