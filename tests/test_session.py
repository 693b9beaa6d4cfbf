"""Tests for the SparkSession helpers."""

from __future__ import annotations

import threading

import pytest

from tests.support import Stop, values
from wattpanel.session import (
    cached,
    run_in_parallel,
    session_settings,
    create_local_dataframe,
)


def test_parallel_actions_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_job_group():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setJobGroup(
        "nightly", "so that cancelling it cancels all its parts"
    )
    assert run_in_parallel(spark, get_job_group, get_job_group) == [
        "nightly",
        "nightly",
    ]


def test_failed_action_does_not_cancel_other_actions(spark):
    results = []

    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_in_parallel(spark, fail, lambda: results.append(spark.range(3).count()))
    assert results == [3]


def test_settings_are_restored_and_cache_is_released_on_failure(spark):
    df = spark.range(3)
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.wattpanel.example": "on"}
    with pytest.raises(Stop), session_settings(spark, overrides), cached(df):
        assert df.is_cached
        raise Stop
    assert not df.is_cached
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, [0.5])]])
def test_local_dataframe_uses_declared_schema(spark, rows):
    df = create_local_dataframe(spark, rows, "number int, factors array<double>")
    assert df.dtypes == [("number", "int"), ("factors", "array<double>")]
    assert values(df) == rows
