"""Tests for exact quantiles and global row numbering, validated against NumPy and Python sorting."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import values
from wattpanel.limits import MAX_SORTED_VALUES
from wattpanel.operators.numbering import with_duplicate_index, with_row_number
from wattpanel.operators.quantiles import (
    column_medians,
    medians,
    order_statistics,
    quantiles,
)
from wattpanel.session import session_settings, create_local_dataframe

PROBABILITIES = {"low": 0.0, "q1": 0.25, "middle": 0.5, "p90": 0.9, "high": 1.0}


def make_grouped_df(spark, groups):
    rows = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    return create_local_dataframe(spark, rows, "key string, amount double").repartition(
        5
    )


@pytest.mark.parametrize("limit", [3, MAX_SORTED_VALUES.default])
def test_quantiles_match_numpy_on_edge_cases(spark, limit):
    rng = random.Random(0)
    groups = {
        "single": [4.0],
        "even": [1.0, 2.0, 3.0, 4.0],
        "constant": [6.1] * 500,
        "mostly constant": [6.1] * 500 + [rng.gauss(6.1, 1e-3) for _ in range(400)],
        "signs": [-0.0, 0.0, -1e-9, 1e-9, *(rng.gauss(0, 3) for _ in range(200))],
        "neighbours": [1 + step * 2.0**-52 for step in range(50)],
        "huge": [rng.uniform(-1, 1) * 1e300 for _ in range(99)],
    }
    with session_settings(spark, {MAX_SORTED_VALUES.key: limit}):
        actual = values(
            quantiles(
                make_grouped_df(spark, groups), ["key"], "amount", **PROBABILITIES
            )
        )
    assert len(actual) == len(groups)
    for key, n, *results in actual:
        assert n == len(groups[key])
        np.testing.assert_allclose(
            results, np.quantile(groups[key], list(PROBABILITIES.values())), rtol=1e-13
        )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=20, max_size=60))
def test_order_statistics_match_sorted_values(spark, numbers):
    ranks = {"third": F.lit(2), "half": F.expr("n DIV 2"), "beyond": F.col("n")}
    with session_settings(spark, {MAX_SORTED_VALUES.key: 8}):
        actual = values(
            order_statistics(
                make_grouped_df(spark, {"all": numbers}), [], "amount", **ranks
            )
        )
    assert actual == [
        (len(numbers), sorted(numbers)[2], sorted(numbers)[len(numbers) // 2], None)
    ]


def test_medians_ignore_null_keys_and_non_finite_values(spark):
    groups = {
        "some": [1.0, 2.0, None, math.nan, math.inf],
        "none": [None, -math.inf],
        None: [7.0],
    }
    assert values(medians(make_grouped_df(spark, groups), ["key"], "amount")) == [
        ("some", 2, 1.5)
    ]


def test_column_medians_are_computed_independently(spark):
    df = create_local_dataframe(
        spark, [(1, None, None), (4, 2.0, None)], "a bigint, b double, c double"
    )
    assert values(column_medians(df, [], ["a", "b", "c"])) == [("a", 2.5), ("b", 2.0)]


def test_row_numbers_are_contiguous_across_partitions(spark):
    names = [f"name{i * 37 % 500}" for i in range(500)]
    df = create_local_dataframe(
        spark, [(name,) for name in names], "name string"
    ).repartition(4)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert values(with_row_number(df, ["name"], "slot")) == [
            (name, i) for i, name in enumerate(sorted(names))
        ]


def test_duplicate_index_is_contiguous_across_chunks(spark):
    df = spark.range(250_003).selectExpr("if(id < 3, string(id DIV 2), NULL) AS name")
    stats_df = (
        with_duplicate_index(df, "copy")
        .groupBy("name")
        .agg(F.count("*"), F.count_distinct("copy"), F.max("copy"))
    )
    assert values(stats_df) == [
        (None, 250_000, 250_000, 249_999),
        ("0", 2, 2, 1),
        ("1", 1, 1, 0),
    ]
