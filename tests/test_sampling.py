"""Tests that sampling, splits and approximate aggregations stay within their error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_bill,
    make_df,
    run_duckdb_query,
    get_expected_staging,
    to_pandas,
    values,
)
from wattpanel.operators import sampling
from wattpanel.operators.insights import household_counts
from wattpanel.operators.staging import stage
from wattpanel.queries import imputation, insights, modelling
from wattpanel.queries.common import read_staged_bills
from wattpanel.sources.scratch import materialize


def rank_error(population, value, probability):
    """Return the distance between the nearest rank of ``value`` and the target rank for ``probability``."""
    min_rank = (population < value).sum() + 1
    max_rank = (population <= value).sum()
    assert min_rank <= max_rank, "the value is not in the population"
    target_rank = probability * len(population)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


@pytest.fixture(scope="module")
def stages(larger_sample_dir):
    return {
        "pre": get_expected_staging(larger_sample_dir),
        "post": run_duckdb_query("impute_baseline", larger_sample_dir).to_pandas(),
    }


def test_holdout_is_about_20_percent_overall_and_per_month(
    spark, larger_sample_dir, stages
):
    bills = to_pandas(modelling.holdout_split(spark, larger_sample_dir))
    assert len(bills) == len(stages["pre"])
    assert ((bills.split == "missing") == bills.lusage.isna()).all()
    observed = bills.dropna(subset="lusage")
    for subset in [observed, *(group for _, group in observed.groupby("month"))]:
        assert (
            abs((subset.split == "test").sum() - len(subset) / 5)
            <= 2 * len(subset) ** 0.5
        )


@pytest.mark.parametrize(
    "draw",
    [sampling.with_split, lambda df, seed: sampling.scatter_sample(df, 300, seed)],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, sample_dir, draw):
    staged_df = read_staged_bills(spark, sample_dir)
    baseline = values(draw(staged_df, seed=42))
    assert baseline == values(
        draw(staged_df.repartition(7).sortWithinPartitions(F.desc("lusage")), seed=42)
    )
    assert baseline != values(draw(staged_df, seed=43))


def test_duplicate_rows_are_split_and_sampled_proportionally(spark, sample_dir):
    duplicates_df = stage(
        make_df(spark, [make_bill(hh_id="FLOOD", lusage=6.0, lusage1=6.0)] * 1000)
    )
    bills_df = read_staged_bills(spark, sample_dir).union(duplicates_df)

    split_df = sampling.with_split(bills_df)
    assert_same_rows(split_df.drop("split"), bills_df)
    assert_same_rows(split_df, sampling.with_split(bills_df.repartition(7)))
    assert split_df.where(
        "hh_id = 'FLOOD' AND split = 'test'"
    ).count() == pytest.approx(200, abs=50)

    fold_counts = Counter(
        values(sampling.with_fold(bills_df, 4).where("hh_id = 'FLOOD'"), "fold")
    )
    assert list(fold_counts.values()) == pytest.approx([250] * 4, abs=55)

    sampled_ids = values(sampling.scatter_sample(bills_df, size=600), "hh_id")
    assert (len(sampled_ids), sampled_ids.count("FLOOD")) == (
        600,
        pytest.approx(200, abs=50),
    )


def test_split_assignment_is_unaffected_by_added_duplicates_or_file_ids(
    spark, sample_dir
):
    staged_df = read_staged_bills(spark, sample_dir)
    with_duplicates_df = staged_df.union(
        stage(make_df(spark, [make_bill(hh_id="FLOOD", lusage=6.0)] * 1000))
    )
    multi_file_df = materialize(
        with_duplicates_df.repartition(5).withColumn("file_id", F.spark_partition_id())
    )
    split_df = sampling.with_split(multi_file_df).drop("file_id")
    assert_same_rows(split_df, sampling.with_split(with_duplicates_df))
    assert_same_rows(
        split_df.where("hh_id IS DISTINCT FROM 'FLOOD'"), sampling.with_split(staged_df)
    )


def test_scatter_sample_returns_subset_of_default_size(spark, samples):
    sample_df = insights.scatter_sample(spark, f"{samples}/sf0.1")
    population_df = (
        read_staged_bills(spark, f"{samples}/sf0.1")
        .select(*sample_df.columns)
        .dropna(subset=["lusage", "lusage1"])
    )
    assert sample_df.count() == sampling.PLOT_ROWS < population_df.count()
    assert not Counter(values(sample_df)) - Counter(values(population_df))


def test_sample_means_are_close_to_population_means(spark, larger_sample_dir, stages):
    sample = to_pandas(
        sampling.scatter_sample(read_staged_bills(spark, larger_sample_dir), size=1000)
    )
    population = stages["pre"].dropna(subset=["lusage", "lusage1"])
    assert len(sample) == 1000
    for column in ("lusage", "lusage1", "month"):
        assert (
            abs(sample[column].mean() - population[column].mean())
            < 4 * population[column].std() / 1000**0.5
        )


def test_preview_returns_all_rows_when_under_limit(spark, sample_dir):
    assert_same_rows(
        insights.eda_extract(spark, sample_dir),
        run_duckdb_query("build_layers", sample_dir),
    )


@pytest.mark.parametrize("size", [1, 500, 2000])
def test_preview_returns_subset_of_requested_size(spark, sample_dir, size):
    staged_df = read_staged_bills(spark, sample_dir).repartition(6, "hh_id")
    preview_rows = values(sampling.preview(staged_df, size))
    assert len(preview_rows) == size
    assert not Counter(preview_rows) - Counter(values(staged_df))


def test_summary_before_and_after_imputation(spark, larger_sample_dir, stages):
    summary = insights.insights_report(spark, larger_sample_dir).collect()
    assert {row.stage: row.miss for row in summary} == {
        "pre": stages["pre"].lusage.isna().sum(),
        "post": stages["post"].was_imputed.sum(),
    }
    for row in summary:
        usage = stages[row.stage].lusage
        assert (row.n, row.avg) == (len(usage), pytest.approx(usage.mean()))
        assert rank_error(usage.dropna(), row.median, 0.5) <= 1 + usage.count() / 1000


def test_percentiles_have_bounded_rank_error_and_exact_min_max(
    spark, larger_sample_dir, stages
):
    actual = to_pandas(
        insights.usage_percentiles(spark, larger_sample_dir)
    ).sort_values("percentile")
    for stage_name, bills in stages.items():
        usage, percentiles = bills.lusage.dropna(), actual[actual.stage == stage_name]
        assert list(percentiles.percentile) == list(range(101))
        assert set(percentiles.n) == {len(usage)}
        assert percentiles.value.is_monotonic_increasing
        assert (percentiles.value.iloc[0], percentiles.value.iloc[-1]) == (
            usage.min(),
            usage.max(),
        )
        assert (
            max(
                rank_error(usage, value, p / 100)
                for p, value in enumerate(percentiles.value)
            )
            <= 1 + len(usage) / 1000
        )


def test_approximate_medians_use_correct_donor_group(spark, odd_dir):
    staged = get_expected_staging(odd_dir)
    fills = to_pandas(imputation.impute_baseline_approx(spark, odd_dir))
    assert fills.n_filled.sum() == staged.lusage.isna().sum()
    assert set(fills.impute_level) == {1, 2, 3}
    for row in fills.itertuples():
        donors = brute_force.get_donor_readings(staged, row)
        assert row.n_donors == len(donors)
        assert rank_error(donors, row.fill, 0.5) <= 1


def test_household_counts_are_exact_at_low_cardinality(spark, odd_dir):
    staged = get_expected_staging(odd_dir)
    expected = staged.assign(
        period=[[f"{date:%Y-%m}", "all"] for date in staged.period_date]
    ).explode("period")
    expected = expected.groupby(["zipcode", "period"], as_index=False).hh_id.agg(
        n="size", n_households="nunique"
    )
    assert_same_rows(insights.approx_household_counts(spark, odd_dir), expected)


def test_high_cardinality_household_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    def estimate_counts(num_bills):
        df = spark.range(num_bills, numPartitions=5).selectExpr(
            "string(id % 90000) AS hh_id",
            "'Z1' AS zipcode",
            "2010 AS year",
            "4 + id % 2 AS month",
        )
        return [
            count for _, count in values(household_counts(df), "period", "n_households")
        ]

    np.testing.assert_allclose(
        estimate_counts(90_000), [45_000, 45_000, 90_000], rtol=0.03
    )
    assert estimate_counts(90_000) == estimate_counts(400_000)
