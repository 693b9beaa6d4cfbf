"""Tests that compare the regression models with dense brute-force reference solutions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import DenseRegressionModel
from tests.odd_tables import make_edge_case_bills
from tests.support import (
    assert_same_rows,
    make_bill,
    make_df,
    get_expected_staging,
    to_pandas,
    values,
)
from wattpanel.limits import MAX_SOLVER_BYTES
from wattpanel.models import effects
from wattpanel.models.chained import fill_chained
from wattpanel.models.cross_validation import ALPHAS, FOLDS
from wattpanel.models.features import FEATURE_GROUPS, format_level
from wattpanel.models.linear import PREDICTION, LinearModel
from wattpanel.models.panel import compute_panel_fills
from wattpanel.models.regression import TrainingSet, fit_least_squares, fit_ridge
from wattpanel.models.traits import TRAITS, trait_effects
from wattpanel.operators.sampling import with_fold, with_split
from wattpanel.operators.staging import with_finite_usage, filter_known_usage
from wattpanel.queries import imputation, modelling
from wattpanel.queries.common import read_staged_bills
from wattpanel.schema import BILL_KEY, HISTORY, KEY_AND_PLACE, USAGE
from wattpanel.session import session_settings

KEYS = list(KEY_AND_PLACE)
TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def staged(odd_dir):
    return get_expected_staging(odd_dir)


@pytest.fixture(scope="module")
def known(staged):
    return staged[staged.lusage.notna()]


@pytest.fixture(scope="module")
def dense(staged):
    return DenseRegressionModel(staged)


def assert_predictions_match(model, df, reference_model):
    scored = to_pandas(model.score(df))
    assert len(scored) == df.count()
    np.testing.assert_allclose(
        scored[PREDICTION], reference_model.predict(scored), atol=TOLERANCE, rtol=0
    )


def expected_coefficients(reference_model, known):
    rows = [("intercept", "", len(known), reference_model.intercept)]
    for (feature, level), column, weight in zip(
        reference_model.columns,
        reference_model.encode(known).T,
        reference_model.weights,
    ):
        level_name, n = (
            ("", len(known))
            if level is None
            else (format_level(level), int(column.sum()))
        )
        rows.append((feature, level_name, n, weight))
    return pd.DataFrame(rows, columns=["feature", "level", "n", "weight"])


def test_ridge_weights_match_dense_solution(spark, odd_dir, dense, known):
    assert_same_rows(
        modelling.ridge_coefficients(spark, odd_dir),
        expected_coefficients(dense, known),
        TOLERANCE,
    )


def test_ridge_weights_on_sample_tables(spark, sample_dir):
    known = get_expected_staging(sample_dir).dropna(subset="lusage")
    expected = expected_coefficients(DenseRegressionModel(known), known)
    assert_same_rows(
        modelling.ridge_coefficients(spark, sample_dir), expected, TOLERANCE
    )


@pytest.mark.parametrize("alpha", [0.0, 1.0])
def test_model_is_unchanged_when_locations_exceed_memory_limit(
    spark, odd_dir, staged, alpha
):
    train = filter_known_usage(read_staged_bills(spark, odd_dir))
    with session_settings(spark, {MAX_SOLVER_BYTES.key: 0}):
        assert_predictions_match(
            fit_ridge(train, alpha), train, DenseRegressionModel(staged, alpha)
        )


@pytest.mark.parametrize("alpha", [0.0, 1.0])
def test_model_is_unchanged_when_zipcodes_exceed_broadcast_limit(
    spark, odd_dir, staged, alpha, as_if_huge
):
    train = filter_known_usage(read_staged_bills(spark, odd_dir))
    assert_predictions_match(
        fit_ridge(train, alpha), train, DenseRegressionModel(staged, alpha)
    )


def test_brute_force_ridge_matches_spark_ml(spark, dense, known):
    rows = [
        (float(label), Vectors.dense(vector))
        for label, vector in zip(known.lusage, dense.encode(known))
    ]
    penalty = float(known.lusage.std(ddof=0)) / len(known)
    estimator = LinearRegression(
        regParam=penalty, standardization=False, solver="normal"
    )
    model = estimator.fit(spark.createDataFrame(rows, ["label", "features"]))
    np.testing.assert_allclose(model.coefficients.toArray(), dense.weights, atol=1e-6)


def test_null_locations_are_imputed_with_mode(spark):
    bills = with_finite_usage(make_df(spark, make_edge_case_bills(200, seed=5)))
    assert_predictions_match(
        fit_ridge(bills), bills, DenseRegressionModel(to_pandas(bills))
    )


def test_all_null_features_are_dropped_and_mode_ties_use_lowest_value(spark):
    train = [
        make_bill(lusage=1.0, mozip="b", owner=True, children=True),
        make_bill(lusage=3.0, mozip="a", owner=False),
    ]
    model = fit_ridge(make_df(spark, train))
    assert model.fills == {
        "month": 4.0,
        "mozip": "a",
        "zipcode": "Z1",
        "children": True,
        "owner": False,
    }
    assert values(model.coefficients(), "feature", "level", "n") == [
        ("children", "true", 2),
        ("intercept", "", 2),
        ("month", "", 2),
        ("mozip", "a", 1),
        ("mozip", "b", 1),
        ("owner", "false", 1),
        ("owner", "true", 1),
        ("zipcode", "Z1", 2),
    ]
    unseen_bills = make_df(
        spark,
        [
            make_bill(mozip=None, children=False, lusage1=9.0),
            make_bill(mozip="new", zipcode="new"),
        ],
    )
    restored = LinearModel.from_table(model.to_table())
    assert restored.fills == model.fills
    assert_predictions_match(
        restored, unseen_bills, DenseRegressionModel(pd.DataFrame(train))
    )


def test_least_squares_predicts_near_mean_for_unseen_locations(spark, sample_dir):
    staged = read_staged_bills(spark, sample_dir)
    (predicted,) = values(
        fit_least_squares(staged).score(make_df(spark, [make_bill(month=6)])),
        PREDICTION,
    )
    assert predicted == pytest.approx(
        get_expected_staging(sample_dir).lusage.mean(), abs=0.5
    )


@pytest.mark.parametrize(
    "arguments", [{"alpha": -1.0}, {"without": ["mozip"]}, {"without": ["colour"]}]
)
def test_fit_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        TrainingSet(None, None).fit(**arguments)


def test_least_squares_fitted_values(spark, odd_dir, known):
    expected = known[KEYS].assign(
        label=known.lusage,
        predicted=DenseRegressionModel(known, alpha=0).predict(known),
    )
    assert_same_rows(modelling.linreg_train(spark, odd_dir), expected, TOLERANCE)


def test_least_squares_evaluation(spark, sample_dir):
    known = get_expected_staging(sample_dir).dropna(subset="lusage")
    error = known.lusage - DenseRegressionModel(known, alpha=0).predict(known)
    expected = {
        "n": len(known),
        "mean_absolute_error": error.abs().mean(),
        "mean_squared_error": (error**2).mean(),
        "median_absolute_error": error.abs().median(),
        "r2_score": 1 - (error**2).mean() / known.lusage.var(ddof=0),
        "explained_variance": 1 - error.var() / known.lusage.var(),
    }
    assert_same_rows(
        modelling.linreg_evaluate(spark, sample_dir),
        pd.DataFrame([expected]),
        TOLERANCE,
    )


def test_model_imputer_fits_on_train_split_only(spark, odd_dir, staged):
    result = to_pandas(imputation.impute_model(spark, odd_dir))
    imputed = result[result.was_imputed]
    expected = DenseRegressionModel(result[result.split == "train"]).predict(result)
    np.testing.assert_allclose(result[PREDICTION], expected, atol=TOLERANCE)
    assert (imputed.lusage == imputed[PREDICTION]).all()
    assert set(zip(result.was_imputed, result.impute_strategy, result.split)) == {
        (True, "ridge_linear_model", "missing"),
        (False, None, "train"),
        (False, None, "test"),
    }
    assert_same_rows(
        result.assign(lusage=result.lusage.mask(result.was_imputed))[staged.columns],
        staged,
    )


def test_holdout_metrics_and_imputer_comparison(spark, odd_dir):
    bills = to_pandas(with_split(read_staged_bills(spark, odd_dir)))
    train = bills[bills.split == "train"]
    test = bills[bills.split == "test"]
    errors = {
        "baseline": test.lusage - brute_force.median_estimates(train, test),
        "model": test.lusage - DenseRegressionModel(train).predict(test),
    }
    r2 = 1 - (errors["model"] ** 2).mean() / test.lusage.var(ddof=0)
    metrics = {
        "r2": r2,
        "mae": errors["model"].abs().mean(),
        "n_train": len(train),
        "n_test": len(test),
    }
    assert_same_rows(
        modelling.ridge_holdout_metrics(spark, odd_dir),
        pd.DataFrame([metrics]),
        TOLERANCE,
    )

    comparison = pd.DataFrame(
        [
            (
                name,
                len(train) + len(test),
                len(test),
                e.abs().mean(),
                (e**2).mean() ** 0.5,
            )
            for name, e in errors.items()
        ],
        columns=["strategy", "n_known", "n_test", "mae", "rmse"],
    )
    assert_same_rows(
        imputation.imputer_holdout_compare(spark, odd_dir), comparison, TOLERANCE
    )


def test_holdout_calibration(spark, odd_dir):
    bills = to_pandas(with_split(read_staged_bills(spark, odd_dir)))
    test = bills[bills.split == "test"]
    predicted = DenseRegressionModel(bills[bills.split == "train"]).predict(test)
    scored = test.assign(
        predicted=predicted,
        lower_edge=predicted // 0.25 * 0.25,
        error=test.lusage - predicted,
    )
    expected = scored.groupby("lower_edge", as_index=False).agg(
        n=("error", "size"),
        avg_predicted=("predicted", "mean"),
        avg_actual=("lusage", "mean"),
        bias=("error", "mean"),
        mae=("error", lambda error: error.abs().mean()),
    )
    assert_same_rows(modelling.model_calibration(spark, odd_dir), expected, TOLERANCE)


def test_compares_baseline_and_model_imputed_values(
    spark, odd_dir, staged, known, dense
):
    missing = staged[staged.lusage.isna()]
    expected = missing[KEYS].assign(
        baseline_fill=brute_force.median_estimates(known, missing),
        model_fill=dense.predict(missing),
        unseen_mozip=~missing.mozip.isin(known.mozip),
    )
    assert expected.unseen_mozip.any()
    assert_same_rows(
        imputation.strategy_fill_differences(spark, odd_dir), expected, TOLERANCE
    )


def test_feature_vectors(spark, odd_dir, staged, dense):
    numeric_features, indicators = np.hsplit(
        dense.encode(staged), [len(brute_force.NUMBERS)]
    )
    expected = staged[[*BILL_KEY, "lusage"]].assign(
        numbers=numeric_features.tolist(),
        n_slots=indicators.shape[1],
        active=[np.flatnonzero(row) for row in indicators],
    )
    assert_same_rows(modelling.feature_vectors(spark, odd_dir), expected)


def test_predicted_vs_actual_summary(spark, odd_dir, staged, dense):
    predicted = pd.Series(dense.predict(staged))
    comparison = pd.DataFrame(
        {PREDICTION: predicted, "lusage": staged.lusage.fillna(predicted)}
    )
    expected = comparison.describe().T.reset_index()
    expected.columns = ["series", "n", "mean", "std", "min", "p25", "p50", "p75", "max"]
    expected = expected.assign(
        corr=predicted.corr(comparison.lusage), corr_known=predicted.corr(staged.lusage)
    )
    assert_same_rows(modelling.predicted_vs_actual(spark, odd_dir), expected, TOLERANCE)


def test_out_of_time_errors(spark, odd_dir, known):
    train = known[known.year == 2010]
    predicted = DenseRegressionModel(train).predict(known)
    scored = known.assign(
        split=np.where(known.year == 2010, "train", "test"),
        unseen=~known.mozip.isin(train.mozip),
        predicted=predicted,
        error=(known.lusage - predicted).abs(),
    )
    expected = scored.groupby(["year", "month", "split"], as_index=False).agg(
        n=("lusage", "size"),
        n_unseen=("unseen", "sum"),
        avg_actual=("lusage", "mean"),
        avg_predicted=("predicted", "mean"),
        mae=("error", "mean"),
        rmse=("error", lambda error: (error**2).mean() ** 0.5),
    )
    assert_same_rows(
        modelling.out_of_time_validation(spark, odd_dir), expected, TOLERANCE
    )


@pytest.mark.parametrize("solver_bytes", [MAX_SOLVER_BYTES.default, 0])
def test_cross_validation_has_no_leakage_from_held_out_fold(
    spark, odd_dir, solver_bytes
):
    bills = to_pandas(
        with_fold(filter_known_usage(read_staged_bills(spark, odd_dir)), FOLDS)
    )

    def compute_mse_contribution(train, test, alpha):
        return (
            (test.lusage - DenseRegressionModel(train, alpha).predict(test)) ** 2
        ).sum() / len(bills)

    expected = pd.DataFrame({"alpha": ALPHAS, "n": len(bills)})
    expected["train_mse"] = [
        compute_mse_contribution(bills, bills, alpha) for alpha in ALPHAS
    ]
    expected["cv_mse"] = [
        sum(
            compute_mse_contribution(
                bills[bills.fold != fold], bills[bills.fold == fold], alpha
            )
            for fold in range(FOLDS)
        )
        for alpha in ALPHAS
    ]
    expected["best"] = expected.cv_mse == expected.cv_mse.min()
    with session_settings(spark, {MAX_SOLVER_BYTES.key: solver_bytes}):
        assert_same_rows(
            modelling.ridge_alpha_search(spark, odd_dir), expected, TOLERANCE
        )


def test_ablation(spark, odd_dir, known):
    rows = []
    for name, features in {"none": (), **FEATURE_GROUPS}.items():
        model = DenseRegressionModel(known, without=features)
        error = known.lusage - model.predict(known)
        mse = (error**2).mean()
        rows.append(
            (
                name,
                len(known),
                len(model.weights),
                error.abs().mean(),
                mse,
                1 - mse / known.lusage.var(ddof=0),
            )
        )
    expected = pd.DataFrame(
        rows, columns=["dropped", "n", "n_weights", "mae", "mse", "r2"]
    )
    assert_same_rows(
        modelling.feature_group_ablation(spark, odd_dir), expected, TOLERANCE
    )


def test_errors_by_zipcode(spark, odd_dir, known, dense):
    has_no_history = known[list(HISTORY)].isna().all(axis=1)
    scored = known.assign(
        error=(known.lusage - dense.predict(known)).abs(), new=has_no_history
    )
    expected = scored.groupby("zipcode", as_index=False).agg(
        n=("error", "size"),
        n_no_history=("new", "sum"),
        avg_actual=("lusage", "mean"),
        mae=("error", "mean"),
        median_abs_error=("error", "median"),
        max_abs_error=("error", "max"),
    )
    assert_same_rows(modelling.model_error_by_zip(spark, odd_dir), expected, TOLERANCE)


def test_chained_imputation(spark, odd_dir, staged):
    expected = staged[KEYS].join(brute_force.impute_chained(staged))
    expected["n_filled"] = staged[list(USAGE)].isna().sum(axis=1)
    assert_same_rows(imputation.impute_chained(spark, odd_dir), expected, TOLERANCE)


def test_chained_imputation_skips_all_null_column(spark):
    bills = with_finite_usage(
        make_df(
            spark,
            [{**row, "lusage3": None} for row in make_edge_case_bills(60, seed=6)],
        )
    ).select(*USAGE)
    assert_same_rows(
        fill_chained(bills).drop("n_filled"),
        brute_force.impute_chained(to_pandas(bills)),
        TOLERANCE,
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_panel_effects(spark, odd_dir, staged, known, is_huge, request):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    train = known[known.hh_id.notna()]
    missing = staged[staged.lusage.isna()]
    expected = missing[KEYS].assign(
        n_household=[(train.hh_id == household).sum() for household in missing.hh_id],
        fill=brute_force.panel_estimates(train, missing),
    )
    assert_same_rows(
        imputation.impute_panel_effects(spark, odd_dir), expected, TOLERANCE
    )


def test_panel_imputation_is_exact_with_skewed_placeholder_id(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(effects, "GATHERED_CELLS", 15)
    bills = read_staged_bills(spark, odd_dir)
    bills = bills.union(
        bills.withColumns({"hh_id": F.lit("UNKNOWN"), "lusage": F.col("lusage") + 1})
    )
    bills_pdf = to_pandas(bills)
    train = bills_pdf.dropna(subset=["hh_id", "lusage"])
    missing = bills_pdf[bills_pdf.lusage.isna()]
    assert train[train.hh_id == "UNKNOWN"].mozip.nunique() > 15
    expected = missing[KEYS].assign(fill=brute_force.panel_estimates(train, missing))
    assert_same_rows(
        compute_panel_fills(bills).select(*expected.columns), expected, TOLERANCE
    )


def test_forecast_model_fits_on_earlier_months_only(spark, odd_dir, known):
    change = np.diff(known[list(HISTORY)].to_numpy(), axis=1)[
        np.arange(len(known)), known.month - 4
    ]
    origins = known.assign(change=change, serial=known.year * 12 + known.month).groupby(
        ["hh_id", "serial"]
    )
    origins = origins.agg(
        last_usage=("lusage", "mean"), change=("change", "mean")
    ).fillna(0)
    origins["actual"] = [
        origins.last_usage.get((household, month_index + 1))
        for household, month_index in origins.index
    ]
    origins = origins.reset_index()
    origins["mean"] = origins.groupby("hh_id").last_usage.transform(
        lambda usage: usage.expanding().mean()
    )
    features = ["last_usage", "mean", "change"]
    monthly_forecasts = []
    for month_index, month_rows in origins.groupby("serial"):
        train = origins[origins.serial < month_index].dropna()
        weights = (
            brute_force.ridge(train[features].to_numpy(), train.actual, 1.0)
            if len(train)
            else [0, 1, 0, 0]
        )
        period = dt.date(int(month_index // 12), int(month_index % 12 + 1), 1)
        forecast = weights[0] + month_rows[features] @ weights[1:]
        monthly_forecasts.append(
            month_rows.assign(period_date=period, n_train=len(train), forecast=forecast)
        )
    result = modelling.forecast_next_month(spark, odd_dir)
    assert_same_rows(result, pd.concat(monthly_forecasts)[result.columns], TOLERANCE)


def test_trait_effects_match_regression_with_location_fixed_effects(spark, odd_dir):
    bills = read_staged_bills(spark, odd_dir).withColumns(
        {"hhsize3": ~F.col("children"), "income2": F.lit(True)}
    )
    bills_pdf = (
        to_pandas(bills)
        .dropna(subset=["hh_id", "lusage", *TRAITS])
        .query("size_sqft > 0")
    )
    estimable_traits = [name for name in TRAITS if name not in ("hhsize3", "income2")]
    terms = (
        bills_pdf[estimable_traits]
        .astype(float)
        .assign(size_sqft=np.log(bills_pdf.size_sqft))
    )
    design = np.column_stack([terms, pd.get_dummies(bills_pdf.mozip)])
    design_pinv = np.linalg.pinv(design)
    weights = design_pinv @ bills_pdf.lusage
    residuals = (bills_pdf.lusage - design @ weights).to_numpy()
    influence_by_household = pd.DataFrame((design_pinv * residuals).T).groupby(
        bills_pdf.hh_id.values
    )
    estimates = dict(
        zip(
            estimable_traits,
            zip(weights, np.linalg.norm(influence_by_household.sum(), axis=0)),
        )
    )
    result = trait_effects(bills)
    rows = [
        (
            name,
            len(bills_pdf),
            bills_pdf.hh_id.nunique(),
            *estimates.get(name, (None, None)),
        )
        for name in TRAITS
    ]
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns), TOLERANCE)
