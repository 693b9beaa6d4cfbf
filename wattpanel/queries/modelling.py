"""Queries that train and evaluate regression models of usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.functions.columns import alias_columns
from wattpanel.models import evaluation, forecast, traits
from wattpanel.models.cross_validation import search_alpha
from wattpanel.models.encoding import build_fill_table
from wattpanel.models.features import FeatureProfile
from wattpanel.models.imputer import fill_from_model, train_and_impute
from wattpanel.models.linear import PREDICTION
from wattpanel.models.regression import fit_ridge
from wattpanel.operators.sampling import with_split
from wattpanel.operators.staging import filter_known_usage
from wattpanel.plans import modelling
from wattpanel.plans.imputation import store_holdout_metrics
from wattpanel.plans.reports import check_predictions
from wattpanel.queries.common import read_staged_bills, create_staged_warehouse
from wattpanel.schema import BILL_KEY, KEY_AND_PLACE
from wattpanel.sources.scratch import materialize
from wattpanel.sources.warehouse import Warehouse


def linreg_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the OLS model, then reload it and return its fitted values."""
    warehouse = Warehouse.scratch(spark)
    training = filter_known_usage(read_staged_bills(spark, data_dir))
    modelling.train_linear_model(warehouse, training)
    fitted = modelling.load_model(warehouse, modelling.LINEAR_MODEL).score(training)
    return fitted.select(
        *KEY_AND_PLACE, *alias_columns(label="lusage", predicted=PREDICTION)
    )


def linreg_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved OLS model on the staging table to check whether the features explain usage."""
    return modelling.evaluate_model(create_staged_warehouse(spark, data_dir))


def feature_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill value that replaces nulls in each model feature."""
    return build_fill_table(
        FeatureProfile.of(filter_known_usage(read_staged_bills(spark, data_dir)))
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature encoding, then reload it and encode every staged bill."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staged_bills(spark, data_dir)
    modelling.fit_encoding(warehouse, staged)
    return (
        modelling.load_encoding(warehouse)
        .encode(staged)
        .select(*BILL_KEY, "lusage", "numbers", "n_slots", "active")
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's split assignment for the model imputer: training, holdout or to be imputed."""
    return with_split(read_staged_bills(spark, data_dir)).select(
        *KEY_AND_PLACE, "lusage", "split"
    )


def ridge_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ridge imputer's holdout metrics as a single row."""
    return store_holdout_metrics(
        Warehouse.scratch(spark), train_and_impute(read_staged_bills(spark, data_dir))
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a ridge model fitted on all observed readings."""
    return fit_ridge(read_staged_bills(spark, data_dir)).coefficients()


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distributions and correlation of ridge predictions and actual usage. Also writes a sample."""
    staged = read_staged_bills(spark, data_dir)
    imputed = materialize(
        fill_from_model(staged, fit_ridge(staged)).select(
            PREDICTION, "lusage", "was_imputed"
        )
    )
    return check_predictions(Warehouse.scratch(spark), imputed).tables[
        "prediction_summary"
    ]


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly errors for a ridge model trained on the first year only."""
    return evaluation.out_of_time_errors(read_staged_bills(spark, data_dir))


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five ridge penalties using five-fold cross-validation."""
    return search_alpha(read_staged_bills(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the ridge fit degrades without the location, history or household trait features."""
    return evaluation.ablation(read_staged_bills(spark, data_dir))


def model_error_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's error metrics by zipcode."""
    staged = read_staged_bills(spark, data_dir)
    return evaluation.errors_by_zipcode(fit_ridge(staged), staged)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge imputer's holdout predictions with actual readings across the usage range."""
    return evaluation.calibration(
        train_and_impute(read_staged_bills(spark, data_dir)).where("split = 'test'")
    )


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's one-month-ahead usage forecasts, based only on past data, alongside the actuals."""
    return forecast.forecast_next_month(read_staged_bills(spark, data_dir))


def trait_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each household trait's effect on usage and its uncertainty, controlling for location and month."""
    return traits.trait_effects(read_staged_bills(spark, data_dir))
