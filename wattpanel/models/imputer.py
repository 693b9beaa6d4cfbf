"""Model-based imputation using ridge regression with an 80/20 train/test split of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.models.evaluation import metrics
from wattpanel.models.linear import PREDICTION, LinearModel
from wattpanel.models.regression import RIDGE_ALPHA, fit_ridge
from wattpanel.operators.baseline import apply_fill, exact_medians
from wattpanel.operators.sampling import SEED, with_split
from wattpanel.operators.staging import filter_known_usage, filter_missing_usage
from wattpanel.schema import KEY_AND_PLACE
from wattpanel.session import run_in_parallel

# The impute_strategy value recorded on imputed rows.
STRATEGY = "ridge_linear_model"


def fill_from_model(bills: DataFrame, model: LinearModel) -> DataFrame:
    """Score every bill and impute missing ``lusage`` with the prediction. Supports streaming DataFrames."""
    return apply_fill(
        model.score(bills).select(*bills.columns, PREDICTION), PREDICTION, STRATEGY
    )


def train_and_impute(
    staged: DataFrame, alpha: float = RIDGE_ALPHA, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, fit a model on the 'train' rows and impute with ``fill_from_model``.

    The model is not refitted on the holdout, so the holdout metrics describe the model used for imputation.
    """
    bills = with_split(staged, seed=seed)
    return fill_from_model(bills, fit_ridge(bills.where("split = 'train'"), alpha))


def holdout_metrics(imputed: DataFrame) -> DataFrame:
    """Summarise the output of ``train_and_impute`` in one row: holdout r2 and mae, and train and test row counts."""
    return imputed.withColumn("lusage", F.expr("if(split = 'test', lusage, NULL)")).agg(
        *metrics("r2", "mae"),
        *alias_columns(
            n_train="count_if(split = 'train')", n_test="count_if(split = 'test')"
        ),
    )


def compare_fills(staged: DataFrame) -> DataFrame:
    """Return the median baseline and model estimates for each missing reading, fitting both on all observed readings."""
    lookup, model = run_in_parallel(
        staged.sparkSession, lambda: exact_medians(staged), lambda: fit_ridge(staged)
    )
    estimates = model.score(
        lookup.attach(filter_missing_usage(staged), baseline_fill="median")
    )
    return estimates.select(
        *KEY_AND_PLACE,
        "baseline_fill",
        *alias_columns(model_fill=PREDICTION),
        "unseen_mozip",
    )


def compare_on_holdout(staged: DataFrame, seed: int = SEED) -> DataFrame:
    """Evaluate both imputers on the same holdout set and return one row of error metrics per ``strategy``."""
    observed_df = with_split(filter_known_usage(staged), seed=seed)
    train_df = observed_df.where("split = 'train'")
    lookup, model, n_known = run_in_parallel(
        staged.sparkSession,
        lambda: exact_medians(train_df),
        lambda: fit_ridge(train_df),
        observed_df.count,
    )
    estimates = model.score(
        lookup.attach(observed_df.where("split = 'test'"), median="median")
    )
    metric_structs = (
        F.struct(
            *alias_columns(
                strategy=F.lit(strategy),
                n_known=F.lit(n_known).cast("bigint"),
                n_test="count(*)",
            ),
            *metrics("mae", "rmse", predicted=estimate_col),
        )
        for strategy, estimate_col in {
            "baseline": "median",
            "model": PREDICTION,
        }.items()
    )
    return estimates.agg(F.array(*metric_structs).alias("strategies")).select(
        F.inline("strategies")
    )
