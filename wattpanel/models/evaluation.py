"""Evaluation metrics and error diagnostics for the usage models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions import aggregates
from wattpanel.functions.columns import all_of, alias_columns
from wattpanel.models.features import FEATURE_GROUPS, TARGET
from wattpanel.models.linear import PREDICTION, LinearModel
from wattpanel.models.regression import FitSpec, TrainingSet, fit_ridge, fit_models
from wattpanel.operators.distributions import describe
from wattpanel.operators.quantiles import column_medians, medians
from wattpanel.operators.sampling import PLOT_ROWS, sample
from wattpanel.operators.staging import filter_known_usage
from wattpanel.schema import HISTORY, STUDY_WINDOW
from wattpanel.sources.scratch import materialize

_METRICS = {
    "bias": aggregates.mean_error,
    "mae": aggregates.mean_absolute_error,
    "mse": aggregates.mean_squared_error,
    "rmse": aggregates.root_mean_squared_error,
    "r2": aggregates.r_squared,
}


def metrics(*names: str, predicted: str = PREDICTION) -> list[Column]:
    """Build aggregate expressions comparing predicted and actual usage: any of bias, mae, mse, rmse and r2."""
    return [_METRICS[name](TARGET, predicted).alias(name) for name in names]


def evaluate(model: LinearModel, df: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Return one row of regression metrics, computed over the rows where ``label_col`` is not null."""
    scored = model.score(df.where(F.isnotnull(label_col)))
    predictions = materialize(
        scored.select(*alias_columns(actual=F.col(label_col), predicted=PREDICTION))
    )
    median_error = column_medians(
        predictions.selectExpr("abs(actual - predicted) AS error"), [], ["error"]
    )
    return predictions.agg(
        *alias_columns(
            n="count(*)",
            mean_absolute_error=aggregates.mean_absolute_error("actual", "predicted"),
            mean_squared_error=aggregates.mean_squared_error("actual", "predicted"),
            median_absolute_error=median_error.select("median").scalar(),
            r2_score=aggregates.r_squared("actual", "predicted"),
            explained_variance=aggregates.explained_variance("actual", "predicted"),
        )
    )


def errors_by_zipcode(model: LinearModel, staged: DataFrame) -> DataFrame:
    """Return the mean, median and max absolute error per zipcode, and the number of bills with no usage history."""
    abs_error = F.abs(F.col(TARGET) - F.col(PREDICTION))
    scored = model.score(filter_known_usage(staged))
    errors = materialize(
        scored.select(
            "zipcode",
            TARGET,
            *alias_columns(error=abs_error, is_new=all_of(map(F.isnull, HISTORY))),
        )
    )
    zipcode_stats = errors.groupBy("zipcode").agg(
        *alias_columns(
            n="count(*)", n_no_history="count_if(is_new)", avg_actual=F.avg(TARGET)
        ),
        *alias_columns(mae="avg(error)", max_abs_error="max(error)"),
    )
    median_errors = medians(errors, ["zipcode"], "error").selectExpr(
        "zipcode", "median AS median_abs_error"
    )
    return zipcode_stats.join(median_errors, "zipcode", "left").select(
        "zipcode",
        "n",
        "n_no_history",
        "avg_actual",
        "mae",
        "median_abs_error",
        "max_abs_error",
    )


def prediction_summary(imputed: DataFrame) -> DataFrame:
    """Return summary statistics and correlations for the predictions and usage in a model-imputed table.

    ``corr`` is optimistic because imputed values equal their predictions; ``corr_known`` uses observed readings only.
    """
    summary = describe(
        imputed.withColumn("reading", F.expr("if(was_imputed, NULL, lusage)")),
        [PREDICTION, TARGET],
        corr=aggregates.pearson(PREDICTION, TARGET),
        corr_known=aggregates.pearson(PREDICTION, "reading"),
    )
    return summary.withColumnRenamed("column_name", "series")


def prediction_sample(imputed: DataFrame, size: int = PLOT_ROWS) -> DataFrame:
    """Return a deterministic sample of (prediction, usage) pairs for plotting."""
    return sample(imputed.select(PREDICTION, TARGET).dropna(), size)


def out_of_time_errors(
    staged: DataFrame, training_year: int = STUDY_WINDOW.years[0]
) -> DataFrame:
    """Train on a single year and compute errors for every month. A gap between the years indicates overfitting."""
    is_training_year = F.col("year") == training_year
    scored = fit_ridge(staged.where(is_training_year)).score(filter_known_usage(staged))
    by_month = scored.groupBy(
        "year",
        "month",
        F.when(is_training_year, "train").otherwise("test").alias("split"),
    )
    return by_month.agg(
        *alias_columns(n="count(*)", n_unseen="count_if(unseen_mozip)"),
        *alias_columns(avg_actual=F.avg(TARGET), avg_predicted=F.avg(PREDICTION)),
        *metrics("mae", "rmse"),
    )


def ablation(staged: DataFrame) -> DataFrame:
    """Return training metrics for the full model and with each feature group dropped. All models are scored in one scan."""
    training_set = TrainingSet.of(staged)
    feature_groups = {"none": (), **FEATURE_GROUPS}
    models = fit_models(
        [
            FitSpec(training_set, without=features)
            for features in feature_groups.values()
        ]
    )
    scored = filter_known_usage(staged)
    metric_structs = []
    for name, model in zip(feature_groups, models):
        scored = model.score(scored).select(
            *scored.columns, F.col(PREDICTION).alias(f"without_{name}")
        )
        info_cols = alias_columns(
            dropped=F.lit(name),
            n="count(*)",
            n_weights=F.lit(model.count_weights()).cast("bigint"),
        )
        metric_structs.append(
            F.struct(
                *info_cols, *metrics("mae", "mse", "r2", predicted=f"without_{name}")
            )
        )
    return scored.agg(F.array(*metric_structs).alias("fits")).select(F.inline("fits"))


def calibration(scored: DataFrame, bin_width: float = 0.25) -> DataFrame:
    """Compare predicted and actual usage in prediction bins of ``bin_width`` log kWh, keyed by ``lower_edge``.

    A bias that grows across the bins means that imputed values are shrunk towards the mean.
    """
    lower_edge = F.floor(F.col(PREDICTION) / bin_width) * bin_width
    by_bin = filter_known_usage(scored).groupBy(lower_edge.alias("lower_edge"))
    summary_cols = alias_columns(
        n="count(*)", avg_predicted=F.avg(PREDICTION), avg_actual=F.avg(TARGET)
    )
    return by_bin.agg(*summary_cols, *metrics("bias", "mae")).where(
        "avg_predicted IS NOT NULL"
    )
