"""Select the ridge penalty by k-fold cross-validation.

Squared errors are computed from the same sufficient statistics as the models, and those are additive across
folds. The search therefore scans the bills no more often than a single fit, for any number of penalties and folds.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import total
from wattpanel.functions.scalars import dot
from wattpanel.models.features import (
    NUMBERS,
    PLACES,
    TERMS,
    TrainingStatistics,
    FeatureProfile,
    join_by_place,
)
from wattpanel.models.linear import LinearModel
from wattpanel.models.regression import FitSpec, TrainingSet, fit_models
from wattpanel.operators.quantiles import column_medians
from wattpanel.operators.sampling import SEED, with_fold
from wattpanel.operators.staging import filter_known_usage
from wattpanel.session import run_in_parallel, create_local_dataframe
from wattpanel.sources.scratch import materialize, measure

ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)
FOLDS = 5


def search_alpha(
    staged_df: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the training and cross-validation MSE for each ridge penalty; ``best`` flags the selected one."""
    fold_stats = _FoldStatistics.of(
        with_fold(filter_known_usage(staged_df), n_folds, seed), n_folds
    )
    n = int(sum(fold_stats.grams)[0, 0])

    training_sets = fold_stats.training_sets()
    models = fit_models(
        [
            FitSpec(training_set, alpha)
            for training_set in training_sets
            for alpha in alphas
        ]
    )
    eval_folds = [
        [fold] if fold < n_folds else range(n_folds)
        for fold in range(n_folds + 1)
        for _ in alphas
    ]
    errors = fold_stats.squared_errors(list(map(_Trial, models, eval_folds)))
    *fold_errors, train_mse = errors.reshape(len(training_sets), len(alphas)) / max(
        n, 1
    )
    results = pd.DataFrame(
        {"alpha": alphas, "n": n, "train_mse": train_mse, "cv_mse": sum(fold_errors)}
    )
    ranked = results.dropna().sort_values(["cv_mse", "alpha"], ascending=[True, False])
    results["best"] = results.index.isin(ranked.index[:1])
    return staged_df.sparkSession.createDataFrame(
        pa.Table.from_pandas(results.astype({"alpha": float}))
    )


def _explode_training_sets(df: DataFrame, n_folds: int) -> DataFrame:
    """Replicate each row for every held-out fold ``out`` except its own. ``out == n_folds`` is the full dataset."""
    return df.withColumn(
        "out", F.explode(F.lit(np.arange(n_folds + 1, dtype=np.int16)))
    ).where("out != fold")


class _Trial(NamedTuple):
    """A model and the folds it is evaluated on."""

    model: LinearModel
    folds: Sequence[int]


@dataclass(frozen=True)
class _FoldStatistics:
    """Per-location sums and the Gram matrix for each fold, plus the ``medians`` of each training set."""

    cells: DataFrame
    grams: Sequence[np.ndarray]
    medians: Sequence[Mapping[str, float]]

    @classmethod
    def of(cls, bills_df: DataFrame, n_folds: int) -> _FoldStatistics:
        cells_df, grams, median_rows = run_in_parallel(
            bills_df.sparkSession,
            lambda: materialize(TERMS.sums(bills_df, ["fold", *PLACES])),
            lambda: TERMS.gram_matrices(bills_df, F.col("fold")),
            lambda: column_medians(
                _explode_training_sets(bills_df, n_folds), ["out"], NUMBERS
            ).collect(),
        )
        medians = [
            {row.column_name: row.median for row in median_rows if row.out == holdout}
            for holdout in range(n_folds + 1)
        ]
        return cls(cells_df, [grams[fold] for fold in range(n_folds)], medians)

    def training_sets(self) -> list[TrainingSet]:
        """Return one training set per held-out fold, then the full dataset, each with its own imputation values."""
        n_folds, training_sets = len(self.grams), []
        sums_df = TERMS.merge(
            _explode_training_sets(self.cells, n_folds), ["out", *PLACES]
        )
        for holdout, stats in enumerate(
            TrainingStatistics.of_sets(sums_df, "out", n_folds + 1)
        ):
            gram = sum(gram for fold, gram in enumerate(self.grams) if fold != holdout)
            training_sets.append(
                TrainingSet(FeatureProfile(stats, self.medians[holdout]), gram)
            )
        return training_sets

    def squared_errors(self, trials: Sequence[_Trial]) -> np.ndarray:
        """Return the sum of squared errors for each trial, or NaN if its model has no weights.

        A bill's error is ``r - p``, where ``r`` is a linear combination of its terms and ``p`` is the sum of its
        location weights. The Gram matrix gives the sum of ``r * r``, and the cells give that of ``p * p - 2 * p * r``.
        """
        location_errors = self._place_errors(trials)
        errors = np.full(len(trials), np.nan)
        for index, (model, folds) in enumerate(trials):
            if model.weights:
                r = model.error_terms()
                errors[index] = r @ sum(
                    self.grams[fold] for fold in folds
                ) @ r + location_errors.get(index, 0.0)
        return errors.clip(min=0)

    def _place_errors(self, trials: Sequence[_Trial]) -> dict[int, float]:
        spark = self.cells.sparkSession
        rows = [
            (index, fold, model.error_terms().tolist(), *map(model.fills.get, PLACES))
            for index, (model, folds) in enumerate(trials)
            for fold in folds
        ]
        trial_folds_df = create_local_dataframe(
            spark,
            rows,
            "trial int, fold int, r array<double>, mozip_fill string, zipcode_fill string",
        )
        weight_dfs = (
            trial.model.places.rows.withColumn("trial", F.lit(index))
            for index, trial in enumerate(trials)
        )
        weights = measure(
            functools.reduce(DataFrame.union, weight_dfs).coalesce(
                spark.sparkContext.defaultParallelism
            )
        )

        fill_values = {name: F.col(f"{name}_fill") for name in PLACES}
        cells_df = self.cells.select(
            "fold", *PLACES, "n", F.array(*TERMS.names).alias("sums")
        )
        weighted_df = join_by_place(
            cells_df.join(F.broadcast(trial_folds_df), "fold"),
            weights,
            "weight",
            fill_values,
            "trial",
        )
        p = total(F.zeroifnull(f"{name}_weight") for name in PLACES)
        return dict(
            weighted_df.groupBy("trial")
            .agg(F.sum(p * (F.col("n") * p - 2 * dot("r", "sums"))))
            .collect()
        )
