"""Chained imputation: impute missing current and past usage by iteratively regressing each column on the others.

A row-level implementation would scan the bills seventy times for ten iterations over seven columns. However,
bills with the same *missingness pattern* are treated identically, so at every step their values are the same
linear function of their observed values. The regressions can therefore run on one Gram matrix per pattern
(at most 128), and the resulting functions are applied in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.scalars import bit_mask, dot
from wattpanel.models.moments import Terms
from wattpanel.operators.quantiles import column_medians
from wattpanel.schema import USAGE
from wattpanel.session import run_in_parallel, create_local_dataframe

SWEEPS = 10

# Each bill's feature vector is a constant 1 (the intercept) followed by its usage columns.
_POSITIONS = {name: position for position, name in enumerate(USAGE, start=1)}
_WIDTH = len(USAGE) + 1


def fill_chained(
    staged_df: DataFrame, n_iterations: int = SWEEPS, alpha: float = 1.0
) -> DataFrame:
    """Impute nulls in the seven usage columns and record each bill's original null count in ``n_filled``.

    Nulls are initialized to the column median. Each iteration fits a ridge regression of each column in turn
    on the others, using the bills where it is observed, and replaces its missing values with the predictions.
    """
    spark = staged_df.sparkSession
    bills_df = staged_df.withColumn("pattern", bit_mask(map(F.isnull, USAGE)))
    grams, medians = run_in_parallel(
        spark,
        lambda: Terms(USAGE).gram_matrices(bills_df, F.col("pattern")),
        lambda: dict(column_medians(bills_df, [], USAGE).collect()),
    )
    matrices = _fit_fill_matrices(
        {pattern: gram[:_WIDTH, :_WIDTH] for pattern, gram in grams.items()},
        medians,
        n_iterations,
        alpha,
    )
    rows = [(pattern, matrix.tolist()) for pattern, matrix in matrices.items()]
    matrices_df = create_local_dataframe(
        spark, rows, "pattern int, factors array<array<double>>"
    )

    features = F.array(F.lit(1.0), *map(F.zeroifnull, USAGE))
    fill_values = {
        name: dot(F.get("factors", _POSITIONS[name]), features) for name in medians
    }
    return (
        bills_df.join(F.broadcast(matrices_df), "pattern")
        .withColumns(
            {
                name: F.coalesce(name, fill_value)
                for name, fill_value in fill_values.items()
            }
        )
        .select(*staged_df.columns, F.bit_count("pattern").alias("n_filled"))
    )


def _fit_fill_matrices(
    grams: Mapping[int, np.ndarray],
    medians: Mapping[str, float],
    n_iterations: int,
    alpha: float,
) -> dict[int, np.ndarray]:
    """Fit one matrix per missingness pattern that maps a bill's vector, with nulls as 0, to its imputed vector."""
    matrices = {pattern: np.eye(_WIDTH) for pattern in grams}
    positions = sorted(_POSITIONS[name] for name in medians)
    null_patterns = {
        position: {pattern for pattern in grams if pattern >> (position - 1) & 1}
        for position in positions
    }
    for name, median in medians.items():
        for pattern in null_patterns[_POSITIONS[name]]:
            matrices[pattern][_POSITIONS[name]] = median * np.eye(_WIDTH)[0]

    for target in positions * n_iterations:
        predictors = [0, *(position for position in positions if position != target)]
        observed_patterns = (
            pattern for pattern in grams if pattern not in null_patterns[target]
        )
        gram = sum(
            matrices[pattern] @ grams[pattern] @ matrices[pattern].T
            for pattern in observed_patterns
        )
        penalty = np.diag([0.0] + [alpha] * (len(predictors) - 1))
        weights = np.linalg.solve(
            gram[np.ix_(predictors, predictors)] + penalty, gram[predictors, target]
        )
        for pattern in null_patterns[target]:
            matrices[pattern][target] = weights @ matrices[pattern][predictors]
    return matrices
