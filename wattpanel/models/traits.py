"""How usage differs with household traits within the same location and month.

Taking each mozip's means from all columns stands in for one intercept per mozip. Standard errors are clustered by
household, since its bills are alike. Only two small matrices leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns, total
from wattpanel.models.moments import Terms
from wattpanel.schema import BILL_COLUMNS, FLAGS
from wattpanel.session import create_local_dataframe
from wattpanel.sources.scratch import measure

TRAITS = (*(name for name in BILL_COLUMNS if name in FLAGS), "size_sqft")

# Drop a trait unless its residual sum of squares exceeds both tolerances (relative and per-row, respectively).
_COLLINEARITY_TOLERANCE = 1e-10
_ZERO_VARIANCE_TOLERANCE = 1e-20


def trait_effects(staged: DataFrame) -> DataFrame:
    """Return the ``estimate`` and ``std_error`` for each flag and for log floor area, using complete cases only.

    Both are null for a trait that is collinear with the location fixed effects and the preceding traits.
    """
    columns = {name: F.col(name).cast("double") for name in (*TRAITS, "lusage")} | {
        "size_sqft": F.ln("size_sqft")
    }
    bills = (
        staged.where("size_sqft > 0")
        .select("hh_id", "mozip", *alias_columns(**columns))
        .dropna()
    )
    means = measure(
        bills.groupBy("mozip").agg(
            *(F.avg(name).alias(f"mean_{name}") for name in columns)
        )
    )
    deviations = ((F.col(name) - F.col(f"mean_{name}")).alias(name) for name in columns)
    demeaned = bills.join(means.join_side(), "mozip").select("hh_id", *deviations)

    n, gram = _compute_gram_matrix(demeaned, list(columns))
    fitted_indices = _find_independent_columns(gram[:-1, :-1], n)
    gram_inv = np.linalg.inv(gram[np.ix_(fitted_indices, fitted_indices)])
    estimates = gram_inv @ gram[fitted_indices, -1]
    fitted_terms = (
        F.col(TRAITS[index]) * coef
        for index, coef in zip(fitted_indices, estimates.tolist())
    )
    residuals = demeaned.withColumn(
        "residual", F.col("lusage") - total([F.lit(0.0), *fitted_terms])
    )
    scores = residuals.groupBy("hh_id").agg(
        *(F.sum(F.col(name) * F.col("residual")).alias(name) for name in TRAITS)
    )
    n_households, score_gram = _compute_gram_matrix(scores, TRAITS)
    std_errors = np.sqrt(
        np.diag(
            gram_inv @ score_gram[np.ix_(fitted_indices, fitted_indices)] @ gram_inv
        ).clip(min=0)
    )

    results = dict(zip(fitted_indices, zip(estimates.tolist(), std_errors.tolist())))
    rows = [
        (name, n, n_households, *results.get(index, (None, None)))
        for index, name in enumerate(TRAITS)
    ]
    schema = (
        "term string, n bigint, n_households bigint, estimate double, std_error double"
    )
    return create_local_dataframe(staged.sparkSession, rows, schema)


def _compute_gram_matrix(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray]:
    """Return the row count and the Gram matrix (X'X) of ``columns``."""
    gram = Terms(tuple(columns)).gram_matrices(df, F.lit(0))[0]
    end = len(columns) + 1
    return int(gram[0, 0]), gram[1:end, 1:end]


def _find_independent_columns(gram: np.ndarray, n_rows: int) -> list[int]:
    """Return the indices of columns that are linearly independent of earlier ones, using Gaussian elimination."""
    residual, independent_indices = gram.copy(), []
    for index in range(len(gram)):
        if residual[index, index] > max(
            _COLLINEARITY_TOLERANCE * gram[index, index],
            _ZERO_VARIANCE_TOLERANCE * n_rows,
        ):
            independent_indices.append(index)
            residual -= (
                np.outer(residual[index], residual[index]) / residual[index, index]
            )
    return independent_indices
