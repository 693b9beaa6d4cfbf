"""Matrix-free conjugate gradient solvers for symmetric linear systems.

``solve_vector`` works on in-memory arrays, and ``solve_table`` keeps the unknowns in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.sources.scratch import measure

# Convergence usually takes tens of iterations, but a long chain of weakly connected levels needs a few per level.
MAX_ITERATIONS = 100_000

Operator = Callable[[np.ndarray], np.ndarray]


def solve_vector(
    multiply: Operator, precondition: Operator, target: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Solve ``multiply(x) = target`` to absolute tolerance ``allowed``. Rows of a 2-D ``target`` are solved as a batch."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * right).sum(axis=-1, keepdims=True)

    residual = target
    solution = np.zeros_like(target)
    direction = np.zeros_like(target)
    rho = dot(direction, direction)
    for _ in range(MAX_ITERATIONS):
        unconverged = (np.abs(residual) > allowed).any(axis=-1, keepdims=True)
        if not unconverged.any():
            return solution
        preconditioned_residual = precondition(residual)
        rho, prev_rho = dot(residual, preconditioned_residual), rho
        direction = unconverged * (
            preconditioned_residual + ratio(rho, prev_rho) * direction
        )
        matvec_product = multiply(direction)
        step_size = ratio(rho, dot(direction, matvec_product))
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_product
    raise ArithmeticError(f"no convergence in {MAX_ITERATIONS} iterations")


def solve_table(
    unknowns: DataFrame, multiply: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a ``solution`` column to a DataFrame holding each unknown's ``target``, ``diagonal`` and tolerance (``allowed``).

    ``multiply`` must add a ``product`` column: the matrix times the ``guess`` column. Uses the variant of
    Chronopoulos and Gear (1989), so both inner products of an iteration are computed in a single Spark job.
    """
    zeros = dict.fromkeys(("solution", "direction", "response"), F.lit(0.0))
    state = unknowns.withColumns({"residual": F.col("target"), **zeros})
    prev_rho = step_size = np.inf
    for _ in range(MAX_ITERATIONS):
        materialized = measure(
            multiply(
                state.withColumn(
                    "guess", F.expr("if(diagonal > 0, residual / diagonal, 0)")
                )
            ),
            is_open="bool_or(abs(residual) > allowed)",
            energy="sum(residual * guess)",
            curvature="sum(product * guess)",
        )
        unconverged, rho, curvature = materialized.metrics.values()
        if not unconverged:
            return materialized.rows.select(*unknowns.columns, "solution")
        beta = rho / prev_rho
        step_size = rho / (curvature - beta * rho / step_size)
        prev_rho = rho
        state = (
            materialized.rows.withColumn(
                "direction", F.col("guess") + beta * F.col("direction")
            )
            .withColumn("response", F.col("product") + beta * F.col("response"))
            .withColumn("solution", F.col("solution") + step_size * F.col("direction"))
            .withColumn("residual", F.col("residual") - step_size * F.col("response"))
            .drop("guess", "product")
        )
    raise ArithmeticError(f"no convergence in {MAX_ITERATIONS} iterations")


def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive (nothing to solve)."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
