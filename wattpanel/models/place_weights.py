"""Partial out the place (mozip and zipcode) indicators from a regression.

Each regression column is first regressed on the indicators. The residuals determine the few
remaining weights, which are then used to combine the per-column effects into the place
weights (the Frisch-Waugh-Lovell theorem, which also holds with a ridge penalty).

A *design* is a matrix with one row per regression column, expressing it as a linear combination of ``TERMS``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.functions.scalars import dot
from wattpanel.limits import MAX_SOLVER_BYTES
from wattpanel.models.effects import CrossedEffects, solve_in_memory
from wattpanel.models.features import PLACES, TERMS
from wattpanel.session import create_local_dataframe
from wattpanel.sources.scratch import MaterializedFrame, materialize, measure


@dataclass(frozen=True)
class PlaceFit:
    """The result of a place regression. ``explained`` is the part of the columns' cross products explained by place.

    ``weights_for`` takes one coefficient per column and returns a table of ``feature``, ``level``, ``n`` and ``weight``.
    """

    explained: np.ndarray
    weights_for: Callable[[np.ndarray], MaterializedFrame]


class PlaceProblem(NamedTuple):
    """The inputs for a ridge regression of each design column on the place indicators of ``cells``."""

    cells: MaterializedFrame
    design: np.ndarray
    alpha: float


def regress_on_places(problems: Sequence[PlaceProblem]) -> Iterator[PlaceFit]:
    """Yield fits in input order. Solve on the driver, one cell table at a time, if each fits; otherwise batch on Spark."""
    if all(
        cells.n_bytes <= MAX_SOLVER_BYTES.of(cells.rows.sparkSession)
        for cells, _, _ in problems
    ):
        for _, (first, *rest) in groupby(
            problems, key=lambda problem: id(problem.cells)
        ):
            yield from map(_InMemoryPlaceSolver(first.cells).regress, [first, *rest])
    else:
        for _, batch in groupby(problems, key=lambda problem: problem.alpha > 0):
            yield from _regress_distributed(list(batch))


class _InMemoryPlaceSolver:
    """A solver for cells that fit in driver memory. Once they are collected, each fit takes milliseconds."""

    def __init__(self, cells: MaterializedFrame) -> None:
        cells_pdf = cells.rows.toArrow().to_pandas()
        self._spark = cells.rows.sparkSession
        self._sums = cells_pdf[TERMS.names].to_numpy(dtype=float).T
        self._codes, levels = zip(*(pd.factorize(cells_pdf[name]) for name in PLACES))
        self._levels = pa.table(
            {
                "feature": np.repeat(PLACES, [len(values) for values in levels]),
                "level": np.concatenate(levels),
                "n": self._by_level(self._sums[0]).astype(np.int64),
            }
        )

    def regress(self, problem: PlaceProblem) -> PlaceFit:
        """Solve ``problem`` using the collected cells."""
        spark = self._spark
        levels = self._levels
        totals = problem.design @ self._sums
        effects = np.hstack(
            solve_in_memory(*self._codes, self._sums[0], totals, problem.alpha)
        )

        def compute_weights(coefs: np.ndarray) -> MaterializedFrame:
            return MaterializedFrame.of_local(
                spark, levels.append_column("weight", pa.array(coefs @ effects))
            )

        return PlaceFit(
            effects @ np.column_stack([self._by_level(column) for column in totals]),
            compute_weights,
        )

    def _by_level(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(codes, values) for codes in self._codes])


def _regress_distributed(problems: Sequence[PlaceProblem]) -> Iterator[PlaceFit]:
    """Solve all problems as one system on the executors, with separate levels for each (problem, column) pair.

    Dividing a problem's sums by its penalty preserves the solution and rescales the penalty to 1, so all can share it.
    """
    cells = materialize(_totals_by_column(problems))
    scaled = cells.withColumns(
        {name: F.col(name) / F.col("scale") for name in ("n", "total")}
    )
    keys = ["problem", "column"]
    alpha = float(problems[0].alpha > 0)
    solutions = CrossedEffects(
        [*keys, "mozip"], [*keys, "zipcode"], alpha, cluster="hash(problem, column)"
    ).solve(scaled)
    by_place = (
        cells.groupBy(*keys, F.col(name).alias("level"), F.lit(name).alias("feature"))
        .agg(*alias_columns(n="sum(n)", total="sum(total)"))
        .join(
            effects.rows.select(*keys, F.col(name).alias("level"), "effect"),
            [*keys, "level"],
        )
        for name, effects in zip(PLACES, solutions)
    )
    levels = functools.reduce(DataFrame.union, by_place).groupBy(
        "problem", "feature", "level", "n"
    )
    levels = materialize(
        levels.agg(
            *alias_columns(
                columns="sort_array(collect_list(struct(column, effect, total)))"
            )
        )
    )

    max_columns = max(len(problem.design) for problem in problems)
    cross_products = F.array(
        *(
            F.sum(F.col("effect") * F.get("totals", index))
            for index in range(max_columns)
        )
    )
    by_column = levels.selectExpr(
        "problem", "columns.total AS totals", "inline(columns)"
    ).groupBy(*keys)
    explained = {
        (problem_id, column): row
        for problem_id, column, row in by_column.agg(cross_products).collect()
    }

    def compute_weights(problem_id: int, coefs: np.ndarray) -> MaterializedFrame:
        weight = dot("columns.effect", F.lit(coefs)).alias("weight")
        return measure(
            levels.where(F.col("problem") == problem_id).select(
                "feature", "level", "n", weight
            )
        )

    for problem_id, (_, design, _) in enumerate(problems):
        matrix = np.array(
            [
                explained[problem_id, column][: len(design)]
                for column in range(len(design))
            ]
        )
        yield PlaceFit(matrix, functools.partial(compute_weights, problem_id))


def _totals_by_column(problems: Sequence[PlaceProblem]) -> DataFrame:
    """Compute the ``total`` per ``problem``, ``column`` and cell, scanning each distinct cell table once."""
    schema = (
        "problem int, column int, scale double, terms array<int>, factors array<double>"
    )
    total = dot(
        "factors", F.transform("terms", lambda term: F.get("sums", term))
    ).alias("total")
    dfs = []
    for cells in {id(problem.cells): problem.cells for problem in problems}.values():
        rows = [
            (
                problem_id,
                column,
                float(problem.alpha or 1),
                np.flatnonzero(row).tolist(),
                row[row != 0].tolist(),
            )
            for problem_id, problem in enumerate(problems)
            for column, row in enumerate(problem.design)
            if problem.cells is cells
        ]
        problem_ids = F.explode(F.lit(sorted({row[0] for row in rows})))
        exploded = cells.rows.select(
            *PLACES,
            "n",
            *alias_columns(sums=F.array(*TERMS.names), problem=problem_ids),
        )
        exploded = exploded.join(
            F.broadcast(create_local_dataframe(cells.rows.sparkSession, rows, schema)),
            "problem",
        )
        dfs.append(exploded.select("problem", "column", "scale", *PLACES, "n", total))
    return functools.reduce(DataFrame.union, dfs)
