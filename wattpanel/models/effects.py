"""Least squares with two crossed factors, modelling each value as the sum of one effect from each factor.

The input is pre-aggregated into *cells*: a level of each factor, a row count ``n`` and the ``total`` of the
values. The effects minimise the sum of squared errors plus ``alpha`` times the sum of squared effects.

Given the second factor's effects, each first-factor effect is a shrunken mean. Substituting it leaves a
linear system in the second factor only (the Schur complement). Its matrix would have an entry for every pair
of levels that share a first-factor level, so it is never materialized: each matrix-vector product takes one
pass over the cells. Use the higher-cardinality factor as the first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.models.gradients import Operator, ratio, solve_table, solve_vector
from wattpanel.sources.scratch import MaterializedFrame, materialize, measure

# Convergence tolerance: the maximum mean residual per level, relative to the largest cell mean.
TOLERANCE = 1e-13

# Without a penalty, the effects are only identified up to a constant, and rounding error in a large level's sums
# then makes the system inconsistent. This per-row penalty fixes the constant while staying well within the tolerance.
_DAMPING = 2e-14

# Skew threshold: a first-factor level with more cells (e.g. a placeholder id) is never collected into one row or task.
GATHERED_CELLS = 1000


def solve_in_memory(
    first: np.ndarray,
    second: np.ndarray,
    n: np.ndarray,
    totals: np.ndarray,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for both factors' effects for each row of ``totals``. Levels must be zero-indexed and cells unique."""

    def sum_by_level(levels: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.array([np.bincount(levels, row) for row in values])

    def partial_out_first(values: np.ndarray) -> np.ndarray:
        return sum_by_level(
            second, values - share * sum_by_level(first, values)[:, first]
        )

    first_weight = np.bincount(first, n) + alpha
    share = n / first_weight[first]
    penalty = alpha + _DAMPING * np.bincount(second, n)
    diagonal = np.bincount(second, n * (1 - share)) + penalty
    effects = solve_vector(
        multiply=lambda guess: partial_out_first(n * guess[:, second])
        + penalty * guess,
        precondition=lambda residual: ratio(residual, diagonal),
        target=partial_out_first(totals),
        allowed=TOLERANCE
        * np.abs(totals / n).max(axis=1, keepdims=True)
        * np.bincount(second, n),
    )
    return sum_by_level(first, totals - n * effects[:, second]) / first_weight, effects


@dataclass(frozen=True)
class CrossedEffects:
    """Distributed solver for a DataFrame of cells, where ``first`` and ``second`` list each factor's key columns.

    Duplicate cells are allowed. After aggregation, a level has at most one cell per level of the other factor,
    regardless of its row count. ``cluster`` is a SQL expression that speeds up convergence when second-factor
    levels with the same value mostly co-occur with the same first-factor levels.
    """

    first: Sequence[str]
    second: Sequence[str]
    alpha: float
    tolerance: float = TOLERANCE
    cluster: str = "0"

    def solve(self, cells: DataFrame) -> tuple[MaterializedFrame, MaterializedFrame]:
        """Return one table per factor with each level's row count ``n`` and fitted ``effect``."""
        levels = measure(
            cells.groupBy(*self.second, *alias_columns(cluster=self.cluster))
            .agg(
                *alias_columns(
                    n="sum(n)", total="sum(total)", scale="max(abs(total / n))"
                )
            )
            .groupBy(*self.second)
            .agg(
                *alias_columns(
                    n="sum(n)",
                    total="sum(total)",
                    scale="max(scale)",
                    cluster="max_by(cluster, n)",
                )
            ),
            scale="coalesce(max(scale), 0)",
        )
        row_tolerance = self.tolerance * levels.metrics["scale"]
        second_effects = (self._few_levels if levels.is_small else self._many_levels)(
            cells, levels, row_tolerance
        )
        first_effects_df = (
            cells.join(second_effects.join_side().drop("n"), list(self.second))
            .groupBy(*self.first)
            .agg(
                *alias_columns(
                    n="sum(n)",
                    effect=F.expr("sum(total - n * effect)")
                    / (F.sum("n") + self.alpha),
                )
            )
        )
        return measure(first_effects_df), second_effects

    def _few_levels(
        self, cells: DataFrame, levels: MaterializedFrame, row_tolerance: float
    ) -> MaterializedFrame:
        """Solve for the second factor's effects as a driver-side vector that is sent to the tasks on each pass."""
        spark = cells.sparkSession
        level_table = levels.rows.toArrow()
        slots = level_table.select(self.second).append_column(
            "slot", pa.array(range(len(level_table)), pa.int32())
        )
        indexed_df = cells.join(
            MaterializedFrame.of_local(spark, slots).join_side(), list(self.second)
        )
        patterns_df, skewed_cells = self._patterns(indexed_df)
        # Per level: the part of its total explained by the first factor, and terms of the matrix diagonal and row sum.
        sums = (
            patterns_df.selectExpr("copies", "total", "weight", "inline(cells)")
            .unionByName(
                skewed_cells.rows.selectExpr(
                    "1 AS copies", "total", "weight", "slot", "n"
                )
            )
            .selectExpr("*", "n / weight AS share")
            .groupBy("slot")
            .agg(
                *alias_columns(
                    taken="sum(share * total)",
                    own="sum(copies * n * share)",
                    shares="sum(copies * share)",
                )
            )
            .toArrow()
            .sort_by("slot")
        )
        n = level_table["n"].to_numpy()
        total = level_table["total"].to_numpy()
        explained, projection_diag, shares = (
            sums[name].to_numpy() for name in ("taken", "own", "shares")
        )
        clusters, _ = pd.factorize(
            level_table["cluster"].to_pandas(), use_na_sentinel=False
        )
        penalty = self.alpha + _DAMPING * n
        effects = solve_vector(
            multiply=lambda guess: (n + penalty) * guess
            - _project_onto_first_factor(patterns_df, guess)
            - self._taken(skewed_cells, guess),
            precondition=_build_cluster_preconditioner(
                clusters, n - projection_diag + penalty, self.alpha * shares + penalty
            ),
            target=total - explained,
            allowed=row_tolerance * n,
        )
        return MaterializedFrame.of_local(
            spark,
            level_table.select([*self.second, "n"]).append_column(
                "effect", pa.array(effects)
            ),
        )

    def _patterns(self, cells: DataFrame) -> tuple[DataFrame, MaterializedFrame]:
        """Collect each first-factor level's cells into an array, returning skewed levels separately as one row per cell.

        Both outputs include ``weight`` and ``total``. Levels with identical cells are equivalent, so they are
        deduplicated and counted in ``copies``, and each pass reads the pattern only once.
        """
        first_keys = list(self.first)
        level_aggs = alias_columns(weight=F.sum("n") + self.alpha, total="sum(total)")
        merged_df = materialize(
            cells.groupBy(*first_keys, "slot").agg(
                *alias_columns(n="sum(n)", total="sum(total)")
            )
        )
        levels_df = merged_df.groupBy(*first_keys).agg(
            *level_aggs, *alias_columns(n_cells="count(*)")
        )
        skewed_levels = measure(levels_df.where(F.col("n_cells") > GATHERED_CELLS))
        patterns_df = (
            merged_df.join(skewed_levels.join_side(), first_keys, "left_anti")
            .groupBy(*first_keys)
            .agg(
                *alias_columns(cells="sort_array(collect_list(struct(slot, n)))"),
                *level_aggs,
            )
            .groupBy("cells", "weight")
            .agg(*alias_columns(copies="count(*)", total="sum(total)"))
        )
        skewed_df = merged_df.drop("total").join(skewed_levels.join_side(), first_keys)
        return materialize(patterns_df), (
            measure(skewed_df)
            if skewed_levels.n_bytes
            else MaterializedFrame(skewed_df.limit(0), 0)
        )

    def _taken(self, cells: MaterializedFrame, guess: np.ndarray) -> np.ndarray:
        """Compute ``_project_onto_first_factor`` for one row per cell: aggregate by first-factor level and join back."""
        if not cells.n_bytes:
            return np.zeros_like(guess)
        guess_lookup = MaterializedFrame.of_local(
            cells.rows.sparkSession,
            pa.table({"slot": np.arange(len(guess)), "guess": guess}),
        )
        joined_df = cells.rows.join(guess_lookup.join_side(), "slot")
        with_means_df = self._with_first_sums(
            joined_df, mean=F.expr("n * guess / weight")
        )
        slots, projection = (
            with_means_df.groupBy("slot").agg(F.expr("sum(n * mean)")).toArrow().columns
        )
        return np.bincount(slots, projection, minlength=len(guess))

    def _with_first_sums(self, cells: DataFrame, **exprs: Column) -> DataFrame:
        """Add sums by first-factor level to each cell. Unlike a window, this keeps a skewed level spread across tasks."""
        sums_df = cells.groupBy(*self.first).agg(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        )
        return cells.join(measure(sums_df).join_side(), list(self.first))

    def _many_levels(
        self, cells: DataFrame, levels: MaterializedFrame, row_tolerance: float
    ) -> MaterializedFrame:
        """Solve for the second factor's effects as a distributed table that is joined to the cells on each pass."""
        second_keys = list(self.second)
        penalty = self.alpha + _DAMPING * F.col("n")

        def multiply(state_df: DataFrame) -> DataFrame:
            joined_df = shares_df.join(
                state_df.select(*second_keys, "guess"), second_keys
            )
            joined_df = self._with_first_sums(joined_df, taken=F.expr("n * guess"))
            product_df = state_df.join(
                joined_df.groupBy(*second_keys).agg(
                    *alias_columns(product="sum(n * guess - share * taken)")
                ),
                second_keys,
            )
            return product_df.withColumn(
                "product", F.col("product") + penalty * F.col("guess")
            )

        merged_df = cells.groupBy(*dict.fromkeys([*self.first, *second_keys])).agg(
            *alias_columns(n="sum(n)", total="sum(total)")
        )
        with_totals_df = self._with_first_sums(
            materialize(merged_df), first_n=F.col("n"), first_total=F.col("total")
        )
        shares_df = materialize(
            with_totals_df.withColumn(
                "share", F.col("n") / (F.col("first_n") + self.alpha)
            )
        )
        system_df = materialize(
            shares_df.groupBy(*second_keys)
            .agg(
                *alias_columns(
                    n="sum(n)",
                    target="sum(total - share * first_total)",
                    diagonal="sum(n * (1 - share))",
                )
            )
            .withColumns(
                {
                    "diagonal": F.col("diagonal") + penalty,
                    "allowed": F.col("n") * row_tolerance,
                }
            )
        )
        return MaterializedFrame(
            solve_table(system_df, multiply).select(
                *second_keys, "n", *alias_columns(effect="solution")
            ),
            levels.n_bytes,
        )


def _project_onto_first_factor(patterns_df: DataFrame, guess: np.ndarray) -> np.ndarray:
    """Compute the part of ``guess`` explained by the first factor, summed by second-factor level, in one pass."""

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        projection = np.zeros(len(guess))
        for batch in batches:
            parent_indices = batch["cells"].value_parent_indices().to_numpy()
            slots, n = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            means = (
                np.bincount(parent_indices, n * guess[slots])
                * batch["factor"].to_numpy()
            )
            np.add.at(projection, slots, n * means[parent_indices])
        yield pa.record_batch(
            {"slot": np.flatnonzero(projection), "taken": projection[projection != 0]}
        )

    partial_sums_df = patterns_df.selectExpr(
        "cells", "copies / weight AS factor"
    ).mapInArrow(project_partition, "slot long, taken double")
    slots, projection = partial_sums_df.groupBy("slot").sum("taken").toArrow().columns
    return np.bincount(slots, projection, minlength=len(guess))


def _build_cluster_preconditioner(
    clusters: np.ndarray, diagonal: np.ndarray, row_sums: np.ndarray
) -> Operator:
    """Build a diagonal (Jacobi) preconditioner with an additional coarse correction for each cluster of levels.

    The first factor can absorb a shift of an entire cluster, which slows convergence without this correction.
    """
    ones = np.ones(clusters.max(initial=-1) + 1)
    correction = np.maximum(
        ratio(ones, np.bincount(clusters, row_sums))
        - ratio(ones, np.bincount(clusters, diagonal)),
        0,
    )
    return (
        lambda residual: ratio(residual, diagonal)
        + (correction * np.bincount(clusters, residual))[clusters]
    )
