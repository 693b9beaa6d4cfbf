"""Scoring and table serialization for a fitted linear model of usage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.functions.columns import total
from wattpanel.models.features import (
    CATEGORIES,
    NUMBERS,
    PLACES,
    TARGET,
    TERMS,
    FillValues,
    join_by_place,
    format_level,
)
from wattpanel.schema import FLAGS
from wattpanel.session import create_local_dataframe
from wattpanel.sources.scratch import MaterializedFrame, measure

# The prediction column added by scoring.
PREDICTION = "lusage_pred_model"
INTERCEPT = "intercept"

_WEIGHT_SCHEMA = "feature string, level string, n bigint, weight double"


class Weight(NamedTuple):
    """The coefficient of a numeric feature or categorical level, with its training row count."""

    feature: str
    level: str
    n: int
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A model with in-memory ``weights`` (intercept, numeric features, flags) and a table of place weights, ``places``.

    A model fitted on an empty training set has no weights and predicts null.
    """

    weights: Sequence[Weight]
    places: MaterializedFrame
    fills: FillValues

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LinearModel:
        """Load a model serialized by ``to_table``. The model stays valid if the source table is later overwritten."""
        is_place = F.col("feature").isin(*PLACES)
        rows = model_df.where(~is_place | F.expr("level = fill_text")).collect()
        fills = {row.feature: row.fill_number for row in rows if row.feature in NUMBERS}
        fills |= {
            row.feature: row.fill_text == "true" for row in rows if row.feature in FLAGS
        }
        fills |= {row.feature: row.fill_text for row in rows if row.feature in PLACES}
        weights = [
            Weight(row.feature, row.level, row.n, row.weight)
            for row in rows
            if row.feature not in PLACES
        ]
        return cls(
            weights, measure(model_df.where(is_place).select(*Weight._fields)), fills
        )

    def coefficients(self) -> DataFrame:
        """Return one row per weight. Categorical features keep all levels; no reference level is dropped."""
        return create_local_dataframe(
            self.places.rows.sparkSession, self.weights, _WEIGHT_SCHEMA
        ).union(self.places.rows)

    def count_weights(self) -> int:
        """Return the number of weights, excluding the intercept."""
        return self.places.rows.count() + sum(
            weight.feature != INTERCEPT for weight in self.weights
        )

    def to_table(self) -> DataFrame:
        """Serialize the model as a DataFrame of coefficients, each with its feature's fill value."""

        def lookup_by_feature(values: dict[str, float | str]) -> Column:
            return F.coalesce(
                *(
                    F.when(F.col("feature") == name, value)
                    for name, value in values.items()
                ),
                F.lit(None),
            )

        numeric_fills = {
            name: fill for name, fill in self.fills.items() if name in NUMBERS
        }
        text_fills = {
            name: format_level(fill)
            for name, fill in self.fills.items()
            if name in CATEGORIES
        }
        return self.coefficients().withColumns(
            {
                "fill_number": lookup_by_feature(numeric_fills).cast("double"),
                "fill_text": lookup_by_feature(text_fills).cast("string"),
            }
        )

    def score(self, bills: DataFrame) -> DataFrame:
        """Add the prediction, ``unseen_mozip`` and ``unseen_zipcode`` columns. Supports streaming DataFrames."""
        # The constant term assumes every feature is null; each non-null feature adds its offset from that baseline.
        coefs = dict(zip(TERMS.names, self._prediction_terms().tolist()))
        terms = [
            F.lit(coefs["n"] if self.weights else None),
            *(F.zeroifnull(f"{name}_weight") for name in PLACES),
        ]
        for name in (
            feature for feature in (*NUMBERS, *FLAGS) if feature in self.fills
        ):
            terms.append(
                F.zeroifnull(
                    F.col(name).cast("double") * coefs[f"sum_{name}"]
                    + coefs[f"known_{name}"]
                )
            )
        joined = join_by_place(
            bills,
            self.places,
            "weight",
            {name: F.lit(self.fills.get(name)) for name in PLACES},
        )
        unseen_flags = (
            F.isnull(f"{name}_weight").alias(f"unseen_{name}") for name in PLACES
        )
        return joined.select(
            *bills.columns, total(terms).alias(PREDICTION), *unseen_flags
        )

    def error_terms(self) -> np.ndarray:
        """Return the residual (usage minus prediction), excluding place weights, as a linear combination of ``TERMS``."""
        return TERMS.filled(TARGET, 0) - self._prediction_terms()

    def _prediction_terms(self) -> np.ndarray:
        constant = TERMS.unit("n")
        prediction = np.zeros_like(constant)
        for feature, level, _, weight in self.weights:
            feature_terms = (
                constant
                if feature == INTERCEPT
                else TERMS.filled(feature, self.fills[feature])
            )
            prediction += weight * (
                constant - feature_terms if level == "false" else feature_terms
            )
        return prediction


def empty_place_weights(spark: SparkSession) -> MaterializedFrame:
    """Return an empty ``places`` table for a model without place features."""
    return MaterializedFrame(create_local_dataframe(spark, [], _WEIGHT_SCHEMA), 0)
