"""Ridge and ordinary least squares regression of usage, solved to the optimum via the normal equations.

Numeric features are not standardised, categorical features are one-hot encoded with all training levels,
and the intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.models.features import (
    FEATURES,
    NUMBERS,
    PLACES,
    TARGET,
    TERMS,
    FeatureProfile,
    FillValues,
    format_level,
)
from wattpanel.models.linear import INTERCEPT, LinearModel, Weight, empty_place_weights
from wattpanel.models.place_weights import PlaceFit, PlaceProblem, regress_on_places
from wattpanel.operators.staging import filter_known_usage
from wattpanel.schema import FLAGS
from wattpanel.session import run_in_parallel

# Default L2 regularisation strength.
RIDGE_ALPHA = 1.0

# Columns with relative variation below this threshold are constant or collinear up to floating-point error.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class TrainingSet:
    """The feature profile and Gram matrix of the training data, sufficient to fit models without rescanning the bills."""

    profile: FeatureProfile
    gram: np.ndarray

    @classmethod
    def of(cls, bills: DataFrame) -> TrainingSet:
        """Build a training set from the bills with known usage."""
        train_df = filter_known_usage(bills)
        profile, grams = run_in_parallel(
            bills.sparkSession,
            lambda: FeatureProfile.of(train_df),
            lambda: TERMS.gram_matrices(train_df, F.lit(0)),
        )
        return cls(profile, grams[0])

    def fit(
        self, alpha: float = RIDGE_ALPHA, without: Collection[str] = ()
    ) -> LinearModel:
        """Fit a model that minimises the sum of squared errors plus ``alpha`` times the sum of squared weights.

        ``without`` lists features to exclude; mozip and zipcode can only be excluded together. With ``alpha`` 0
        the solution is not unique, but all solutions fit the training data equally well.
        """
        return fit_models([FitSpec(self, alpha, without)])[0]

    def weights(
        self, intercept: float, slopes: Mapping[str, float]
    ) -> Iterator[Weight]:
        """Convert the intercept and the numeric and flag slopes to ``Weight`` records, with one per flag level."""
        stats = self.profile.census
        yield Weight(
            INTERCEPT,
            "",
            stats.n,
            intercept + sum(slopes.get(name, 0.0) for name in FLAGS) / 2,
        )
        for name, slope in slopes.items():
            if name in NUMBERS:
                yield Weight(name, "", stats.n, slope)
            for level, n in stats.flag_levels(name).items():
                yield Weight(
                    name, format_level(level), n, slope / 2 if level else -slope / 2
                )


class FitSpec(NamedTuple):
    """A training set and the arguments to its ``fit`` method."""

    training: TrainingSet
    alpha: float = RIDGE_ALPHA
    without: Collection[str] = ()

    @property
    def fills(self) -> FillValues:
        """The fill values of the features included in the model."""
        return {
            name: fill
            for name, fill in self.training.profile.fills.items()
            if name not in self.without
        }


def fit_models(specs: Sequence[FitSpec]) -> list[LinearModel]:
    """Fit several models within the memory budget of a single fit, and in about as many passes over the place data."""
    for _, alpha, without in specs:
        if (
            alpha < 0
            or not set(without) <= set(FEATURES)
            or len(set(without) & set(PLACES)) == 1
        ):
            raise ValueError(
                "alpha must not be negative, and without must name features, with both places or none"
            )
    designs = [
        (
            _DesignMatrix.of(spec.training.gram, spec.fills, spec.alpha)
            if spec.training.profile.census.n
            else None
        )
        for spec in specs
    ]
    problems = {
        index: PlaceProblem(spec.training.profile.census.cells, design.rows, spec.alpha)
        for index, (spec, design) in enumerate(zip(specs, designs))
        if all(name in spec.fills for name in PLACES)
    }
    place_fits = regress_on_places(list(problems.values()))
    models = []
    for index, (spec, design) in enumerate(zip(specs, designs)):
        models.append(
            _build_model(spec, design, next(place_fits) if index in problems else None)
        )
    return models


def _build_model(
    spec: FitSpec, design: _DesignMatrix | None, place_fit: PlaceFit | None
) -> LinearModel:
    spark = spec.training.profile.census.cells.rows.sparkSession
    if design is None:
        return LinearModel([], empty_place_weights(spark), spec.fills)
    cross_products = design.rows @ spec.training.gram @ design.rows.T + np.diag(
        design.penalties
    )
    residual_coefs = design.error_factors(
        cross_products - place_fit.explained if place_fit else cross_products
    )
    place_weights = (
        place_fit.weights_for(residual_coefs)
        if place_fit
        else empty_place_weights(spark)
    )
    return LinearModel(
        list(spec.training.weights(*design.line(residual_coefs))),
        place_weights,
        spec.fills,
    )


def fit_ridge(bills: DataFrame, alpha: float = RIDGE_ALPHA) -> LinearModel:
    """Fit a ridge regression on the bills with known usage."""
    return TrainingSet.of(bills).fit(alpha)


def fit_least_squares(bills: DataFrame) -> LinearModel:
    """Fit an ordinary least squares regression on the bills with known usage."""
    return TrainingSet.of(bills).fit(alpha=0.0)


@dataclass(frozen=True)
class _DesignMatrix:
    """The regression columns other than the place indicators: a constant, the imputed ``inputs`` and the target.

    Each entry of ``rows`` expresses one centred and scaled column in ``TERMS``. This is only for numerical
    stability: the ``penalties`` are scaled to match, so the model equals one fitted on the original columns.
    """

    inputs: list[str]
    rows: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    penalties: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray, fills: FillValues, alpha: float) -> _DesignMatrix:
        inputs = [name for name in (*NUMBERS, *FLAGS) if name in fills]
        constant = TERMS.unit("n")
        columns = np.array(
            [
                constant,
                *(TERMS.filled(name, fills[name]) for name in inputs),
                TERMS.filled(TARGET, 0),
            ]
        )
        # A flag's two indicators get weights of +slope/2 and -slope/2, which halves the penalty on its slope.
        penalties = np.array(
            [0.0, *(alpha / 2 if name in FLAGS else alpha for name in inputs), 0.0]
        )
        means = np.append(0.0, columns[1:] @ gram[0] / gram[0, 0])
        squared_norms = np.diag(columns @ gram @ columns.T) + penalties
        scales = np.sqrt(np.where(squared_norms > 0, squared_norms, 1.0))
        return cls(
            inputs,
            (columns - np.outer(means, constant)) / scales[:, None],
            means,
            scales,
            penalties / scales**2,
        )

    def error_factors(self, cross_products: np.ndarray) -> np.ndarray:
        """Solve the normal equations and return the coefficients that combine the columns into the residual.

        Uses a pseudoinverse, so directions with near-zero eigenvalues get zero weight.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(cross_products[:-1, :-1])
        basis = eigenvectors[:, eigenvalues > _NOISE_TOLERANCE]
        solution = basis @ (
            basis.T
            @ cross_products[:-1, -1]
            / eigenvalues[eigenvalues > _NOISE_TOLERANCE]
        )
        return np.append(-solution, 1.0) * self.sizes[-1]

    def line(self, residual_coefs: np.ndarray) -> tuple[float, dict[str, float]]:
        """Return the intercept and the slope of each input, in the original units."""
        coefs = residual_coefs / self.sizes
        return float(coefs @ self.means - coefs[0]), dict(
            zip(self.inputs, (-coefs[1:-1]).tolist())
        )
