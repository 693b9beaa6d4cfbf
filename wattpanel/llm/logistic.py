"""Logistic regression and probability calibration on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 30
_INTERCEPT_PENALTY = 1e-2


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the logistic function."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LogisticModel:
    """A binary classifier that models log odds as a linear function of the features."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return features @ self.weights + self.intercept

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, l2_penalty: float
    ) -> LogisticModel:
        """Fit by minimizing log loss plus ``l2_penalty / 2 * sum(weights**2)`` with damped Newton steps."""
        feature_means = features.sum(axis=0) / max(len(features), 1)
        design_matrix = np.column_stack(
            [features - feature_means, np.ones(len(features))]
        )
        penalties = np.append(
            np.full(len(feature_means), l2_penalty), _INTERCEPT_PENALTY
        )

        def compute_loss(weights: np.ndarray) -> float:
            margins = design_matrix @ weights
            return (
                np.sum(np.logaddexp(0, margins) - targets * margins)
                + penalties @ weights**2 / 2
            )

        weights = np.zeros(len(penalties))
        for _ in range(_MAX_ITERATIONS):
            probabilities = sigmoid(design_matrix @ weights)
            gradient = design_matrix.T @ (probabilities - targets) + penalties * weights
            weighted_design = (
                design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalties), gradient
            )
            if gradient @ step < 1e-6:
                break
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights = weights - step
        return cls(weights[:-1], float(weights[-1] - feature_means @ weights[:-1]))

    def calibrated(
        self, features: np.ndarray, is_positive: np.ndarray
    ) -> LogisticModel:
        """Return this model calibrated on held-out rows by Platt scaling, or unchanged if either class is missing."""
        n_positive = is_positive.sum()
        n_negative = (~is_positive).sum()
        if not n_positive or not n_negative:
            return self
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        calibrator = LogisticModel.fit(
            self.log_odds(features)[:, None], targets, _INTERCEPT_PENALTY
        )
        return LogisticModel(
            self.weights * calibrator.weights[0],
            self.intercept * calibrator.weights[0] + calibrator.intercept,
        )
