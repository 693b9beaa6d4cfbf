"""Tests for the crossed-effects solver on the ill-conditioned and singular systems that very large tables produce."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from wattpanel.models import gradients
from wattpanel.models.effects import solve_in_memory

MONTHS = 10


def make_synthetic_cells(seed, zipcodes, typical_size, strays):
    """Generate ten mozips per zipcode with heavily skewed sizes, plus `strays` bills with random mozip/zipcode pairs."""
    rng = np.random.default_rng(seed)
    mozips = np.arange(zipcodes * MONTHS)
    sizes = np.ceil(
        typical_size
        * rng.pareto(1.2, zipcodes)[mozips // MONTHS]
        * rng.uniform(0.5, 1, len(mozips))
    )
    cells = pd.DataFrame(
        {
            "mozip": np.append(mozips, rng.integers(0, len(mozips), strays)),
            "zipcode": np.append(mozips // MONTHS, rng.integers(0, zipcodes, strays)),
            "n": np.append(sizes, np.ones(strays)),
        }
    )
    cells = cells.groupby(["mozip", "zipcode"], as_index=False).sum()
    mozip, zipcode, n = (cells[name].to_numpy() for name in cells)
    noisy_zipcode_effects = rng.normal(size=zipcodes)[zipcode] + rng.normal(
        size=len(n)
    ) / np.sqrt(n)
    means = np.array(
        [
            np.ones(len(n)),
            mozip % 5 - 2.03,
            rng.normal(size=len(n)),
            noisy_zipcode_effects,
        ]
    )
    return mozip, zipcode, n, means * n


@pytest.mark.parametrize("alpha", [0.0, 0.1, 1000.0])
def test_fitted_values_match_dense_least_squares(alpha):
    mozip, zipcode, n, totals = make_synthetic_cells(
        0, zipcodes=6, typical_size=5, strays=4
    )
    mozip_effects, zipcode_effects = solve_in_memory(mozip, zipcode, n, totals, alpha)
    indicators = np.hstack([np.eye(6 * MONTHS)[mozip], np.eye(6)[zipcode]])
    for total, fitted in zip(
        totals, mozip_effects[:, mozip] + zipcode_effects[:, zipcode]
    ):
        weights = brute_force.ridge(
            indicators * np.sqrt(n)[:, None], total / np.sqrt(n), alpha, intercept=False
        )
        np.testing.assert_allclose(fitted, indicators @ weights, atol=1e-9)


@pytest.mark.parametrize("alpha", [0.0, 1.0])
@pytest.mark.parametrize("typical_size", [1e3, 1e6, 1e9])
def test_solver_converges_with_skewed_level_sizes(alpha, typical_size, monkeypatch):
    monkeypatch.setattr(gradients, "MAX_ITERATIONS", 2000)
    for seed in range(8):
        mozip, zipcode, n, totals = make_synthetic_cells(
            seed, zipcodes=500, typical_size=typical_size, strays=500
        )
        mozip_effects, zipcode_effects = solve_in_memory(
            mozip, zipcode, n, totals, alpha
        )
        residuals = totals - n * (mozip_effects[:, mozip] + zipcode_effects[:, zipcode])
        gradient = (
            np.array([np.bincount(zipcode, row) for row in residuals])
            - alpha * zipcode_effects
        )
        assert np.abs(gradient / np.bincount(zipcode, n)).max() < 1e-11
        assert np.abs(zipcode_effects).max() < 50


def test_solver_raises_when_max_iterations_exceeded(monkeypatch):
    monkeypatch.setattr(gradients, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="no convergence"):
        solve_in_memory(
            *make_synthetic_cells(0, zipcodes=50, typical_size=10, strays=100),
            alpha=1.0,
        )
