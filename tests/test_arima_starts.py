"""ARIMA fits against the best of many random restarts."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from harvestgrid.functions import arima


def yields(seed, n=60):
    """An invented yield series: a trend with correlated noise."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(0, 0.12, n)
    return 3 + 0.015 * np.arange(n) + noise + 0.5 * np.r_[0, noise[:-1]]


def test_many_models_at_once_equal_the_filter():
    w = np.diff(yields(0))
    phi, theta = np.array([[0.5, -0.2], [0.1, 0.3]]), np.array([[0.4, 0.1], [-0.6, 0.2]])
    want = [arima.concentrated_loglik(w, a, b, 0.0)[0] for a, b in zip(phi, theta)]
    assert np.allclose(arima.prefix_logliks(w, phi, theta)[-1], want)
    assert np.allclose(arima.prefix_logliks(w, phi, theta)[29], arima.prefix_logliks(w[:30], phi, theta)[-1])


@pytest.mark.parametrize("order", [o for o in product(range(3), repeat=3) if o[0] + o[2]])
def test_no_restart_finds_a_likelier_fit(order):
    p, d, q = order
    rng = np.random.default_rng(9)
    x = yields(sum(order) + 1)
    w = arima.difference(x, d)

    def objective(z, _):
        return np.array([-arima.concentrated_loglik(w, *(c[0] for c in arima._transform(row[None], p, q)), 0.0)[0] / len(w)
                         if np.all(np.abs(row) <= 20) else math.inf for row in z])

    fit = arima.fit_arima(x, p, d, q)
    others = -arima.minimise(objective, rng.normal(0, 1, (6, p + q)))[1] * len(w)
    assert fit.loglik > max(o for o in others if math.isfinite(o)) - 1e-4
