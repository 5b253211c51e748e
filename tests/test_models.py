"""Panel transforms and linear models against closed forms and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from harvestgrid.functions import linear as lin
from harvestgrid.operators import models, panel, transforms


def _yeo_johnson(x, lam):
    x = np.asarray(x, dtype=float)
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    neg = ~pos
    out[neg] = (-np.log1p(-x[neg]) if abs(lam - 2) < 1e-12
                else -((1 - x[neg]) ** (2 - lam) - 1) / (2 - lam))
    return out


def _llf(x, lam):
    psi = _yeo_johnson(x, lam)
    return -len(x) / 2 * np.log(psi.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_power_fit_is_the_likelihood_maximum(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.lognormal(0, 0.8, 60), -rng.exponential(0.5, 10)])
    df = spark.createDataFrame([(float(v),) for v in x], "a double")
    row = transforms.fit_power(df, ["a"]).first()
    grid = np.linspace(-3, 3, 6001)
    best = grid[np.argmax([_llf(x, g) for g in grid])]
    assert row["lambda"] == pytest.approx(best, abs=2e-3)
    psi = _yeo_johnson(x, row["lambda"])
    assert row["mean"] == pytest.approx(psi.mean(), rel=1e-9)
    assert row["sd"] == pytest.approx(psi.std(), rel=1e-9)


def test_ridge_from_period_grams_matches_normal_equations(spark):
    rng = np.random.default_rng(5)
    n, feats = 40, ["f1", "f2", "f3"]
    x = rng.normal(size=(n, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + 0.3 + rng.normal(0, 0.1, n)
    rows = [(i % 8, *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "time int, f1 double, f2 double, f3 double, y double")
    grams = models.period_grams(df, feats, "y")
    d = len(feats) + 2
    s = lin.unpack(models.total_gram(grams, lin.tri_size(d)), d)
    b0, beta = lin.ridge(s, 2.0)
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc + 2.0 * np.eye(3), xc.T @ yc)
    assert np.allclose(beta, want, atol=1e-9)
    assert b0 == pytest.approx(y.mean() - x.mean(0) @ want, abs=1e-9)


def test_holdout_split_keeps_last_years_per_state(spark):
    rows = [(s, t, 1.0) for s in ("A", "B") for t in range(2000, 2012)] + [("C", 2000, 1.0)]
    df = spark.createDataFrame(rows, "state string, time int, v double")
    out = panel.holdout_split(df, ["state"], "time", 5).collect()
    test = sorted((r["state"], r["time"]) for r in out if r["split"] == "test")
    assert test == [(s, t) for s in ("A", "B") for t in range(2007, 2012)] + [("C", 2000)] \
        or test == [(s, t) for s in ("A", "B") for t in range(2007, 2012)]
