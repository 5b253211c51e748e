"""The exact absolute-error regression and the linear models' split sums."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestgrid.functions.absolute import least_absolute
from harvestgrid.operators import models


def subgradient_gap(x, y, b, cost):
    """How far b is from satisfying the optimality condition b = cost * X' u,
    with u the sign of each residual, free in [-1, 1] where it is zero."""
    r = y - x @ b
    fixed = np.abs(r) > 1e-6
    rest = b - cost * x[fixed].T @ np.sign(r[fixed])
    u, *_ = np.linalg.lstsq(cost * x[~fixed].T, rest, rcond=None)
    assert np.all(np.abs(u) <= 1 + 1e-4)
    return np.abs(cost * x[~fixed].T @ u - rest).max() if len(u) else np.abs(rest).max()


@pytest.mark.parametrize("cost", [0.001, 0.1, 0.991, 50.0])
def test_minimum_is_exact(cost):
    rng = np.random.default_rng(3)
    x = np.c_[np.ones(400), rng.normal(size=(400, 12))]
    y = x @ rng.normal(size=13) + rng.standard_t(2, 400)
    assert subgradient_gap(x, y, least_absolute(x, y, cost), cost) < 1e-4


def test_fits_by_group_and_cost(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(a), float(2 * a + rng.normal())) for g in ("a", "b") for a in rng.normal(size=40)]
    df = spark.createDataFrame(rows, "fold string, x double, y double")
    for r in models.svr_fits(df, ["x"], "y", [0.1, 0.5, 2.0], "fold").collect():
        mine = np.array([(1.0, x, y) for g, x, y in rows if g == r["grp"]])
        want = least_absolute(mine[:, :2], mine[:, 2], r["c"])
        assert np.allclose(r["theta"], want, atol=1e-6)


def test_split_sums_hold_only_their_own_rows(spark):
    """A year that is held out in one state and trained on in another."""
    rows = [("a", 2000, "train", 1.0, 2.0), ("a", 2001, "test", 5.0, 1.0), ("b", 2001, "train", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "state string, time int, split string, x double, y double")
    got = {r["split"]: r["gram"] for r in models.period_grams(df, ["x"], "y", "split").collect()}
    assert got == {"train": [2.0, 3.0, 5.0, 5.0, 8.0, 13.0], "test": [1.0, 5.0, 1.0, 25.0, 5.0, 1.0]}
    by_year = models.period_grams(df.where(F.col("split") == "train"), ["x"], "y")
    assert {r["time"]: r["gram"][0] for r in by_year.collect()} == {2000: 1.0, 2001: 1.0}
