"""Tests on series and residuals against their formulas."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import direct_unit_roots
import numpy as np
import pytest

from harvestgrid.functions import arima, unitroot
from harvestgrid.operators import residuals, series, timeseries

NORMAL = NormalDist()
X = np.random.default_rng(12).normal(3, 2, 40).round(4)


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(X)], "state string, time int, residual double").persist()


def test_partial_autocorrelation_solves_yule_walker(frame):
    acf = timeseries.acf(frame.withColumnRenamed("residual", "x"), ["state"], 15)
    r = np.array([row["acf"] for row in acf.orderBy("lag").collect()])
    for row in timeseries.pacf(acf, ["state"], 15).filter("lag > 0").collect():
        k = row["lag"]
        toeplitz = r[np.abs(np.subtract.outer(np.arange(k), np.arange(k)))]
        assert row["pacf"] == pytest.approx(np.linalg.solve(toeplitz, r[1:k + 1])[-1])
        assert row["band"] == 1.96 / math.sqrt(len(X))


def test_unit_root_statistic_is_the_regression_t_value():
    n, lag, stat, p = direct_unit_roots.adf(X)
    dx = np.diff(X)
    design = np.column_stack([X[lag:-1], *[dx[lag - j:len(dx) - j] for j in range(1, lag + 1)], np.ones(len(dx) - lag)])
    y = dx[lag:]
    beta = np.linalg.solve(design.T @ design, design.T @ y)
    rest = y - design @ beta
    error = np.sqrt(rest @ rest / (len(y) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0])
    assert stat == pytest.approx(beta[0] / error) and n == len(X) and p < 0.05
    assert unitroot.mackinnon_p(-2.86) == pytest.approx(0.05, abs=0.002)  # the tabulated 5% point
    assert direct_unit_roots.adf(np.cumsum(X - X.mean()))[3] > 0.05


def test_stationarity_statistic():
    n, lags, stat, p = direct_unit_roots.kpss(X)
    e = X - X.mean()
    spread = e @ e + 2 * sum((1 - i / (lags + 1)) * (e[i:] @ e[:-i]) for i in range(1, lags + 1))
    assert stat == pytest.approx(np.sum(np.cumsum(e) ** 2) / n / spread) and p == 0.10
    assert direct_unit_roots.kpss(np.arange(60.0))[3] == 0.01


def test_normality_statistics(frame):
    z = np.sort((X - X.mean()) / X.std(ddof=1))
    n, i = len(z), np.arange(1, len(z) + 1)
    cdf = np.array([NORMAL.cdf(v) for v in z])
    a2 = -n - np.mean((2 * i - 1) * (np.log(cdf) + np.log(1 - cdf[::-1])))
    rows = residuals.anderson_darling(frame, ["state"]).collect()
    assert len(rows) == 5
    for row in rows:
        assert row["a2"] == pytest.approx(a2) and row["reject"] == (a2 > row["critical"])
    (at_5,) = [r["critical"] for r in rows if r["level_pct"] == 5]
    assert at_5 == pytest.approx(0.787 / (1 + 4 / n - 25 / n ** 2), abs=1e-3)

    # The worked example of Shapiro and Wilk (1965): eleven weights in pounds, W = 0.79.
    w, p = residuals.shapiro_wilk_stat(np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236.0]))
    assert w == pytest.approx(0.79, abs=0.005) and p < 0.01
    assert residuals.shapiro_wilk(frame, ["state"]).first()["normal"]


def test_quantiles_and_density(frame):
    points = residuals.qq_points(frame, ["state"]).orderBy("i").collect()
    n = len(X)
    place = [1 - 0.5 ** (1 / n), *[(i - 0.3175) / (n + 0.365) for i in range(2, n)], 0.5 ** (1 / n)]
    q = np.array([NORMAL.inv_cdf(v) for v in place])
    assert np.allclose([r["quantile"] for r in points], q) and [r["residual"] for r in points] == sorted(X)
    assert [points[0]["slope"], points[0]["intercept"]] == pytest.approx(np.polyfit(q, np.sort(X), 1))

    width = X.std(ddof=1) * n ** -0.2
    density = residuals.kernel_density(frame, ["state"]).orderBy("point").collect()
    assert len(density) == 200 and density[0]["x"] == pytest.approx(X.min() - 3 * width)
    for row in density[::20]:
        assert row["density"] == pytest.approx(np.mean([NormalDist(v, width).pdf(row["x"]) for v in X]))


def test_lag_differences(spark):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([1.0, 4.0, 0.0, 8.0])], "state string, time int, value double")
    got = {(r["time"], r["lag"]): (r["diff"], r["log_diff"]) for r in series.lag_differences(df, ["state"], "time").collect()}
    assert got == {(1, 1): (3.0, math.log(4)), (2, 1): (-4.0, None), (3, 1): (8.0, None),
                   (2, 2): (-1.0, None), (3, 2): (4.0, math.log(8) - math.log(4)), (3, 3): (7.0, math.log(8))}


def test_moving_average_fit_is_the_exact_likelihood():
    """The likelihood of ARIMA(0, 1, 1) is that of its differences' covariance."""
    x = np.cumsum(X - X.mean())
    fit = arima.fit_arima(x, 0, 1, 1)
    terms = dict(fit.terms())
    (theta,) = fit.ma
    y, m = np.diff(x), len(x) - 1
    cov = terms["sigma2"] * (np.eye(m) * (1 + theta ** 2) + theta * (np.eye(m, k=1) + np.eye(m, k=-1)))
    loglik = -0.5 * (m * math.log(2 * math.pi) + np.linalg.slogdet(cov)[1] + y @ np.linalg.solve(cov, y))
    assert terms["loglik"] == pytest.approx(loglik, abs=1e-6)


def test_unit_root_tests_equal_direct_ones(spark):
    """Made-up series: a random walk, noise, a constant, and a short one with a repeated value."""
    rng = np.random.default_rng(3)
    series = {"walk": np.cumsum(rng.normal(0, 1, 70)) + 50, "noise": rng.normal(9, 1, 40), "flat": np.full(12, 4.0),
              "short": np.array([3, 3, 5, 4, 6, 5, 7, 6, 9, 8.0])}
    rows = [(k, dt.date(1950 + i, 1, 1), float(v)) for k, x in series.items() for i, v in enumerate(x)]
    table = timeseries.prepare_series(spark.createDataFrame(rows, "state string, time date, value double"), ["state"], "time", log=False)
    variants = timeseries.unit_root_variants(table, ["state"]).toPandas().sort_values("time")
    values = {k: g["v"].to_numpy() for k, g in variants.groupby(["state", "variant"])}
    for made, direct in ((timeseries.kpss_test, direct_unit_roots.kpss), (timeseries.adf_test, direct_unit_roots.adf)):
        got = {(r["state"], r["variant"]): tuple(r)[2:6] for r in made(table, ["state"]).collect()}
        assert got.keys() == values.keys()
        for key, x in values.items():
            want = direct(x)
            if want is None or not math.isfinite(want[2]) or key[0] == "flat":
                assert got[key][0] == len(x) and got[key][2] is None
            else:
                assert got[key] == pytest.approx(want, rel=1e-6)
