"""Series operators against brute-force numpy versions on small made-up
series, including a constant series and a one-row series."""

from __future__ import annotations

import numpy as np
import pytest

from harvestgrid.functions import stats
from harvestgrid.operators import residuals, series, timeseries

RNG = np.random.default_rng(7)
SERIES = {
    "a": list(RNG.normal(10, 2, 30).cumsum()),
    "b": [5.0] * 12,
    "c": [3.0],
    "d": list(RNG.normal(0, 1, 25)),
}


def _frame(spark, col="value"):
    rows = [(k, i, float(v)) for k, vals in SERIES.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, f"state string, time int, {col} double")


def test_detrend_matches_polyfit(spark):
    out = series.detrend_series(_frame(spark), ["state"], "time").collect()
    got = {(r["state"], r["time"]): r["trend"] for r in out}
    for k, vals in SERIES.items():
        y = np.array(vals)
        t = np.arange(len(y), dtype=float)
        want = np.polyval(np.polyfit(t, y, 1), t) if len(y) > 1 else y
        assert np.allclose([got[(k, i)] for i in range(len(y))], want, atol=1e-8)


def _acf(x, lags):
    d = np.asarray(x) - np.mean(x)
    den = np.sum(d * d)
    return [np.sum(d[k:] * d[:len(d) - k]) / den for k in range(lags + 1)]


def test_acf_matches_brute_force(spark):
    df = _frame(spark, "x")
    out = timeseries.acf(df, ["state"], 10).collect()
    for k in ("a", "d"):
        got = sorted((r["lag"], r["acf"]) for r in out if r["state"] == k)
        assert np.allclose([v for _, v in got], _acf(SERIES[k], 10), atol=1e-10)


def test_ljung_box_matches_formula(spark):
    df = _frame(spark, "residual").filter("state = 'd'")
    out = sorted(residuals.ljung_box(df, ["state"], 5).collect(), key=lambda r: r["lag"])
    x = SERIES["d"]
    n = len(x)
    r = _acf(x, 5)
    for m, row in enumerate(out, start=1):
        q = n * (n + 2) * sum(r[k] ** 2 / (n - k) for k in range(1, m + 1))
        assert row["q_stat"] == pytest.approx(q, rel=1e-9)
        assert row["p_value"] == pytest.approx(stats.chi2_sf(q, m), rel=1e-9)


def test_histogram_matches_numpy(spark):
    df = _frame(spark, "residual").filter("state in ('a', 'd')")
    out = residuals.histogram(df, ["state"], 10).collect()
    for k in ("a", "d"):
        counts, _ = np.histogram(SERIES[k], bins=10)
        got = [r["count"] for r in sorted((r for r in out if r["state"] == k), key=lambda r: r["bin"])]
        assert got == list(counts)


def test_jarque_bera_matches_formula(spark):
    df = _frame(spark, "residual").filter("state = 'd'")
    row = residuals.jarque_bera(df, ["state"]).first()
    x = np.array(SERIES["d"])
    d = x - x.mean()
    s = np.mean(d ** 3) / np.mean(d ** 2) ** 1.5
    k = np.mean(d ** 4) / np.mean(d ** 2) ** 2 - 3
    jb = len(x) / 6 * (s * s + k * k / 4)
    assert row["jb"] == pytest.approx(jb, rel=1e-9)
