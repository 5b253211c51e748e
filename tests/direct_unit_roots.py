"""Unit-root tests of one series, computed directly from its values."""

from __future__ import annotations

import math

import numpy as np

from harvestgrid.functions.unitroot import KPSS_CRITICAL, KPSS_LEVELS, mackinnon_p


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def adf(x: np.ndarray, max_lag: int | None = None) -> tuple[int, int, float, float] | None:
    """(n, used lag, statistic, p-value) of the ADF test with a constant."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if max_lag is None:
        max_lag = int(math.ceil(12 * (n / 100.0) ** 0.25))
        max_lag = min(n // 2 - 2, max_lag)
    if max_lag < 0 or n < 4:
        return None
    dx = np.diff(x)

    def design(lag: int, nobs: int):
        rows = []
        for t in range(len(dx) - nobs, len(dx)):
            rows.append([x[t]] + [dx[t - j] for j in range(1, lag + 1)] + [1.0])
        return np.array(rows), dx[len(dx) - nobs:]

    nobs_common = len(dx) - max_lag
    if nobs_common < 3:
        return None
    best = None
    for lag in range(0, max_lag + 1):
        xm, y = design(lag, nobs_common)
        _, ssr = _ols(y, xm)
        if ssr <= 0:
            continue
        llf = -nobs_common / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs_common) + 1)
        aic = -2 * llf + 2 * xm.shape[1]
        if best is None or aic < best[0]:
            best = (aic, lag)
    if best is None:
        return None
    lag = best[1]
    nobs = len(dx) - lag
    xm, y = design(lag, nobs)
    beta, ssr = _ols(y, xm)
    dof = nobs - xm.shape[1]
    if dof <= 0:
        return None
    s2 = ssr / dof
    try:
        cov = s2 * np.linalg.inv(xm.T @ xm)
    except np.linalg.LinAlgError:
        return None
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else math.nan
    stat = float(beta[0] / se) if se and math.isfinite(se) else math.nan
    p = mackinnon_p(stat) if math.isfinite(stat) else math.nan
    return n, lag, stat, p


def kpss(x: np.ndarray) -> tuple[int, int, float, float] | None:
    """(n, lags, statistic, p-value) of the KPSS level-stationarity test."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n < 3:
        return None
    e = x - x.mean()
    cov_lags = int(n ** (2.0 / 9.0))
    s0 = float(e @ e) / n
    s1 = 0.0
    for i in range(1, cov_lags + 1):
        prod = float(e[i:] @ e[:n - i]) / (n / 2.0)
        s0 += prod
        s1 += i * prod
    if s0 == 0:
        lags = 0
    else:
        s_hat = s1 / s0
        gamma = 1.1447 * (s_hat * s_hat) ** (1.0 / 3.0)
        lags = int(gamma * n ** (1.0 / 3.0))
    lags = max(0, min(lags, n - 1))
    eta = float(np.sum(np.cumsum(e) ** 2)) / (n * n)
    s = float(e @ e)
    for i in range(1, lags + 1):
        s += 2 * float(e[i:] @ e[:n - i]) * (1 - i / (lags + 1.0))
    s /= n
    if s <= 0:
        return n, lags, math.nan, math.nan
    stat = eta / s
    p = float(np.interp(stat, KPSS_CRITICAL, KPSS_LEVELS))
    return n, lags, stat, p
