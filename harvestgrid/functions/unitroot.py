"""Tables and small solvers for unit-root tests and partial autocorrelations.

ADF: regression with a constant, lag order by AIC on a common sample, and
MacKinnon's (1994) response-surface p-value.
"""

from __future__ import annotations

import math

import numpy as np

from harvestgrid.functions.stats import norm_cdf

# MacKinnon (1994) response surface for the constant-only ADF regression
# with one variable: bounds of the tau statistic, the switch point between
# the two polynomials, and the polynomial coefficients (ascending powers).
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]

# Kwiatkowski et al. (1992), level case: critical values and their levels.
KPSS_CRITICAL = [0.347, 0.463, 0.574, 0.739]
KPSS_LEVELS = [0.10, 0.05, 0.025, 0.01]


def mackinnon_p(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return norm_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def adf_from_products(samples: dict[int, tuple[int, list[float]]], longest: int,
                      width: int) -> tuple[int | None, float | None, float | None]:
    """(used lag, statistic, p-value) of the ADF test from sums of products.

    ``samples[k]`` holds the number of rows without the first k changes, and the
    upper triangle of the products of 1, the change, the value before it and the
    changes 1, 2, ... steps back. The lag count has the lowest AIC on the sample
    common to all; the statistic comes from all rows that it can use.
    """
    def regression(sample: int, lag: int) -> tuple[np.ndarray, np.ndarray, float]:
        gram = np.zeros((width, width))
        gram[np.triu_indices(width)] = samples[sample][1]
        gram = np.triu(gram) + np.triu(gram, 1).T
        inputs = [2, *range(3, 3 + lag), 0]
        inside, against = gram[np.ix_(inputs, inputs)], gram[inputs, 1]
        beta = np.linalg.solve(inside, against)
        return beta, inside, float(gram[1, 1] - beta @ against)

    best = None
    common = samples[longest][0] if longest in samples else 0
    for lag in range(longest + 1 if common >= 3 else 0):
        try:
            ssr = regression(longest, lag)[2]
        except np.linalg.LinAlgError:
            continue
        if ssr > 0:
            aic = common * (math.log(2 * math.pi) + math.log(ssr / common) + 1) + 2 * (lag + 2)
            if best is None or aic < best[0]:
                best = (aic, lag)
    if best is None or samples[best[1]][0] <= best[1] + 2:
        return None, None, None
    lag = best[1]
    beta, inside, ssr = regression(lag, lag)
    variance = ssr / (samples[lag][0] - lag - 2) * np.linalg.inv(inside)[0, 0]
    if not variance > 0:
        return lag, None, None
    statistic = float(beta[0] / math.sqrt(variance))
    return lag, statistic, mackinnon_p(statistic)


def durbin_levinson(acf: np.ndarray, max_lag: int) -> np.ndarray:
    """Partial autocorrelations 0..max_lag from autocorrelations."""
    out = np.zeros(max_lag + 1)
    out[0] = 1.0
    phi = np.zeros(0)
    for k in range(1, max_lag + 1):
        num = acf[k] - (phi @ acf[1:k][::-1] if k > 1 else 0.0)
        den = 1 - (phi @ acf[1:k] if k > 1 else 0.0)
        rk = num / den if den != 0 else math.nan
        phi = np.r_[phi - rk * phi[::-1], rk]
        out[k] = rk
    return out
