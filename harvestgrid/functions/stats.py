"""Distribution functions for test statistics, in plain Python and NumPy.

They run inside Spark tasks (pandas UDFs and grouped maps) on model-sized
inputs, such as one row per series or one residual series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

SQRT2 = math.sqrt(2.0)


def norm_cdf(x: float) -> float:
    """Standard normal distribution function."""
    return 0.5 * math.erfc(-x / SQRT2)


def norm_sf(x: float) -> float:
    """Standard normal upper tail, accurate far into the tail."""
    return 0.5 * math.erfc(x / SQRT2)


# Coefficients of Acklam's rational approximation to the normal quantile.
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00]


def norm_ppf(p: float) -> float:
    """Standard normal quantile: Acklam's approximation refined by one
    Halley step on the exact distribution function (full precision)."""
    if not 0.0 < p < 1.0:
        if p == 0.0:
            return -math.inf
        if p == 1.0:
            return math.inf
        return math.nan
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / \
            ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    elif p <= 1 - lo:
        q = p - 0.5
        r = q * q
        x = (((((_A[0] * r + _A[1]) * r + _A[2]) * r + _A[3]) * r + _A[4]) * r + _A[5]) * q / \
            (((((_B[0] * r + _B[1]) * r + _B[2]) * r + _B[3]) * r + _B[4]) * r + 1)
    else:
        q = math.sqrt(-2 * math.log1p(-p))
        x = -(((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / \
            ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    for _ in range(2):
        e = (norm_cdf(x) - p) if p < 0.5 else (p - 1.0 + norm_sf(x))
        u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
        x = x - u / (1 + x * u / 2)
    return x


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x), by series for x < a + 1
    and by Lentz's continued fraction otherwise."""
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    gln = math.lgamma(a)
    if x < a + 1:
        ap, s, d = a, 1.0 / a, 1.0 / a
        for _ in range(10_000):
            ap += 1
            d *= x / ap
            s += d
            if abs(d) < abs(s) * 1e-16:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or df <= 0 or math.isnan(x):
        return math.nan
    return gamma_q(df / 2.0, x / 2.0)


def _vector(fn):
    def apply(*cols: pd.Series) -> pd.Series:
        out = [fn(*[None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v)
                    for v in vals]) if all(v is not None and not (isinstance(v, float) and math.isnan(v))
                                           for v in vals) else None
               for vals in zip(*cols)]
        return pd.Series(out, dtype="float64")
    return apply


@pandas_udf(DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    """Chi-square upper tail as a vectorised column function."""
    return _vector(chi2_sf)(x, df)


@pandas_udf(DoubleType())
def norm_cdf_udf(x: pd.Series) -> pd.Series:
    return _vector(norm_cdf)(x)


@pandas_udf(DoubleType())
def norm_ppf_udf(p: pd.Series) -> pd.Series:
    return _vector(norm_ppf)(p)
