"""Residual diagnostics per series: autocorrelation and normality tests.

Input: (keys, time, residual). Moments, ranks and sums are Spark windows
and aggregates; only the normal and chi-square functions are vectorised
Python (pandas UDFs), and Shapiro-Wilk's coefficients run per series in a
grouped map (a residual series is a few dozen points).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestgrid.functions.stats import (chi2_sf_udf, norm_cdf, norm_cdf_udf, norm_ppf,
                                         norm_ppf_udf)
from harvestgrid.operators.timeseries import _grouped
from harvestgrid.session import ship_package

# Stephens (1974) critical values of A^2 for the normal case with estimated
# mean and variance, at 15, 10, 5, 2.5 and 1 percent.
AD_LEVELS = [15.0, 10.0, 5.0, 2.5, 1.0]
AD_CRITICAL = [0.576, 0.656, 0.787, 0.918, 1.092]


def _clean(res: DataFrame, col: str) -> DataFrame:
    ship_package(res.sparkSession)
    return res.filter(F.col(col).isNotNull() & ~F.isnan(col))


def ljung_box(res: DataFrame, keys: list[str], lags: int = 10, col: str = "residual",
              alpha: float = 0.05) -> DataFrame:
    """Q(m) = n(n+2) sum_{k<=m} r(k)^2/(n-k) for m = 1..lags, chi-square
    tail with m degrees of freedom."""
    from harvestgrid.operators.timeseries import acf

    r = acf(_clean(res, col).withColumnRenamed(col, "x"), keys, lags).filter(F.col("lag") > 0)
    cum = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("n")
    term = F.col("acf") * F.col("acf") / (n - F.col("lag"))
    q = r.withColumn("q_stat", n * (n + 2) * F.sum(term).over(cum))
    q = q.withColumn("p_value", chi2_sf_udf(F.col("q_stat"), F.col("lag").cast("double")))
    return q.select(*keys, "lag", "q_stat", "p_value", (F.col("p_value") < alpha).alias("reject"))


def jarque_bera(res: DataFrame, keys: list[str], col: str = "residual",
                alpha: float = 0.05) -> DataFrame:
    """JB = n/6 (S^2 + K^2/4) with population skewness S and excess
    kurtosis K; p = exp(-JB/2), the chi-square(2) tail."""
    g = _clean(res, col).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                            F.skewness(col).alias("skewness"),
                                            F.kurtosis(col).alias("kurtosis"))
    jb = F.col("n") / 6 * (F.col("skewness") ** 2 + F.col("kurtosis") ** 2 / 4)
    out = g.withColumn("jb", jb).withColumn("p_value", F.exp(-F.col("jb") / 2))
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), "skewness", "kurtosis", "jb",
                      "p_value", (F.col("p_value") > alpha).alias("normal"))


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x ** i for i, ci in enumerate(c))


# Royston (1995) polynomial coefficients for the Shapiro-Wilk coefficients
# and for the normalising transformation of W.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def shapiro_wilk_stat(x: np.ndarray) -> tuple[float, float]:
    """W and its p-value by Royston's (1995) approximation (3 <= n <= 5000)."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        mm = float(m @ m)
        u = 1 / math.sqrt(n)
        an = m[-1] / math.sqrt(mm) + _poly(SW_C1, u)
        a = m.copy()
        if n > 5:
            an1 = m[-2] / math.sqrt(mm) + _poly(SW_C2, u)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    ssq = float(np.sum((x - x.mean()) ** 2))
    if ssq <= 0:
        return math.nan, math.nan
    w = min(1.0, float(a @ x) ** 2 / ssq)
    if n == 3:
        p = max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    y = math.log(1 - w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu, sigma = _poly(SW_C3, n), math.exp(_poly(SW_C4, n))
    else:
        ln = math.log(n)
        mu, sigma = _poly(SW_C5, ln), math.exp(_poly(SW_C6, ln))
    if math.isinf(y):
        return w, 1.0
    return w, 1 - norm_cdf((y - mu) / sigma)


def shapiro_wilk(res: DataFrame, keys: list[str], col: str = "residual",
                 alpha: float = 0.05) -> DataFrame:
    schema = T.StructType([*[res.schema[k] for k in keys], T.StructField("n", T.LongType()),
                           T.StructField("w", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
                           T.StructField("normal", T.BooleanType())])

    def per_series(pdf):
        x = pdf[col].to_numpy(dtype=float)
        n = len(x)
        if n < 3:
            return pd.DataFrame(columns=schema.fieldNames())
        w, p = shapiro_wilk_stat(x)
        row = {**{k: pdf[k].iloc[0] for k in keys}, "n": n, "w": w, "p_value": p,
               "normal": None if math.isnan(p) else p > alpha}
        return pd.DataFrame([row])[schema.fieldNames()]

    return _grouped(_clean(res, col), keys).groupBy(*keys).applyInPandas(per_series, schema)


def anderson_darling(res: DataFrame, keys: list[str], col: str = "residual") -> DataFrame:
    """A^2 of the standardised residuals (mean, sample sd) against the
    normal distribution, with Stephens' critical values adjusted by
    1 + 4/n - 25/n^2. Pairing z(i) with z(n+1-i) becomes a per-rank weight,
    so the statistic is one windowed sum."""
    w = Window.partitionBy(*keys)
    wo = Window.partitionBy(*keys).orderBy(col)
    base = _clean(res, col)
    z = base.select(*keys, ((F.col(col) - F.avg(col).over(w)) / F.stddev_samp(col).over(w)).alias("z"),
                    F.row_number().over(wo).alias("i"), F.count(F.lit(1)).over(w).alias("n"))
    cdf = norm_cdf_udf(F.col("z"))
    sf = norm_cdf_udf(-F.col("z"))
    term = (2 * F.col("i") - 1) * F.log(cdf) + (2 * F.col("n") - 2 * F.col("i") + 1) * F.log(sf)
    g = z.groupBy(*keys).agg(F.first("n").alias("n"), F.sum(term).alias("s"))
    a2 = -F.col("n") - F.col("s") / F.col("n")
    lv = F.explode(F.array(*[F.struct(F.lit(l).alias("level_pct"), F.lit(c).alias("cv"))
                             for l, c in zip(AD_LEVELS, AD_CRITICAL)]))
    out = g.select(*keys, "n", a2.alias("a2"), lv.alias("l"))
    crit = F.col("l.cv") / (1 + 4 / F.col("n") - 25 / (F.col("n") * F.col("n")))
    return out.select(*keys, F.col("l.level_pct").alias("level_pct"), "a2",
                      crit.alias("critical"), (F.col("a2") > crit).alias("reject"))


def qq_points(res: DataFrame, keys: list[str], col: str = "residual") -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben's positions,
    with the least-squares line of residual on quantile per series."""
    w = Window.partitionBy(*keys)
    wo = Window.partitionBy(*keys).orderBy(col)
    base = _clean(res, col).select(*keys, col, F.row_number().over(wo).alias("i"),
                                   F.count(F.lit(1)).over(w).alias("n"))
    n, i = F.col("n"), F.col("i")
    pos = (F.when(i == 1, 1 - F.pow(F.lit(0.5), 1 / n)).when(i == n, F.pow(F.lit(0.5), 1 / n))
           .otherwise((i - 0.3175) / (n + 0.365)))
    q = base.withColumn("quantile", norm_ppf_udf(pos))
    return q.select(*keys, F.col("i").cast("int").alias("i"), "quantile",
                    F.col(col).alias("residual"),
                    F.regr_slope(col, "quantile").over(w).alias("slope"),
                    F.regr_intercept(col, "quantile").over(w).alias("intercept"))


def histogram(res: DataFrame, keys: list[str], bins: int = 10, col: str = "residual") -> DataFrame:
    """Equal-width density histogram per series; bins closed on the left,
    the last also on the right; a zero range widens by 0.5 each side; empty
    bins are reported with count 0."""
    base = _clean(res, col)
    w = Window.partitionBy(*keys)
    lo0, hi0 = F.min(col).over(w), F.max(col).over(w)
    b = base.select(*keys, col, lo0.alias("lo0"), hi0.alias("hi0"),
                    F.count(F.lit(1)).over(w).alias("n"))
    b = (b.withColumn("lo", F.when(F.col("hi0") > F.col("lo0"), F.col("lo0")).otherwise(F.col("lo0") - 0.5))
         .withColumn("hi", F.when(F.col("hi0") > F.col("lo0"), F.col("hi0")).otherwise(F.col("hi0") + 0.5)))
    width = (F.col("hi") - F.col("lo")) / bins
    b = b.withColumn("bin", F.least(F.floor((F.col(col) - F.col("lo")) / width) + 1, F.lit(bins)))
    counts = b.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    frame = (b.groupBy(*keys).agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"),
                                  F.first("n").alias("n"))
             .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    out = frame.join(counts, [*keys, "bin"], "left").fillna(0, ["count"])
    wd = (F.col("hi") - F.col("lo")) / bins
    return out.select(*keys, F.col("bin").cast("int").alias("bin"),
                      (F.col("lo") + (F.col("bin") - 1) * wd).alias("lower"),
                      (F.col("lo") + F.col("bin") * wd).alias("upper"),
                      F.col("count").cast("bigint").alias("count"),
                      (F.col("count") / (F.col("n") * wd)).alias("density"))


def kernel_density(res: DataFrame, keys: list[str], points: int = 200,
                   col: str = "residual") -> DataFrame:
    """Gaussian kernel density with bandwidth sd * n^(-1/5) on ``points``
    even points from min - 3bw to max + 3bw. Each residual contributes to a
    fixed number of points, so the work is linear in the residuals."""
    base = _clean(res, col)
    stats = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(col).alias("sd"),
                                    F.min(col).alias("lo"), F.max(col).alias("hi"))
    stats = stats.withColumn("bw", F.col("sd") * F.pow(F.col("n"), -0.2))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    start = F.col("lo") - 3 * F.col("bw")
    span = (F.col("hi") + 3 * F.col("bw")) - start
    grid = grid.withColumn("x", start + span * F.col("point") / (points - 1))
    j = grid.join(base.select(*keys, F.col(col).alias("r")), keys)
    u = (F.col("x") - F.col("r")) / F.col("bw")
    dens = F.exp(-0.5 * u * u) / (F.col("bw") * math.sqrt(2 * math.pi))
    out = j.groupBy(*keys, "point", "x").agg(F.avg(dens).alias("density"))
    return out.select(*keys, F.col("point").cast("int").alias("point"), "x", "density")
