"""Time-series jobs over many series at once.

A table holds many series, identified by ``keys`` and ordered by ``order``.
Autocorrelations are windows and aggregates. Model fits and tests run as
grouped maps (``applyInPandas``), one series per group: a series is a few
dozen annual points, bounded by the calendar, while Spark spreads the
series -- and, in an order search, the candidate orders -- over the cluster.
Grouped inputs are repartitioned to an explicit partition count so that
adaptive execution does not merge these small but CPU-heavy partitions.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestgrid.functions import arima as ar
from harvestgrid.functions import unitroot as ur
from harvestgrid.session import ship_package

Z95 = 1.959963984540054
# Correlation bands use the customary rounded quantile.
BAND = 1.96
#: Shares of the series in an order search, and series of a share that are fitted together.
SHARES, TOGETHER = 16, 16
VARIANTS = ["level", "diff1", "diff2", "diff3", "logdiff1"]


def _parallelism(df: DataFrame) -> int:
    return max(8, df.sparkSession.sparkContext.defaultParallelism * 2)


def _grouped(df: DataFrame, keys: list[str]) -> DataFrame:
    ship_package(df.sparkSession)
    return df.repartition(_parallelism(df), *keys)


def prepare_series(df: DataFrame, keys: list[str], order: str, value: str = "value",
                   log: bool = True, min_points: int = 10) -> DataFrame:
    """(keys, time, x): x = ln(value) when ``log``; series with fewer than
    ``min_points`` points are left out."""
    w = Window.partitionBy(*keys)
    x = F.when(F.col(value) > 0, F.log(value)) if log else F.col(value)
    out = df.select(*keys, F.col(order).alias("time"), x.alias("x"),
                    F.col(value).alias("raw"))
    return (out.withColumn("__n", F.count(F.lit(1)).over(w))
            .filter(F.col("__n") >= min_points).drop("__n"))


def acf(series: DataFrame, keys: list[str], max_lag: int = 15, col: str = "x") -> DataFrame:
    """Autocorrelation with the whole-series mean and divisor sum(dev^2),
    lags 0..min(max_lag, n-1), and Bartlett bands (NULL at lag 0)."""
    w = Window.partitionBy(*keys)
    wo = Window.partitionBy(*keys).orderBy("time")
    dev = series.select(*keys, "time", (F.col(col) - F.avg(col).over(w)).alias("d"))
    lagged = dev.select(*keys, *[(F.col("d") * F.lag("d", k).over(wo)).alias(f"p{k}")
                                 for k in range(max_lag + 1)])
    sums = lagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                     *[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lag + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"),
                                        F.expr(f"try_divide(s{k}, s0)").alias("acf"))
                               for k in range(max_lag + 1)]))
    long = sums.select(*keys, "n", rows.alias("r")).select(*keys, "n", "r.*")
    long = long.filter(F.col("lag") <= F.least(F.lit(max_lag), F.col("n") - 1))
    cum = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.when(F.col("lag") > 0, F.col("acf") * F.col("acf")).otherwise(0.0)
    band = BAND * F.sqrt((1 + 2 * F.coalesce(F.sum(sq).over(cum), F.lit(0.0))) / F.col("n"))
    return long.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", "n",
                       F.when(F.col("lag") > 0, band).alias("band"))


def pacf(acf_table: DataFrame, keys: list[str], max_lag: int = 15) -> DataFrame:
    """Yule-Walker partial autocorrelation from the acf table, lags
    0..min(max_lag, n div 2 - 1), with bands 1.96/sqrt(n)."""
    schema = T.StructType([*[acf_table.schema[k] for k in keys],
                           T.StructField("lag", T.IntegerType()),
                           T.StructField("pacf", T.DoubleType()),
                           T.StructField("band", T.DoubleType())])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        top = min(max_lag, n // 2 - 1)
        if top < 0:
            return pd.DataFrame(columns=schema.fieldNames())
        r = np.zeros(max(top, int(pdf["lag"].max())) + 1)
        r[pdf["lag"].to_numpy()] = pdf["acf"].to_numpy(dtype=float)
        vals = ur.durbin_levinson(r, top)
        out = pd.DataFrame({"lag": np.arange(top + 1, dtype="int32"), "pacf": vals,
                            "band": [None] + [BAND / math.sqrt(n)] * top})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return _grouped(acf_table, keys).groupBy(*keys).applyInPandas(per_series, schema)


def unit_root_variants(series: DataFrame, keys: list[str]) -> DataFrame:
    """Long table of the test variants: the level x, lag-k differences of x
    (k = 1..3) and the lag-1 difference of ln(raw)."""
    wo = Window.partitionBy(*keys).orderBy("time")
    parts = [F.struct(F.lit("level").alias("variant"), F.col("x").alias("v"))]
    for k in (1, 2, 3):
        parts.append(F.struct(F.lit(f"diff{k}").alias("variant"),
                              (F.col("x") - F.lag("x", k).over(wo)).alias("v")))
    logx = F.when(F.col("raw") > 0, F.log("raw"))
    parts.append(F.struct(F.lit("logdiff1").alias("variant"),
                          (logx - F.lag(logx, 1).over(wo)).alias("v")))
    staged = series.select(*keys, "time", F.array(*parts).alias("a"))
    return (staged.select(*keys, "time", F.explode("a").alias("r"))
            .select(*keys, "time", "r.variant", "r.v").filter(F.col("v").isNotNull()))


def lag_products(series: DataFrame, keys: list[str], lags: str) -> DataFrame:
    """For each series, ``i`` from 1 to its own ``lags`` and the sum of the
    products of ``e`` at places i apart. ``place`` numbers the points."""
    later = series.select(*keys, "place", "e", F.explode(F.sequence(F.lit(1), F.greatest(F.col(lags), F.lit(1)))).alias("i"))
    later = later.where(F.col("i") <= F.col(lags)).withColumn("at", F.col("place") - F.col("i"))
    return (later.join(series.select(*keys, F.col("place").alias("at"), F.col("e").alias("earlier")), [*keys, "at"])
            .groupBy(*keys, "i").agg(F.sum(F.col("e") * F.col("earlier")).alias("product")))


def kpss_test(series: DataFrame, keys: list[str]) -> DataFrame:
    """KPSS level-stationarity test of every variant: Bartlett weights, lag count
    by Hobijn, Franses and Ooms (1998), p-value interpolated in the table of
    Kwiatkowski et al. (1992). Series of fewer than three points, or without
    variation, have no statistic."""
    keys = [*keys, "variant"]
    whole, order = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("time")
    points = (unit_root_variants(series, keys[:-1]).select(*keys, "time", (F.col("v") - F.avg("v").over(whole)).alias("e"),
                                                           F.count("v").over(whole).alias("n"), F.row_number().over(order).alias("place"))
              .withColumn("cumulated", F.sum("e").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("first_lags", F.when(F.col("n") >= 3, F.floor(F.pow("n", F.lit(2 / 9)))).otherwise(0).cast("int")))
    n, i = F.col("n"), F.col("i")
    sums = points.groupBy(*keys, "n").agg(F.sum(F.col("e") ** 2).alias("squares"), F.sum(F.col("cumulated") ** 2).alias("partial"))
    first = lag_products(points, keys, "first_lags").groupBy(*keys).agg(
        F.sum("product").alias("s0"), F.sum(i * F.col("product")).alias("s1"))
    ratio = F.try_divide(F.col("s1") * 2 / n, F.col("squares") / n + F.col("s0") * 2 / n)
    lags = F.floor(1.1447 * F.pow(ratio * ratio, F.lit(1 / 3)) * F.pow(n, F.lit(1 / 3)))
    chosen = sums.join(first, keys, "left").withColumn(
        "lags", F.when(n >= 3, F.least(F.coalesce(lags, F.lit(0)), n - 1)).cast("int"))
    weighted = lag_products(points.join(chosen.select(*keys, "lags"), keys), keys, "lags").join(chosen.select(*keys, "lags"), keys)
    weighted = weighted.groupBy(*keys).agg(F.sum(2 * F.col("product") * (1 - i / (F.col("lags") + 1))).alias("weighted"))
    variance = (F.col("squares") + F.coalesce("weighted", F.lit(0.0))) / n
    tested = chosen.join(weighted, keys, "left").withColumn("statistic", F.when(
        F.col("lags").isNotNull() & (variance > 0), F.col("partial") / (n * n) / variance))
    table = list(zip(ur.KPSS_CRITICAL, ur.KPSS_LEVELS))
    p = F.when(F.col("statistic") <= table[0][0], table[0][1])
    for (low, start), (high, end) in zip(table, table[1:]):
        p = p.when(F.col("statistic") <= high, start + (end - start) * (F.col("statistic") - low) / (high - low))
    p = p.when(F.col("statistic").isNotNull(), table[-1][1])
    return tested.select(*keys, n.cast("int").alias("n"), "lags", "statistic", p.alias("p_value"), (p > 0.05).alias("stationary"))


def adf_test(series: DataFrame, keys: list[str]) -> DataFrame:
    """Augmented Dickey-Fuller test of every variant, with a constant. The
    regressions of all lag counts come from sums of products, added up by Spark
    for each series and lag count; a task solves only those small systems."""
    keys = [*keys, "variant"]
    variants = unit_root_variants(series, keys[:-1])
    whole, order = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("time")
    n = F.count("v").over(whole)
    longest = F.least(F.ceil(12 * F.pow(n / 100, F.lit(0.25))), F.floor(n / 2) - 2)
    points = variants.select(*keys, "time", (F.col("v") - F.avg("v").over(whole)).alias("v"), n.alias("n"), longest.cast("int").alias("longest"),
                             F.row_number().over(order).alias("place"))
    top = points.agg(F.max("longest")).first()[0] or 0
    change = points.withColumn("change", F.col("v") - F.lag("v", 1).over(order)).withColumn("before", F.lag("v", 1).over(order))
    z = ["change", "before", *[f"change{k}" for k in range(1, top + 1)]]
    rows = change.select("*", F.lit(1.0).alias("one"), *[F.lag("change", k).over(order).alias(f"change{k}") for k in range(1, top + 1)])
    # Sample k leaves out the first k changes; the largest is common to all lag counts.
    rows = rows.where("place > 1 AND longest >= 0").withColumn("sample", F.explode(F.sequence(F.lit(0), F.least("longest", F.col("place") - 2))))
    columns = ["one", *z]
    products = [F.sum(F.col(a) * F.col(b)) for k, a in enumerate(columns) for b in columns[k:]]
    grams = rows.groupBy(*keys, "n", "longest", "sample").agg(F.count(F.lit(1)).alias("rows"), F.array(*products).alias("gram"))
    schema = T.StructType([*[variants.schema[k] for k in keys], T.StructField("used_lag", T.IntegerType()),
                           T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        samples = {int(k): (int(m), [math.nan if v is None else v for v in g]) for k, m, g in zip(pdf["sample"], pdf["rows"], pdf["gram"])}
        found = ur.adf_from_products(samples, int(pdf["longest"].iloc[0]), len(columns))
        return pd.DataFrame([[*[pdf[k].iloc[0] for k in keys], *found]], columns=schema.fieldNames())

    solved = _grouped(grams, keys).groupBy(*keys).applyInPandas(solve, schema)
    sizes = variants.groupBy(*keys).agg(F.count("v").cast("int").alias("n"))
    return sizes.join(solved, keys, "left").select(*keys, "n", "used_lag", "statistic", "p_value", (F.col("p_value") < 0.05).alias("stationary"))


# ---------------------------------------------------------------------------
# ARIMA jobs

def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _series_arrays(pdf: pd.DataFrame):
    pdf = pdf.sort_values("time")
    return pdf["time"].tolist(), pdf["x"].to_numpy(dtype=float)


def _year_start(year: int) -> dt.date:
    return dt.date(year, 1, 1)


def arima_parameters(series: DataFrame, keys: list[str], order=(0, 1, 1),
                     drift: bool = False) -> DataFrame:
    """Per series: one row per term (coefficients, sigma2, loglik, aic,
    bic, nobs), or a single 'status' row with NULL when the fit fails."""
    p, d, q = order
    schema = T.StructType([*_key_fields(series, keys), T.StructField("term", T.StringType()),
                           T.StructField("value", T.DoubleType())])

    def per_series(pdf):
        _, x = _series_arrays(pdf)
        fit = ar.fit_arima(x, p, d, q, drift)
        rows = [{**{k: pdf[k].iloc[0] for k in keys}, "term": t, "value": v}
                for t, v in fit.terms()]
        return pd.DataFrame(rows)[schema.fieldNames()]

    return _grouped(series, keys).groupBy(*keys).applyInPandas(per_series, schema)


def coefficient_tests(series: DataFrame, keys: list[str], order=(0, 1, 1), drift: bool = False) -> DataFrame:
    """Per series and coefficient: estimate, standard error, two-sided normal
    test against zero and 95% interval. A failed fit gives one 'status' row."""
    p, d, q = order
    columns = ["coef", "std_err", "z", "p_value", "lower", "upper"]
    schema = T.StructType([*_key_fields(series, keys), T.StructField("term", T.StringType()),
                           *[T.StructField(c, T.DoubleType()) for c in columns]])

    def per_series(pdf):
        _, x = _series_arrays(pdf)
        fit = ar.fit_arima(x, p, d, q, drift)
        rows = [["status"] + [None] * 6]
        if fit.ok:
            coefficients = fit.terms()[:p + q + int(drift)]
            rows = []
            for (term, coef), se in zip(coefficients, ar.standard_errors(x, fit)):
                known = math.isfinite(se) and se > 0
                z = coef / se if known else None
                rows.append([term, coef, *([se, z, math.erfc(abs(z) / math.sqrt(2)), coef - Z95 * se, coef + Z95 * se]
                                           if known else [None] * 5)])
        out = pd.DataFrame(rows, columns=["term", *columns])
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return _grouped(series, keys).groupBy(*keys).applyInPandas(per_series, schema)


def arima_forecast(series: DataFrame, keys: list[str], order=(0, 1, 1), drift: bool = False,
                   steps: int = 25) -> DataFrame:
    """Forecasts h = 1..steps after the last point, dated 1 January of the
    last year plus h, with 95% intervals."""
    p, d, q = order
    schema = T.StructType([*_key_fields(series, keys), T.StructField("h", T.IntegerType()),
                           T.StructField("time", T.DateType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("mean", "se", "lower", "upper")]])

    def per_series(pdf):
        times, x = _series_arrays(pdf)
        fit = ar.fit_arima(x, p, d, q, drift)
        if not fit.ok:
            return pd.DataFrame(columns=schema.fieldNames())
        mean, se = ar.forecast(x, fit, steps)
        last = times[-1].year
        out = pd.DataFrame({"h": np.arange(1, steps + 1, dtype="int32"),
                            "time": [_year_start(last + h) for h in range(1, steps + 1)],
                            "mean": mean, "se": se, "lower": mean - Z95 * se,
                            "upper": mean + Z95 * se})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return _grouped(series, keys).groupBy(*keys).applyInPandas(per_series, schema)


def arima_one_step(series: DataFrame, keys: list[str], order=(0, 1, 1),
                   drift: bool = False) -> DataFrame:
    """In-sample one-step predictions for every point after the first d."""
    p, d, q = order
    schema = T.StructType([*_key_fields(series, keys), T.StructField("time", T.DateType()),
                           *[T.StructField(c, T.DoubleType()) for c in
                             ("actual", "prediction", "se", "lower", "upper", "residual")]])

    def per_series(pdf):
        times, x = _series_arrays(pdf)
        fit = ar.fit_arima(x, p, d, q, drift)
        if not fit.ok:
            return pd.DataFrame(columns=schema.fieldNames())
        pred, se = ar.one_step(x, fit)
        act = x[d:]
        out = pd.DataFrame({"time": times[d:], "actual": act, "prediction": pred, "se": se,
                            "lower": pred - Z95 * se, "upper": pred + Z95 * se,
                            "residual": act - pred})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return _grouped(series, keys).groupBy(*keys).applyInPandas(per_series, schema)


def arima_dynamic(series: DataFrame, keys: list[str], order=(0, 1, 1), drift: bool = False,
                  start: dt.date | None = None, fraction: float = 0.8) -> DataFrame:
    """From ``start`` (default: the point at position floor(fraction*n)) on,
    predictions that feed earlier predictions back in place of observations;
    parameters from the fit on the whole series."""
    p, d, q = order
    schema = T.StructType([*_key_fields(series, keys), T.StructField("time", T.DateType()),
                           T.StructField("actual", T.DoubleType()),
                           T.StructField("prediction", T.DoubleType())])

    def per_series(pdf):
        times, x = _series_arrays(pdf)
        fit = ar.fit_arima(x, p, d, q, drift)
        n = len(x)
        s = int(math.floor(fraction * n)) if start is None else sum(1 for t in times if t < start)
        if not fit.ok or s >= n or s <= d:
            return pd.DataFrame(columns=schema.fieldNames())
        mean, _ = ar.forecast(x[:s], fit, n - s)
        out = pd.DataFrame({"time": times[s:], "actual": x[s:], "prediction": mean})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return _grouped(series, keys).groupBy(*keys).applyInPandas(per_series, schema)


def arima_holdout(series: DataFrame, keys: list[str], order=(0, 1, 1), drift: bool = False,
                  fraction: float = 0.8, extra: int = 25) -> DataFrame:
    """Fit on the first floor(fraction*n) points and forecast the held-out
    span plus ``extra`` steps beside the actuals (NULL beyond the series)."""
    p, d, q = order
    schema = T.StructType([*_key_fields(series, keys), T.StructField("h", T.IntegerType()),
                           T.StructField("time", T.DateType()),
                           *[T.StructField(c, T.DoubleType()) for c in
                             ("actual", "mean", "lower", "upper")]])

    def per_series(pdf):
        times, x = _series_arrays(pdf)
        n = len(x)
        m = int(math.floor(fraction * n))
        fit = ar.fit_arima(x[:m], p, d, q, drift)
        if not fit.ok:
            return pd.DataFrame(columns=schema.fieldNames())
        steps = (n - m) + extra
        mean, se = ar.forecast(x[:m], fit, steps)
        last = times[m - 1].year
        by_year = {t.year: v for t, v in zip(times, x)}
        years = [last + h for h in range(1, steps + 1)]
        out = pd.DataFrame({"h": np.arange(1, steps + 1, dtype="int32"),
                            "time": [_year_start(y) for y in years],
                            "actual": [by_year.get(y) for y in years],
                            "mean": mean, "lower": mean - Z95 * se, "upper": mean + Z95 * se})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return _grouped(series, keys).groupBy(*keys).applyInPandas(per_series, schema)


def _walk(series: list[np.ndarray], p: int, d: int, q: int, drift: bool, fraction: float):
    """For each series: the place floor(fraction*n), one-step forecasts of the points
    from there on, refitted on all earlier points, and the fit on the whole series."""
    starts = [int(math.floor(fraction * len(x))) for x in series]
    found = ar.fit_many([(x, range(m, len(x) + 1)) for x, m in zip(series, starts)], p, d, q, drift)
    for x, m, (*fits, full) in zip(series, starts, found):
        yield m, np.array([ar.next_value(x[:i], fit) if fit.ok else math.nan for i, fit in enumerate(fits, m)]), full


def arima_walk_forward(series: DataFrame, keys: list[str], order=(0, 1, 1),
                       drift: bool = False, fraction: float = 0.8) -> DataFrame:
    p, d, q = order
    schema = T.StructType([*_key_fields(series, keys), T.StructField("time", T.DateType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("actual", "prediction", "error")]])

    def per_series(pdf):
        times, x = _series_arrays(pdf)
        (m, preds, _), = _walk([x], p, d, q, drift, fraction)
        act = x[m:]
        out = pd.DataFrame({"time": times[m:], "actual": act, "prediction": preds,
                            "error": act - preds})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[schema.fieldNames()]

    return _grouped(series, keys).groupBy(*keys).applyInPandas(per_series, schema)


def arima_order_search(series: DataFrame, keys: list[str], p_values=(0, 1, 2),
                       d_values=(0, 1, 2), q_values=(0, 1, 2), fraction: float = 0.8) -> DataFrame:
    """Every candidate order for every series, scored by walk-forward MSE
    and by AIC and BIC of the whole-series fit, ranked per series (ties by
    order). Candidates are rows: a group holds one order for a share of the series."""
    orders = [(p, d, q) for p in p_values for d in d_values for q in q_values]
    cand = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"),
                                        F.lit(q).alias("q")) for p, d, q in orders]))
    grid = series.select(*keys, "time", "x", cand.alias("o")).select(*keys, "time", "x", "o.*")
    schema = T.StructType([*_key_fields(series, keys),
                           *[T.StructField(c, T.IntegerType()) for c in ("p", "d", "q")],
                           T.StructField("status", T.StringType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("mse", "aic", "bic")]])

    def per_order(pdf):
        p, d, q = (int(pdf[k].iloc[0]) for k in "pdq")
        groups = [group for _, group in pdf.groupby(keys, dropna=False)]
        rows = []
        for first in range(0, len(groups), TOGETHER):
            some = groups[first:first + TOGETHER]
            series = [_series_arrays(group)[1] for group in some]
            for group, x, (m, preds, full) in zip(some, series, _walk(series, p, d, q, False, fraction)):
                ok = full.ok and len(preds) > 0 and np.all(np.isfinite(preds))
                rows.append({**{k: group[k].iloc[0] for k in keys}, "p": p, "d": d, "q": q,
                             "status": "ok" if ok else "failed",
                             "mse": float(np.mean((x[m:] - preds) ** 2)) if ok else None,
                             "aic": full.aic if ok else None, "bic": full.bic if ok else None})
        return pd.DataFrame(rows)[schema.fieldNames()]

    ship_package(series.sparkSession)
    by_order = ["p", "d", "q", "share"]
    grid = grid.withColumn("share", F.pmod(F.xxhash64(*keys), F.lit(SHARES)))
    # Orders differ in their work, so each task takes few groups.
    scored = grid.repartition(8 * _parallelism(series), *by_order).groupBy(*by_order).applyInPandas(per_order, schema)
    out = scored
    for metric in ("mse", "aic", "bic"):
        w = Window.partitionBy(*keys, F.col("status")).orderBy(metric, "p", "d", "q")
        out = out.withColumn(f"rank_{metric}", F.when(F.col("status") == "ok",
                                                      F.row_number().over(w)).cast("int"))
    return out
