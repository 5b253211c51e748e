"""Yeo-Johnson power transform: fitted on training rows, applied to all.

The maximum-likelihood lambda of every column is found at once: candidate
lambdas are rows joined to the long (column, value) form, each pass scores
all candidates of all columns in one aggregate, and the grid narrows around
each column's best candidate until its spacing is below the tolerance.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAMBDA_LOW, LAMBDA_HIGH = -5.0, 5.0
FARTHEST = 100.0


def psi(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform of x at lambda."""
    pos = x >= 0
    near0 = F.abs(lam) < 1e-12
    near2 = F.abs(lam - 2) < 1e-12
    return (F.when(pos & near0, F.log1p(x))
            .when(pos, (F.pow(x + 1, lam) - 1) / lam)
            .when(near2, -F.log1p(-x))
            .otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam)))


def psi_inverse(z: Column, lam: Column) -> Column:
    """The x whose Yeo-Johnson transform at lambda is z; NULL if there is none."""
    near0 = F.abs(lam) < 1e-12
    near2 = F.abs(lam - 2) < 1e-12
    up, down = z * lam + 1, 1 - (2 - lam) * z
    return (F.when((z >= 0) & near0, F.expm1(z))
            .when(z >= 0, F.when(up > 0, F.pow(up, 1 / lam) - 1))
            .when(near2, -F.expm1(-z))
            .otherwise(F.when(down > 0, 1 - F.pow(down, 1 / (2 - lam)))))


def long_form(df: DataFrame, cols: list[str], group: Column) -> DataFrame:
    return (df.select(group.cast("int").alias("__group"), *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
            .unpivot(["__group"], cols, "column_name", "x").filter(F.col("x").isNotNull() & ~F.isnan("x")))


def fit_power(train: DataFrame, cols: list[str], points: int = 21, tol: float = 1e-10,
              by: str | None = None) -> DataFrame:
    """(column_name, n, lambda, mean, sd) for each column over its non-null
    training values; mean and sd (population) are of psi at lambda. All three
    are NULL where the values don't vary or the likelihood has no maximum
    within ``FARTHEST``.

    ``by`` names an integer column, such as a fold. Each of its values then
    has a fit of its own rows, with ``by`` as the first column; all are
    searched together, so more folds need no more passes."""
    spark = train.sparkSession
    keys = ["__group", "column_name"]
    long = long_form(train, cols, F.col(by) if by else F.lit(0)).persist()
    try:
        base = long.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.signum("x") * F.log1p(F.abs("x"))).alias("s"))
        base_rows = {(r["__group"], r["column_name"]): (r["n"], r["s"]) for r in base.collect()}
        half = (points - 1) // 2
        centres = {c: (LAMBDA_LOW + LAMBDA_HIGH) / 2 for c in base_rows}
        steps = {c: (LAMBDA_HIGH - LAMBDA_LOW) / (points - 1) for c in base_rows}
        best: dict[tuple[int, str], tuple[float, float, float, float]] = {}
        while steps:  # the columns still being narrowed
            cand = [(*c, centres[c] + (k - half) * steps[c]) for c in steps for k in range(points)]
            cdf = spark.createDataFrame(cand, "__group int, column_name string, lam double")
            j = long.join(F.broadcast(cdf), keys)
            scored = j.groupBy(*keys, "lam").agg(
                F.var_pop(psi(F.col("x"), F.col("lam"))).alias("v"),
                F.avg(psi(F.col("x"), F.col("lam"))).alias("m"))
            per: dict[tuple[int, str], list] = {c: [] for c in steps}
            for r in scored.collect():
                key = r["__group"], r["column_name"]
                n, s = base_rows[key]
                v = r["v"]
                if v is None or not 0 < v < math.inf:
                    continue
                llf = -(n / 2.0) * math.log(v) + (r["lam"] - 1) * s
                per[key].append((llf, r["lam"], r["m"], math.sqrt(v)))
            for c, scores in per.items():
                top = max(scores, key=lambda t: (t[0], -abs(t[1])), default=None)
                if top is None or abs(top[1]) > FARTHEST:
                    best.pop(c, None)
                    del steps[c]
                    continue
                at_edge = abs(top[1] - centres[c]) > (half - 0.5) * steps[c]
                best[c], centres[c] = top, top[1]
                if not at_edge:  # the maximum lies within a step of the best candidate
                    steps[c] /= half - 1
                    if steps[c] < tol:
                        del steps[c]
        groups = {g for g, _ in base_rows} if by else {0}
        out = [(*c, int(base_rows[c][0]), *(best[c][1:] if c in best else (None,) * 3)) for c in base_rows]
        missing = [(g, c, 0, None, None, None) for g in groups for c in cols if (g, c) not in base_rows]
        fits = spark.createDataFrame(out + missing, "__group int, column_name string, n bigint, "
                                                    "lambda double, mean double, sd double")
        return fits.withColumnRenamed("__group", by) if by else fits.drop("__group")
    finally:
        long.unpersist()


def apply_power(df: DataFrame, params: DataFrame, cols: list[str]) -> DataFrame:
    """Each column becomes (psi(x) - mean)/sd with its fitted parameters;
    NULL stays NULL, and a zero sd gives NULL. Other columns pass through.
    The parameters are a model (one row per column) and become literals."""
    p = {r["column_name"]: r for r in params.collect()}
    out = []
    for c in df.columns:
        if c in cols and c in p and p[c]["lambda"] is not None:
            r = p[c]
            z = (psi(F.col(f"`{c}`"), F.lit(r["lambda"])) - r["mean"]) / r["sd"] if r["sd"] else F.lit(None)
            out.append(F.when(F.col(f"`{c}`").isNotNull(), z).cast("double").alias(c))
        elif c in cols:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def transform_folds(rows: DataFrame, folds: DataFrame, cols: list[str], period: str = "time") -> DataFrame:
    """``rows`` once for each fold and role they have in it, transformed by the
    fit on that fold's training rows, so that no test row shapes its own scale.

    ``folds`` holds (fold, period, role). Values are as ``apply_power`` gives
    them. A column without a fit in a fold, such as one that doesn't vary in
    its training rows, is 0 there and so has no say in it. NULL stays NULL."""
    dealt = rows.join(folds, period).select("fold", "role", *[F.col(f"`{c}`") for c in rows.columns])
    fits = fit_power(dealt.filter(F.col("role") == "train"), cols, by="fold")
    parts = []
    for fold, in folds.select("fold").distinct().collect():
        mine = fits.filter(F.col("fold") == fold)
        flat = [r["column_name"] for r in mine.filter("lambda is null").collect()]
        part = apply_power(dealt.filter(F.col("fold") == fold), mine, [c for c in cols if c not in flat])
        parts.append(part.withColumns({c: F.when(F.col(f"`{c}`").isNotNull(), F.lit(0.0)) for c in flat}))
    return reduce(DataFrame.union, parts, dealt.limit(0))
