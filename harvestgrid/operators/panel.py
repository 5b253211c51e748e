"""Panel operators: splitting, labels, encodings, folds and diagnostics.

A panel is one row per entity and time. Diagnostics are single aggregates
over the rows (one pass, partially aggregated), returning model-sized
results such as a correlation per column pair.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The 20 climate indicators of the study panel.
STUDY_INDICATORS = ["BEDD", "CSDI", "FD", "GSL", "R10mm", "ID", "CDD", "CFD", "CSU", "CWD",
                    "TX", "TG", "DTR", "RR", "SU", "TR", "R20mm", "WW", "WSDI", "RR1"]
# The reduced feature set, chosen for low collinearity.
REDUCED_INDICATORS = ["FD", "GSL", "CDD", "CSU", "CWD", "TG", "WSDI", "RR1"]
TARGET = "yield"


def holdout_split(panel: DataFrame, keys: list[str], order: str, k: int = 5) -> DataFrame:
    """'test' for the k latest rows of each entity, else 'train'."""
    wo = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return panel.withColumn("split", F.when(F.row_number().over(wo) <= k, "test")
                            .otherwise("train"))


def sign_label(col: str = TARGET) -> F.Column:
    """1 when the value is above 0, 0 otherwise; NULL stays NULL."""
    return F.when(F.col(col).isNotNull(), (F.col(col) > 0).cast("int"))


def one_hot_levels(train: DataFrame, col: str, drop_first: bool = True) -> list[str]:
    """Levels learned on training rows, in byte order; the first dropped.
    The levels become design-matrix columns, so they are model-sized."""
    levels = sorted(r[0] for r in train.select(col).distinct().collect() if r[0] is not None)
    return levels[1:] if drop_first else levels


def one_hot_long(panel: DataFrame, keys: list[str], col: str, levels: list[str]) -> DataFrame:
    """One row per panel row and level with is_level 0/1; an unseen value
    is 0 for every level."""
    lv = F.explode(F.array(*[F.lit(v) for v in levels])) if levels else F.explode(
        F.array().cast("array<string>"))
    out = panel.select(*keys, F.col(col).alias("__v"), lv.alias("level"))
    return out.select(*keys, "level", (F.col("__v").eqNullSafe(F.col("level"))).cast("int")
                      .alias("is_level"))


def time_folds(times: DataFrame, time_col: str, k: int = 3) -> DataFrame:
    """Expanding-window folds over distinct periods: with n periods and
    m = n div (k+1), fold i tests ranks n-(k-i)m .. n-(k-i)m+m-1 and trains
    on every lower rank. The ranking runs over distinct periods only."""
    distinct = times.select(time_col).distinct()
    ranked = distinct.withColumn("rank", F.row_number().over(Window.orderBy(time_col)) - 1)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = ranked.withColumn("n", n).withColumn("m", F.floor(F.col("n") / (k + 1)))
    folds = ranked.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("n") - (k - F.col("fold")) * F.col("m")
    role = (F.when((F.col("rank") >= start) & (F.col("rank") < start + F.col("m")), "test")
            .when(F.col("rank") < start, "train"))
    out = folds.filter(F.col("m") > 0).withColumn("role", role).filter(F.col("role").isNotNull())
    return out.select(F.col("fold").cast("int").alias("fold"), time_col, "role")


def pair_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair (col_a < col_b in byte
    order) over rows where both are present; NULL for fewer than two rows
    or a constant column. One aggregate pass over the rows."""
    pairs = [(a, b) for i, a in enumerate(sorted(cols)) for b in sorted(cols)[i + 1:]]
    exprs = []
    for idx, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        exprs += [F.count_if(both).alias(f"n{idx}"),
                  F.regr_sxy(f"`{a}`", f"`{b}`").alias(f"xy{idx}"),
                  F.regr_sxx(f"`{a}`", f"`{b}`").alias(f"xx{idx}"),
                  F.regr_syy(f"`{a}`", f"`{b}`").alias(f"yy{idx}")]
    agg = df.agg(*exprs)
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(f"n{i}").cast("bigint").alias("n_rows"),
                        F.expr(f"try_divide(xy{i}, sqrt(xx{i} * yy{i}))").alias("corr"))
               for i, (a, b) in enumerate(pairs)]
    out = agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return out.withColumn("corr", F.when(F.col("n_rows") >= 2, F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.col("corr")))))


def correlation_determinant(df: DataFrame, cols: list[str]) -> tuple[int, float | None]:
    """Rows with every column present, and the determinant of their
    Pearson correlation matrix (None for a constant column or < 2 rows).
    The p x p moments come from one aggregate; the determinant is local."""
    complete = df.filter(F.lit(True) if not cols else
                         F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    exprs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        exprs.append(F.var_pop(f"`{a}`").alias(f"v{i}"))
        for j in range(i + 1, len(cols)):
            exprs.append(F.covar_pop(f"`{a}`", f"`{cols[j]}`").alias(f"c{i}_{j}"))
    row = complete.agg(*exprs).first()
    n = int(row["n"])
    if n < 2:
        return n, None
    var = [row[f"v{i}"] for i in range(len(cols))]
    if any(v is None or v <= 0 for v in var):
        return n, None
    m = np.eye(len(cols))
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            r = row[f"c{i}_{j}"] / math.sqrt(var[i] * var[j])
            m[i, j] = m[j, i] = r
    return n, float(np.linalg.det(m))


def skewness_report(df: DataFrame, cols: list[str], threshold: float = 0.5) -> DataFrame:
    """Bias-adjusted sample skewness per column, G = g*sqrt(n(n-1))/(n-2),
    where g is Spark's population skewness m3/m2^1.5; NULL for n < 3 or
    zero variance. One aggregate pass."""
    exprs = []
    for i, c in enumerate(cols):
        exprs += [F.count(f"`{c}`").alias(f"n{i}"), F.skewness(f"`{c}`").alias(f"g{i}")]
    agg = df.agg(*exprs)
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        big_g = F.when(n >= 3, F.col(f"g{i}") * F.sqrt(n * (n - 1)) / (n - 2))
        structs.append(F.struct(F.lit(c).alias("column_name"), n.cast("bigint").alias("n"),
                                big_g.alias("skewness")))
    out = agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return out.withColumn("skewed", F.abs("skewness") > threshold)


def format_value(v) -> str | None:
    """Text form of a reported minimum or maximum."""
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null count, and minimum and maximum as text."""
    names = df.columns
    exprs = []
    for i, c in enumerate(names):
        exprs += [F.count(f"`{c}`").alias(f"n{i}"), F.min(f"`{c}`").alias(f"lo{i}"),
                  F.max(f"`{c}`").alias(f"hi{i}")]
    row = df.agg(*exprs).first()
    rows = [(c, int(row[f"n{i}"]), format_value(row[f"lo{i}"]), format_value(row[f"hi{i}"]))
            for i, c in enumerate(names)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n_non_null bigint, min_value string, max_value string")


def sensitivities(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per group: ``n`` rows with both values, their correlation, and the
    least-squares change of ``y`` per unit of ``x``. Both are NULL for fewer
    than three rows or where either side hardly varies."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
    varied = (F.col("n") >= 3) & (F.col("__x") >= 1e-9) & (F.col("__y") >= 1e-9)
    return df.groupBy(*keys).agg(
        F.count(a).alias("n"), (F.max(a) - F.min(a)).alias("__x"), (F.max(b) - F.min(b)).alias("__y"),
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias("__corr"),
        F.try_divide(F.covar_pop(a, b), F.var_pop(a)).alias("__slope")).select(
        *keys, "n", F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "__corr"))).alias("corr"),
        F.when(varied, F.col("__slope")).alias("slope"))
