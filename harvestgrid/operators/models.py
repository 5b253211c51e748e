"""Linear and logistic models over a design table, with time-ordered
cross-validation.

A model has numeric features and an indicator for each level of the text column
``level``. The indicators are never columns of a table: a row names its level,
null for none, so a design grows with its rows alone, however many levels it has.

Least-squares models (lasso, ridge, elastic net) use sufficient statistics:
one aggregate gives S = sum z z' for the training and test rows of every fold,
another the sum of z for each level; folds are solved in parallel by a grouped
map with warm starts along each fold's penalty path. The absolute-error regression
has no such statistic, so each fold's rows are solved exactly in a task of their own.
Logistic regression is MLlib's.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestgrid.functions import linear as lin
from harvestgrid.functions.absolute import least_absolute
from harvestgrid.session import ship_package

ONE = "__one"
# Tasks over which the costs of one absolute-error search are dealt.
COST_PARTS = 8


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull() & ~F.isnan(f"`{c}`")
    return df.filter(cond)


def _z_cols(features: list[str], target: str) -> list[str]:
    return [ONE] + features + [target]


def _gram_exprs(cols: list[str], weight=None) -> list:
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            term = F.col(f"`{a}`") * F.col(f"`{b}`")
            if weight is not None:
                term = term * weight
            exprs.append(F.sum(term))
    return exprs


def period_grams(design: DataFrame, features: list[str], target: str,
                 *period: str) -> DataFrame:
    """(period, gram): upper triangle of sum z z' per period, by default ``time``."""
    cols, period = _z_cols(features, target), period or ("time",)
    d = design.withColumn(ONE, F.lit(1.0))
    g = d.groupBy(*period).agg(*[e.alias(f"g{k}") for k, e in enumerate(_gram_exprs(cols))])
    m = lin.tri_size(len(cols))
    return g.select(*period, F.array(*[F.col(f"g{k}") for k in range(m)]).alias("gram"))


def level_sums(design: DataFrame, features: list[str], target: str, *group: str) -> DataFrame:
    """(group, level, gram): all that least squares needs of the rows of each group.
    The row without a level holds the gram of all rows, that of a level the sum
    of z over its rows."""
    sums = [F.count(F.lit(1)).cast("double"), *[F.sum(f"`{c}`") for c in [*features, target]]]
    levels = design.where(F.col("level").isNotNull()).groupBy(*group, "level").agg(F.array(*sums).alias("gram"))
    return levels.unionByName(period_grams(design, features, target, *group), allowMissingColumns=True)


def read_sums(sums: pd.DataFrame, size: int, levels: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """S and the sums of each of ``levels`` from one group of ``level_sums``; None without rows."""
    whole = sums["level"].isna()
    if not whole.any():
        return None
    at, out = pd.Index(levels, dtype=object).get_indexer(sums["level"][~whole]), np.zeros((len(levels), size))
    if len(at):
        out[at[at >= 0]] = np.stack(sums["gram"][~whole])[at >= 0]
    return lin.unpack(sums["gram"][whole].iloc[0], size), out


def select_sums(sums: tuple[np.ndarray, np.ndarray], features: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Those of a model with only some of the numeric features (1-based positions)."""
    return lin.select(sums[0], features), sums[1][:, [0, *features, sums[1].shape[1] - 1]]


def _sum_grams(grams: DataFrame, keys: list[str], size: int) -> DataFrame:
    parts = grams.select(*keys, *[F.col("gram")[k].alias(f"g{k}") for k in range(size)])
    s = parts.groupBy(*keys).agg(*[F.sum(f"g{k}").alias(f"g{k}") for k in range(size)])
    return s.select(*keys, F.array(*[F.col(f"g{k}") for k in range(size)]).alias("gram"))


def total_gram(grams: DataFrame, size: int) -> list[float] | None:
    row = _sum_grams(grams.withColumn("__k", F.lit(0)), ["__k"], size).first()
    return None if row is None else list(row["gram"])


def cv_search(fold_table: DataFrame, d: int, levels: list[str], model: str, params: list[tuple],
              feature_sets: dict[str, list[int]]) -> DataFrame:
    """Mean over folds of the test RMSE, per feature set and parameter tuple.
    ``fold_table`` holds the ``level_sums`` of each fold and role. ``model``
    is 'enet' (alpha, l1_ratio) or 'ridge' (alpha,)."""
    ship_package(fold_table.sparkSession)
    sets = F.explode(F.array(*[F.lit(s) for s in feature_sets]))
    cand = fold_table.withColumn("feature_set", sets)
    n_par = len(params[0])
    schema = T.StructType([T.StructField("feature_set", T.StringType()),
                           T.StructField("fold", T.IntegerType()),
                           *[T.StructField(f"p{i}", T.DoubleType()) for i in range(n_par)],
                           T.StructField("rmse", T.DoubleType())])
    ordered = sorted(params, key=lambda t: tuple(-v for v in t))

    def per_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        fs = pdf["feature_set"].iloc[0]
        train, test = (read_sums(pdf[pdf["role"] == role], d, levels) for role in ("train", "test"))
        if train is None or test is None:
            return pd.DataFrame(columns=schema.fieldNames())
        (s_tr, l_tr), (s_te, l_te) = (select_sums(s, feature_sets[fs]) for s in (train, test))
        rows, beta = [], None
        for par in ordered:
            if model == "ridge":
                b0, beta = lin.ridge(s_tr, par[0], l_tr)
            else:
                b0, beta = lin.elastic_net(s_tr, par[0], par[1], beta, l_tr)
            rows.append({"feature_set": fs, "fold": int(pdf["fold"].iloc[0]),
                         **{f"p{i}": float(v) for i, v in enumerate(par)},
                         "rmse": lin.rmse(s_te, b0, beta, l_te)})
        return pd.DataFrame(rows)[schema.fieldNames()]

    per = cand.repartition(max(8, fold_table.sparkSession.sparkContext.defaultParallelism),
                           "feature_set", "fold")
    scored = per.groupBy("feature_set", "fold").applyInPandas(per_fold, schema)
    keys = ["feature_set"] + [f"p{i}" for i in range(n_par)]
    return scored.groupBy(*keys).agg(F.avg("rmse").alias("cv_rmse"))


def mark_best(scores: DataFrame, group: list[str], params: list[str]) -> DataFrame:
    """is_best on the lowest cv_rmse per group, ties to the smallest params.
    The score table has one row per candidate, so the ranking is small."""
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(F.col("cv_rmse").asc_nulls_last(), *params)
    return scores.withColumn("is_best", F.row_number().over(w) == 1)


# ---------------------------------------------------------------------------
# Absolute-error regression with a penalised intercept

def svr_fits(rows: DataFrame, features: list[str], target: str, costs: list[float],
             group_col: str, levels: list[str] | None = None) -> DataFrame:
    """(group, c, theta) with the exact minimum theta = (b0, beta) of
    0.5*(|beta|^2 + b0^2) + c*sum|y - b0 - x beta| for every training group
    and cost. With ``levels``, their coefficients come last in theta.

    ``rows`` holds a copy of the design rows for each group. A group is one
    fold of the annual panel, at most one row per region and year, so it fits
    in a task; costs are dealt over tasks too.
    """
    ship_package(rows.sparkSession)
    schema = "grp string, c double, theta array<double>"

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.c_[np.ones(len(pdf)), pdf[features].to_numpy(dtype=float)]
        y = pdf[target].to_numpy(dtype=float)
        mine = costs[int(pdf["__part"].iloc[0])::COST_PARTS]
        level = pd.Index(levels, dtype=object).get_indexer(pdf["level"]) if levels else None
        return pd.DataFrame({"grp": pdf["__grp"].iloc[0], "c": mine,
                             "theta": [least_absolute(x, y, c, level, len(levels or [])).tolist() for c in mine]})

    parts = F.explode(F.sequence(F.lit(0), F.lit(min(COST_PARTS, len(costs)) - 1)))
    own = ["level"] if levels else []
    dealt = rows.select(F.col(group_col).cast("string").alias("__grp"), *features, target, *own, parts.alias("__part"))
    dealt = dealt.repartition(4 * COST_PARTS, "__grp", "__part")
    return dealt.groupBy("__grp", "__part").applyInPandas(per_group, schema)


def svr_scores(fits: DataFrame, fold_table: DataFrame, d: int, levels: list[str]) -> DataFrame:
    """(c, cv_rmse): mean over folds of the test RMSE of the ``svr_fits`` of each fold."""
    def per_fold(made: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        test = read_sums(sums, d, levels)
        if test is None or made.empty:
            return pd.DataFrame(columns=["c", "rmse"])
        return pd.DataFrame({"c": made["c"], "rmse": [lin.rmse(test[0], t[0], t[1:], test[1]) for t in made["theta"]]})

    tests = fold_table.where(F.col("role") == "test").withColumn("grp", F.col("fold").cast("string"))
    scored = fits.groupBy("grp").cogroup(tests.groupBy("grp")).applyInPandas(per_fold, "c double, rmse double")
    return scored.groupBy("c").agg(F.avg("rmse").alias("cv_rmse"))


# ---------------------------------------------------------------------------
# Logistic regression

def logistic_fit(train: DataFrame, features: list[str], label: str, cost: float = 1.0, levels: list[str] | None = None):
    """L2 logistic regression minimising 0.5|beta|^2 + cost * sum of
    log-losses, intercept unpenalised: MLlib's objective with
    regParam = 1/(cost*n) and no standardisation. Returns the step that makes
    the feature vectors and the model. The levels' part of a vector is sparse."""
    n = train.count()
    inputs, stages = list(features), []
    if levels:
        spark = train.sparkSession
        places = spark.createDataFrame(list(enumerate(levels)), "place int, level string")
        # The last place, for rows without a level, is the one that the encoder leaves out.
        encoder = OneHotEncoder(inputCol="place", outputCol="__levels").fit(spark.range(len(levels) + 1).select(F.col("id").cast("double").alias("place")))
        inputs.append("__levels")

        def numbered(df: DataFrame) -> DataFrame:
            known = df.join(F.broadcast(places), "level", "left")  # a row for each level
            return encoder.transform(known.withColumn("place", F.coalesce("place", F.lit(len(levels))).cast("double"))).drop("place")
        stages.append(numbered)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="__features").transform)

    def vectors(df: DataFrame) -> DataFrame:
        return reduce(DataFrame.transform, stages, df)

    lr = LogisticRegression(featuresCol="__features", labelCol=label, regParam=1.0 / (cost * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12)
    return vectors, lr.fit(vectors(train))


def logistic_predict(vectors, model, df: DataFrame) -> DataFrame:
    out = model.transform(vectors(df))
    prob = vector_to_array("probability")[1]
    return out.withColumn("probability", prob).withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int")).drop(
        "__features", "__levels", "rawPrediction", "prediction")


def linear_prediction(b0: float, beta: np.ndarray, features: list[str]):
    expr = F.lit(float(b0))
    for f, b in zip(features, beta):
        if b != 0:
            expr = expr + F.col(f"`{f}`") * float(b)
    return expr


def grid(start: float, stop: float, step: float) -> list[float]:
    """start, start+step, ... below stop (rounded to avoid drift)."""
    n = int(math.floor((stop - start) / step - 1e-9)) + 1
    return [round(start + k * step, 12) for k in range(n)]
