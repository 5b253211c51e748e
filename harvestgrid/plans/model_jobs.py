"""Panel feature and model jobs: split, labels, encodings, diagnostics,
power transform, penalised regressions with time-ordered cross-validation,
logistic classification, and the model leaderboard."""

from __future__ import annotations

from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.functions import linear as lin
from harvestgrid.operators import models, panel, transforms
from harvestgrid.plans.study import DEFAULT_ITEM, ClimateYieldStudy

COLUMNS = panel.STUDY_INDICATORS + [panel.TARGET]
LASSO_ALPHAS = models.grid(0.0005, 0.5, 0.005)
RIDGE_ALPHAS = models.grid(0.01, 100.0, 1.0)
ENET_ALPHAS = models.grid(1.0, 2.0, 0.1)
ENET_RATIOS = [1.8e-15, 1.9e-15, 2e-15]
SVR_COSTS = models.grid(0.001, 1.0, 0.01)
CV_FOLDS = 3
LINEAR_MODELS = ["lasso_full", "lasso_reduced", "ridge", "elastic_net", "linear_svr"]


def level_column(level: str) -> str:
    return "state_" + level.replace(".", "_").replace("`", "_")


class PanelModels:
    """Everything fitted on the panel's training rows."""

    search_prefix = ""  # of the stage tables that hold the searches

    def __init__(self, spark: SparkSession, root: str, item: str = DEFAULT_ITEM):
        self.spark = spark
        self.study = ClimateYieldStudy(spark, root, item)
        self.store = self.study.store

    # -- features ----------------------------------------------------------
    @cached_property
    def power_params(self) -> DataFrame:
        return self.store.stage("power_fit", lambda: transforms.fit_power(self.study.train, COLUMNS))

    @cached_property
    def transformed(self) -> DataFrame:
        def build():
            return transforms.apply_power(self.study.split, self.power_params, COLUMNS).select(
                "state", "time", "split", *COLUMNS)
        self.store.stage("transformed_train", lambda: build().filter(F.col("split") == "train"))
        self.store.stage("transformed_test", lambda: build().filter(F.col("split") == "test"))
        return (self.spark.read.parquet(self.store.path("transformed_train"))
                .unionByName(self.spark.read.parquet(self.store.path("transformed_test"))))

    @cached_property
    def levels(self) -> list[str]:
        return self.study.levels

    @cached_property
    def level_columns(self) -> list[str]:
        return [level_column(v) for v in self.levels]

    @cached_property
    def features(self) -> list[str]:
        return panel.STUDY_INDICATORS + self.level_columns

    @cached_property
    def reduced_features(self) -> list[str]:
        return panel.REDUCED_INDICATORS + self.level_columns

    @cached_property
    def design(self) -> DataFrame:
        """Transformed rows, each with its state's indicator in ``level``; incomplete rows left out."""
        return self.with_levels(self.transformed).persist()

    def with_levels(self, rows: DataFrame) -> DataFrame:
        """Adds ``level``: the name of the one state indicator that is 1, null if none is."""
        names = self.spark.createDataFrame(list(zip(self.levels, self.level_columns)), "state string, level string")
        return models.complete_rows(rows.join(F.broadcast(names), "state", "left"), COLUMNS)  # a row for each state

    #: Numbers in (1, indicators, yield), the part of a model that all states share.
    dim = len(COLUMNS) + 1
    #: Their places in it; the state indicators belong to every set.
    feature_sets = {"full": list(range(1, len(COLUMNS))),
                    "reduced": [COLUMNS.index(f) + 1 for f in panel.REDUCED_INDICATORS]}

    # -- sufficient statistics ---------------------------------------------
    @cached_property
    def train_rows(self) -> DataFrame:
        return self.design.filter(F.col("split") == "train")

    @cached_property
    def folds(self) -> DataFrame:
        return self.study.folds(CV_FOLDS)

    @cached_property
    def fold_rows(self) -> DataFrame:
        """Training rows by fold and role; held-out rows of a training year in other states stay out."""
        return self.train_rows.join(self.folds, "time")

    @cached_property
    def fold_table(self) -> DataFrame:
        return models.level_sums(self.fold_rows, panel.STUDY_INDICATORS, panel.TARGET, "fold", "role").persist()

    @cached_property
    def split_sums(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Of the train and the test rows: as many numbers for each state as a row of the panel has."""
        found = models.level_sums(self.design, panel.STUDY_INDICATORS, panel.TARGET, "split").toPandas()
        return {split: models.read_sums(rows, self.dim, self.level_columns) for split, rows in found.groupby("split")}

    # -- searches ----------------------------------------------------------
    def lasso_search(self) -> DataFrame:
        def build():
            s = models.cv_search(self.fold_table, self.dim, self.level_columns, "enet",
                                 [(a, 1.0) for a in LASSO_ALPHAS], self.feature_sets)
            s = s.select("feature_set", F.col("p0").alias("alpha"), "cv_rmse")
            return models.mark_best(s, ["feature_set"], ["alpha"])
        return self.store.stage(self.search_prefix + "lasso_search", build)

    def ridge_search(self) -> DataFrame:
        def build():
            s = models.cv_search(self.fold_table, self.dim, self.level_columns, "ridge",
                                 [(a,) for a in RIDGE_ALPHAS], {"full": self.feature_sets["full"]})
            s = s.select(F.col("p0").alias("alpha"), "cv_rmse")
            return models.mark_best(s, [], ["alpha"])
        return self.store.stage(self.search_prefix + "ridge_search", build)

    def elastic_net_search(self) -> DataFrame:
        def build():
            s = models.cv_search(self.fold_table, self.dim, self.level_columns, "enet",
                                 [(a, r) for a in ENET_ALPHAS for r in ENET_RATIOS],
                                 {"full": self.feature_sets["full"]})
            s = s.select(F.col("p0").alias("alpha"), F.col("p1").alias("l1_ratio"), "cv_rmse")
            return models.mark_best(s, [], ["alpha", "l1_ratio"])
        return self.store.stage(self.search_prefix + "elastic_net_search", build)

    def svr_search(self) -> DataFrame:
        def build():
            fits = models.svr_fits(self.fold_rows.filter(F.col("role") == "train"), panel.STUDY_INDICATORS, panel.TARGET,
                                   SVR_COSTS, "fold", self.level_columns)
            return models.mark_best(models.svr_scores(fits, self.fold_table, self.dim, self.level_columns), [], ["c"])
        return self.store.stage(self.search_prefix + "svr_search", build)

    @staticmethod
    def best(search: DataFrame, cols: list[str]) -> tuple | None:
        row = search.filter("is_best").first()
        return None if row is None else tuple(row[c] for c in cols)

    # -- refits ------------------------------------------------------------
    def refit(self, name: str) -> tuple[float, float, np.ndarray, list[str]] | None:
        """(parameter, intercept, coefficients, feature names) of one model on
        all training rows; only this model's search runs."""
        if "train" not in self.split_sums:
            return None
        reduced = name == "lasso_reduced"
        features = self.reduced_features if reduced else self.features
        s, levels = models.select_sums(self.split_sums["train"], self.feature_sets["reduced" if reduced else "full"])
        if name.startswith("lasso"):
            search = self.lasso_search().filter(F.col("feature_set") == name.removeprefix("lasso_"))
            best = self.best(search, ["alpha"])
            fit = best and lin.elastic_net(s, best[0], 1.0, levels=levels)
        elif name == "ridge":
            best = self.best(self.ridge_search(), ["alpha"])
            fit = best and lin.ridge(s, best[0], levels)
        elif name == "elastic_net":
            best = self.best(self.elastic_net_search(), ["alpha", "l1_ratio"])
            fit = best and lin.elastic_net(s, *best, levels=levels)
        else:
            best = self.best(self.svr_search(), ["c"])
            theta = best and models.svr_fits(self.train_rows, panel.STUDY_INDICATORS, panel.TARGET, [best[0]], "split",
                                             self.level_columns).first()["theta"]
            fit = theta and (theta[0], np.array(theta[1:]))
        return (best[0], float(fit[0]), fit[1], features) if best else None

    @cached_property
    def refits(self) -> dict[str, tuple[float, float, np.ndarray, list[str]]]:
        fits = {name: self.refit(name) for name in LINEAR_MODELS}
        return {name: fit for name, fit in fits.items() if fit}

    def leaderboard(self) -> DataFrame:
        def build():
            rows = []
            for name, (par, b0, beta, _) in self.refits.items():
                places = self.feature_sets["reduced" if name == "lasso_reduced" else "full"]
                sums = {split: models.select_sums(found, places) for split, found in self.split_sums.items()}
                (tr, tr_levels), (te, te_levels) = sums["train"], sums.get("test", (None, None))
                rows.append((name, float(par), float(lin.rmse(tr, b0, beta, tr_levels)),
                             float(lin.rmse(te, b0, beta, te_levels)) if te is not None else None,
                             float(lin.r2(te, b0, beta, te_levels)) if te is not None else None))
            return self.spark.createDataFrame(
                rows, "model string, param double, rmse_train double, rmse_test double, r2_test double")
        return self.store.stage("leaderboard", build)

    def predictions(self) -> DataFrame:
        parts = []
        for name, (_, b0, beta, feats) in self.refits.items():
            p = len(feats) - len(self.levels)
            effects = self.spark.createDataFrame([(f, float(b)) for f, b in zip(feats[p:], beta[p:])], "level string, effect double")
            pred = models.linear_prediction(b0, beta[:p], feats[:p]) + F.coalesce("effect", F.lit(0.0))
            parts.append(self.design.join(F.broadcast(effects), "level", "left").select(  # a row for each state
                F.lit(name).alias("model"), "state", "time", "split",
                F.col(panel.TARGET).alias("actual"), pred.alias("prediction")))
        if not parts:
            return self.spark.createDataFrame(
                [], "model string, state string, time date, split string, actual double, "
                    "prediction double, residual double")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.withColumn("residual", F.col("actual") - F.col("prediction"))

    def selected_features(self) -> DataFrame:
        fit = self.refit("lasso_full")
        rows = [] if fit is None else [
            (f, float(b) if abs(b) >= 1e-10 else 0.0, bool(abs(b) >= 1e-10)) for f, b in zip(fit[3], fit[2])]
        return self.spark.createDataFrame(rows, "feature string, coefficient double, kept boolean")

    # -- classification ----------------------------------------------------
    @cached_property
    def label_design(self) -> DataFrame:
        labels = self.study.panel.select("state", "time", panel.sign_label().alias("label"))
        return self.design.join(labels, ["state", "time"]).filter(F.col("label").isNotNull())

    def logistic(self) -> DataFrame:
        d = self.label_design
        train = d.filter(F.col("split") == "train")
        if train.isEmpty():
            return self.spark.createDataFrame(
                [], "state string, time date, split string, label int, probability double, "
                    "predicted int")
        vectors, model = models.logistic_fit(train, panel.STUDY_INDICATORS, "label", levels=self.level_columns)
        out = models.logistic_predict(vectors, model, d)
        return out.select("state", "time", "split", F.col("label").cast("int").alias("label"),
                          "probability", F.col("predicted").cast("int").alias("predicted"))


class FoldFittedModels(PanelModels):
    """The same searches, but each fold's power transform is fitted on that
    fold's own training rows. Errors are in units of the fold's scaled yield."""

    search_prefix = "fold_fitted_"

    @cached_property
    def fold_rows(self) -> DataFrame:
        return self.store.stage("fold_design", lambda: self.with_levels(
            transforms.transform_folds(self.study.train, self.folds, COLUMNS)))

    @cached_property
    def fold_table(self) -> DataFrame:
        return self.store.stage("fold_fitted_sums", lambda: models.level_sums(
            self.fold_rows, panel.STUDY_INDICATORS, panel.TARGET, "fold", "role"))

    def all_searches(self) -> DataFrame:
        """Every candidate of the linear models: (model, param, l1_ratio, cv_rmse, is_best)."""
        ratio = F.lit(None).cast("double").alias("l1_ratio")
        found = [self.lasso_search().select(F.concat(F.lit("lasso_"), "feature_set").alias("model"),
                                            F.col("alpha").alias("param"), ratio, "cv_rmse", "is_best"),
                 self.ridge_search().select(F.lit("ridge"), "alpha", ratio, "cv_rmse", "is_best"),
                 self.elastic_net_search().select(F.lit("elastic_net"), "alpha", "l1_ratio", "cv_rmse", "is_best"),
                 self.svr_search().select(F.lit("linear_svr"), "c", ratio, "cv_rmse", "is_best")]
        return reduce(DataFrame.union, found)


def _study(spark, root) -> ClimateYieldStudy:
    return ClimateYieldStudy(spark, root)


def panel_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).split.select("state", "time", "split")


def yield_change_label(spark: SparkSession, root: str) -> DataFrame:
    return _study(spark, root).panel.select("state", "time", panel.sign_label().alias("label"))


def panel_one_hot(spark: SparkSession, root: str) -> DataFrame:
    st = _study(spark, root)
    return panel.one_hot_long(st.panel, ["state", "time"], "state", st.levels)


def panel_time_folds(spark: SparkSession, root: str, k: int = CV_FOLDS) -> DataFrame:
    return _study(spark, root).folds(k)


def zero_target_count(spark: SparkSession, root: str) -> DataFrame:
    p = _study(spark, root).panel
    lab = panel.sign_label()
    return p.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("yield") == 0).alias("n_zero"),
                 F.count_if(lab == 1).alias("n_up"), F.count_if(lab == 0).alias("n_down"),
                 F.count_if(lab.isNull()).alias("n_null"))


def panel_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return panel.pair_correlations(_study(spark, root).train, COLUMNS)


def panel_collinearity(spark: SparkSession, root: str,
                       cols: list[str] | None = None) -> DataFrame:
    cols = cols or panel.REDUCED_INDICATORS + [panel.TARGET]
    n, det = panel.correlation_determinant(_study(spark, root).train, cols)
    return spark.createDataFrame([(n, det)], "n_rows bigint, determinant double")


def panel_skewness_report(spark: SparkSession, root: str) -> DataFrame:
    return panel.skewness_report(_study(spark, root).train, COLUMNS)


def panel_feature_table_info(spark: SparkSession, root: str) -> DataFrame:
    return panel.column_profile(_study(spark, root).panel)


def power_transform_fit(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).power_params


def panel_power_transformed(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).transformed


def lasso_alpha_search(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).lasso_search()


def ridge_alpha_search(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).ridge_search()


def elastic_net_search(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).elastic_net_search()


def linear_svr_search(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).svr_search()


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).leaderboard()


def model_predictions(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).predictions()


def yield_prediction_in_units(spark: SparkSession, root: str, model: str = "lasso_full") -> DataFrame:
    """Predicted yields in the survey's own unit, with their errors and those of the trend alone."""
    fits = PanelModels(spark, root)

    def build() -> DataFrame:
        made = fits.predictions().filter(F.col("model") == model)
        scale = fits.power_params.filter(F.col("column_name") == panel.TARGET).select("lambda", "mean", "sd")
        anomaly = transforms.psi_inverse(F.col("prediction") * F.col("sd") + F.col("mean"), F.col("lambda"))
        made = made.join(F.broadcast(scale)).select("state", "time", "split", anomaly.alias("anomaly"))  # one row
        known = fits.study.yields_detrended.select("state", "time", F.col("value").alias("actual"), "trend")
        return made.join(known, ["state", "time"]).select(
            "state", "time", "split", "actual", "trend", (F.col("trend") + F.col("anomaly")).alias("predicted"),
            (F.col("actual") - F.col("trend") - F.col("anomaly")).alias("error"),
            (F.col("actual") - F.col("trend")).alias("trend_error"))

    return fits.store.stage(f"prediction_in_units_{model}", build)


def lasso_selected_features(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).selected_features()


def logistic_yield_change(spark: SparkSession, root: str) -> DataFrame:
    return PanelModels(spark, root).logistic()


def classifier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    lg = PanelModels(spark, root).logistic()
    return lg.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))


def fold_fitted_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validation scores of every linear model's candidates, with the
    transform fitted anew inside each fold."""
    return FoldFittedModels(spark, root).all_searches()
