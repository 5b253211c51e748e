"""Boosted-tree jobs on the panel.

The regressor and the classifier are tuned one parameter at a time over wide
grids, saved as tables of tree nodes, compared with the linear and logistic
models, and used to estimate yields that were never published. A separate
regularised fit grows its trees with one Spark aggregate for each level.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestgrid.functions.parsing import name_key
from harvestgrid.operators import boosting, panel, transforms, tree_search
from harvestgrid.operators.boosting import BoostParams
from harvestgrid.plans.model_jobs import PanelModels
from harvestgrid.plans.study import DEFAULT_ITEM

KEYS = ["state", "time"]
VALID_YEARS = 3

# The regularised fit: Hessian floor, split penalty and L1 leaf penalty.
REGULARIZED = BoostParams(rate=0.3, trees=20, depth=6, min_child_weight=3.0, gamma=0.1, reg_alpha=0.1)


def with_validation(design: DataFrame, years: int = VALID_YEARS) -> DataFrame:
    """Adds ``part``: 'test' for test rows, 'valid' for each state's last
    ``years`` training rows, 'fit' for the rest."""
    w = Window.partitionBy("state", "split").orderBy(F.col("time").desc())
    r = F.row_number().over(w)
    part = (F.when(F.col("split") == "test", "test")
            .when(r <= years, "valid").otherwise("fit"))
    return design.withColumn("part", part)


def steps(first: int, last: int, per_unit: int) -> list[float]:
    """first / per_unit to last / per_unit, both included."""
    return [i / per_unit for i in range(first, last + 1)]


#: Starting parameters, then the values to try, in order.
GRIDS = {"boosted_regressor": (BoostParams(trees=10, depth=6), [
    ("rate", steps(1, 99, 100) + steps(9000, 9999, 10000)), ("trees", list(range(6, 20))),
    ("min_child_weight", list(range(1, 10))), ("reg_alpha", [0, 1e-5, 1e-4, 0.1, 0.5])]),
    "boosted_classifier": (BoostParams(trees=100, depth=6), [
    ("rate", steps(20, 99, 100) + steps(700, 999, 1000)), ("depth", [2, 3, 4, 5, 6, 10]),
    ("trees", [50, 100, 200, 500, 1000]), ("min_child_weight", [1, 3, 6, 8]), ("gamma", steps(0, 4, 10)),
    ("reg_alpha", [1e-5, 0.01, 0.1, 1, 100])])}


class ModelComparison:
    """Searches, saved models and scores over the panel of one measure."""

    def __init__(self, spark: SparkSession, root: str, item: str = DEFAULT_ITEM):
        self.spark = spark
        self.models = PanelModels(spark, root, item)
        self.store = self.models.store

    @cached_property
    def features(self) -> list[str]:
        """Those that the L1 model keeps; all if it keeps none."""
        kept = [r["feature"] for r in self.models.selected_features().where("kept").collect()]
        return kept or self.models.features

    def design(self, name: str) -> tuple[DataFrame, str, str]:
        """Rows, target and loss of the regressor or the classifier."""
        if name == "boosted_regressor":
            return self.models.design, panel.TARGET, "squared"
        return self.models.label_design, "label", "logistic"

    def search(self, name: str) -> DataFrame:
        """Scores of every value of every grid. Winners are picked by each
        state's last training years, never by the test rows."""
        def build() -> DataFrame:
            rows, target, loss = self.design(name)
            data = tree_search.TreeData(with_validation(rows), self.features, target, loss, "fit")
            return tree_search.staged_search(data, *GRIDS[name])

        return self.store.stage(f"{name}_candidates", build)

    def model(self, name: str) -> DataFrame:
        """The tuned model's nodes, fitted on all training rows."""
        def build() -> DataFrame:
            rows, target, loss = self.design(name)
            data = tree_search.TreeData(rows.withColumn("part", F.col("split")), self.features, target, loss, "train")
            return data.fit(tree_search.best_params(self.search(name), GRIDS[name][0]))

        return self.store.stage(f"{name}_model", build)

    def predictions(self, name: str) -> DataFrame:
        """Every design row's prediction by the saved model: the transformed
        yield, or the probability of a rise."""
        def build() -> DataFrame:
            rows, target, loss = self.design(name)
            margin = F.col("margin") if loss == "squared" else 1 / (1 + F.exp(-F.col("margin")))
            return (tree_search.score_rows(rows, KEYS, self.model(name), self.features)
                    .join(rows.select(*KEYS, "split", F.col(target).cast("double").alias("actual")), KEYS)
                    .select(*KEYS, "split", "actual", margin.alias("prediction")))

        return self.store.stage(f"{name}_predictions", build)

    def comparison(self) -> DataFrame:
        """One row for each model: its error or accuracy on train and test rows."""
        def scored(made: DataFrame, name: str, metric: str) -> DataFrame:
            error = (F.sqrt if metric == "rmse" else lambda c: c)
            value = F.pow(F.col("actual") - F.col("prediction"), 2) if metric == "rmse" else (
                (F.col("prediction") > 0.5) == (F.col("actual") == 1)).cast("double")
            split = {s: F.col("split") == s for s in ("train", "test")}
            return made.agg(*[F.count_if(rule).alias(f"n_{s}") for s, rule in split.items()],
                            *[error(F.avg(F.when(rule, value))).alias(f"score_{s}") for s, rule in split.items()]
                            ).select(F.lit(name).alias("model"), F.lit(metric).alias("metric"), "n_train", "n_test", "score_train", "score_test")

        def build() -> DataFrame:
            counts = self.models.design.agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "test")])
            linear = self.models.leaderboard().join(F.broadcast(counts)).select(  # one row of counts
                "model", F.lit("rmse").alias("metric"), "n_train", "n_test", F.col("rmse_train").alias("score_train"), F.col("rmse_test").alias("score_test"))
            logistic = self.models.logistic().select("split", F.col("label").alias("actual"), F.col("probability").alias("prediction"))
            return (linear.union(scored(self.predictions("boosted_regressor"), "boosted_regressor", "rmse"))
                    .union(scored(logistic, "logistic", "accuracy"))
                    .union(scored(self.predictions("boosted_classifier"), "boosted_classifier", "accuracy")))

        return self.store.stage("yield_model_comparison", build)

    def feature_importance(self) -> DataFrame:
        """Split counts and normalised mean gain of each feature of both models."""
        parts = [boosting.feature_importance(self.model(name).select(F.lit(0).alias("cand"), F.col("feature").isNull().alias("is_leaf"), "feature", "gain"))
                 .withColumn("model", F.lit(name)) for name in GRIDS]
        return parts[0].union(parts[1]).select("model", "rank", "feature", "n_splits", "total_gain", "mean_gain", "gain_share")

    def all_predictions(self) -> DataFrame:
        """Predicted against actual of every panel row: the transformed detrended
        yield, and the change label with the probability of a rise. Residuals
        are actual minus prediction, or minus probability."""
        yields, changes = (self.predictions(name) for name in GRIDS)
        made = yields.select("*", F.lit("boosted_regressor").alias("model"), F.lit(None).cast("double").alias("probability")).union(
            changes.select(*KEYS, "split", "actual", (F.col("prediction") > 0.5).cast("double"), F.lit("boosted_classifier"), "prediction"))
        return made.select("model", *KEYS, "split", "actual", "prediction", "probability",
                           (F.col("actual") - F.coalesce("probability", "prediction")).alias("residual"))

    def regularized_fit(self) -> DataFrame:
        """Nodes of every tree, then predictions of every panel row, in one
        table told apart by ``record``."""
        fit = boosting.fit_boosted(self.models.design, KEYS, self.models.features, panel.TARGET, [REGULARIZED])
        nodes = fit.trees.select(F.lit("node").alias("record"), "tree", "node", "is_leaf", "feature", "threshold", "gain", "cover", "weight")
        made = boosting.predictions(fit).select(F.lit("prediction").alias("record"), *KEYS, F.col("part").alias("split"), F.col("y").alias("actual"),
                                                "prediction", (F.col("y") - F.col("prediction")).alias("residual"))
        return nodes.unionByName(made, allowMissingColumns=True)

    def unpublished_estimates(self) -> DataFrame:
        """Each region's departure from trend, in the survey's unit, for the years
        without a published yield."""
        study, params = self.models.study, self.models.power_params
        regions = study.region_climate.groupBy("geoid", "name", "time").pivot("variable", panel.STUDY_INDICATORS).agg(F.first("mean_value"))
        published = study.yields.select(name_key(F.col("state")).alias("key"), "time").distinct()
        open_rows = regions.withColumn("key", name_key(F.col("name"))).join(published, ["key", "time"], "left_anti")
        levels = self.spark.createDataFrame(list(zip(self.models.levels, self.models.level_columns)), "state string, level string")
        levels = levels.groupBy(name_key(F.col("state")).alias("key")).agg(F.collect_list("level").alias("level"))
        rows = transforms.apply_power(open_rows, params, panel.STUDY_INDICATORS).join(F.broadcast(levels), "key", "left")  # a row for each state
        scale = params.where(F.col("column_name") == panel.TARGET).select("lambda", "mean", "sd").first()
        margins = tree_search.score_rows(rows, ["geoid", "name", "time"], self.model("boosted_regressor"), self.features)
        if scale is None or scale["lambda"] is None:
            return margins.select("geoid", "name", "time", F.lit(None).cast("double").alias("departure"))
        departure = transforms.psi_inverse(F.col("margin") * scale["sd"] + scale["mean"], F.lit(scale["lambda"]))
        return margins.select("geoid", "name", "time", F.when(~F.isnan(departure), departure).alias("departure"))


def yield_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return ModelComparison(spark, root).comparison()


def unpublished_yield_estimates(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    return ModelComparison(spark, root, item).unpublished_estimates()


def boosted_regressor_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ModelComparison(spark, root).search("boosted_regressor")


def boosted_classifier_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ModelComparison(spark, root).search("boosted_classifier")


def regularized_boosting_fit(spark: SparkSession, root: str) -> DataFrame:
    return ModelComparison(spark, root).regularized_fit()


def model_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return ModelComparison(spark, root).feature_importance()


def boosted_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ModelComparison(spark, root).all_predictions()
