"""The model comparison on the small tables, with short search grids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from table_checks import DATA_DIR

from harvestgrid.operators.boosting import BoostParams
from harvestgrid.plans import boosting_jobs


def test_comparison_and_estimates(spark, monkeypatch, tmp_path):
    grid = [("rate", [0.1, 0.3]), ("trees", [2, 4])]
    monkeypatch.setattr(boosting_jobs, "GRIDS", {name: (BoostParams(trees=3, depth=3), grid) for name in boosting_jobs.GRIDS})
    spark.conf.set("harvestgrid.workspace", str(tmp_path))
    jobs = boosting_jobs.ModelComparison(spark, os.path.join(DATA_DIR, "sf0.01"))
    scores = {r.model: r for r in jobs.comparison().collect()}
    assert len(scores) == 8 and len({(r.n_train, r.n_test) for r in scores.values()}) <= 2
    made = jobs.predictions("boosted_regressor")
    train = made.where("split = 'train'").agg(F.stddev_pop("actual").alias("sd"), F.count("*").alias("n"),
                                              F.sqrt(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2))).alias("rmse")).first()
    assert abs(scores["boosted_regressor"].score_train - train.rmse) < 1e-9 and train.rmse <= train.sd
    tried = spark.read.parquet(jobs.store.path("boosted_classifier_candidates"))
    assert tried.count() == 4 and tried.where("is_best").count() == 2
    estimates = jobs.unpublished_estimates()
    published = jobs.models.study.yields.select(F.upper("state").alias("name"), "time")
    assert estimates.count() > 0
    assert estimates.select(F.upper("name").alias("name"), "time").join(published, ["name", "time"]).count() == 0
