"""Prediction table of the tuned boosted models on the sf0.01 panel.

The sweep grids are narrowed to two candidates per stage so the test runs
in seconds; the sweep logic itself is covered by the booster tests. What is
checked here is the prediction table built from the sweep winners."""

from __future__ import annotations

import os

import numpy as np

from table_checks import DATA_DIR
from harvestgrid.operators import boosting, panel, tree_search
from harvestgrid.plans import boosting_jobs


def test_boosted_predictions_cover_panel_and_match_refit(spark, monkeypatch, tmp_path):
    grid = [("rate", [0.1, 0.3]), ("trees", [3, 5])]
    monkeypatch.setattr(boosting_jobs, "GRIDS", {name: (boosting.BoostParams(trees=3, depth=3), grid) for name in boosting_jobs.GRIDS})
    spark.conf.set("harvestgrid.workspace", str(tmp_path))
    try:
        job = boosting_jobs.ModelComparison(spark, os.path.join(DATA_DIR, "sf0.01"))
        out = job.all_predictions().toPandas()
        reg_design = job.models.design.toPandas()
        clf_design = job.models.label_design.toPandas()
        reg_params = tree_search.best_params(job.search("boosted_regressor"), boosting.BoostParams(depth=3))
        refit = boosting.fit_boosted(job.models.design, boosting_jobs.KEYS, job.features,
                                     panel.TARGET, [reg_params]).rows.toPandas()
        importance = job.feature_importance().toPandas()
    finally:
        spark.conf.unset("harvestgrid.workspace")

    assert len(reg_design) > 0
    reg = out[out["model"] == "boosted_regressor"]
    clf = out[out["model"] == "boosted_classifier"]
    # One row per panel row per model, keys unique.
    assert len(reg) == len(reg_design) and not reg.duplicated(["state", "time"]).any()
    assert len(clf) == len(clf_design) and not clf.duplicated(["state", "time"]).any()
    assert set(reg["split"]) <= {"train", "test"}

    assert reg["probability"].isna().all()
    assert np.allclose(reg["residual"], reg["actual"] - reg["prediction"])
    assert set(clf["actual"]) <= {0.0, 1.0}
    assert ((clf["probability"] > 0.5).astype(float) == clf["prediction"]).all()
    assert np.allclose(clf["residual"], clf["actual"] - clf["probability"])

    # The regressor rows are the margins of a refit at the sweep winner.
    want = refit.set_index(["state", "time"])["margin"]
    got = reg.set_index(["state", "time"])["prediction"]
    assert np.allclose(got.sort_index().to_numpy(), want.sort_index().to_numpy(), atol=1e-9)
    assert set(importance["model"]) <= {"boosted_regressor", "boosted_classifier"} and len(importance) > 0
