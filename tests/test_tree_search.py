"""Boosted-tree searches and saved models against a brute-force booster, on small made-up rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestgrid.operators import tree_search
from harvestgrid.operators.boosting import BoostParams
from test_boosting import _brute_force


def made_up(n=90, seed=6):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 9, (n, 3)).astype(float)
    y = x[:, 0] - 2 * (x[:, 1] > 4) + rng.normal(0, 0.5, n)
    part = np.where(np.arange(n) % 4 == 0, "valid", "fit")
    return x, y, part


CASES = [("squared", BoostParams(rate=0.4, trees=5, depth=3, min_child_weight=2, reg_alpha=0.3)),
         ("squared", BoostParams(rate=0.9, trees=3, depth=6, gamma=0.2)),
         ("logistic", BoostParams(rate=0.5, trees=6, depth=4, min_child_weight=0.5))]


@pytest.mark.parametrize(("loss", "params"), CASES)
def test_scores_and_saved_model_equal_brute_force(spark, loss, params):
    x, y, part = made_up()
    y = (y > np.median(y)).astype(float) if loss == "logistic" else y
    rows = spark.createDataFrame([(i, *map(float, r), float(v), str(p)) for i, (r, v, p) in enumerate(zip(x, y, part))],
                                 "id int, a double, b double, c double, y double, part string")
    data = tree_search.TreeData(rows, ["a", "b", "c"], "y", loss, "fit")
    bins = np.column_stack([np.searchsorted(data.edges[f], x[:, i]) for i, f in enumerate("abc")])
    margins = {k: _brute_force(bins, y, part == "fit", BoostParams(**{**params.__dict__, "trees": k}), loss, data.base)
               for k in (2, params.trees)}
    got = {(r.cand, r.trees): (r.fit_score, r.valid_score) for r in data.try_all([params], [2, params.trees]).collect()}
    for k, margin in margins.items():
        want = [tree_search.metric(margin[part == p], y[part == p], loss) for p in ("fit", "valid")]
        assert np.allclose(got[0, k], want)
    model = data.fit(params)
    scored = {r.id: r.margin for r in tree_search.score_rows(rows, ["id"], model, ["a", "b", "c"]).collect()}
    assert np.allclose([scored[i] for i in range(len(y))], margins[params.trees])


def test_missing_features_and_the_search(spark):
    x, y, part = made_up()
    rows = spark.createDataFrame([(i, *map(float, r), float(v), str(p)) for i, (r, v, p) in enumerate(zip(x, y, part))],
                                 "id int, a double, b double, c double, y double, part string")
    data = tree_search.TreeData(rows, ["a", "b", "c"], "y", "squared", "fit")
    scores = tree_search.staged_search(data, BoostParams(trees=4, depth=3), [("rate", [0.01, 0.5]), ("trees", [1, 8])])
    best = tree_search.best_params(scores, BoostParams(depth=3))
    assert (best.rate, best.trees) == (0.5, 8)
    assert scores.count() == 4 and scores.where("is_best").count() == 2
    new = spark.createDataFrame([(1, None, 1.0, 1.0), (2, 3.0, 5.0, 1.0), (3, 3.0, 5.0, 1.0)], "id int, a double, b double, c double")
    got = {r.id: r.margin for r in tree_search.score_rows(new, ["id"], data.fit(best), ["a", "b", "c"]).collect()}
    assert got[1] is None and got[2] == got[3]


def test_a_tree_needs_no_copy_of_the_panel_for_each_level():
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, 64, (20_000, 40)), rng.normal(size=20_000)
    trees = tree_search.boost(bins, np.full(20_000, -1), y, np.ones(20_000, bool), BoostParams(depth=3), "squared", 0.0)
    tracemalloc.start()
    try:
        next(trees)
        assert tracemalloc.get_traced_memory()[1] < 2 * bins.nbytes
    finally:
        tracemalloc.stop()


def test_each_group_of_a_search_has_a_task_of_its_own(spark):
    x, y, part = made_up()
    rows = spark.createDataFrame([(*map(float, r), float(v), str(p)) for r, v, p in zip(x, y, part)],
                                 "a double, b double, c double, y double, part string")
    data = tree_search.TreeData(rows, ["a", "b", "c"], "y", "squared", "fit")
    tried = data.try_all([BoostParams(rate=r, trees=1, depth=1) for r in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)], [])
    assert tried.select(F.spark_partition_id().alias("task")).distinct().count() == 8
