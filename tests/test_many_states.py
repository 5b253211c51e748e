"""Models with an indicator for each state, against the same models with the
indicators written out as columns. Rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from harvestgrid.functions import linear as lin
from harvestgrid.functions.absolute import least_absolute
from harvestgrid.operators import boosting, models, tree_search
from harvestgrid.operators.boosting import BoostParams


def made_up(n, count, seed=4):
    rng = np.random.default_rng(seed)
    x, level = rng.normal(size=(n, 3)), rng.integers(-1, count, n)
    y = x @ [1.0, -0.5, 0.0] + rng.normal(0, 1, count + 1)[level] + rng.normal(size=n)
    return x, level, y, (level[:, None] == np.arange(count)).astype(float)


@pytest.mark.parametrize("alpha", [0.5, 0.05, 0.001])
def test_lasso_and_ridge_equal_written_out_columns(alpha):
    x, level, y, columns = made_up(300, 12)
    z, full = np.c_[np.ones(300), x, y], np.c_[np.ones(300), x, columns, y]
    for fit in (lambda *a: lin.elastic_net(*a[:1], alpha, 1.0, None, *a[1:]), lambda *a: lin.ridge(a[0], alpha, *a[1:])):
        (b0, b), (w0, want) = fit(z.T @ z, columns.T @ z), fit(full.T @ full)
        assert np.allclose([b0, *b], [w0, *want], atol=1e-8)
        assert lin.rmse(z.T @ z, b0, b, columns.T @ z) == pytest.approx(np.sqrt(np.mean((y - b0 - np.c_[x, columns] @ b) ** 2)))


@pytest.mark.parametrize("cost", [0.01, 0.5])
def test_absolute_error_equals_written_out_columns(cost):
    x, level, y, columns = made_up(300, 12)
    want = least_absolute(np.c_[np.ones(300), x, columns], y, cost)
    assert np.allclose(least_absolute(np.c_[np.ones(300), x], y, cost, level, 12), want, atol=1e-8)


def test_search_over_two_thousand_states(spark):
    x, level, y, _ = made_up(6000, 2000)
    rows = [(i % 2, "test" if i % 5 == 0 else "train", f"s{v}" if v >= 0 else None, *map(float, r), float(t))
            for i, (v, r, t) in enumerate(zip(level, x, y))]
    df = spark.createDataFrame(rows, "fold int, role string, level string, a double, b double, c double, y double")
    sums, names = models.level_sums(df, ["a", "b", "c"], "y", "fold", "role"), [f"s{i}" for i in range(2000)]
    found = models.cv_search(sums, 5, names, "enet", [(0.1, 1.0), (0.001, 1.0)], {"full": [1, 2, 3]}).collect()
    fits = models.svr_fits(df.where("role = 'train'"), ["a", "b", "c"], "y", [0.1], "fold", names)
    found += models.svr_scores(fits, sums, 5, names).collect()
    assert len(found) == 3 and all(0.5 < r.cv_rmse < 2 for r in found)


def test_trees_equal_written_out_columns(spark):
    x, level, y, columns = made_up(240, 3)
    rows = [(i, "test" if i % 4 == 0 else "train", f"s{v}" if v >= 0 else None, *map(float, r), float(t))
            for i, (v, r, t) in enumerate(zip(level, np.c_[x, columns], y))]
    wide = spark.createDataFrame(rows, "id int, split string, level string, a double, b double, c double, s0 double, s1 double, s2 double, y double")
    features, params = ["a", "b", "c", "s0", "s1", "s2"], BoostParams(trees=3, depth=3, min_child_weight=2)
    made = []
    for df in (wide, wide.drop("s0", "s1", "s2")):
        made.append({r.id: r.margin for r in boosting.fit_boosted(df, ["id"], features, "y", [params]).rows.collect()})
        data = tree_search.TreeData(df.withColumn("part", df.split), features, "y", "squared", "train")
        made.append({r.id: r.margin for r in tree_search.score_rows(df, ["id"], data.fit(params), features).collect()})
    assert all(np.allclose([m[i] for i in range(240)], [made[0][i] for i in range(240)], atol=1e-9) for m in made)
