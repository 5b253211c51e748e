"""Power transforms fitted inside each fold of a cross-validation."""

from __future__ import annotations

import os

import pytest
from table_checks import DATA_DIR

from harvestgrid.operators import panel, transforms
from harvestgrid.plans import model_jobs


def _rows(spark, late_values):
    """Two columns over eight years; the last two years take ``late_values``."""
    rows = [(year, i, float((year * 7 + i * 3) % 11) ** 1.5 - 4, float(i % 4) + year / 8) for year in range(6) for i in range(9)]
    rows += [(year, i, v * (i + 1), None if i == 2 else v - i) for year, v in zip((6, 7), late_values) for i in range(9)]
    return spark.createDataFrame(rows, "time int, i int, a double, b double")


def test_each_fold_is_scaled_by_its_training_rows_alone(spark):
    rows = _rows(spark, (2.0, 3.0))
    folds = panel.time_folds(rows, "time", 3)
    made = transforms.transform_folds(rows, folds, ["a", "b"]).collect()
    roles = {(r.fold, r.time): r.role for r in folds.collect()}
    assert len(made) == 9 * len(roles) and {f for f, _ in roles} == {0, 1, 2}
    for fold in range(3):
        train = [t for (f, t), role in roles.items() if f == fold and role == "train"]
        mine = rows.filter(rows.time.isin([t for f, t in roles if f == fold]))
        fit = transforms.fit_power(rows.filter(rows.time.isin(train)), ["a", "b"])
        want = {(r.time, r.i): (r.a, r.b) for r in transforms.apply_power(mine, fit, ["a", "b"]).collect()}
        for r in fit.filter("lambda is null").collect():  # no fit: no say in the fold
            at = "ab".index(r.column_name)
            given = {(r.time, r.i): (r.a, r.b) for r in mine.collect()}
            want = {k: tuple(v if j != at or given[k][j] is None else 0.0 for j, v in enumerate(vs)) for k, vs in want.items()}
        got = {(r.time, r.i): (r.a, r.b) for r in made if r.fold == fold}
        assert got.keys() == want.keys()
        for key, values in want.items():
            for made_value, value in zip(got[key], values):
                assert made_value == (None if value is None else pytest.approx(value, rel=1e-6, abs=1e-6))


def test_test_rows_do_not_change_the_fit(spark):
    def training_part(late_values):
        rows = _rows(spark, late_values)
        made = transforms.transform_folds(rows, panel.time_folds(rows, "time", 3), ["a", "b"])
        made = made.filter("role = 'train' and time < 6").orderBy("fold", "time", "i").collect()
        return [r.fold for r in made], [r.a for r in made if r.a is not None], [r.b for r in made if r.b is not None]

    # years 6 and 7 are tested by the last fold; no fold trains on them
    for one, other in zip(training_part((2.0, 3.0)), training_part((500.0, -90.0))):
        assert one and one == pytest.approx(other, rel=1e-6, abs=1e-6)


def test_search_scores_every_candidate(spark, monkeypatch, tmp_path):
    spark.conf.set("harvestgrid.workspace", str(tmp_path))
    monkeypatch.setattr(model_jobs, "SVR_COSTS", [0.1, 0.5])
    scores = model_jobs.fold_fitted_search(spark, os.path.join(DATA_DIR, "sf0.01")).collect()
    count = {m: sum(r.model == m for r in scores) for m in model_jobs.LINEAR_MODELS}
    assert count == {"lasso_full": 100, "lasso_reduced": 100, "ridge": 100, "elastic_net": 30, "linear_svr": 2}
    assert all(0 < r.cv_rmse < 10 for r in scores)
    for model in count:
        mine = [r for r in scores if r.model == model]
        assert [r.cv_rmse for r in mine if r.is_best] == [min(r.cv_rmse for r in mine)]
