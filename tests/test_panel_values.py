"""Panel diagnostics and fitted models against numpy, from the rows themselves."""

from __future__ import annotations

import os

import numpy as np
import pytest

from harvestgrid.functions import linear as lin
from harvestgrid.operators import models, panel, profile, transforms
from harvestgrid.plans import model_jobs, survey_jobs
from harvestgrid.sources.tables import read_survey_csv
from pyspark.sql import functions as F
from table_checks import DATA_DIR

FOLDER = os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x] + [(None, 1.0, None)], "a double, b double, c double")
    return x, df.persist()


def test_correlations_determinant_and_skewness(table):
    x, df = table
    corr = np.corrcoef(x.T)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in panel.pair_correlations(df, ["c", "a", "b"]).collect()}
    assert got == {("a", "b"): pytest.approx(corr[0, 1]), ("a", "c"): pytest.approx(corr[0, 2]), ("b", "c"): pytest.approx(corr[1, 2])}
    assert panel.correlation_determinant(df, ["a", "b", "c"]) == (60, pytest.approx(np.linalg.det(corr)))
    d = x[:, 0] - x[:, 0].mean()
    want = np.sqrt(60 * 59) / 58 * np.mean(d ** 3) / np.mean(d ** 2) ** 1.5
    assert panel.skewness_report(df, ["a"]).first()["skewness"] == pytest.approx(want)


def test_folds_grow_with_time(spark):
    folds = panel.time_folds(spark.range(9).selectExpr("id as time"), "time", 3).collect()
    test = {i: sorted(r["time"] for r in folds if r["fold"] == i and r["role"] == "test") for i in range(3)}
    train = {i: sorted(r["time"] for r in folds if r["fold"] == i and r["role"] == "train") for i in range(3)}
    assert test == {0: [3, 4], 1: [5, 6], 2: [7, 8]} and train == {0: [0, 1, 2], 1: [*range(5)], 2: [*range(7)]}


def test_labels_and_indicators(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", None)], "state string, yield double")
    assert [r[0] for r in df.orderBy("state").select(panel.sign_label()).collect()] == [1, 0, None]
    assert panel.one_hot_levels(df, "state") == ["b", "c"]
    long = panel.one_hot_long(df, ["state"], "state", ["b", "c"]).collect()
    assert {(r["state"], r["level"]) for r in long if r["is_level"]} == {("b", "b"), ("c", "c")} and len(long) == 6


def test_column_reports(spark):
    df = spark.createDataFrame([("x", 1, None, None), ("x", 2, None, "k"), ("x", 2, None, "k")],
                               "one string, two int, none string, some string")
    found = {r["column_name"]: (r["n_distinct"], r["verdict"]) for r in profile.column_verdicts(df).collect()}
    assert found == {"one": (1, "constant"), "two": (2, "keep"), "none": (0, "empty"), "some": (1, "any_null")}
    assert {r[0]: r[1] for r in profile.distinct_counts(df).collect()} == {"one": 1, "two": 2, "none": 0, "some": 1}
    assert {r[0]: r[1] for r in profile.null_counts(df).collect()} == {"none": 3, "some": 1}
    info = {r["column_name"]: (r["position"], r["data_type"], r["n_non_null"], r["n_rows"]) for r in profile.table_info(df).collect()}
    assert info["some"] == (4, "string", 2, 3)
    assert profile.drop_constant_columns(profile.drop_null_columns(df))[0].columns == ["two"]


@pytest.mark.parametrize("alpha, ratio", [(0.1, 1.0), (0.2, 0.4)])
def test_elastic_net_meets_its_optimality_conditions(alpha, ratio):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(50, 6))
    y = x @ np.array([1.0, -2.0, 0, 0, 0.1, 0]) + 3 + rng.normal(0, 0.3, 50)
    full = np.column_stack([np.ones(50), x, y])
    b0, beta = lin.elastic_net(full.T @ full, alpha, ratio)
    slope = x.T @ (y - b0 - x @ beta) / 50 - alpha * (1 - ratio) * beta
    assert abs(np.mean(y - b0 - x @ beta)) < 1e-8
    assert np.all(np.abs(slope) <= alpha * ratio + 1e-6)
    assert np.allclose(slope[beta != 0], alpha * ratio * np.sign(beta[beta != 0]), atol=1e-6)


def test_logistic_fit_is_stationary(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(80, 2))
    y = (x[:, 0] + rng.normal(size=80) > 0.3).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)], "f double, g double, label int")
    p = np.array([r["probability"] for r in models.logistic_predict(*models.logistic_fit(df, ["f", "g"], "label"), df).select("probability").collect()])
    beta = np.linalg.lstsq(np.column_stack([np.ones(80), x]), np.log(p / (1 - p)), rcond=None)[0]
    assert np.allclose(x.T @ (p - y) + beta[1:], 0, atol=1e-3) and abs(np.sum(p - y)) < 1e-3


def test_power_transform_is_undone(spark):
    df = spark.range(-20, 21).selectExpr("id / 4.0D as x").crossJoin(
        spark.createDataFrame([(v,) for v in (-1.5, 0.0, 0.7, 2.0, 3.1)], "lam double"))
    back = transforms.psi_inverse(transforms.psi(F.col("x"), F.col("lam")), F.col("lam"))
    assert df.where(F.abs(back - F.col("x")) > 1e-8).count() == 0 and df.where(back.isNull()).count() == 0
    assert df.select(transforms.psi_inverse(F.lit(1.0), F.lit(-1.5))).first()[0] is None  # beyond the transform's range


def test_scores_equal_those_of_the_predictions(spark):
    made = model_jobs.model_predictions(spark, FOLDER).toPandas()
    made["square"] = made["residual"] ** 2
    rmse = np.sqrt(made.groupby(["model", "split"])["square"].mean())
    for row in model_jobs.model_leaderboard(spark, FOLDER).collect():
        assert row["rmse_train"] == pytest.approx(rmse[row["model"], "train"])
        assert row["rmse_test"] == pytest.approx(rmse[row["model"], "test"])

    units = model_jobs.yield_prediction_in_units(spark, FOLDER).toPandas()
    lasso = made[made["model"] == "lasso_full"]
    assert len(units) == len(lasso) and np.allclose(units["actual"] - units["predicted"], units["error"])
    both = units.merge(lasso, on=["state", "time"])
    assert (np.sign(both["error"].round(6)) == np.sign(both["residual"].round(6))).mean() > 0.99


def test_survey_files_load_by_header(spark, tmp_path):
    """Made-up deliveries whose columns differ in order, with awkward text."""
    (tmp_path / "corn").mkdir()
    (tmp_path / "hay").mkdir()
    (tmp_path / "corn" / "a.csv").write_text(
        'Year,Period,Domain Category,Value,Data Item,CV (%)\n2001,YEAR,NOT SPECIFIED,"1,200"," say ""A\\B""\r\nÉ ",\n')
    (tmp_path / "hay" / "a.csv").write_text(
        'Value,Year,Data Item,Domain Category,Period\n 7.5,2002,HAY,NOT SPECIFIED,YEAR\n (D),2003,"",NOT SPECIFIED,YEAR\n')
    paths = [str(tmp_path / "corn"), str(tmp_path / "hay")]
    rows = read_survey_csv(spark, paths).select("year", "value", "data_item", "cv_pct", "state").collect()
    assert sorted(map(tuple, rows)) == [(2001, "1,200", ' say "A\\B"\r\nÉ ', None, None), (2002, " 7.5", "HAY", None, None),
                                        (2003, " (D)", None, None, None)]
    assert survey_jobs.load_extracts(spark, paths, str(tmp_path / "out")).count() == 3
    pruned = spark.read.parquet(str(tmp_path / "out" / "pruned"))
    assert sorted(r.asDict()["value"] for r in pruned.collect()) == [7.5, 1200.0]
    assert sorted(pruned.columns) == ["data_item", "value", "year"]
    dropped = spark.read.parquet(str(tmp_path / "out" / "constant_columns"))
    assert {r[0] for r in dropped.collect()} == {"period", "domain_category"}
