"""Grid and region jobs on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest

from table_checks import ODD, SMALL, assert_same_rows, duck
from harvestgrid.operators import grid
from harvestgrid.plans import grid_jobs
from harvestgrid.plans.study import ClimateYieldStudy


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_duplicate_steps_match_sql(spark, folder):
    assert_same_rows(grid_jobs.grid_duplicate_steps(spark, folder), duck(folder),
                     grid_jobs.DUPLICATE_STEPS_SQL)


def test_detrended_cube_has_no_trend_left(spark):
    det = grid_jobs.grid_detrended_annual(spark, SMALL)
    pdf = det.filter("variable = 'TG'").toPandas().dropna()
    for _, g in pdf.groupby(["lat", "lon"]):
        if len(g) > 2:
            t = np.arange(len(g), dtype=float)
            v = g.sort_values("time")["value"].to_numpy()
            assert abs(np.polyfit(t, v, 1)[0]) < 1e-6


def test_membership_assigns_each_cell_once(spark):
    m = grid_jobs.region_cell_membership(spark, SMALL)
    assert m.count() == m.select("lat", "lon").distinct().count()


def test_panel_is_one_row_per_state_and_year(spark):
    p = grid_jobs.climate_yield_panel(spark, SMALL)
    assert p.count() == p.select("state", "time").distinct().count()


def made_up_grid(spark):
    """120 values of one indicator, and its catalog."""
    rows = [("TG", dt.date(1990 + year, 6, 1), 20.25 + lat, -90.25, float(year * lat)) for year in range(6) for lat in range(20)]
    return (spark.createDataFrame(rows, "variable string, time date, lat double, lon double, value double"),
            spark.createDataFrame([("TG", "dekadal", "mean")], "variable string, cadence string, cell_methods string"))


def test_growing_season_takes_more_tasks_for_more_values(spark, monkeypatch):
    monkeypatch.setattr(grid, "TASK_ROWS", 5, raising=False)
    annual = grid.growing_season_annual(*made_up_grid(spark))
    assert annual.count() == 120
    assert annual.rdd.getNumPartitions() >= 120 // 5


def test_growing_season_reads_few_values_in_a_task(spark, tmp_path, monkeypatch):
    values, catalog = made_up_grid(spark)
    values.repartition(40).write.parquet(str(tmp_path / "indicator_values.parquet"))
    catalog.write.parquet(str(tmp_path / "indicator_catalog.parquet"))
    readers = []

    def growing_season(indicators, catalog):
        readers.append(indicators.select("*").rdd.getNumPartitions())
        return indicators

    monkeypatch.setattr(grid, "TASK_ROWS", 3)
    monkeypatch.setattr(grid, "growing_season_annual", growing_season)
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    assert ClimateYieldStudy(spark, str(tmp_path)).annual.count() == 120
    assert readers == [40]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == before


def test_wide_cube_takes_one_shuffle_of_the_delivered_rows(spark, capsys):
    wide = grid.ingest_wide(*made_up_grid(spark))
    wide.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange rangepartitioning(time") == 1 and "hashpartitioning" not in plan
    assert wide.count() == 120


def test_grid_records_are_not_grouped_by_their_axes(spark, capsys):
    slabs = grid.to_slabs(made_up_grid(spark)[0])
    slabs.explain()
    keys = re.findall(r"keys=\[([^\]]*)\]", capsys.readouterr().out)
    assert keys and not any("lats" in k for k in keys)
    assert sorted(len(r["values"]) for r in slabs.collect()) == [20] * 6
