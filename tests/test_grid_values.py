"""Values of the grid, region and panel operators against SQL and numpy."""

from __future__ import annotations

import numpy as np
import pytest

from harvestgrid.functions import arima
from harvestgrid.operators import panel, timeseries, zones
from harvestgrid.plans import grid_jobs
from table_checks import ODD, SMALL, assert_same_rows, duck

DESCRIBE_SQL = """
WITH v AS (SELECT variable, time, lat, lon, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM indicator_values),
s AS (SELECT variable, count(DISTINCT time) AS n_times, min(time) AS first_time, max(time) AS last_time,
             count(DISTINCT lat) AS n_lat, count(DISTINCT lon) AS n_lon, min(lat) AS lat_min, max(lat) AS lat_max,
             min(lon) AS lon_min, max(lon) AS lon_max,
             count(DISTINCT CASE WHEN value IS NULL THEN (time, lat, lon) END) AS n_missing
      FROM v GROUP BY variable)
SELECT c.variable, cadence, long_name, units, cell_methods, coalesce(n_times, 0) AS n_times, first_time, last_time,
       coalesce(n_lat, 0) AS n_lat, coalesce(n_lon, 0) AS n_lon, lat_min, lat_max, lon_min, lon_max,
       coalesce(n_missing, 0) AS n_missing
FROM indicator_catalog c LEFT JOIN s USING (variable)
"""
WIDE_SQL = """
SELECT cadence, time, lat, lon,
       max(CASE WHEN variable = 'TG' AND NOT isnan(value) THEN value END) AS TG,
       max(CASE WHEN variable = 'GSL' AND NOT isnan(value) THEN value END) AS GSL
FROM indicator_values JOIN indicator_catalog USING (variable) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_describe_and_wide_cube_match_sql(spark, folder):
    assert_same_rows(grid_jobs.grid_describe(spark, folder), duck(folder), DESCRIBE_SQL)
    wide = grid_jobs.grid_ingest_wide(spark, folder)
    assert wide.columns[:5] == ["cadence", "time", "lat", "lon", "TG"] and wide.columns[-1] == "GSL"
    assert_same_rows(wide.select("cadence", "time", "lat", "lon", "TG", "GSL"), duck(folder), WIDE_SQL)


def test_cells_off_any_grid_are_placed(spark):
    """A square with a square hole, and scattered cells."""
    ring = lambda a, b: [(a, a), (b, a), (b, b), (a, b), (a, a)]
    regions = spark.createDataFrame([("1", "R", [ring(0.0, 4.0), ring(1.0, 2.0)]), ("2", "Far", [ring(50.0, 51.0)])],
                                    "geoid string, name string, rings array<array<struct<x: double, y: double>>>")
    points = np.random.default_rng(2).uniform(-1, 5, (300, 2)).round(3)
    cells = spark.createDataFrame([tuple(map(float, p)) for p in points], "lat double, lon double").distinct()
    got = {(r["lat"], r["lon"]) for r in zones.cell_membership(regions, cells).collect()}
    within = lambda p, a, b: a < p[0] < b and a < p[1] < b
    assert got == {tuple(p) for p in points.tolist() if within(p, 0, 4) and not within(p, 1, 2)}

    cube = spark.createDataFrame([("TG", 1, *map(float, points[0]), 1.0), ("RR", 1, 99.0, 99.0, 1.0)],
                                 "variable string, time int, lat double, lon double, value double")
    climate = zones.zonal_mean(cube, zones.cell_membership(regions, cells), regions)
    assert climate.count() == 4  # every region and step, with or without cells


def test_sensitivities(spark):
    rng = np.random.default_rng(1)
    rows = [("a", float(x), float(3 * x + rng.normal())) for x in rng.normal(size=20)] + [("b", 1.0, 2.0)] * 5 + [("c", None, 1.0)]
    got = {r["k"]: r for r in panel.sensitivities(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], "x", "y").collect()}
    x, y = np.array([r[1:] for r in rows[:20]]).T
    assert got["a"]["corr"] == pytest.approx(np.corrcoef(x, y)[0, 1]) and got["a"]["slope"] == pytest.approx(np.polyfit(x, y, 1)[0])
    assert [(got[k]["n"], got[k]["corr"], got[k]["slope"]) for k in "bc"] == [(5, None, None), (0, None, None)]


def test_coefficient_standard_errors(spark):
    """For a long AR(1) series the standard error is sqrt((1 - phi^2) / n)."""
    rng = np.random.default_rng(4)
    x = np.zeros(800)
    for i in range(1, 800):
        x[i] = 0.6 * x[i - 1] + rng.normal()
    fit = arima.fit_arima(x, 1, 0, 0)
    assert arima.standard_errors(x, fit)[0] == pytest.approx(np.sqrt((1 - fit.ar[0] ** 2) / 800), rel=0.02)
    table = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(x)], "state string, time int, x double")
    (row,) = timeseries.coefficient_tests(table, ["state"], (1, 0, 0)).collect()
    assert row["term"] == "ar.L1" and (row["p_value"] < 0.05) == (row["lower"] > 0 or row["upper"] < 0)
