"""Climate and region jobs against SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from harvestgrid.operators import daily, grid
from harvestgrid.plans import grid_jobs
from table_checks import DATA_DIR, ODD, SMALL, assert_same_rows, duck

ANNUAL = """
WITH v AS (SELECT DISTINCT variable, time, lat, lon, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM indicator_values),
kept AS (SELECT v.*, cell_methods AS m FROM v JOIN indicator_catalog USING (variable)
         WHERE cadence = 'annual' OR (cadence = 'seasonal' AND month(time) >= 7)
            OR (cadence = 'dekadal' AND month(time) BETWEEN 5 AND 11)),
annual AS (SELECT variable, make_date(year(time), 1, 1) AS time, lat, lon,
       CASE WHEN any_value(m) LIKE '%mean%' THEN avg(value) WHEN any_value(m) LIKE '%maximum%' THEN max(value)
            WHEN any_value(m) LIKE '%minimum%' THEN min(value) ELSE sum(value) END AS value
FROM kept GROUP BY variable, year(time), lat, lon)
"""
ANNUAL_SQL = ANNUAL + "SELECT * FROM annual"
AREA_MEAN_SQL = ANNUAL + """
SELECT variable, time, sum(value * cos(radians(lat))) / sum(CASE WHEN value IS NOT NULL THEN cos(radians(lat)) END)
       AS mean_value, count(value) AS n_cells FROM annual GROUP BY variable, time
"""
ANOMALY_SQL = ANNUAL + "SELECT variable, time, lat, lon, value - avg(value) OVER (PARTITION BY variable, lat, lon) AS anomaly FROM annual"
TRENDS_SQL = ANNUAL + """,
placed AS (SELECT *, row_number() OVER (PARTITION BY variable, lat, lon ORDER BY time) - 1 AS t FROM annual)
SELECT variable, lat, lon, count(*) AS n_years,
       CASE WHEN count(value) = count(*) AND count(*) > 1 THEN regr_slope(value, t) END AS slope,
       CASE WHEN count(value) = count(*) AND count(*) > 1 THEN regr_intercept(value, t) END AS intercept
FROM placed GROUP BY variable, lat, lon
"""
SLICE_SQL = """
SELECT DISTINCT variable, time, lat, lon, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM indicator_values
WHERE variable = 'TG' AND time = (SELECT min(time) FROM indicator_values WHERE variable = 'TG')
"""
BOX_SQL = """
SELECT DISTINCT variable, time, lat, lon, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM indicator_values
WHERE lon BETWEEN -140 AND -50 AND lat BETWEEN 15 AND 60
"""


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (grid_jobs.grid_growing_season_annual, ANNUAL_SQL), (grid_jobs.grid_area_mean, AREA_MEAN_SQL),
    (grid_jobs.grid_cell_anomaly, ANOMALY_SQL), (grid_jobs.grid_cell_trend_slopes, TRENDS_SQL),
    (grid_jobs.grid_time_slice, SLICE_SQL), (grid_jobs.grid_bbox_extract, BOX_SQL)], ids=lambda j: getattr(j, "__name__", ""))
def test_grid_jobs_match_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_region_means_and_covariances(spark):
    folder = os.path.join(DATA_DIR, "sf0.01")
    cube = grid_jobs.grid_detrended_annual(spark, folder).toPandas()
    cube["w"] = np.cos(np.radians(cube["lat"]))
    member = grid_jobs.region_cell_membership(spark, folder).toPandas()
    known = cube.dropna(subset="value").merge(member, on=["lat", "lon"])
    known["wx"] = known["w"] * known["value"]
    sums = known.groupby(["geoid", "variable", "time"])[["wx", "w"]].sum()
    got = grid_jobs.region_climate_annual(spark, folder).toPandas().set_index(["geoid", "variable", "time"])["mean_value"]
    assert np.allclose(got.dropna().sort_index(), (sums["wx"] / sums["w"]).sort_index())

    tg = cube[cube["variable"] == "TG"]
    field = tg.pivot_table(index="time", columns=["lat", "lon"], values="value", dropna=False)
    weight = np.cos(np.radians(field.columns.get_level_values("lat").to_numpy()))
    mean = (field * weight).sum(axis=1) / (field.notna() * weight).sum(axis=1)
    for row in grid_jobs.grid_covariance_map(spark, folder).collect():
        series = field[(row["lat"], row["lon"])] if (row["lat"], row["lon"]) in field else None
        if row["covariance"] is None:
            assert series is None or series.isna().any()
        else:
            assert row["covariance"] == pytest.approx(np.cov(series, mean, bias=True)[0, 1])


def test_centroid_of_a_square_with_a_hole(spark):
    from harvestgrid.operators.zones import centroids

    square = lambda x, y, side: [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    regions = spark.createDataFrame([("1", "R", [square(0.0, 0.0, 4.0), square(1.0, 1.0, 1.0)])],
                                    "geoid string, name string, rings array<array<struct<x: double, y: double>>>")
    (row,) = centroids(regions).collect()
    want = (16 * 2 - 1 * 1.5) / 15
    assert [v for v in row if isinstance(v, float)] == pytest.approx([15, want, want])


def test_season_indices_match_day_by_day(spark):
    rng = np.random.default_rng(8)
    first = dt.date(2001, 4, 20)
    rows = [(1.0, 2.0, first + dt.timedelta(i), *map(float, rng.normal((22, 3, 2), (6, 8, 6))))
            for i in range(250) if i % 40]  # some days are missing
    rows = [(*r[:5], None if i % 17 == 0 else r[5]) for i, r in enumerate(rows)]
    rows.append((9.0, 2.0, dt.date(2001, 6, 1), None, None, None))
    got = {r["lat"]: r for r in daily.season_indices(spark.createDataFrame(
        rows, "lat double, lon double, day date, tmax double, tmin double, rain double")).collect()}

    season = {r[2]: r[3:] for r in rows[:-1] if 5 <= r[2].month <= 11}

    def longest(test):
        best = run = 0
        for i in range(250):
            day = season.get(first + dt.timedelta(i))
            run = run + 1 if day and test(*day) else 0
            best = max(best, run)
        return best

    tests = {"SU": lambda a, b, r: a > 25, "FD": lambda a, b, r: b < 0, "R10mm": lambda a, b, r: r is not None and r >= 10}
    for name, test in tests.items():
        assert got[1.0][name] == sum(test(*d) for d in season.values())
    assert got[1.0]["CSU"] == longest(tests["SU"]) and got[1.0]["CFD"] == longest(tests["FD"])
    assert got[1.0]["CDD"] == longest(lambda a, b, r: r is not None and r < 1)
    assert got[9.0]["time"] == dt.date(2001, 1, 1) and got[9.0]["SU"] is None and got[9.0]["CWD"] is None


def test_random_time_depends_on_the_seed_alone(spark):
    rows = [("TG", t, float(i), float(t)) for t in range(6) for i in range(3)]
    schema = "variable string, time int, lat double, value double"
    drawn = lambda r, seed: {x["time"] for x in grid.random_time(spark.createDataFrame(r, schema), "TG", seed).collect()}
    assert all(drawn(rows, s) == drawn(rows[::-1], s) for s in range(3))
    times = [drawn(rows, s) for s in range(40)]
    assert all(len(t) == 1 for t in times) and set.union(*times) == set(range(6))
