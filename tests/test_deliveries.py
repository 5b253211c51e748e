"""Loading gridded files, region boundaries and cubes, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import glob
import json

import duckdb
import pyarrow.parquet as pq
import pytest
from table_checks import assert_same_rows

from harvestgrid.operators import grid
from harvestgrid.session import fresh_folder
from harvestgrid.sources.tables import read_regions_geojson



def cells(spark, places=range(40)):
    """Values on a made-up grid with gaps, water (NaN) and a repeated row."""
    rows = [(v, dt.date(2000 + y, 1, 1), 10.25 + i // 8, -5.75 + i % 8, float("nan") if i % 7 == 0 else None if i % 11 == 0 else i / 3 + y)
            for v in "AB" for y in range(3) for i in places if (i + y) % 5]
    return spark.createDataFrame(rows + rows[1:3], "variable string, time date, lat double, lon double, value double")


def test_dense_records_hold_the_long_table(spark):
    long = cells(spark)
    slabs = grid.to_slabs(long)
    assert all(len(r["values"]) == len(r["lats"]) * len(r["lons"]) for r in slabs.collect())
    want = long.where("value IS NOT NULL AND NOT isnan(value)").distinct()
    back = grid.from_slabs(slabs).select(want.columns)
    assert back.count() == want.count() and back.exceptAll(want).count() == 0
    assert grid.from_slabs(grid.to_slabs(long.limit(0))).count() == 0


def test_saved_cubes_join_without_a_shuffle(spark):
    folder = fresh_folder(spark, "cubes")
    long = cells(spark)
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    a, b = (grid.save_cube(long.where(f"variable = '{v}' AND {rule}").distinct().select("time", "lat", "lon", long["value"].alias(v)),
                           f"{name}_{v}", f"{folder}/{v}", 4) for v, rule in (("A", "lat < 14"), ("B", "lon < 1 AND lat > 11")))
    merged = grid.merge_grids([a, b])
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    con = duckdb.connect()
    for v in "AB":
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}/*.parquet')")
    assert_same_rows(merged, con, "SELECT time, lat, lon, A, B FROM A FULL JOIN B USING (time, lat, lon)")


def test_a_small_box_reads_few_rows(spark):
    path = f"{fresh_folder(spark, 'by-cell')}/cube"
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        grid.save_by_cell(cells(spark, range(400)), path)
    finally:
        spark.conf.set(key, before)
    groups = [g for f in glob.glob(f"{path}/*.parquet") for m in [pq.read_metadata(f)] for g in map(m.row_group, range(m.num_row_groups))]
    lat = lambda g: next(c.statistics for c in map(g.column, range(g.num_columns)) if c.path_in_schema == "lat")
    read = sum(g.num_rows for g in groups if lat(g).min <= 20 and lat(g).max >= 18)
    assert 0 < read < sum(g.num_rows for g in groups) / 3


def test_polygons_with_holes_islands_and_no_geometry(spark, tmp_path):
    box = lambda x, size: [[x, 0.1], [x + size, 0.1], [x + size, size], [x, size], [x, 0.1]]
    features = [("1", 'Ost "Ø" ', "EPSG:1", {"type": "Polygon", "coordinates": [box(0, 9.123456789012345), box(2, 1)]}),
                ("2", " isles", None, {"type": "MultiPolygon", "coordinates": [[box(20, 5)], [box(30, 5), box(31, 1), box(33, 1)]]}),
                ("3", "none", None, None)]
    (tmp_path / "r.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"geoid": i, "statefp": "0" + i, "name": n, "crs": c}, "geometry": g} for i, n, c, g in features]}, indent=1))
    got = {r["geoid"]: r for r in read_regions_geojson(spark, str(tmp_path / "r.geojson")).collect()}
    assert [(got[i]["n_polygons"], got[i]["n_holes"], got[i]["n_points"]) for i in "123"] == [(1, 1, 10), (2, 2, 20), (0, 0, 0)]
    assert [(got[i]["name"], got[i]["crs"]) for i in "123"] == [(n, c) for _, n, c, _ in features]
    assert [[p.x, p.y] for p in got["1"]["rings"][0]] == box(0, 9.123456789012345) and got["3"]["rings"] == []
