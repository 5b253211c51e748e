"""Region operators: cell membership, centroids, extents, zonal means.

Membership is a scanline even-odd test written as equi-joins. Each polygon
edge is expanded into the grid rows it crosses (output bounded by the
outline, not by the grid); per region and row the crossing longitudes are
sorted and paired into inside intervals; each interval is expanded into the
grid columns it covers; and those (row, column) indices are equi-joined to
the cells. No cell is ever paired with an edge, so the cost grows with the
outline length plus the answer size, and holes and islands follow from the
even-odd rule over all of a region's rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestgrid.functions.parsing import name_key
from harvestgrid.operators.grid import area_mean

# Region codes at or above this are outlying territories off the grid.
TERRITORY_CODE = 60
# The grid: 0.5 degree cells centred on odd multiples of 0.25.
GRID_RES = 0.5
GRID_ORIGIN = 0.25


def mainland_regions(regions: DataFrame, max_code: int = TERRITORY_CODE) -> DataFrame:
    """Regions whose numeric code is below ``max_code``."""
    return regions.filter(F.expr("try_cast(statefp as int)") < max_code)


def ring_edges(regions: DataFrame) -> DataFrame:
    """One row per edge (x1, y1)-(x2, y2) of every ring; a ring is closed by
    pairing its last point with its first (a repeated closing point gives a
    zero-length edge, which crosses nothing)."""
    rings = regions.select("geoid", F.posexplode("rings").alias("ring", "pts"))
    edges = F.expr(
        "transform(sequence(0, size(pts) - 1), k -> struct("
        "pts[k].x as x1, pts[k].y as y1, "
        "pts[(k + 1) % size(pts)].x as x2, pts[(k + 1) % size(pts)].y as y2))")
    return (rings.filter(F.size("pts") > 0)
            .select("geoid", "ring", F.explode(edges).alias("e")).select("geoid", "ring", "e.*"))


def cell_membership(regions: DataFrame, cells: DataFrame, band: float = GRID_RES) -> DataFrame:
    """(geoid, name, lat, lon) for every cell whose centre lies inside a
    region. ``cells`` holds distinct (lat, lon) centres, on any grid or none.

    Each latitude at which there are cells is a scanline: the edges that cross
    it cut it into spans, and every second span is inside. Edges meet
    latitudes, and spans meet cells, within bands of ``band`` degrees.
    """
    in_band = lambda c: F.floor(c / band).cast("long")
    lats = cells.select("lat", in_band(F.col("lat")).alias("i")).distinct()
    edges = ring_edges(regions).withColumn("i", F.explode(F.sequence(
        in_band(F.least("y1", "y2")), in_band(F.greatest("y1", "y2")))))
    crossing = (F.col("y1") > F.col("lat")) != (F.col("y2") > F.col("lat"))
    x_at = F.col("x1") + (F.col("lat") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (
        F.col("y2") - F.col("y1"))
    hits = edges.join(lats, "i").filter(crossing).select("geoid", "lat", x_at.alias("x"))
    wo = Window.partitionBy("geoid", "lat").orderBy("x")
    paired = hits.select("geoid", "lat", "x", F.row_number().over(wo).alias("k"),
                         F.lead("x").over(wo).alias("x_next"))
    spans = paired.filter((F.col("k") % 2 == 1) & F.col("x_next").isNotNull()).withColumn(
        "j", F.explode(F.sequence(in_band(F.col("x")), in_band(F.col("x_next")))))
    placed = cells.select("lat", "lon", in_band(F.col("lon")).alias("j"))
    inside = spans.join(placed, ["lat", "j"]).filter(
        (F.col("lon") >= F.col("x")) & (F.col("lon") < F.col("x_next"))).select("geoid", "lat", "lon").distinct()
    return inside.join(regions.select("geoid", "name"), "geoid").select("geoid", "name", "lat", "lon")


def grid_cells(indicators: DataFrame) -> DataFrame:
    """Distinct cell centres of the grid (partially de-duplicated on every
    executor before the shuffle)."""
    return indicators.select("lat", "lon").distinct()


def _ring_stats(regions: DataFrame) -> DataFrame:
    """Per ring: absolute shoelace area, area centroid, and a test point."""
    rings = regions.select("geoid", F.posexplode("rings").alias("ring", "pts")).filter(
        F.size("pts") > 0)
    cross = "(pts[k].x * pts[(k + 1) % size(pts)].y - pts[(k + 1) % size(pts)].x * pts[k].y)"
    a2 = F.expr(f"aggregate(sequence(0, size(pts) - 1), 0D, (acc, k) -> acc + {cross})")
    cx6 = F.expr(f"aggregate(sequence(0, size(pts) - 1), 0D, (acc, k) -> acc + "
                 f"(pts[k].x + pts[(k + 1) % size(pts)].x) * {cross})")
    cy6 = F.expr(f"aggregate(sequence(0, size(pts) - 1), 0D, (acc, k) -> acc + "
                 f"(pts[k].y + pts[(k + 1) % size(pts)].y) * {cross})")
    s = rings.select("geoid", "ring", a2.alias("a2"), cx6.alias("cx6"), cy6.alias("cy6"),
                     F.col("pts")[0]["x"].alias("px"), F.col("pts")[0]["y"].alias("py"))
    return s.select("geoid", "ring", (F.abs(F.col("a2")) / 2).alias("area"),
                    F.when(F.col("a2") != 0, F.col("cx6") / (3 * F.col("a2"))).alias("cx"),
                    F.when(F.col("a2") != 0, F.col("cy6") / (3 * F.col("a2"))).alias("cy"),
                    "px", "py")


def ring_depth(regions: DataFrame, band: float = 1.0) -> DataFrame:
    """Per ring: how many other rings of its region enclose it (tested at
    its first vertex). Edges and test points meet on latitude bands, so
    only edges near a point are examined."""
    stats = _ring_stats(regions)
    edges = ring_edges(regions).withColumnRenamed("ring", "s")
    eb = edges.withColumn("b", F.explode(F.sequence(
        F.floor(F.least("y1", "y2") / band).cast("long"),
        F.floor(F.greatest("y1", "y2") / band).cast("long"))))
    pts = stats.select("geoid", "ring", "px", "py",
                       F.floor(F.col("py") / band).cast("long").alias("b"))
    j = pts.join(eb, ["geoid", "b"]).filter(F.col("ring") != F.col("s"))
    crossing = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    x_at = F.col("x1") + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (
        F.col("y2") - F.col("y1"))
    hits = j.filter(crossing & (F.col("px") < x_at))
    per_pair = hits.groupBy("geoid", "ring", "s").agg(F.count(F.lit(1)).alias("c"))
    depth = (per_pair.filter(F.col("c") % 2 == 1).groupBy("geoid", "ring")
             .agg(F.count(F.lit(1)).alias("depth")))
    return stats.join(depth, ["geoid", "ring"], "left").fillna(0, ["depth"])


def centroids(regions: DataFrame) -> DataFrame:
    """Planar area centroid of each region; holes (rings inside an odd
    number of other rings) subtract their area, islands add."""
    r = ring_depth(regions)
    signed = F.when(F.col("depth") % 2 == 1, -F.col("area")).otherwise(F.col("area"))
    g = r.groupBy("geoid").agg(F.sum(signed).alias("area"),
                               F.sum(signed * F.col("cx")).alias("sx"),
                               F.sum(signed * F.col("cy")).alias("sy"))
    return g.select("geoid", "area",
                    F.when(F.col("area") != 0, F.col("sx") / F.col("area")).alias("cx"),
                    F.when(F.col("area") != 0, F.col("sy") / F.col("area")).alias("cy"))


def extent(regions: DataFrame) -> dict[str, float] | None:
    """Joint bounding box of all ring vertices (one aggregate row)."""
    pts = regions.select(F.explode(F.flatten("rings")).alias("p"))
    row = pts.agg(F.min("p.x").alias("xmin"), F.max("p.x").alias("xmax"),
                  F.min("p.y").alias("ymin"), F.max("p.y").alias("ymax")).first()
    if row is None or row["xmin"] is None:
        return None
    return row.asDict()


def crop_to_extent(indicators: DataFrame, regions: DataFrame, margin_cells: int = 5,
                   res: float = GRID_RES) -> DataFrame:
    """Distinct cells within the regions' joint extent plus a margin. The
    box becomes literal bounds, which the Parquet scan uses to skip data."""
    box = extent(regions)
    if box is None:
        return indicators.select("lat", "lon").filter(F.lit(False))
    m = margin_cells * res
    kept = indicators.filter(F.col("lon").between(box["xmin"] - m, box["xmax"] + m)
                             & F.col("lat").between(box["ymin"] - m, box["ymax"] + m))
    return kept.select("lat", "lon").distinct()


def regions_named_by(regions: DataFrame, facts: DataFrame, col: str) -> DataFrame:
    """Regions whose name matches (ignoring case and outer blanks) a value
    of ``col`` in ``facts``: a semi join on the normalised name."""
    names = facts.select(name_key(col).alias("k")).distinct()
    return (regions.join(names, name_key(regions["name"]) == names["k"], "left_semi")
            .select("geoid", "statefp", "name"))


def zonal_mean(cube: DataFrame, membership: DataFrame, regions: DataFrame) -> DataFrame:
    """Area-weighted mean per region, variable and time over member cells
    with a value. Every region has a row for every (variable, time) of the
    cube, with NULL mean and zero cells where it has no value."""
    joined = cube.join(membership.select("geoid", "name", "lat", "lon"), ["lat", "lon"])
    means = area_mean(joined, keys=["geoid", "name"])
    # The product is the required output: regions x (variable, time steps), both small tables.
    steps = cube.select("variable", "time").distinct()
    every = regions.select("geoid", "name").crossJoin(steps)
    return every.join(means.drop("name"), ["geoid", "variable", "time"], "left").select(
        "geoid", "name", "variable", "time", "mean_value",
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"))
