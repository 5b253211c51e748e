"""Gridded indicator operators: resampling, detrending, anomalies, means.

The grid arrives in long form, one row per (variable, time, lat, lon). A
series is one (variable, lat, lon) cell over time. Jobs that both remove
delivery copies and reduce time hash-partition the raw rows once by cell
(``repartition(variable, lat, lon)``); the de-duplication, the calendar
aggregate and the per-cell windows then all reuse that partitioning, so the
raw grid crosses the network exactly once.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["variable", "lat", "lon"]
POSITION = ["variable", "time", "lat", "lon"]
COORDINATES = ["time", "lat", "lon"]

# Aggregate names searched for in cell_methods, in priority order.
METHOD_ORDER = ["mean", "maximum", "minimum", "sum"]

# Months kept per cadence for the growing season.
DEKADAL_MONTHS = (5, 11)
SEASONAL_FIRST_MONTH = 7

# The delivered indicators: dekadal, seasonal, annual.
INDICATORS = ["TG", "TX", "TN", "DTR", "RR", "RR1", "SU", "FD", "TR", "ID", "R10mm", "R20mm", "WW", "CDD", "CWD",
              "CFD", "CSU", "WSDI", "CSDI", "BEDD", "TXx", "TNn", "GSL"]

# A catalog describes a product's variables; it never grows with the grid.
MAX_CATALOG_ROWS = 10_000
# Delivered rows that one task takes. A row needs some 200 bytes while it is aggregated.
TASK_ROWS = 1_000_000


def task_count(delivered: DataFrame) -> int:
    """Tasks for a read or a shuffle of all delivered rows. They are packed so well that
    their bytes tell little about the memory they need, so their number decides."""
    return max(delivered.sparkSession.sparkContext.defaultParallelism, delivered.count() // TASK_ROWS + 1)


def area_weight(lat: Column | str = "lat") -> Column:
    """Cell area weight on a regular latitude-longitude grid: cos(latitude)."""
    c = F.col(lat) if isinstance(lat, str) else lat
    return F.cos(F.radians(c))


def catalog_methods(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``method``: the first of mean, maximum, minimum,
    sum found in cell_methods. Raises naming any variable with none.

    The catalog is collected (its size is checked) and returned as a local
    relation, so joins against it are broadcast with a proven bound.
    """
    rows = catalog.select("variable", "cadence", "cell_methods").limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"catalog has more than {MAX_CATALOG_ROWS} variables")
    out, unknown = [], []
    for r in rows:
        text = r["cell_methods"] or ""
        method = next((m for m in METHOD_ORDER if m in text), None)
        if method is None:
            unknown.append(r["variable"])
        out.append((r["variable"], r["cadence"], method))
    if unknown:
        raise ValueError(f"no aggregate in cell_methods of variable(s): {', '.join(map(str, unknown))}")
    spark = catalog.sparkSession
    return spark.createDataFrame(out, "variable string, cadence string, method string")


def growing_season_annual(indicators: DataFrame, catalog: DataFrame) -> DataFrame:
    """One value per variable, cell and year over the growing season.

    Dekadal steps of May..November, seasonal steps from July, and annual
    steps are aggregated by each variable's cell method. Delivery copies
    count once; a group with no value is NULL. Time is 1 January.
    """
    cat = catalog_methods(catalog)
    df = indicators.join(F.broadcast(cat), "variable")
    month = F.month("time")
    keep = (((F.col("cadence") == "dekadal") & month.between(*DEKADAL_MONTHS))
            | ((F.col("cadence") == "seasonal") & (month >= SEASONAL_FIRST_MONTH))
            | (F.col("cadence") == "annual"))
    df = df.filter(keep).withColumn("year", F.year("time")).repartition(task_count(indicators), *CELL)
    steps = (df.groupBy(*CELL, "year", "method", "time")
             .agg(F.max("value").alias("value")))
    per_year = steps.groupBy(*CELL, "year", "method").agg(
        F.avg("value").alias("a_mean"), F.max("value").alias("a_maximum"),
        F.min("value").alias("a_minimum"), F.sum("value").alias("a_sum"))
    value = F.coalesce(*[F.when(F.col("method") == m, F.col(f"a_{m}")) for m in METHOD_ORDER])
    return per_year.select("variable", F.make_date("year", F.lit(1), F.lit(1)).alias("time"),
                           "lat", "lon", value.alias("value"))


def _positioned(annual: DataFrame) -> DataFrame:
    """Adds t = 0..n-1, the row position of each step within its cell."""
    wo = Window.partitionBy(*CELL).orderBy("time")
    return annual.withColumn("t", F.row_number().over(wo) - 1)


def detrend_cells(annual: DataFrame) -> DataFrame:
    """Least-squares residual of each cell series on its row position.

    A series with any NULL is NULL throughout; a one-step series keeps its
    anomaly (slope 0). Each non-null series has mean 0 and slope 0.
    """
    w = Window.partitionBy(*CELL)
    df = _positioned(annual)
    n = F.count(F.lit(1)).over(w)
    slope = F.coalesce(F.regr_slope("value", "t").over(w), F.lit(0.0))
    resid = (F.col("value") - F.avg("value").over(w)
             - slope * (F.col("t") - F.avg("t").over(w)))
    complete = F.count("value").over(w) == n
    return df.select("variable", "time", "lat", "lon",
                     F.when(complete, resid).alias("value"))


def cell_trends(annual: DataFrame) -> DataFrame:
    """Per cell: series length, and slope per step and intercept of the
    least-squares line (NULL with any NULL value or fewer than two steps)."""
    df = _positioned(annual)
    g = df.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("nv"),
        F.covar_pop("t", "value").alias("cov"), F.var_pop("t").alias("vt"),
        F.avg("value").alias("mv"), F.avg("t").alias("mt"))
    ok = (F.col("nv") == F.col("n")) & (F.col("n") >= 2)
    slope = F.when(ok, F.col("cov") / F.col("vt"))
    return g.select("variable", "lat", "lon", F.col("n").cast("int").alias("n_years"),
                    slope.alias("slope"),
                    F.when(ok, F.col("mv") - slope * F.col("mt")).alias("intercept"))


def cell_anomaly(annual: DataFrame) -> DataFrame:
    """Value minus the mean of the cell's non-null values over all time."""
    w = Window.partitionBy(*CELL)
    return annual.select("variable", "time", "lat", "lon",
                         (F.col("value") - F.avg("value").over(w)).alias("anomaly"))


def area_mean(cube: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per variable and time (plus ``keys``): sum(w*x)/sum(w) over cells
    with a value, w = cos(lat); NULL with none. Partial sums per executor."""
    keys = keys or []
    w = area_weight()
    has = F.col("value").isNotNull()
    g = cube.groupBy(*keys, "variable", "time").agg(
        F.sum(F.when(has, w * F.col("value"))).alias("sw"),
        F.sum(F.when(has, w)).alias("w"),
        F.count("value").alias("n_cells"))
    return g.select(*keys, "variable", "time",
                    F.when(F.col("n_cells") > 0, F.col("sw") / F.col("w")).alias("mean_value"),
                    F.col("n_cells").cast("bigint").alias("n_cells"))


def covariance_map(detrended: DataFrame, variable: str) -> DataFrame:
    """Population covariance of each cell's series with the grid-wide
    area-weighted mean series of the same variable (NULL when either side
    has a gap). The mean series has one row per time step, so the join
    against it is broadcast by adaptive execution."""
    cells = detrended.filter(F.col("variable") == variable)
    driver = (area_mean(cells).select("time", F.col("mean_value").alias("driver")))
    j = cells.join(driver, "time")
    g = j.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("nv"),
        F.count("driver").alias("nd"), F.covar_pop("driver", "value").alias("cov"))
    ok = (F.col("nv") == F.col("n")) & (F.col("nd") == F.col("n"))
    return g.select("lat", "lon", F.when(ok, F.col("cov")).alias("covariance"))


def time_slice(indicators: DataFrame, variable: str, index: int) -> DataFrame:
    """Field of one variable at its ``index``-th distinct time (0-based).

    The time is found first (a sort over distinct times only), then used as
    a literal so the scan prunes row groups by time.
    """
    v = indicators.filter(F.col("variable") == variable)
    found = v.select("time").distinct().orderBy("time").offset(index).limit(1).collect()
    if not found:
        return v.filter(F.lit(False)).select("lat", "lon", "value")
    at = v.filter(F.col("time") == F.lit(found[0]["time"]))
    return at.groupBy("lat", "lon").agg(F.max("value").alias("value"))


def random_time(cube: DataFrame, variable: str, seed: int) -> DataFrame:
    """The field of one variable at a time drawn at random from its distinct
    times. The draw is the least seeded hash, so row order doesn't matter."""
    field = cube.filter(F.col("variable") == variable)
    drawn = field.agg(F.min_by("time", F.xxhash64(F.lit(seed), "time")).alias("time"))
    return field.join(F.broadcast(drawn), "time")  # one row


def describe_grid(indicators: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog variable: labels, and the size and range of its axes,
    with the number of missing (time, lat, lon) positions."""
    # Copies collapse first. Spark counts distinct axis values as rows of their
    # own, combined in every task before the shuffle.
    positions = indicators.groupBy(*POSITION).agg(F.max(F.col("value").isNull().cast("int")).alias("miss"))
    stats = positions.groupBy("variable").agg(
        F.count_distinct("time").alias("n_times"), F.count_distinct("lat").alias("n_lat"), F.count_distinct("lon").alias("n_lon"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"), F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"), F.sum("miss").alias("n_missing"))
    out = catalog.select("variable", "cadence", "long_name", "units", "cell_methods").join(
        stats, "variable", "left")
    counts = ["n_times", "n_lat", "n_lon", "n_missing"]
    return out.select(
        "variable", "cadence", "long_name", "units", "cell_methods",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in counts else F.col(c)
          for c in ["n_times", "first_time", "last_time", "n_lat", "n_lon",
                    "lat_min", "lat_max", "lon_min", "lon_max", "n_missing"]])


def nonnumeric_cells(indicators: DataFrame) -> DataFrame:
    """Per variable: cells, water cells (always missing), gappy cells (some
    steps missing) and missing steps; delivery copies count once."""
    steps = (indicators.repartition(*CELL)
             .groupBy(*CELL, "time")
             .agg(F.max(F.col("value").isNull().cast("int")).alias("miss")))
    cells = steps.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"),
                                     F.sum("miss").alias("m"))
    return cells.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("m") == F.col("n")).alias("n_water"),
        F.count_if((F.col("m") > 0) & (F.col("m") < F.col("n"))).alias("n_gappy"),
        F.sum("m").cast("bigint").alias("n_missing"))


def duplicate_steps(indicators: DataFrame) -> DataFrame:
    """Per variable and time: positions delivered more than once, and the
    surplus rows."""
    pos = indicators.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("c"))
    return (pos.filter(F.col("c") > 1).groupBy("variable", "time")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.sum(F.col("c") - 1).cast("bigint").alias("n_extra")))


def select_bbox(indicators: DataFrame, lon: tuple[float, float],
                lat: tuple[float, float]) -> DataFrame:
    """Rows inside a lon/lat box, ends inclusive; the comparisons reach the
    Parquet scan as pushed filters. Delivery copies collapse."""
    box = indicators.filter(F.col("lon").between(*lon) & F.col("lat").between(*lat))
    return box.groupBy(*POSITION).agg(F.max("value").alias("value"))


def ingest_wide(indicators: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per cadence, time and cell; one column per catalog variable.

    An outer combination of all variables of a cadence, done as one aggregate
    rather than a chain of full outer joins. Copies collapse; a variable of
    another cadence is NULL. Columns are in the order of ``INDICATORS``, then
    any others by name. The narrow delivered rows are shuffled, not the wide
    ones. Each task returns one stretch of time, so the result can be written
    by year as it lies.
    """
    rows = catalog.select("variable", "cadence").limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"catalog has more than {MAX_CATALOG_ROWS} variables")
    place = {name: i for i, name in enumerate(INDICATORS)}
    names = sorted((r["variable"] for r in rows), key=lambda n: (place.get(n, len(place)), n))
    cat = catalog.sparkSession.createDataFrame([(r["variable"], r["cadence"]) for r in rows],
                                               "variable string, cadence string")
    dealt = indicators.where(F.col("variable").isin(names)).repartitionByRange(task_count(indicators), "time", "lat")
    df = dealt.join(F.broadcast(cat), "variable")
    return df.groupBy("cadence", "time", "lat", "lon").agg(
        *[F.max(F.when(F.col("variable") == n, F.col("value"))).alias(n) for n in names])


def save_cube(cube: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Write a cube (a row for each time, lat and lon) as the table ``name``,
    bucketed and sorted by ``place``, its coordinates as text. Spark compares
    numbers with a fraction by another form than it stores, which would cost a
    shuffle in every join."""
    place = F.concat_ws(" ", "time", *[(F.col(c) + 0.0).cast("string") for c in ("lat", "lon")])
    (cube.withColumn("place", place).repartition(buckets, "place")
     .write.bucketBy(buckets, "place").sortBy("place").option("path", path).saveAsTable(name))
    return cube.sparkSession.table(name)


def merge_grids(cubes: list[DataFrame]) -> DataFrame:
    """Outer join of saved cubes on time, lat and lon. The first two, saved with
    the same number of buckets, are joined as they lie, without a shuffle."""
    def merge(left: DataFrame, right: DataFrame) -> DataFrame:
        both = left.alias("l").hint("merge").join(right.alias("r"), "place", "full")
        values = [F.col(f"{side}.`{c}`") for side, df in (("l", left), ("r", right)) for c in df.columns if c not in ("place", *COORDINATES)]
        return both.select("place", *[F.coalesce(f"l.{c}", f"r.{c}").alias(c) for c in COORDINATES], *values)

    return functools.reduce(merge, cubes).drop("place")


def save_by_cell(cube: DataFrame, path: str) -> DataFrame:
    """Write a cube so that each file holds one stretch of the grid, sorted by
    cell. A query for a small box then skips most files and row groups."""
    cube.repartitionByRange("lat", "lon").sortWithinPartitions("lat", "lon", "time").write.parquet(path)
    return cube.sparkSession.read.schema(cube.schema).parquet(path)


def to_slabs(indicators: DataFrame) -> DataFrame:
    """One dense record for each variable and time: its axes ``lats`` and
    ``lons`` (ascending) and ``values`` for every pair of them, by lat, then lon.
    Positions without a value are NULL; copies count once. The rows are dealt
    once, by variable and time, so that all steps of a record run in one task."""
    axes = indicators.groupBy("variable").agg(*[F.sort_array(F.collect_set(c)).alias(f"{c}s") for c in ("lat", "lon")])
    dealt = indicators.repartition(task_count(indicators), "variable", "time")
    cells = dealt.groupBy(*POSITION).agg(F.max(F.nanvl("value", F.lit(None).cast("double"))).alias("value"))
    # An axis has at most a few thousand places, whatever the number of rows.
    place = (F.array_position("lats", F.col("lat")) - 1) * F.size("lons") + F.array_position("lons", F.col("lon")) - 1
    axes = F.broadcast(axes)  # a row for each variable
    placed = cells.join(axes, "variable").select("variable", "time", F.struct(place.alias("place"), "value").alias("cell"))
    # The axes join again once a record is whole: as part of its key they would be sorted with every value.
    rows = placed.groupBy("variable", "time").agg(F.sort_array(F.collect_list("cell")).alias("cells")).join(axes, "variable")

    def after_gap(cell: Column, i: Column) -> Column:
        before = F.when(i == 0, -1).otherwise(F.get(F.col("cells"), i - 1)["place"])
        return F.concat(F.array_repeat(F.lit(None).cast("double"), (cell["place"] - before - 1).cast("int")), F.array(cell["value"]))

    rest = F.size("lats") * F.size("lons") - 1 - F.element_at("cells", -1)["place"]
    return rows.select("variable", "time", "lats", "lons", F.concat(
        F.flatten(F.transform("cells", after_gap)), F.array_repeat(F.lit(None).cast("double"), rest.cast("int"))).alias("values"))


def from_slabs(slabs: DataFrame) -> DataFrame:
    """Long rows of dense records; coordinates follow from a value's position.
    Missing values give no row. Other columns are kept."""
    own = [c for c in slabs.columns if c not in ("lats", "lons", "values")]
    value = F.nanvl("value", F.lit(None).cast("double"))
    return (slabs.select(*own, "lats", "lons", F.posexplode("values").alias("place", "value")).where(value.isNotNull())
            .select(*own, F.get("lats", F.floor(F.col("place") / F.size("lons")).cast("int")).alias("lat"),
                    F.get("lons", F.col("place") % F.size("lons")).alias("lon"), "value"))
