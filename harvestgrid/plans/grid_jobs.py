"""Grid and region jobs over a study folder; each returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.functions.parsing import name_key
from harvestgrid.operators import grid, panel, series, zones
from harvestgrid.plans.study import DEFAULT_ITEM, ClimateYieldStudy
from harvestgrid.plans.survey_jobs import regions_in_survey, survey_clean
from harvestgrid.session import scan_tasks
from harvestgrid.sources.store import StageStore
from harvestgrid.sources.tables import StudyTables

# The study box: North America between these longitudes and latitudes.
STUDY_LON = (-140.0, -50.0)
STUDY_LAT = (15.0, 60.0)

# Reference SQL (DuckDB dialect): positions delivered more than once per
# variable and time step, and the surplus rows.
DUPLICATE_STEPS_SQL = """
SELECT variable, time, count(*) AS n_cells, sum(c - 1) AS n_extra
FROM (SELECT variable, time, lat, lon, count(*) AS c
      FROM indicator_values
      GROUP BY variable, time, lat, lon
      HAVING count(*) > 1)
GROUP BY variable, time
"""


def grid_ingest_wide(spark: SparkSession, root: str) -> DataFrame:
    """Write one wide cube (a column per variable) partitioned by year, with
    the catalog beside it; partitions already written are replaced."""
    t = StudyTables(spark, root)
    store = StageStore(spark, "grid_wide", [t.path("indicator_values"), t.path("indicator_catalog")])
    cube_path = store.path("cube")
    wide = grid.ingest_wide(t.indicators(), t.catalog())
    with scan_tasks(spark, grid.task_count(t.indicators())):
        (wide.withColumn("year", F.year("time")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(cube_path))
    t.catalog().write.mode("overwrite").parquet(store.path("catalog"))
    return spark.read.parquet(cube_path).drop("year")


def grid_bbox_extract(spark: SparkSession, root: str) -> DataFrame:
    """Crop to the study box and write the crop partitioned by variable."""
    t = StudyTables(spark, root)
    store = StageStore(spark, "grid_bbox", [t.path("indicator_values")],
                       {"lon": STUDY_LON, "lat": STUDY_LAT})
    crop = grid.select_bbox(t.indicators(), STUDY_LON, STUDY_LAT)
    path = store.path("crop")
    crop.write.mode("overwrite").partitionBy("variable").parquet(path)
    return spark.read.parquet(path).select("variable", "time", "lat", "lon", "value")


def grid_growing_season_annual(spark: SparkSession, root: str) -> DataFrame:
    return ClimateYieldStudy(spark, root).annual


def grid_detrended_annual(spark: SparkSession, root: str) -> DataFrame:
    return ClimateYieldStudy(spark, root).detrended


def grid_cell_trend_slopes(spark: SparkSession, root: str) -> DataFrame:
    return grid.cell_trends(ClimateYieldStudy(spark, root).annual)


def grid_cell_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return grid.cell_anomaly(ClimateYieldStudy(spark, root).annual)


def grid_area_mean(spark: SparkSession, root: str) -> DataFrame:
    return grid.area_mean(ClimateYieldStudy(spark, root).annual)


def grid_covariance_map(spark: SparkSession, root: str, variable: str = "TG") -> DataFrame:
    return grid.covariance_map(ClimateYieldStudy(spark, root).detrended, variable)


def grid_time_slice(spark: SparkSession, root: str, variable: str = "TG", index: int = 0) -> DataFrame:
    return grid.time_slice(StudyTables(spark, root).indicators(), variable, index)


def grid_describe(spark: SparkSession, root: str) -> DataFrame:
    t = StudyTables(spark, root)
    return grid.describe_grid(t.indicators(), t.catalog())


def grid_nonnumeric_cells(spark: SparkSession, root: str) -> DataFrame:
    return grid.nonnumeric_cells(StudyTables(spark, root).indicators())


def grid_duplicate_steps(spark: SparkSession, root: str) -> DataFrame:
    return grid.duplicate_steps(StudyTables(spark, root).indicators())


def region_cell_membership(spark: SparkSession, root: str) -> DataFrame:
    return ClimateYieldStudy(spark, root).membership


def region_climate_annual(spark: SparkSession, root: str) -> DataFrame:
    return ClimateYieldStudy(spark, root).region_climate


def region_centroids(spark: SparkSession, root: str) -> DataFrame:
    return zones.centroids(StudyTables(spark, root).regions())


def grid_crop_to_regions(spark: SparkSession, root: str, margin_cells: int = 5) -> DataFrame:
    t = StudyTables(spark, root)
    return zones.crop_to_extent(t.indicators(), zones.mainland_regions(t.regions()), margin_cells)


def state_yield_detrended(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    return ClimateYieldStudy(spark, root, item).yields_detrended


def climate_yield_panel(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    return ClimateYieldStudy(spark, root, item).panel


COUNTY = ["state", "ag_district_code", "county", "county_ansi"]


def county_yields(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """Annual yields of every county, as published."""
    return survey_clean(spark, root).filter(
        (F.col("geo_level") == "COUNTY") & (F.col("program") == "SURVEY")
        & (F.col("data_item") == item)).select(*COUNTY, "year", "value")


def county_yield_detrended(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """Per county (state, district code, county, county code) detrended
    annual yield; windows are partitioned by county, so a state with many
    counties spreads over many tasks."""
    out = series.detrend_series(county_yields(spark, root, item), COUNTY, "year")
    return out.select(*COUNTY, "year", "value", "trend", "detrended")


def placed_county_yields(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """Yields of counties with a code, in the years that the climate grid covers."""
    lo, hi = ClimateYieldStudy(spark, root, item).grid_years
    rows = county_yields(spark, root, item).filter(F.col("county_ansi").isNotNull())
    return rows.filter(F.col("year").between(F.lit(lo), F.lit(hi)))


def county_climate_panel(spark: SparkSession, root: str, places: DataFrame, item: str = DEFAULT_ITEM) -> DataFrame:
    """Detrended county yields beside the detrended climate of each county's
    grid cell. ``places`` gives the region (geoid) and cell (lat, lon) of every
    county; counties that it lacks are left out."""
    study = ClimateYieldStudy(spark, root, item)

    def build() -> DataFrame:
        yields = series.detrend_series(placed_county_yields(spark, root, item), COUNTY, "year")
        wide = study.detrended.groupBy("lat", "lon", F.year("time").alias("year")).agg(*[
            F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in panel.STUDY_INDICATORS])
        same = [yields[c].eqNullSafe(places[c]) for c in COUNTY]
        placed = yields.join(places, same).select(
            "geoid", *[yields[c] for c in COUNTY], "year", "lat", "lon", F.col("detrended").alias("yield"))
        return placed.join(wide, ["lat", "lon", "year"], "left").select(
            "geoid", *COUNTY, "year", "lat", "lon", *panel.STUDY_INDICATORS, "yield")

    return study.store.stage("county_panel", build)


def crop_region_field(spark: SparkSession, root: str, commodity: str = "SOYBEANS", variable: str = "TG",
                      seed: int = 0) -> DataFrame:
    """Map of one detrended indicator over the regions that grow a crop, at a random year."""
    study = ClimateYieldStudy(spark, root)
    growing = zones.mainland_regions(regions_in_survey(spark, root, commodity)).select("geoid").distinct()
    cells = study.membership.join(growing, "geoid", "left_semi")
    return grid.random_time(study.detrended, variable, seed).join(cells, ["lat", "lon"]).select(
        "geoid", "name", "time", "lat", "lon", "value")


def yield_detrended_postwar(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                            after_year: int = 1945) -> DataFrame:
    from harvestgrid.plans.survey_jobs import yield_series

    ys = yield_series(spark, root, item).filter(F.year("time") > after_year)
    return series.detrend_series(ys, ["state"], "time").select(
        "state", "time", "value", "trend", "detrended")


def yield_lag_differences(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    from harvestgrid.plans.survey_jobs import yield_series

    return series.lag_differences(yield_series(spark, root, item), ["state"], "time")


def crop_climate_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each crop's detrended yield moves with each indicator, per state."""
    study = ClimateYieldStudy(spark, root)
    measures = study.clean.filter((F.col("geo_level") == "STATE") & (F.col("program") == "SURVEY")
                                  & F.contains("data_item", F.lit(" - YIELD, MEASURED IN ")))
    yields = series.restrict_years(measures.select(
        "data_item", "state", F.make_date("year", F.lit(1), F.lit(1)).alias("time"), "value"), "time", *study.grid_years)
    yields = series.detrend_series(yields, ["data_item", "state"], "time")
    climate = study.region_climate.filter(F.col("variable").isin(panel.STUDY_INDICATORS))
    joined = yields.join(climate, (name_key(yields["state"]) == name_key(climate["name"])) & (yields["time"] == climate["time"]))
    return panel.sensitivities(joined, ["data_item", "state", "geoid", "variable"], "mean_value", "detrended")
