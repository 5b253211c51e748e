"""Typed readers for the study's input tables.

Every reader applies an explicit schema, so a file whose columns drift
fails loudly instead of being re-inferred, and Parquet scans read only the
columns and row groups a plan needs.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SURVEY_SCHEMA = T.StructType([
    T.StructField("program", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("week_ending", T.StringType()),
    T.StructField("geo_level", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_ansi", T.StringType()),
    T.StructField("ag_district", T.StringType()),
    T.StructField("ag_district_code", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("county_ansi", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("watershed_code", T.StringType()),
    T.StructField("watershed", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("data_item", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("domain_category", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("cv_pct", T.StringType()),
    T.StructField("load_time", T.TimestampType()),
])

# Headers of delivered survey files that differ from our column names.
SURVEY_CSV_HEADERS = {
    "Program": "program", "Year": "year", "Period": "period",
    "Week Ending": "week_ending", "Geo Level": "geo_level", "State": "state",
    "State ANSI": "state_ansi", "Ag District": "ag_district",
    "Ag District Code": "ag_district_code", "County": "county",
    "County ANSI": "county_ansi", "Zip Code": "zip_code", "Region": "region",
    "Watershed": "watershed", "Commodity": "commodity", "Data Item": "data_item",
    "Domain": "domain", "Domain Category": "domain_category", "Value": "value", "CV (%)": "cv_pct",
}

INDICATOR_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("time", T.DateType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("cadence", T.StringType()),
    T.StructField("long_name", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("cell_methods", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()),
                      T.StructField("y", T.DoubleType())])

REGION_SCHEMA = T.StructType([
    T.StructField("geoid", T.StringType()),
    T.StructField("statefp", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    T.StructField("crs", T.StringType()),
])


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """Survey extract as delivered (all text except year and load_time)."""
    return spark.read.schema(SURVEY_SCHEMA).parquet(path)


def read_survey_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Headed CSV extracts, one path per crop, as one survey table.

    Columns are matched by header, so their order may differ between paths;
    all files under one path must share a header, or reading fails. A column
    that a delivery lacks is NULL, and so is an empty field.
    """
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "recursiveFileLookup": True}
    parts = []
    for path in paths:
        headers = spark.read.options(**options).csv(path).columns
        schema = T.StructType([T.StructField(h, T.StringType()) for h in headers])
        raw = spark.read.options(**options, enforceSchema=False).schema(schema).csv(path)
        named = {SURVEY_CSV_HEADERS.get(h, h): F.nullif(F.col(f"`{h}`"), F.lit("")) for h in headers}
        parts.append(raw.select(*[
            named.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in SURVEY_SCHEMA.fields]))
    return reduce(DataFrame.unionByName, parts)


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Long-form gridded indicator values; NaN (water) becomes NULL."""
    df = spark.read.schema(INDICATOR_SCHEMA).parquet(path)
    return df.withColumn("value", F.nanvl(F.col("value"), F.lit(None).cast("double")))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """One row per indicator: cadence, labels and cell methods."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Region outlines as rings of (x = lon, y = lat) points."""
    return spark.read.schema(REGION_SCHEMA).parquet(path)


def read_regions_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Regions of a GeoJSON feature collection, with properties ``geoid``,
    ``statefp``, ``name`` and ``crs``.

    Returns these, ``n_polygons``, ``n_holes``, ``n_points`` (closing points
    included) and ``rings``: outlines and holes of all polygons. A feature
    without a geometry has no rings. Coordinates keep all their digits.
    """
    properties = "struct<geoid:string,statefp:string,name:string,crs:string>"
    raw = spark.read.schema(f"features array<struct<properties:{properties},geometry:struct<type:string,coordinates:string>>>"
                            ).option("multiLine", True).json(path)
    feature = raw.select(F.explode("features").alias("f")).select("f.properties.*", "f.geometry.*")
    # A polygon has one level of lists fewer than a set of polygons, so its text gets another.
    text = F.when(F.col("type") == "Polygon", F.concat(F.lit("["), "coordinates", F.lit("]"))).otherwise(F.col("coordinates"))
    polygons = F.coalesce(F.from_json(text, "array<array<array<array<double>>>>"), F.array())
    rings = F.transform(F.flatten("polygons"), lambda ring: F.transform(
        ring, lambda p: F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y"))))
    return feature.withColumn("polygons", polygons).withColumn("rings", rings).select(
        "geoid", "statefp", "name", "crs", F.size("polygons").alias("n_polygons"),
        (F.size("rings") - F.size("polygons")).alias("n_holes"),
        F.aggregate("rings", F.lit(0), lambda n, ring: n + F.size(ring)).alias("n_points"), "rings")


def read_slab_files(spark: SparkSession, folder: str, files: dict[str, str]) -> DataFrame:
    """Dense grid records (time, lats, lons, values) of the ``files`` in
    ``folder`` (file name: variable). A row's ``variable`` comes from its file's name."""
    schema = "time date, lats array<double>, lons array<double>, values array<double>"
    if not files:
        return spark.createDataFrame([], f"{schema}, variable string")
    names = spark.createDataFrame(list(files.items()), "file string, variable string")
    paths = [f"{folder}/" + re.sub(r"([\\*?\[\]{}])", r"\\\1", name) for name in files]
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = spark.read.schema(schema).parquet(*paths).select("*", F.element_at(F.split(path, "/"), -2).alias("file"))
    return rows.join(F.broadcast(names), "file").drop("file")  # as many rows as files


class StudyTables:
    """The four study tables under one folder: ``crop_survey``,
    ``indicator_values``, ``indicator_catalog`` and ``region_bounds``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def survey(self) -> DataFrame:
        return read_survey(self.spark, self.path("crop_survey"))

    def indicators(self) -> DataFrame:
        return read_indicators(self.spark, self.path("indicator_values"))

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("indicator_catalog"))

    def regions(self) -> DataFrame:
        return read_regions(self.spark, self.path("region_bounds"))
