"""Agro-climatic indices of the growing season from daily weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_MONTH, LAST_MONTH = 5, 11


def longest_run(days: Column) -> Column:
    """Length of the longest run of consecutive numbers in an array."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc: Column, day: Column) -> Column:
        run = F.when(day == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return F.aggregate(F.array_sort(days), start, step, lambda acc: acc["best"])


def season_indices(daily: DataFrame) -> DataFrame:
    """Counts of days and longest runs per cell and year, May to November.

    ``daily`` has one row per cell and day: lat, lon, day, tmax, tmin (degrees
    Celsius) and rain (mm). A missing value counts nowhere and ends a run; an
    index whose input has no value in the season is NULL.
    """
    tmax, tmin, rain = F.col("tmax"), F.col("tmin"), F.col("rain")
    counted = {"SU": ("tmax", tmax > 25), "FD": ("tmin", tmin < 0), "TR": ("tmin", tmin > 20),
               "ID": ("tmax", tmax < 0), "RR1": ("rain", rain >= 1), "R10mm": ("rain", rain >= 10),
               "R20mm": ("rain", rain >= 20)}
    runs = {"CSU": ("tmax", tmax > 25), "CFD": ("tmin", tmin < 0), "CDD": ("rain", rain < 1), "CWD": ("rain", rain >= 1)}
    season = daily.filter(F.month("day").between(FIRST_MONTH, LAST_MONTH))
    # At most the days of one season are gathered for a cell and year.
    per_year = season.groupBy("lat", "lon", F.year("day").alias("year")).agg(
        *[F.count(c).alias(f"n_{c}") for c in ("tmax", "tmin", "rain")],
        *[F.count_if(test).cast("int").alias(name) for name, (_, test) in counted.items()],
        *[F.collect_set(F.when(test, F.dayofyear("day"))).alias(name) for name, (_, test) in runs.items()])
    return per_year.select(
        "lat", "lon", F.make_date("year", F.lit(1), F.lit(1)).alias("time"),
        *[F.when(F.col(f"n_{source}") > 0, F.col(name)).alias(name) for name, (source, _) in counted.items()],
        *[F.when(F.col(f"n_{source}") > 0, longest_run(F.col(name))).alias(name) for name, (source, _) in runs.items()])
