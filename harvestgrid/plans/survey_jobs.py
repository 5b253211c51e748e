"""Survey jobs: each reads the study folder and returns one report table.

Jobs that must leave tables behind write them under the session's shared
workspace, in a folder named by the input fingerprint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.operators import profile, survey
from harvestgrid.session import workspace
from harvestgrid.sources.merge import merge_latest
from harvestgrid.sources.store import StageStore, write_table
from harvestgrid.sources.tables import StudyTables, read_survey_csv

DEFAULT_ITEM = "SOYBEANS - YIELD, MEASURED IN BU / ACRE"

# Reference SQL (DuckDB dialect, tables registered under their names) that
# states what some survey jobs return; the tests compare the jobs with it.

PERIOD_COUNTS_SQL = """
SELECT period, count(*) AS n_rows
FROM crop_survey
GROUP BY period
"""

VALUE_TOKENS_SQL = r"""
SELECT trim(replace(value, ',', '')) AS token, count(*) AS n_rows
FROM crop_survey
WHERE value IS NOT NULL
  AND NOT regexp_matches(trim(replace(value, ',', '')), '^[0-9]+(\.[0-9]+)?$')
GROUP BY 1
"""

CENSUS_CLASSES_SQL = r"""
SELECT commodity, program, domain_category, count(*) AS n_rows,
       count(CASE WHEN regexp_matches(trim(replace(value, ',', '')), '^[0-9]+(\.[0-9]+)?$')
                  THEN 1 END) AS n_numeric
FROM crop_survey
WHERE domain_category IS DISTINCT FROM 'NOT SPECIFIED'
GROUP BY commodity, program, domain_category
"""

CLEAN_RECORDS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY program, year, geo_level, state, ag_district_code, county,
                   county_ansi, commodity, data_item
      ORDER BY load_time DESC NULLS LAST, value DESC NULLS LAST,
               state_ansi DESC NULLS LAST) AS rn
  FROM crop_survey
  WHERE period = 'YEAR' AND domain_category = 'NOT SPECIFIED'
)
SELECT program, year, geo_level, state, state_ansi, ag_district_code, county,
       county_ansi, commodity, data_item,
       CAST(trim(replace(value, ',', '')) AS DOUBLE) AS value, load_time
FROM ranked
WHERE rn = 1
  AND regexp_matches(trim(replace(value, ',', '')), '^[0-9]+(\.[0-9]+)?$')
"""

STATE_YIELD_SERIES_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY program, year, geo_level, state, ag_district_code, county,
                   county_ansi, commodity, data_item
      ORDER BY load_time DESC NULLS LAST, value DESC NULLS LAST,
               state_ansi DESC NULLS LAST) AS rn
  FROM crop_survey
  WHERE period = 'YEAR' AND domain_category = 'NOT SPECIFIED'
)
SELECT state, make_date(year, 1, 1) AS time,
       CAST(trim(replace(value, ',', '')) AS DOUBLE) AS value
FROM ranked
WHERE rn = 1
  AND regexp_matches(trim(replace(value, ',', '')), '^[0-9]+(\.[0-9]+)?$')
  AND geo_level = 'STATE' AND program = 'SURVEY'
  AND data_item = 'SOYBEANS - YIELD, MEASURED IN BU / ACRE'
"""


def clean_stages(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Clean the extract and write three tables: the cleaned records, the
    class (census) rows, and the report of value tokens that do not parse.
    Finished tables are reused; an interrupted one is overwritten."""
    t = StudyTables(spark, root)
    store = StageStore(spark, "survey_clean", [t.path("crop_survey")])
    raw = t.survey()
    return {
        "clean": store.stage("clean", lambda: survey.clean_survey(raw), delivered=raw),
        "census": store.stage("census", lambda: survey.class_rows(raw)),
        "value_tokens": store.stage("value_tokens", lambda: survey.value_tokens(raw)),
    }


def survey_clean(spark: SparkSession, root: str) -> DataFrame:
    """Final annual numeric records, latest publication per record."""
    return clean_stages(spark, root)["clean"]


def survey_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Latest published version of every record, merged into a table."""
    t = StudyTables(spark, root)
    # Named by where the publications arrive, so that each one merges into the same table.
    source = hashlib.sha1(t.path("crop_survey").encode()).hexdigest()[:16]
    return merge_latest(spark, t.survey(), f"{workspace(spark)}/survey_latest/{source}")


def survey_value_tokens(spark: SparkSession, root: str) -> DataFrame:
    return survey.value_tokens(StudyTables(spark, root).survey())


def survey_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(survey.with_parsed_value(StudyTables(spark, root).survey()))


def survey_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_counts(StudyTables(spark, root).survey())


def survey_distinct_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_counts(StudyTables(spark, root).survey(), approx=True, rsd=0.01)


def survey_period_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(StudyTables(spark, root).survey(), "period")


def survey_table_info(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_info(StudyTables(spark, root).survey())


def survey_census_classes(spark: SparkSession, root: str) -> DataFrame:
    return survey.census_classes(StudyTables(spark, root).survey())


def survey_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_verdicts(survey.kept_final_rows(StudyTables(spark, root).survey()))


def yield_series(spark: SparkSession, root: str, item: str = DEFAULT_ITEM) -> DataFrame:
    """Annual series of one survey measure per state."""
    return survey.yield_series(survey_clean(spark, root), item)


def regions_in_survey(spark: SparkSession, root: str, commodity: str = "SOYBEANS") -> DataFrame:
    """Regions named by cleaned survey records of one commodity."""
    from harvestgrid.operators.zones import regions_named_by

    t = StudyTables(spark, root)
    clean = survey_clean(spark, root).filter(F.col("commodity") == commodity)
    return regions_named_by(t.regions(), clean, "state")


def load_extracts(spark: SparkSession, paths: list[str], folder: str) -> DataFrame:
    """Load delivered CSV extracts, one path per crop, and return every row.

    Leaves three tables in ``folder``: ``loaded`` (all rows, typed), ``pruned``
    (final annual figures, without the columns that say nothing about them)
    and ``constant_columns`` (what the pruning dropped for having one value).
    """
    write_table(read_survey_csv(spark, paths), f"{folder}/loaded")
    loaded = spark.read.parquet(f"{folder}/loaded")
    numeric = survey.with_parsed_value(loaded).filter(F.col("value").isNotNull())
    complete = profile.drop_null_columns(numeric).columns
    pruned, constant = profile.drop_constant_columns(survey.final_rows(numeric).select(complete))
    write_table(pruned, f"{folder}/pruned")
    write_table(spark.createDataFrame([(c,) for c in constant], "column_name string"), f"{folder}/constant_columns")
    return loaded
