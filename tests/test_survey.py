"""Survey cleaning and reports, compared with reference SQL on the small and
the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import ODD, SMALL, assert_same_rows, duck
from harvestgrid.operators import grid, survey
from harvestgrid.plans import survey_jobs
from harvestgrid.plans.study import ClimateYieldStudy

CASES = [
    (survey_jobs.survey_period_counts, survey_jobs.PERIOD_COUNTS_SQL),
    (survey_jobs.survey_value_tokens, survey_jobs.VALUE_TOKENS_SQL),
    (survey_jobs.survey_census_classes, survey_jobs.CENSUS_CLASSES_SQL),
    (survey_jobs.survey_clean, survey_jobs.CLEAN_RECORDS_SQL),
    (survey_jobs.yield_series, survey_jobs.STATE_YIELD_SERIES_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_latest_revision_is_idempotent_and_keyed(spark):
    raw = spark.read.parquet(f"{ODD}/crop_survey.parquet")
    once = survey.latest_revisions(raw)
    twice = survey.latest_revisions(once)
    assert once.count() == once.select(*survey.REVISION_KEY).distinct().count()
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)


def test_clean_keeps_latest_publication(spark):
    # Made-up records: one record published twice, a withheld code, a forecast.
    rows = [
        ("SURVEY", 2001, "YEAR", "STATE", "A", "1", None, None, None, "SOY", "Y", "NOT SPECIFIED",
         "40.5", "2020-01-01 00:00:00"),
        ("SURVEY", 2001, "YEAR", "STATE", "A", "1", None, None, None, "SOY", "Y", "NOT SPECIFIED",
         "1,041.5", "2021-01-01 00:00:00"),
        ("SURVEY", 2002, "YEAR", "STATE", "A", "1", None, None, None, "SOY", "Y", "NOT SPECIFIED",
         "  (D)", "2021-01-01 00:00:00"),
        ("SURVEY", 2003, "YEAR - AUG FORECAST", "STATE", "A", "1", None, None, None, "SOY", "Y",
         "NOT SPECIFIED", "7", "2021-01-01 00:00:00"),
    ]
    cols = ["program", "year", "period", "geo_level", "state", "state_ansi", "ag_district_code",
            "county", "county_ansi", "commodity", "data_item", "domain_category", "value", "load_time"]
    schema = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in cols)
    df = spark.createDataFrame(rows, schema).withColumn("load_time", F.to_timestamp("load_time"))
    out = survey.clean_survey(df).collect()
    assert [(r["year"], r["value"]) for r in out] == [(2001, 1041.5)]


def test_cleaning_reads_few_records_in_a_task(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 40, 1, 40).select(F.lit("SURVEY").alias("program"), F.col("id").cast("int").alias("year"))
    rows.write.parquet(str(tmp_path / "crop_survey.parquet"))
    readers = []

    def clean(records):
        readers.append(records.select("*").rdd.getNumPartitions())
        return records

    monkeypatch.setattr(grid, "TASK_ROWS", 1)
    monkeypatch.setattr(survey, "clean_survey", clean)
    assert ClimateYieldStudy(spark, str(tmp_path)).clean.count() == 40
    assert survey_jobs.survey_clean(spark, str(tmp_path)).count() == 40
    assert readers == [40, 40]


def test_merge_of_two_publications_equals_latest_of_all(spark, tmp_path):
    # The odd survey (nulls, repeated rows, repeated keys) arrives in two
    # publications split at a load time; the second is then delivered again.
    from harvestgrid.sources.merge import merge_latest

    raw = spark.read.parquet(f"{ODD}/crop_survey.parquet")
    times = sorted(r[0] for r in raw.select("load_time").distinct().collect() if r[0] is not None)
    cut = times[len(times) // 2]
    first = raw.filter(F.col("load_time").isNull() | (F.col("load_time") < cut))
    second = raw.filter(F.col("load_time") >= cut)
    target = str(tmp_path / "latest")
    merge_latest(spark, first, target)
    merge_latest(spark, second, target)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    want = sorted(survey.latest_revisions(raw).collect(), key=key)
    got = sorted(spark.read.parquet(target).select(*raw.columns).collect(), key=key)
    assert got == want
    merge_latest(spark, second, target)
    again = sorted(spark.read.parquet(target).select(*raw.columns).collect(), key=key)
    assert again == want


def test_later_publications_keep_records_without_a_year(spark, tmp_path):
    from harvestgrid.sources.merge import merge_latest

    raw = spark.read.parquet(f"{ODD}/crop_survey.parquet").limit(4).withColumn("year", F.lit(None).cast("int"))
    first, second = (raw.withColumn("state", F.concat("state", F.lit(f" {i}"))) for i in (1, 2))
    merge_latest(spark, first, f"{tmp_path}/latest")
    merged = merge_latest(spark, second, f"{tmp_path}/latest")
    assert {r["state"][-1] for r in merged.select("state").collect()} == {"1", "2"}
