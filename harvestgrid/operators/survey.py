"""Survey cleaning: final annual records, latest revisions, code reports.

A survey extract mixes forecasts with final figures, census class rows with
plain totals, withheld codes with numbers, and records published more than
once. Every reduction here is a keyed aggregate (map-side partial
aggregation, so a hot state or commodity never lands in one task whole).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.functions.parsing import is_numeric, parse_numeric, value_token

# Identity of a published record in the cleaned table.
RECORD_KEY = ["program", "year", "geo_level", "state", "ag_district_code",
              "county", "county_ansi", "commodity", "data_item"]

CLEAN_COLUMNS = ["program", "year", "geo_level", "state", "state_ansi",
                 "ag_district_code", "county", "county_ansi", "commodity",
                 "data_item", "value", "load_time"]

# Every survey column except the published figures and the publication time.
REVISION_KEY = ["program", "year", "period", "week_ending", "geo_level", "state",
                "state_ansi", "ag_district", "ag_district_code", "county",
                "county_ansi", "zip_code", "region", "watershed_code", "watershed",
                "commodity", "data_item", "domain", "domain_category"]

FINAL_PERIOD = "YEAR"
PLAIN_CATEGORY = "NOT SPECIFIED"


def final_rows(survey: DataFrame) -> DataFrame:
    """Final annual figures (not forecasts) of plain totals (no class)."""
    return survey.filter((F.col("period") == FINAL_PERIOD)
                         & (F.col("domain_category") == PLAIN_CATEGORY))


def class_rows(survey: DataFrame) -> DataFrame:
    """Rows with a domain class; NULL category counts as a class."""
    return survey.filter(~F.col("domain_category").eqNullSafe(PLAIN_CATEGORY))


def clean_survey(survey: DataFrame) -> DataFrame:
    """One row per record: the latest publication of its final annual plain
    figure, parsed; records whose kept value is a code are dropped.

    Ties on load_time go to the greatest value text. The pick is a max over a
    struct, which Spark aggregates partially on every executor.
    """
    latest = (final_rows(survey).groupBy(*RECORD_KEY)
              .agg(F.max(F.struct("load_time", "value", "state_ansi")).alias("k")))
    out = latest.select(*RECORD_KEY,
                        F.col("k.state_ansi").alias("state_ansi"),
                        parse_numeric(F.col("k.value")).alias("value"),
                        F.col("k.load_time").alias("load_time"))
    return out.filter(F.col("value").isNotNull()).select(*CLEAN_COLUMNS)


def latest_revisions(survey: DataFrame) -> DataFrame:
    """One row per record (all columns except value, cv_pct, load_time):
    the greatest load_time, then greatest value, then greatest cv_pct.
    Exact copies collapse; rerunning on the output returns it unchanged."""
    cols = survey.columns
    best = (survey.groupBy(*REVISION_KEY)
            .agg(F.max(F.struct("load_time", "value", "cv_pct")).alias("k")))
    return best.select(*[
        F.col(f"k.{c}").alias(c) if c in ("load_time", "value", "cv_pct") else F.col(c)
        for c in cols])


def value_tokens(survey: DataFrame) -> DataFrame:
    """Distinct value tokens that are not numbers, with row counts."""
    tok = value_token("value")
    return (survey.select(tok.alias("token"))
            .filter(F.col("token").isNotNull() & ~is_numeric("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_rows")))


def with_parsed_value(survey: DataFrame) -> DataFrame:
    """The survey with ``value`` replaced by its parsed double."""
    return survey.withColumn("value", parse_numeric("value"))


def census_classes(survey: DataFrame) -> DataFrame:
    """Class rows counted per commodity, program and category, with how many
    carry a number."""
    return (class_rows(survey).groupBy("commodity", "program", "domain_category")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(parse_numeric("value")).alias("n_numeric")))


def kept_final_rows(survey: DataFrame) -> DataFrame:
    """Rows the cleaning keeps before one-per-record reduction: final, plain
    and numeric; value parsed."""
    return (with_parsed_value(final_rows(survey))
            .filter(F.col("value").isNotNull()))


def yield_series(clean: DataFrame, item: str, geo_level: str = "STATE",
                 program: str = "SURVEY") -> DataFrame:
    """Annual series of one measure per state, dated 1 January."""
    rows = clean.filter((F.col("geo_level") == geo_level) & (F.col("program") == program)
                        & (F.col("data_item") == item))
    return rows.select("state", F.make_date("year", F.lit(1), F.lit(1)).alias("time"),
                       "value")
