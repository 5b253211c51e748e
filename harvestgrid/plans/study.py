"""The climate-yield study as a chain of resumable stage tables.

    survey --clean--> yield series --span of grid years--> detrended yields --+
    grid --growing season--> annual cube --detrend--> detrended cube          |
    regions --scanline--> cell membership --zonal mean--> region climate -----+--> panel

Each arrow's result is written under one run folder (named by a fingerprint
of the four input tables and the parameters) and read back, so a stopped
run resumes from the last finished stage and every later stage starts from
a short lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.functions.parsing import name_key
from harvestgrid.operators import grid, panel, series, survey, zones
from harvestgrid.sources.store import StageStore
from harvestgrid.sources.tables import StudyTables

DEFAULT_ITEM = "SOYBEANS - YIELD, MEASURED IN BU / ACRE"
TABLES = ["crop_survey", "indicator_values", "indicator_catalog", "region_bounds"]


class ClimateYieldStudy:
    """Stages of the study over one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                 holdout: int = 5):
        self.spark = spark
        self.tables = StudyTables(spark, root)
        self.item = item
        self.holdout = holdout
        self.store = StageStore(spark, "climate_yield",
                                [self.tables.path(t) for t in TABLES],
                                {"item": item, "holdout": holdout})

    # -- survey side -------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        raw = self.tables.survey()
        return self.store.stage("survey_clean", lambda: survey.clean_survey(raw), delivered=raw)

    @cached_property
    def yields(self) -> DataFrame:
        return survey.yield_series(self.clean, self.item)

    # -- grid side ---------------------------------------------------------
    @cached_property
    def annual(self) -> DataFrame:
        values = self.tables.indicators()
        return self.store.stage("annual_cube", lambda: grid.growing_season_annual(
            values, self.tables.catalog()), delivered=values)

    @cached_property
    def detrended(self) -> DataFrame:
        return self.store.stage("detrended_cube", lambda: grid.detrend_cells(self.annual))

    @cached_property
    def regions(self) -> DataFrame:
        return zones.mainland_regions(self.tables.regions())

    @cached_property
    def membership(self) -> DataFrame:
        return self.store.stage("cell_membership", lambda: zones.cell_membership(
            self.regions, zones.grid_cells(self.tables.indicators())))

    @cached_property
    def region_climate(self) -> DataFrame:
        return self.store.stage("region_climate", lambda: zones.zonal_mean(
            self.detrended, self.membership, self.regions))

    # -- target ------------------------------------------------------------
    @cached_property
    def grid_years(self) -> tuple[int | None, int | None]:
        row = self.annual.agg(F.min(F.year("time")).alias("lo"),
                              F.max(F.year("time")).alias("hi")).first()
        return row["lo"], row["hi"]

    @cached_property
    def yields_detrended(self) -> DataFrame:
        lo, hi = self.grid_years

        def build():
            kept = series.restrict_years(self.yields, "time", lo, hi)
            return series.detrend_series(kept, ["state"], "time").select(
                "state", "time", "value", "trend", "detrended")
        return self.store.stage("yield_detrended", build)

    # -- panel -------------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        def build():
            wide = (self.region_climate.filter(F.col("variable").isin(panel.STUDY_INDICATORS))
                    .groupBy("geoid", "name", "time")
                    .pivot("variable", panel.STUDY_INDICATORS).agg(F.first("mean_value")))
            y = self.yields_detrended.select("state", "time", F.col("detrended").alias("yield"))
            j = wide.join(y, (name_key(wide["name"]) == name_key(y["state"]))
                          & (wide["time"] == y["time"]))
            return j.select("state", wide["time"].alias("time"),
                            *[F.col(f"`{c}`").cast("double").alias(c)
                              for c in panel.STUDY_INDICATORS], "yield")
        return self.store.stage("panel", build)

    @cached_property
    def split(self) -> DataFrame:
        return panel.holdout_split(self.panel, ["state"], "time", self.holdout)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")

    @cached_property
    def levels(self) -> list[str]:
        return panel.one_hot_levels(self.train, "state")

    def folds(self, k: int = 3) -> DataFrame:
        return panel.time_folds(self.train, "time", k)
