"""Keyed merge of survey publications into a latest-revision table.

The target is Parquet partitioned by ``year``. A merge reads only the target
partitions the update touches (partition pruning), reduces old and new rows
to the latest revision per record, stages the result, and then replaces
exactly those partitions (dynamic partition overwrite). Records are replaced
only by a later publication; a rerun of the same update changes nothing.

Both partitioned writes go through a rebalance on ``year``: without it every
task writes one file per year it holds (tasks x years small files), and a
year holding most of the rows could not be split. With it, adaptive
execution coalesces small years into few files and splits a hot year across
several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.operators.survey import latest_revisions
from harvestgrid.sources.store import _fs, path_exists

PARTITION = "year"


def merge_latest(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Merge ``updates`` (survey rows) into the table at ``target``."""
    cols = updates.columns
    if not path_exists(spark, f"{target}/_SUCCESS"):
        merged = latest_revisions(updates)
        # Static overwrite: the first load replaces whatever a failed run
        # left behind, and its commit writes the _SUCCESS marker checked
        # above (a dynamic partition overwrite, the session default, does not).
        (merged.hint("rebalance", PARTITION).write
         .mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(PARTITION).parquet(target))
        return spark.read.parquet(target).select(*cols)
    touched = [r[0] for r in updates.select(PARTITION).distinct().collect()]
    # A list never matches a missing year, which has a partition too.
    rule = F.col(PARTITION).isin([year for year in touched if year is not None])
    if None in touched:
        rule = rule | F.col(PARTITION).isNull()
    current = spark.read.parquet(target).filter(rule)
    merged = latest_revisions(current.select(*cols).unionByName(updates.select(*cols)))
    staging = f"{target.rstrip('/')}_staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).select(*cols).hint("rebalance", PARTITION).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(target))
    fs, hpath = _fs(spark, staging)
    fs.delete(hpath, True)
    return spark.read.parquet(target).select(*cols)
