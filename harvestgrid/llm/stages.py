"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from harvestgrid.session import workspace


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, reachable by every executor."""
    return f"{workspace(spark)}/{job}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    This cuts the lineage: later steps read finished files, so a lost
    executor never repeats the work before this point, and a result that
    several steps use is computed once.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
