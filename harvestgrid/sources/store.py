"""Writing and re-reading tables between stages.

A multi-stage job writes each stage as a Parquet table under one run folder
and reads it back, which cuts the lineage (a lost executor recomputes from
the last written stage, not from the raw scan) and lets a stopped run resume.
A run folder is named by a fingerprint of the input files, the parameters and
the package's source, so neither a changed input nor changed code reuses stale
stages.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from contextlib import nullcontext
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import harvestgrid
from harvestgrid.operators.grid import task_count
from harvestgrid.session import scan_tasks, workspace


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


@cache
def code_version() -> str:
    """Hash of the package's source, so that changed code rebuilds its stages."""
    package = Path(harvestgrid.__file__).parent
    digest = hashlib.sha1()
    for folder in ("functions", "operators", "plans", "sources"):
        for source in sorted((package / folder).glob("*.py")):
            digest.update(source.name.encode() + source.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """Hash of file names, sizes and modification times under ``paths``."""
    digest = hashlib.sha1(code_version().encode())
    for p in sorted(paths):
        fs, hpath = _fs(spark, p)
        digest.update(p.encode())
        if not fs.exists(hpath):
            digest.update(b"<missing>")
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
        digest.update("|".join(sorted(entries)).encode())
    digest.update(json.dumps(params or {}, sort_keys=True, default=str).encode())
    return digest.hexdigest()[:16]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``. The overwrite is static, which
    leaves a success marker with partitions too."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class StageStore:
    """Resumable stage tables under ``<workspace>/<job>/<fingerprint>``."""

    def __init__(self, spark: SparkSession, job: str, inputs: list[str],
                 params: dict | None = None, root: str | None = None):
        self.spark = spark
        base = (root or workspace(spark)).rstrip("/")
        self.folder = f"{base}/{job}/{input_fingerprint(spark, inputs, params)}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def stage(self, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None, delivered: DataFrame | None = None) -> DataFrame:
        """Return the stage table, building and writing it unless a finished
        copy (one with a success marker) is already there. If it is built from
        ``delivered``, these rows are read in portions of a bounded number."""
        target = self.path(name)
        if not self.done(name):
            with nullcontext() if delivered is None else scan_tasks(self.spark, task_count(delivered)):
                write_table(build(), target, partition_by)
        df = self.spark.read.parquet(target)
        if partition_by:
            df = df.select(*[c for c in df.columns if c not in partition_by],
                           *partition_by)
        return df
