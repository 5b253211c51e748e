"""Session construction and the shared folder for stage tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}
WORKSPACE_KEY = "harvestgrid.workspace"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "harvestgrid") -> SparkSession:
    """A session with the settings the library relies on.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized to the data (roughly input bytes / 128 MB); adaptive execution
    coalesces small partitions and splits skewed ones at runtime.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def workspace(spark: SparkSession) -> str:
    """The shared folder where jobs write stage and result tables.

    It is the session setting ``harvestgrid.workspace`` when given (a
    runtime setting, so one session can keep separate runs apart), else the
    session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
    points at shared storage. Only a local session without either gets a
    fresh temporary folder, made once per session.
    """
    folder = spark.conf.get(WORKSPACE_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = jdir.get() if jdir.isDefined() else None
    if folder:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(f"{folder.rstrip('/')}/checkpoints")
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running multi-stage jobs on a cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="harvestgrid-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key])
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return (jdir.get() if jdir.isDefined() else _LOCAL_DIRS[key]).rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` in the shared folder."""
    return f"{workspace(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def scan_tasks(spark: SparkSession, number: int) -> Iterator[None]:
    """Within it, files are read by at least ``number`` tasks, as far as their row
    groups allow. Spark cuts files by their packed bytes, so one task may else
    hold tens of millions of well packed rows when it sorts or shuffles them."""
    # Portions are never smaller than the second setting.
    wanted = {"spark.sql.files.minPartitionNum": str(number), "spark.sql.files.openCostInBytes": "64k"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (grouped maps and
    pandas UDFs unpickle functions by module reference). Zips the package
    once per SparkContext and distributes it with ``addPyFile``."""
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="harvestgrid-py-")
    target = os.path.join(out_dir, "harvestgrid.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
