"""Spark session defaults and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution with skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "riskloom", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the defaults above; used by tests and command-line runs, never by library jobs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Jobs report instants in UTC; set the session zone so shown and collected values agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session names none (local runs and tests) is a private folder created and
    registered, so that ``DataFrame.checkpoint()`` and written tables have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path below the checkpoint root for one run of ``job``; never reused or removed.

    Spark's writers create it on first write, on whatever file system the root lives.
    """
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def reuse(df):
    """Keep a small intermediate that several stages read (memory, spilling to disk).

    Computed once by the first action that needs it; blocks lost with an executor are recomputed from
    the plan, so no lineage is cut. For large intermediates use ``cut_lineage`` instead.
    """
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df):
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Later stages and task retries start from the written table instead of recomputing the plan, and
    the columnar copy keeps column pruning and compression (unlike an RDD checkpoint).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


# More jobs at a time would hold more cached rows than they save time.
JOBS_AT_A_TIME = 4


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> list:
    """Results of jobs that don't need each other, run at the same time so that cores which one leaves idle serve another."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPool(min(len(jobs), JOBS_AT_A_TIME)) as pool:
        return pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs], chunksize=1)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``riskloom`` importable by Python workers (once per Spark context) with ``addPyFile``.

    Jobs with Arrow-batched Python functions call this; on a cluster where the package is already
    installed on the executors it is harmless.
    """
    with _SHIPPING:
        if spark.sparkContext.applicationId not in _SHIPPED:
            _ship(spark)


def _ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # The archive is built where the driver runs; addPyFile then serves it to every executor.
        target = tempfile.mkdtemp(prefix="riskloom-pyfiles-")
    else:
        target = f"{root.removeprefix('file:')}/pyfiles/{uuid.uuid4().hex}"
        os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "riskloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
