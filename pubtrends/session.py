"""Session settings and the shared work folder.

All time arithmetic in the library is in UTC, so :func:`prepare` pins the
session time zone.  Folders for snapshots, quarantine, shards and streaming
checkpoints live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a folder of our own is set only when the session
has none, as in local runs and tests.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the library relies on; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Thousands of shard folders are listed by so many tasks, not by one task each.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "200")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one only when unset in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_KEY} to a folder every executor can reach; "
                "a folder on one machine would not survive a lost executor"
            )
        configured = tempfile.mkdtemp(prefix="pubtrends-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job, under the shared folder."""
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "pubtrends-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several actions, so a lost
    executor recomputes from the checkpoint rather than from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Applications whose workers have the package.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    The extraction jobs run library code inside tasks.  The package is
    zipped in memory, written to the shared checkpoint folder through
    Hadoop's file system API and added with ``addPyFile``, which is what
    ``--py-files`` does at submit.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = os.path.join(run_folder(spark, "pyfiles"), "pubtrends.zip")
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
