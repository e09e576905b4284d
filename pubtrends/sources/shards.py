"""Per-blog shards of raw post entries.

Every write adds a version: ``<root>/shards/version=<v>/blog_key=<key>/`` has
one folder for each blog of the batch, and ``<root>/keys/version=<v>/`` has one
small file that lists those blogs.  A blog's current shard is that of the
latest version that lists it, so a batch replaces exactly its own blogs, and
rerunning it replaces them again.  The list is written last and as a single
file: until it is there, readers see all old shards and none of the new ones,
wherever a write was stopped.

Shards that were replaced stay on disk; :func:`replaced_shards` names them.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from pubtrends.config import DEFAULT
from pubtrends.operators.sizing import broadcast_if_small
from pubtrends.schemas import POST_ENTRIES

SHARD_KEY = "blog_key"
_VERSION = T.StructField("version", T.LongType(), True)
_KEYS = T.StructType([T.StructField(SHARD_KEY, T.StringType(), True), _VERSION])


def _folder_key(key: str) -> Column:
    """A blog key as its folder's name tells it: null and the empty text share one folder."""
    return F.coalesce(F.col(key), F.lit(""))


def _version_folder(root: str, version: int) -> str:
    return os.path.join(root, "shards", f"version={version}")


def _shards(spark: SparkSession, root: str, versions: list[int], data_fields: list[T.StructField]) -> DataFrame:
    """The shards of some versions; only Parquet files are read, so stray files are ignored.

    Listing one folder for each blog takes long, so those of other versions are left alone.
    """
    schema = T.StructType([*data_fields, _VERSION, T.StructField(SHARD_KEY, T.StringType(), True)])
    reader = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").option("basePath", os.path.join(root, "shards"))
    return reader.parquet(*[_version_folder(root, v) for v in versions])


def write_shards(batch: DataFrame, root: str, crawled: DataFrame | None = None) -> None:
    """Replace the shards of the blog keys present in ``batch``.

    ``crawled`` names (in ``blog_key``) all blogs that were crawled, so that one
    without entries any more loses its old ones.  Writes to one ``root`` must
    follow one another.

    The rows are rebalanced by blog key before writing, so each shard is
    written by few tasks; adaptive execution splits a hot key's partition
    into several files instead of sending it all to one task.
    """
    spark, version = batch.sparkSession, time.time_ns()
    batch.hint("rebalance", SHARD_KEY).write.partitionBy(SHARD_KEY).parquet(_version_folder(root, version))
    keys = _shards(spark, root, [version], []).select(SHARD_KEY)
    if crawled is not None:
        keys = keys.unionByName(crawled.select(SHARD_KEY).where(F.col(SHARD_KEY).isNotNull()))
    listed = keys.distinct().repartition(1).withColumn("version", F.lit(version))
    listed.write.mode("append").partitionBy("version").parquet(os.path.join(root, "keys"))


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every shard, beside the latest one of its blog: _key, _version, _latest."""
    keys = spark.read.schema(_KEYS).parquet(os.path.join(root, "keys"))
    latest = F.max("version").over(Window.partitionBy("_key"))
    return keys.withColumn("_key", _folder_key(SHARD_KEY)).select("_key", F.col("version").alias("_version"), latest.alias("_latest"))


def shard_scan(spark: SparkSession, root: str, schema: T.StructType = POST_ENTRIES) -> DataFrame:
    """Read the current shards under ``root`` as one table with the declared schema.

    ``blog_key`` comes back from the folder names as a string.  The list of
    current shards is joined on the folder names, so replaced shards are not read.
    """
    current = _versions(spark, root).where("_version = _latest").drop("_latest")
    versions = [r["_version"] for r in current.select("_version").distinct().collect()]  # one for each write at most
    current = broadcast_if_small(current, DEFAULT.broadcast_rows)
    fields = [f for f in schema.fields if f.name != SHARD_KEY]
    rows = _shards(spark, root, versions, fields) if versions else spark.createDataFrame([], T.StructType([*fields, *_KEYS.fields]))
    rows = rows.join(current, (F.col("version") == F.col("_version")) & (_folder_key(SHARD_KEY) == F.col("_key")), "left_semi")
    return rows.select(*[F.col(f.name) for f in schema.fields])


def replaced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shards that later ones have replaced, oldest first: version, blog_key.  Nothing reads them any more."""
    old = _versions(spark, root).where("_version < _latest")
    return old.select(F.col("_version").alias("version"), F.nullif("_key", F.lit("")).alias(SHARD_KEY)).orderBy("version", SHARD_KEY)
