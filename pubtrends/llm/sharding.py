"""Dealing documents into shards by extendible hashing.

A directory maps prefixes of a key's hash to shards.  It starts with one
shard; a shard over its byte limit is split on the next bit of the hash, and
only that one, until every shard fits.  Rows that come later go to the shard
that the directory names, so only shards that outgrow the limit change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pubtrends.llm.common import documents, stored

SHARD_BYTES = 64 << 20
#: Bits that one pass over the sizes looks ahead.
STEP = 12
HASH_BITS = 64


def hash_bits(key: Column) -> Column:
    """The key's hash as 64 binary digits."""
    return F.lpad(F.bin(F.xxhash64(key)), HASH_BITS, "0")


def directory(sizes: DataFrame, limit: int = SHARD_BYTES, step: int = STEP) -> DataFrame:
    """The shards for rows of ``bits`` and ``bytes``: prefix, depth, bytes and rows.

    Each pass adds up sizes at the next ``step`` depths of those prefixes
    that are still too large; a prefix is a shard if it fits and its parent
    does not.  Rows whose 64 bits are all alike cannot be split; they form
    one shard of full depth, which may exceed the limit.
    """
    spark = sizes.sparkSession
    done, depth, large = [], 0, None
    while True:
        last = min(depth + step, HASH_BITS)
        open_rows = sizes if large is None else sizes.withColumn("prefix", F.substring("bits", 1, depth)).join(large, "prefix", "left_semi").drop("prefix")
        fine = open_rows.groupBy(F.substring("bits", 1, last).alias("leaf")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        levels = fine.select("bytes", "rows", F.explode(F.transform(
            F.sequence(F.lit(depth), F.lit(last)), lambda d: F.struct(d.alias("depth"), F.substring(F.col("leaf"), F.lit(1), d).alias("prefix")))).alias("p"))
        tree = stored(levels.groupBy("p.depth", "p.prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")), "shard-sizes")
        fits = F.col("bytes") <= limit
        parents = tree.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        below = tree.where(F.col("depth") > depth).withColumn("parent", F.expr("substring(prefix, 1, depth - 1)"))
        shards = below.join(parents, ["depth", "parent"], "left_semi").where(fits | (F.col("depth") == HASH_BITS))
        root = tree.where((F.col("depth") == 0) & fits)
        done.append(shards.select("prefix", "depth", "bytes", "rows").unionByName(root.select("prefix", "depth", "bytes", "rows")))
        large = tree.where((F.col("depth") == last) & ~fits).select("prefix")
        if last == HASH_BITS or large.isEmpty():
            return stored(reduce(DataFrame.unionByName, done), "shard-directory") if done else spark.createDataFrame([], "prefix string")
        depth = last


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: tuple[str, ...] = ("doc_id", "text"), step: int = STEP) -> DataFrame:
    """Add ``shard`` (its hash prefix), ``shard_depth`` and ``row_bytes`` to ``docs``.

    Sizes are UTF-8 bytes of ``text``; null counts as nothing.  The hash
    covers id and text, so rows that share an id still spread; rows alike in
    both share a shard, and so does a single text larger than the limit,
    which ends alone.  An empty table gives an empty one.
    """
    bits = hash_bits(F.struct(*key))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    shards = directory(docs.select(bits.alias("bits"), size.alias("bytes")), limit, step)
    depths = [r["depth"] for r in shards.select("depth").distinct().collect()]  # 65 at most
    prefixes = F.array(*[F.substring("_bits", 1, d) for d in sorted(depths)]) if depths else F.array().cast("array<string>")
    # One directory entry is a prefix of each hash; trying the depths in use makes it an equality join.
    ids = docs.withColumn("_bits", bits).withColumn("row_bytes", size).withColumn("_try", F.explode(prefixes))
    found = shards.select(F.col("prefix").alias("_try"), F.col("depth").alias("shard_depth"))
    return ids.join(found, "_try").withColumnRenamed("_try", "shard").drop("_bits")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``, which must not exist."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard at most 64 MiB of text."""
    return assign_shards(documents(spark, folder)).select("doc_id", "shard", "shard_depth", "row_bytes")
