"""Incremental cleaning of listing entries and monthly counts, as crawls land.

New crawl files arrive in a folder of Parquet files (``post_entries``
schema) in any order; entries may arrive late by years.  Both jobs keep
exactly-once results across stops and restarts through their checkpoint
folders, and both process what is available and stop (``availableNow``), so
they can run on a schedule or continuously.

* :func:`start_clean_posts` deduplicates raw entries across all batches with
  streaming state keyed by a SHA-256 of the four raw text columns (no
  watermark: a repeat can come at any time, so the state keeps one small
  key per distinct entry, spread over the executors), after dropping
  repeats inside each input partition so that many copies of one entry do
  not all reach one task; it cleans them as the batch job does, joins the
  static corrections table, and appends new posts to a Parquet table.
* :func:`start_monthly_posts` counts dated cleaned posts per month and upserts
  the changed months into a table partitioned by month: each micro-batch
  rewrites only the months whose counts changed, so a late entry updates its
  old month and a replayed batch rewrites the same months again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import floor_month
from pubtrends.operators import clean
from pubtrends.schemas import POST_ENTRIES, RAW_POST_COLUMNS

#: Files that one micro-batch takes, so that a stop repeats little of a long backlog.
FILES_PER_BATCH = 1000

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk unless the session chose a store.

    The deduplication state holds one key per distinct entry ever seen;
    the default store keeps all of it in executor memory, RocksDB keeps it
    on local disk with only hot blocks cached, and with changelog
    checkpointing each micro-batch uploads only the changed keys.  The
    store of an existing checkpoint is fixed when it is created, so this
    applies to new checkpoint folders.
    """
    if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_entries_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The crawl folder as a stream of raw post entries with the declared schema."""
    return spark.readStream.schema(POST_ENTRIES).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def entry_key(columns=RAW_POST_COLUMNS):
    """SHA-256 of an entry's four raw columns in JSON form (nulls and '' kept apart).

    The digest is kept as 32 raw bytes, not 64 hex characters: the streaming
    deduplication holds this key per entry in its state instead of the full
    texts.  The chance that two different entries share a key is negligible
    (2^-256 per pair).
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def _first_copies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Whether each entry key is the first of its kind within one input partition."""
    seen = set()
    for keys in batches:
        first = ~keys.duplicated() & ~keys.isin(seen)
        seen.update(keys[first])
        yield first


def drop_local_copies(keyed: DataFrame) -> DataFrame:
    """Drop repeats of an entry key inside each input partition, before any shuffle.

    The stateful deduplication of a stream shuffles every row to the task
    that owns its key and has no partial step, so copies of one entry would
    all land on one task.  This stateless step keeps at most one copy per
    input partition, as the partial aggregate of a batch ``distinct`` does;
    its memory is one key per distinct entry of the partition.  Only the key
    goes through Python; titles and blurbs stay in the JVM.
    """
    from pubtrends.session import ship_package

    ship_package(keyed.sparkSession)
    is_first = F.pandas_udf(_first_copies, "boolean").asNondeterministic()
    return keyed.withColumn("_is_first", is_first("_entry_key")).where("_is_first").drop("_is_first")


def cleaned_stream(entries: DataFrame, fixes: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct (across the whole stream), cleaned and corrected posts."""
    keyed = drop_local_copies(entries.select(*RAW_POST_COLUMNS).withColumn("_entry_key", entry_key()))
    distinct = keyed.dropDuplicates(["_entry_key"]).drop("_entry_key")
    kept = clean.with_blog_keys(distinct.where(clean.reject_reason("post_url", config).isNull()), config)
    unfixed = kept.select(
        "post_url", clean.post_time(config=config).alias("post_datetime"),
        "post_title", "post_blurb", "blog_url", "blog_name",
    )
    return clean.apply_time_fixes(unfixed, fixes, config).drop("fixed")


def start_clean_posts(spark: SparkSession, source: str, fixes: DataFrame, sink: str, checkpoint: str,
                      config: SiteConfig = DEFAULT, files_per_batch: int = FILES_PER_BATCH):
    """Start the cleaning stream; it appends new posts to ``sink`` and stops when caught up."""
    use_disk_state(spark)
    posts = cleaned_stream(read_entries_stream(spark, source, files_per_batch), fixes, config)
    return (
        posts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def _upsert_months(sink: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("month_key", F.date_format("month", "yyyy-MM"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_key")
            .parquet(sink)
        )

    return upsert


def start_monthly_posts(spark: SparkSession, source: str, fixes: DataFrame, sink: str, checkpoint: str,
                        config: SiteConfig = DEFAULT, files_per_batch: int = FILES_PER_BATCH):
    """Start the monthly-count stream; it upserts changed months into ``sink``."""
    use_disk_state(spark)
    posts = cleaned_stream(read_entries_stream(spark, source, files_per_batch), fixes, config)
    counts = (
        posts.where(F.col("post_datetime").isNotNull())
        .groupBy(floor_month("post_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_months(sink))
        .trigger(availableNow=True)
        .start()
    )


def read_monthly_posts(spark: SparkSession, sink: str) -> DataFrame:
    """The month table kept by :func:`start_monthly_posts`."""
    return spark.read.schema("month timestamp, n long, month_key string").parquet(sink).select("month", "n")


def table_glob(path: str) -> str:
    """A glob naming exactly one table path, file or folder, for the file stream source."""
    head, tail = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{tail[:-1]}[{tail[-1]}]"
