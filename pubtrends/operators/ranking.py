"""Top-n with ties and the axis orders of departments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n_with_ties(counts: DataFrame, n: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger ``n``) is at most ``k``.

    That is every row with ``n`` at least the k-th largest value.  The k-th
    value comes from a distributed top-k (each partition keeps its k largest,
    then one task merges at most k per partition) used as a scalar subquery,
    so nothing unbounded is gathered in one place.
    """
    kth = counts.orderBy(F.col(n).desc()).limit(k).agg(F.min(n)).scalar()
    return counts.where(F.col(n) >= kth)


SINGLE_TASK_ROWS = 100_000


def positions(keys: DataFrame, order: Sequence[Column], name: str,
              single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Adds a 1-based position without gaps, in the given total order.

    ``keys`` is an aggregated table with one row per category, so it is
    usually small: up to ``single_task_rows`` rows (checked) it is numbered
    by one window in one task.  Beyond that it is numbered in parallel:
    range-partitioned by the order, numbered within each partition, and
    shifted by the row counts of the partitions before it.  The partition
    numbers are written to the checkpoint folder first, so a recomputed task
    sees the same partitions.
    """
    return positions_by(keys, {name: order}, single_task_rows)


def positions_by(keys: DataFrame, orders: dict[str, Sequence[Column]],
                 single_task_rows: int = SINGLE_TASK_ROWS, small: bool | None = None) -> DataFrame:
    """Adds one position column per named order, after a single size check.

    ``small`` may carry the result of a check already made on a table that
    has at least as many rows as ``keys``.
    """
    from pubtrends.operators.sizing import is_small

    if small is None:
        small = is_small(keys, single_task_rows)
    out = keys
    for name, order in orders.items():
        if small:
            out = out.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
        else:
            out = _positions_in_parallel(out, order, name)
    return out


def _positions_in_parallel(keys: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    from pubtrends.session import cut_lineage

    spark = keys.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(keys.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # One row per partition: a bounded table, so one window and a broadcast are safe.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset")


def department_stats(pairs: DataFrame, key: str = "department", time: str = "post_datetime") -> DataFrame:
    """Per department (null a group): rows, first and last post time."""
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(time).alias("first_post"), F.max(time).alias("last_post")
    )


def department_orders(pairs: DataFrame, key: str = "department", time: str = "post_datetime",
                      single_task_rows: int = SINGLE_TASK_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Four axis orders of the non-null departments, ties in binary string order.

    The size check is made on ``bound`` when given (the catalogue's
    department slugs, which bound the per-department table without a pass
    over the posts), else on the per-department table with the null group
    included, the same table the timelines join back.
    """
    from pubtrends.operators.sizing import is_small

    all_stats = department_stats(pairs.where(F.col(time).isNotNull()), key, time)
    small = is_small(bound if bound is not None else all_stats, single_task_rows)
    stats = all_stats.where(F.col(key).isNotNull())
    k = F.col(key)
    out = positions_by(stats, {
        "by_name": [k.asc()],
        "by_volume": [F.col("n").desc(), k.asc()],
        "by_first": [F.col("first_post").asc(), k.asc()],
        "by_last": [F.col("last_post").asc(), k.asc()],
    }, single_task_rows, small)
    return out.select(key, F.col("n").cast("long").alias("n"), "first_post", "last_post",
                      "by_name", "by_volume", "by_first", "by_last")
