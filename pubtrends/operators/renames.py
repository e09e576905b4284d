"""Present names of departments that were renamed, merged or closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pubtrends.session import cut_lineage

_LAST = (1 << 63) - 1


def present_names(changes: DataFrame) -> DataFrame:
    """The present name of every changed department: old_department, present.

    ``changes`` has each old_department once, with new_department and
    changed_at.  Names are followed until one has no successor.  Where names
    lead round in a circle, the latest change on it counts; of several at that
    time, the first new name in binary order.

    Every round doubles the number of changes that a row looks ahead, so a
    chain of n changes takes about log2(n) joins of this table with itself.
    """
    newest_first = F.coalesce(-F.unix_micros("changed_at"), F.lit(_LAST)).alias("age")
    ahead = changes.where("old_department is not null and new_department is not null").select(
        "old_department", F.col("new_department").alias("present"), F.struct(newest_first, F.col("new_department").alias("name")).alias("latest"))
    ahead, seen, before = cut_lineage(ahead), 1, None
    while True:
        beyond = ahead.select(F.col("old_department").alias("_from"), F.col("present").alias("_to"), F.col("latest").alias("_latest"))
        joined = ahead.join(beyond, F.col("present") == F.col("_from"), "left")
        unfinished = joined.where("_from is not null").count()
        # If looking twice as far finishes no more rows, the others lead round in circles of no more changes than there are such rows.
        if not unfinished or unfinished == before and unfinished <= seen:
            return joined.select("old_department", F.coalesce("_latest.name", "present").alias("present"))
        ahead = cut_lineage(joined.select(
            "old_department", F.coalesce("_to", "present").alias("present"), F.least("latest", F.coalesce("_latest", "latest")).alias("latest")))
        seen, before = 2 * seen, unfinished
