"""The edit history of posts across crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.operators.clean import reject_reason

CONTENT = ["post_datetime", "post_title", "post_blurb"]


def post_revisions(entries: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """One row per unbroken run of equal content of a post URL, in order of crawl time.

    Content is the raw time, title and blurb together, null equal to null.
    Content that comes back after an edit is a new revision.  Rows crawled at
    the same time are ordered by title, blurb and raw time.  Entries with a
    null or malformed URL have no history.

    All steps need the rows of a URL together, so entries are shuffled once.
    """
    taken = entries.where(reject_reason("post_url", config).isNull()).select("post_url", *CONTENT, "crawled_at")
    order = Window.partitionBy("post_url").orderBy("crawled_at", "post_title", "post_blurb", "post_datetime")
    content = F.struct(*CONTENT)
    # Rows before the first have no content struct at all, which equals none.
    changed = ~content.eqNullSafe(F.lag(content).over(order))
    runs = taken.withColumn("_new", changed.cast("long")).withColumn("revision", F.sum("_new").over(order))
    seen = runs.groupBy("post_url", "revision").agg(
        *[F.first(c).alias(c) for c in CONTENT],
        F.min("crawled_at").alias("first_seen"), F.max("crawled_at").alias("last_seen"), F.count(F.lit(1)).alias("n_seen"))
    last = F.max("revision").over(Window.partitionBy("post_url"))
    return seen.select("post_url", "revision", *CONTENT, "first_seen", "last_seen", "n_seen", (F.col("revision") == last).alias("current"))
