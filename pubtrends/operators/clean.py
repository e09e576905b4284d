"""From raw listing entries to distinct, dated, keyed posts.

Order of work (each step sees the previous one's output):

1. exact deduplication over the four raw text columns, before any cleaning,
   so a URL whose title was edited later stays as two rows;
2. rejection of null post URLs and of URLs containing the malformed-path
   marker (anywhere, so ``2016/06`` is not rejected but ``/201/06/`` is);
3. blog URL and slug read from the post URL;
4. the time: the raw attribute parsed as ISO 8601 when present (an
   unparseable value stays null, with no fallback), else the date in the URL;
5. hand-kept corrections, which replace the time of their post whatever it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import parse_post_time, site_root, site_slug, url_date
from pubtrends.operators.sizing import broadcast_if_small
from pubtrends.schemas import RAW_POST_COLUMNS


def dedup_listing_entries(entries: DataFrame) -> DataFrame:
    """One row per distinct (post_url, post_datetime, post_title, post_blurb), nulls equal."""
    return entries.select(*RAW_POST_COLUMNS).distinct()


def reject_reason(post_url, config: SiteConfig = DEFAULT):
    """'null_url', 'bad_path' or null (kept)."""
    c = F.col(post_url) if isinstance(post_url, str) else post_url
    return (
        F.when(c.isNull(), F.lit("null_url"))
        .when(F.instr(c, config.bad_url_marker) > 0, F.lit("bad_path"))
    )


def flag_bad_urls(distinct_entries: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Adds ``reason``: why an entry is quarantined, null when it is kept."""
    return distinct_entries.withColumn("reason", reject_reason("post_url", config))


def with_blog_keys(df: DataFrame, config: SiteConfig = DEFAULT, url: str = "post_url") -> DataFrame:
    """Adds ``blog_url`` (prefix up to the last host suffix) and ``blog_name`` (host slug)."""
    return df.withColumn("blog_url", site_root(url, config.host_suffix)).withColumn(
        "blog_name", site_slug(url)
    )


def post_time(raw: str = "post_datetime", url: str = "post_url", config: SiteConfig = DEFAULT):
    """The parsed raw time, or the URL's date only when the raw value is missing."""
    return F.when(F.col(raw).isNull(), url_date(url, config.host_suffix)).otherwise(parse_post_time(raw))


def clean_posts_unfixed(entries: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Steps 1 to 4: distinct kept entries with typed time and blog keys."""
    kept = dedup_listing_entries(entries).where(reject_reason("post_url", config).isNull())
    return with_blog_keys(kept, config).select(
        "post_url",
        post_time(config=config).alias("post_datetime"),
        "post_title",
        "post_blurb",
        "blog_url",
        "blog_name",
    )


def apply_time_fixes(posts: DataFrame, fixes: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Replace the time of every post whose URL has a correction; adds ``fixed``.

    The corrections table is small and keyed by post URL, so it is broadcast
    after a size check; posts are never shuffled for this step.
    """
    right = fixes.select(
        F.col("post_url").alias("_fix_url"),
        F.col("post_datetime").alias("_fix_time"),
        F.lit(True).alias("_fix_hit"),
    )
    right = broadcast_if_small(right, config.broadcast_rows)
    joined = posts.join(right, posts["post_url"] == right["_fix_url"], "left")
    fixed = F.coalesce(F.col("_fix_hit"), F.lit(False))
    cols = [
        F.when(fixed, F.col("_fix_time")).otherwise(F.col("post_datetime")).alias("post_datetime")
        if c == "post_datetime" else F.col(c)
        for c in posts.columns
    ]
    return joined.select(*cols, fixed.alias("fixed"))


def post_times(entries: DataFrame, fixes: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """The times of all kept entries, repeats included, after corrections.

    Enough for ranges and calendars, which repeats cannot change; no text is
    read and no post is shuffled.
    """
    kept = entries.select("post_url", "post_datetime").where(reject_reason("post_url", config).isNull())
    timed = kept.select("post_url", post_time(config=config).alias("post_datetime"))
    return apply_time_fixes(timed, fixes, config).select("post_datetime")


def posts_with_find_time(entries: DataFrame, fixes: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """The time of every cleaned post with ``found_at``, when a crawl first saw its entry."""
    once = entries.groupBy(*RAW_POST_COLUMNS).agg(F.min("crawled_at").alias("found_at")).where(reject_reason("post_url", config).isNull())
    timed = once.select("post_url", post_time(config=config).alias("post_datetime"), "found_at")
    return apply_time_fixes(timed, fixes, config).select("post_datetime", "found_at")


def clean_posts(entries: DataFrame, fixes: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Raw post entries to cleaned posts: all five steps."""
    return apply_time_fixes(clean_posts_unfixed(entries, config), fixes, config).drop("fixed")
