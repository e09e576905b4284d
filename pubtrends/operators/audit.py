"""Checks of the crawl and the catalogue against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import parse_post_time, site_slug
from pubtrends.operators.clean import post_time, reject_reason
from pubtrends.operators.sizing import broadcast_if_small
from pubtrends.schemas import RAW_POST_COLUMNS


def blog_host(url: str, config: SiteConfig = DEFAULT) -> Column:
    """The host in a URL, lower-cased; null unless it belongs to the blog network.

    Taken after the last ``://``, so archive links give the blog they wrap.
    """
    host = F.lower(F.regexp_extract(url, r"(?s)^.*://([^/?#]*)", 1))
    return F.when(host.endswith(config.host_suffix.lower()), host)


def blog_registry(directory: DataFrame, archive: DataFrame, lapsed: DataFrame, posts: DataFrame, catalog: DataFrame,
                  config: SiteConfig = DEFAULT) -> DataFrame:
    """Where each blog host is known: live, archived, lapsed, n_posts, n_unmatched_posts.

    Scheme, case and a trailing slash do not tell hosts apart.  Unmatched posts
    are those whose ``blog_url`` no catalogue row has exactly, which reports by
    department therefore miss.  Posts are counted by URL before they meet the
    catalogue, and one aggregation brings all sources together.
    """
    per_url = posts.groupBy("blog_url").agg(F.count(F.lit(1)).alias("n"))
    known = catalog.select("blog_url", F.lit(True).alias("_known")).where("blog_url is not null").distinct()
    per_url = per_url.join(known, "blog_url", "left")

    def found(df: DataFrame, url: str, source: str) -> DataFrame:
        return df.select(blog_host(url, config).alias("host"), F.lit(source).alias("source"),
                         *[F.lit(0).cast("long").alias(c) for c in ("n", "unmatched")])

    counted = per_url.select(blog_host("blog_url", config).alias("host"), F.lit("posts").alias("source"), "n",
                             F.when(F.col("_known").isNull(), F.col("n")).otherwise(0).alias("unmatched"))
    sources = [found(directory, "blog_url", "live"), found(archive, "href", "archived"), found(lapsed, "blog_url", "lapsed"), counted]
    rows = reduce(DataFrame.unionByName, sources).where("host is not null")
    return rows.groupBy("host").agg(
        *[F.max(F.col("source") == c).alias(c) for c in ("live", "archived", "lapsed")],
        F.sum("n").alias("n_posts"), F.sum("unmatched").alias("n_unmatched_posts"))


def checked_entries(entries: DataFrame, fixes: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Each distinct entry of each crawled blog, without its texts, with what is wrong with it.

    Columns: blog_key, post_url, rows (that repeat it), rejected, no_time,
    unreadable_time, undated (after corrections) and other_blog.
    """
    once = entries.groupBy("blog_key", *RAW_POST_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    fixed = fixes.where("post_url is not null").groupBy("post_url").agg(F.max("post_datetime").alias("_time"), F.lit(True).alias("_fixed"))
    timed = once.join(broadcast_if_small(fixed, config.broadcast_rows), "post_url", "left")
    kept, raw, slug = reject_reason("post_url", config).isNull(), F.col("post_datetime"), site_slug("post_url")
    time = F.when(F.col("_fixed"), F.col("_time")).otherwise(post_time(config=config))
    return timed.select(
        "blog_key", "post_url", "rows", (~kept).alias("rejected"), (kept & raw.isNull()).alias("no_time"),
        (kept & raw.isNotNull() & parse_post_time("post_datetime").isNull()).alias("unreadable_time"),
        (kept & time.isNull()).alias("undated"), (kept & (slug.isNull() | ~slug.eqNullSafe(F.col("blog_key")))).alias("other_blog"))


def crawl_audit(checked: DataFrame) -> DataFrame:
    """Per crawled blog, from :func:`checked_entries`: rows, distinct entries and how many have each fault."""
    return checked.groupBy("blog_key").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_entries"),
        *[F.count_if(c).alias(f"n_{c}") for c in ("rejected", "no_time", "unreadable_time", "undated", "other_blog")])


def posts_to_correct(checked: DataFrame) -> DataFrame:
    """URLs of posts without any usable time, each once."""
    return checked.where("undated").select("post_url").distinct()
