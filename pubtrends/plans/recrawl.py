"""Bringing stored post entries up to date with a later crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import site_slug
from pubtrends.operators.clean import reject_reason
from pubtrends.operators.sizing import broadcast_if_small
from pubtrends.plans.crawl import absolute_links, post_listing

_PAGE = r"(?s)^(.*)/page/([0-9]+)\z"


def recrawled_entries(pages: DataFrame) -> DataFrame:
    """The entries on stored listing pages in the columns of post entries, links absolute, ``crawled_at`` the page's fetch time."""
    # The fetch time travels before the URL, so pages need no second look.
    timed = pages.withColumn("url", F.concat(F.coalesce(F.unix_micros("fetched_at").cast("string"), F.lit("")), F.lit(" "), "url"))
    found = post_listing(timed).withColumns({
        "page_url": F.regexp_replace("url", "^[-0-9]* ", ""), "fetched": F.nullif(F.regexp_extract("url", "^([-0-9]*) ", 1), F.lit(""))})
    listed = absolute_links(found.withColumn("blog_page", F.col("page_url")))
    return listed.select(
        site_slug("blog_page").alias("blog_key"), F.regexp_extract("blog_page", _PAGE, 2).try_cast("int").alias("page_no"),
        "post_url", "post_datetime", "post_title", "post_blurb", F.timestamp_micros(F.col("fetched").cast("long")).alias("crawled_at"))


def apply_recrawl(entries: DataFrame, recrawled: DataFrame, pages: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """What a later crawl changed, per post: post_url, change, and the post's current raw time, title and blurb.

    ``change`` is new, edited or same for posts on the recrawled ``pages``.
    Other posts of these blogs are removed if all pages of the blog could be
    read, else unseen.  A post's current row is its last one by crawl time, so
    one aggregation compares both states and no history is sorted.
    """
    row = F.struct("crawled_at", "post_title", "post_blurb", "post_datetime")
    both = entries.select("post_url", row.alias("row"), F.lit(False).alias("again")).unionByName(
        recrawled.select("post_url", row.alias("row"), F.lit(True).alias("again")))
    # Posts lie below their blog's address, which is a bare host.
    site = F.regexp_extract("post_url", r"(?s)^([^/]*//[^/]*)/", 1)
    blogs = pages.select(F.regexp_extract("url", _PAGE, 1).alias("site"), ((F.col("status") == 200) & F.col("html").isNotNull()).alias("ok"))
    blogs = blogs.where("site != ''").groupBy("site").agg(F.every(F.coalesce("ok", F.lit(False))).alias("complete"))
    states = both.where(reject_reason("post_url", config).isNull()).groupBy("post_url").agg(
        F.max(F.when(~F.col("again"), F.col("row"))).alias("before"), F.max("row").alias("after"), F.max("again").alias("again"))
    known = states.withColumn("site", site).join(broadcast_if_small(blogs, config.broadcast_rows), "site", "left")
    content = lambda state: F.struct(*[f"{state}.{c}" for c in ("post_datetime", "post_title", "post_blurb")])
    change = (
        F.when(F.col("again") & F.col("before").isNull(), "new")
        .when(F.col("again"), F.when(content("before").eqNullSafe(content("after")), "same").otherwise("edited"))
        .when(F.col("complete"), "removed").otherwise("unseen"))
    return known.where(F.col("again") | F.col("complete").isNotNull()).select("post_url", change.alias("change"), content("after").alias("a")).select("post_url", "change", "a.*")
