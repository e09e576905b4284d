"""The whole job: extract, reconcile, clean, export and report.

Stages are written once and read back, so each report starts from the
cleaned posts and post-department snapshots instead of recomputing the
deduplication, and a lost executor recomputes from the snapshot rather than
from the raw tables.  Layout under ``out``::

    crawl/blogs_raw, crawl/discontinued_blogs, crawl/bad_pagers, crawl/shards
    reconcile/unarchived_blogs, reconcile/discontinued_urls
    quarantine/rejected_entries
    snapshots/posts, snapshots/blogs, snapshots/post_departments
    exports/posts_tsv, exports/blogs_tsv
    reports/<report name>
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import site_slug
from pubtrends.operators import catalog as cat
from pubtrends.operators import clean
from pubtrends.plans import crawl
from pubtrends.operators.sizing import remembered_sizes
from pubtrends.plans import reports as rep
from pubtrends.session import prepare
from pubtrends.sources import shards, tsv
from pubtrends.sources.snapshot import table_snapshot, write_snapshot
from pubtrends.sources.tables import Tables

log = logging.getLogger("pubtrends")


def _reports(posts: DataFrame, catalog: DataFrame, pairs: DataFrame, config: SiteConfig) -> dict:
    """Builders of every report, each a function of no arguments."""
    linked = cat.posts_with_blogs(posts, catalog, config)
    focused = cat.focus_blog_posts(posts, catalog, config)
    depts = cat.catalog_department_slugs(catalog)
    return {
        "post_date_range": lambda: rep.post_date_range(posts),
        "blogs_by_department": lambda: rep.blogs_by_department(catalog),
        "posts_by_department": lambda: rep.posts_by_department(linked),
        "posts_by_blog": lambda: rep.posts_by_blog(posts),
        "unmatched_post_blogs": lambda: cat.unmatched_post_blogs(posts, catalog, config),
        "department_orders": lambda: rep.department_axis_orders(pairs, depts),
        "timeline_by_name": lambda: rep.timeline_by_name(pairs, config, depts),
        "timeline_by_volume": lambda: rep.timeline_by_volume(pairs, config, depts),
        "timeline_by_first_post": lambda: rep.timeline_by_first_post(pairs, config, depts),
        "timeline_by_last_post": lambda: rep.timeline_by_last_post(pairs, config, depts),
        "weekly_posts": lambda: rep.weekly_posts(posts, config),
        "weekly_focus_vs_other": lambda: rep.weekly_focus_vs_other(pairs, posts, config),
        "weekly_focus": lambda: rep.weekly_focus(pairs, posts, config),
        "monthly_posts": lambda: rep.monthly_posts(posts, config),
        "monthly_focus": lambda: rep.monthly_focus(pairs, posts, config),
        "monthly_focus_share": lambda: rep.monthly_focus_share(pairs, posts, config),
        "monthly_department_panel": lambda: rep.monthly_department_panel(pairs, posts, config),
        "weekly_department_panel": lambda: rep.weekly_department_panel(pairs, posts, config),
        "department_turnover": lambda: rep.department_turnover(pairs, posts, config),
        "blog_turnover": lambda: rep.blog_turnover(posts, config),
        "monthly_top_blogs": lambda: rep.monthly_top_blogs(linked, posts, config),
        "monthly_top_departments": lambda: rep.monthly_top_departments(pairs, posts, config),
        "annual_top_departments": lambda: rep.annual_top_departments(pairs, config, depts),
        "monthly_active_departments": lambda: rep.monthly_active_departments(pairs, posts, config),
        "monthly_active_blogs": lambda: rep.monthly_active_blogs(posts, config),
        "weekly_active_departments": lambda: rep.weekly_active_departments(pairs, posts, config),
        "weekly_active_blogs": lambda: rep.weekly_active_blogs(posts, config),
        "posts_per_active_department": lambda: rep.posts_per_active_department(pairs, posts, config),
        "posts_per_active_blog": lambda: rep.posts_per_active_blog(posts, config),
        "monthly_active_focus_blogs": lambda: rep.monthly_active_focus_blogs(focused, posts, config),
        "posts_per_active_focus_blog": lambda: rep.posts_per_active_focus_blog(focused, posts, config),
        "weekly_posts_trend": lambda: rep.weekly_posts_trend(posts, config),
        "weekly_focus_vs_other_trend": lambda: rep.weekly_focus_vs_other_trend(pairs, posts, config),
        "weekly_focus_trend": lambda: rep.weekly_focus_trend(pairs, posts, config),
    }


def _written_rows(spark: SparkSession, stage: str, name: str, path: str) -> int:
    """Rows in a written output; Parquet answers from file footers."""
    if stage == "exports":
        return tsv.read_tsv(spark, path, spark.read.options(**tsv.READ_OPTIONS).csv(path).schema).count()
    if name == "shards":
        return shards.shard_scan(spark, path).count()
    return spark.read.parquet(path).count()


@remembered_sizes()
def full_refresh(spark: SparkSession, folder: str, out: str, config: SiteConfig = DEFAULT,
                 concurrency: int = 4) -> DataFrame:
    """Run every stage over the tables in ``folder``, writing under ``out``.

    ``concurrency`` is the number of reports written at the same time.

    Returns one row per written output: ``(stage, name, path, rows)``.
    """
    prepare(spark)
    t = Tables(spark, folder)
    written: list[tuple[str, str, str]] = []

    def counted(df: DataFrame, stage: str, name: str, path: str) -> DataFrame:
        written.append((stage, name, path))
        return df

    def put(stage: str, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out, stage, name)
        table_snapshot(counted(df, stage, name, path), path)
        return spark.read.schema(df.schema).parquet(path)

    # Extraction from the stored crawl.
    pages = t.crawl_pages
    directory = put("crawl", "blogs_raw", crawl.crawl_blog_directory(pages, config))
    gone = crawl.crawl_discontinued_urls(pages, directory, config)
    put("crawl", "discontinued_blogs", crawl.discontinued_blog_meta(pages, gone, config))
    entries, counts = crawl.crawl_post_listings(pages, config, directory)
    put("crawl", "bad_pagers", counts.where(F.col("bad_pager")))
    shard_root = os.path.join(out, "crawl", "shards")
    shards.write_shards(counted(entries, "crawl", "shards", shard_root), shard_root,
                        counts.select(site_slug("blog_url").alias("blog_key")))

    # Reconciliation of the live directory with the archive index.
    archived = cat.archive_blog_urls(t.archive_links, config)
    put("reconcile", "unarchived_blogs", cat.unarchived_blogs(t.directory_entries, archived, config))
    put("reconcile", "discontinued_urls", cat.discontinued_urls(archived, t.directory_entries, config))

    # Cleaning, with rejected entries quarantined.
    flagged = put("staging", "flagged_entries",
                  clean.flag_bad_urls(clean.dedup_listing_entries(t.post_entries), config))
    put("quarantine", "rejected_entries", flagged.where(F.col("reason").isNotNull()))
    kept = clean.with_blog_keys(flagged.where(F.col("reason").isNull()), config).select(
        "post_url", clean.post_time(config=config).alias("post_datetime"),
        "post_title", "post_blurb", "blog_url", "blog_name",
    )
    posts = put("snapshots", "posts", clean.apply_time_fixes(kept, t.time_fixes, config).drop("fixed"))
    catalog = put("snapshots", "blogs", cat.build_blog_catalog(t.directory_entries, t.lapsed_blogs))
    pairs = put("snapshots", "post_departments", cat.post_departments(posts, catalog, config))

    # Exports.
    for name, df in (("posts_tsv", posts), ("blogs_tsv", tsv.blogs_export_rows(catalog))):
        path = os.path.join(out, "exports", name)
        tsv.write_tsv(counted(df, "exports", name, path), path)

    # Reports: independent once the snapshots exist, so several are written
    # at a time; each is small next to the cluster, and concurrent jobs
    # share its cores.
    def write_report(item):
        name, build = item
        path = os.path.join(out, "reports", name)
        write_snapshot(build(), path)
        return ("reports", name, path)

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        written.extend(pool.map(write_report, _reports(posts, catalog, pairs, config).items()))
        counts = list(pool.map(lambda w: _written_rows(spark, *w), written))

    rows = []
    for (stage, name, path), n in zip(written, counts):
        rows.append((stage, name, path, n))
        log.info("full_refresh wrote %s/%s: %d rows", stage, name, n)
    return spark.createDataFrame(rows, "stage string, name string, path string, rows long")
