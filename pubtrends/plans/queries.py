"""Ready-to-run queries: each takes a session and a folder of input tables.

Every function reads the tables it needs from ``folder`` (``<name>.parquet``)
and returns a DataFrame without running it, except where the query's job is
to write (quarantine, snapshots, exports, shards): those write under a fresh
run folder inside the cluster's shared checkpoint folder and return the rows
they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import parse_post_time as parse_time_col
from pubtrends.functions import site_slug, url_date as url_date_col
from pubtrends.operators import catalog as cat
from pubtrends.operators import audit, clean, revisions, words
from pubtrends.plans import reports as rep
from pubtrends.plans.stages import Stages
from pubtrends.session import run_folder
from pubtrends.sources import shards, tsv
from pubtrends.sources.snapshot import table_snapshot as snapshot_stage, write_snapshot
from pubtrends.sources.tables import Tables

# ---- cleaning ---------------------------------------------------------------------

def dedup_listing_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw listing entries over their four text columns."""
    return clean.dedup_listing_entries(Tables(spark, folder).post_entries)


def reject_bad_urls(spark: SparkSession, folder: str, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct raw entries with a reject reason; rejected rows go to a quarantine folder.

    The reason depends on the URL alone, a key of the deduplication, so the
    quarantine write filters before the distinct and shuffles only rejected
    rows; the full deduplication runs once, in the caller's action.
    """
    flagged = clean.flag_bad_urls(clean.dedup_listing_entries(Tables(spark, folder).post_entries), config)
    quarantine = os.path.join(run_folder(spark, "quarantine"), "rejected_entries")
    write_snapshot(flagged.where(F.col("reason").isNotNull()), quarantine)
    return flagged


def post_blog_keys(spark: SparkSession, folder: str, config: SiteConfig = DEFAULT) -> DataFrame:
    """Blog URL and host slug of every distinct non-null post URL."""
    urls = Tables(spark, folder).post_entries.where(F.col("post_url").isNotNull()).select("post_url").distinct()
    return clean.with_blog_keys(urls, config)


def url_date(spark: SparkSession, folder: str, config: SiteConfig = DEFAULT) -> DataFrame:
    """The date embedded in each distinct non-null post URL."""
    urls = Tables(spark, folder).post_entries.where(F.col("post_url").isNotNull()).select("post_url").distinct()
    return urls.select("post_url", url_date_col("post_url", config.host_suffix).alias("url_date"))


def parse_post_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null raw datetime attribute with its parsed UTC time."""
    raw = (
        Tables(spark, folder).post_entries.where(F.col("post_datetime").isNotNull())
        .select(F.col("post_datetime").alias("raw")).distinct()
    )
    return raw.select("raw", parse_time_col("raw").alias("parsed"))


def apply_time_fixes(spark: SparkSession, folder: str, config: SiteConfig = DEFAULT) -> DataFrame:
    """Cleaned posts before corrections, with corrections applied and flagged."""
    t = Tables(spark, folder)
    fixed = clean.apply_time_fixes(clean.clean_posts_unfixed(t.post_entries, config), t.time_fixes, config)
    return fixed.select("post_url", "post_datetime", "fixed")


def clean_posts(spark: SparkSession, folder: str, config: SiteConfig = DEFAULT) -> DataFrame:
    """Cleaned posts; writes the snapshot, and the number of rejected entries by reason beside it.

    Rejects are counted while the snapshot is written, so the entries are read
    and deduplicated once.
    """
    t = Tables(spark, folder)
    run, counts = run_folder(spark, "snapshots"), Observation()
    flagged = clean.flag_bad_urls(clean.dedup_listing_entries(t.post_entries), config)
    flagged = flagged.observe(counts, *[F.count_if(F.col("reason").eqNullSafe(r)).alias(r) for r in ("null_url", "bad_path")])
    kept = clean.with_blog_keys(flagged.where(F.col("reason").isNull()), config).select(
        "post_url", clean.post_time(config=config).alias("post_datetime"),
        "post_title", "post_blurb", "blog_url", "blog_name",
    )
    posts = snapshot_stage(clean.apply_time_fixes(kept, t.time_fixes, config).drop("fixed"), os.path.join(run, "posts"))
    rejected = spark.createDataFrame(list(counts.get.items()), "reason string, count long")
    write_snapshot(rejected, os.path.join(run, "rejected_counts"))
    return posts


# ---- catalogue and joins ------------------------------------------------------------

def build_blog_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The blog catalogue; writes the catalogue snapshot and returns it read back."""
    s = Stages(spark, folder)
    return snapshot_stage(s.catalog, os.path.join(run_folder(spark, "snapshots"), "blogs"))


def table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Save the catalogue stage twice to one path and return it read back."""
    s = Stages(spark, folder)
    path = os.path.join(run_folder(spark, "snapshots"), "blogs")
    write_snapshot(s.catalog, path)
    return snapshot_stage(s.catalog, path)


def catalog_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue blog's departments as (position, URL, slug, label) rows."""
    return cat.catalog_departments(Stages(spark, folder).catalog)


def focus_blogs(spark: SparkSession, folder: str, config: SiteConfig = DEFAULT) -> DataFrame:
    """Catalogue blogs of the focus department."""
    return cat.focus_blogs(Stages(spark, folder, config).catalog, config)


def posts_with_blogs(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned posts with catalogue attributes and a matched flag."""
    return Stages(spark, folder).linked


def post_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Post-department pairs; writes the snapshot that the reports can reuse."""
    s = Stages(spark, folder)
    return snapshot_stage(s.pairs, os.path.join(run_folder(spark, "snapshots"), "post_departments"))


def focus_blog_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the focus department's blogs."""
    return Stages(spark, folder).focused


def unmatched_post_blogs(spark: SparkSession, folder: str) -> DataFrame:
    """Blog URLs of posts with no catalogue entry, with post counts."""
    s = Stages(spark, folder)
    return cat.unmatched_post_blogs(s.posts, s.catalog, s.config)


def archive_blog_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Blog URLs unwrapped from the archive index links."""
    return Stages(spark, folder).archive_urls


def unarchived_blogs(spark: SparkSession, folder: str) -> DataFrame:
    """Live directory blogs missing from the archive index."""
    s = Stages(spark, folder)
    return cat.unarchived_blogs(s.tables.directory_entries, s.archive_urls, s.config)


def discontinued_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Archived blog URLs missing from the live directory."""
    s = Stages(spark, folder)
    return cat.discontinued_urls(s.archive_urls, s.tables.directory_entries, s.config)


# ---- exports and shards -------------------------------------------------------------

def export_posts_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned posts as a TSV folder and return the rows written, from a snapshot."""
    run = run_folder(spark, "exports")
    posts = snapshot_stage(Stages(spark, folder).posts, os.path.join(run, "posts"))
    tsv.write_tsv(posts, os.path.join(run, "posts_tsv"))
    return posts


def export_blogs_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue, one line per blog and department position; return those rows."""
    run = run_folder(spark, "exports")
    rows = snapshot_stage(tsv.blogs_export_rows(Stages(spark, folder).catalog), os.path.join(run, "blogs"))
    tsv.write_tsv(rows, os.path.join(run, "blogs_tsv"))
    return rows


def refresh_blog_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write post entries as per-blog shards in batches, rerun one, and scan the shards.

    Batch one holds every entry of the blogs listed in the live directory,
    batch two every entry of all other blogs; batch one is then written
    again, as after a stop.  Each write replaces exactly its blogs' shards,
    so the scan still holds every entry exactly once.
    """
    from pubtrends.operators.sizing import broadcast_if_small

    t = Tables(spark, folder)
    entries = t.post_entries
    live_keys = (
        t.directory_entries.select(site_slug("blog_url").alias("blog_key"))
        .where(F.col("blog_key").isNotNull()).distinct()
    )
    live_keys = broadcast_if_small(live_keys, DEFAULT.broadcast_rows)
    live = entries.join(live_keys, "blog_key", "left_semi")
    others = entries.join(live_keys, "blog_key", "left_anti")
    root = os.path.join(run_folder(spark, "shards"), "posts")
    for batch in (live, others, live):
        shards.write_shards(batch, root)
    return shards.shard_scan(spark, root)


def shard_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write post entries as shards once, then read them all back with the declared schema."""
    root = os.path.join(run_folder(spark, "shards"), "posts")
    shards.write_shards(Tables(spark, folder).post_entries, root)
    return shards.shard_scan(spark, root)


# ---- reports ---------------------------------------------------------------------------

def post_date_range(spark, folder):
    """Earliest and latest post time over the cleaned posts."""
    return rep.post_date_range(Stages(spark, folder).dated)


def week_spine(spark, folder):
    """Every week start (Sunday, UTC) from the first to the last post."""
    return rep.week_spine(Stages(spark, folder).dated)


def month_spine(spark, folder):
    """Every month start from the first to the last post."""
    return rep.month_spine(Stages(spark, folder).dated)


def blogs_by_department(spark, folder):
    """Catalogue blogs per department label; a shared blog counts for each label."""
    return rep.blogs_by_department(Stages(spark, folder).catalog)


def posts_by_department(spark, folder):
    """Posts per department label, over posts whose blog is in the catalogue."""
    return rep.posts_by_department(Stages(spark, folder).linked)


def posts_by_blog(spark, folder):
    """Cleaned posts per blog host slug."""
    return rep.posts_by_blog(Stages(spark, folder).posts)


def timeline_by_name(spark, folder):
    """Dated post-department rows with departments placed alphabetically."""
    s = Stages(spark, folder)
    return rep.timeline_by_name(s.pairs, s.config, s.departments)


def timeline_by_volume(spark, folder):
    """Dated post-department rows with departments placed by their number of posts."""
    s = Stages(spark, folder)
    return rep.timeline_by_volume(s.pairs, s.config, s.departments)


def timeline_by_first_post(spark, folder):
    """Dated post-department rows with departments placed by their earliest post."""
    s = Stages(spark, folder)
    return rep.timeline_by_first_post(s.pairs, s.config, s.departments)


def timeline_by_last_post(spark, folder):
    """Dated post-department rows with departments placed by their latest post."""
    s = Stages(spark, folder)
    return rep.timeline_by_last_post(s.pairs, s.config, s.departments)


def department_orders(spark, folder):
    """The four axis orders of the departments, with their counts and first and last posts."""
    s = Stages(spark, folder)
    return rep.department_axis_orders(s.pairs, s.departments)


def weekly_posts(spark, folder):
    """Dated posts per week over the calendar; empty weeks null."""
    return rep.weekly_posts(Stages(spark, folder).posts)


def monthly_posts(spark, folder):
    """Dated posts per month over the calendar; empty months null."""
    return rep.monthly_posts(Stages(spark, folder).posts)


def weekly_focus_vs_other(spark, folder):
    """Weekly post-department pairs of the focus department against all others."""
    s = Stages(spark, folder)
    return rep.weekly_focus_vs_other(s.pairs, s.dated, s.config)


def weekly_focus(spark, folder):
    """Weekly post-department pairs of the focus department."""
    s = Stages(spark, folder)
    return rep.weekly_focus(s.pairs, s.dated, s.config)


def monthly_focus(spark, folder):
    """Monthly post-department pairs of the focus department."""
    s = Stages(spark, folder)
    return rep.monthly_focus(s.pairs, s.dated, s.config)


def weekly_active_departments(spark, folder):
    """Departments with at least one post per week, filled over the calendar."""
    s = Stages(spark, folder)
    return rep.weekly_active_departments(s.pairs, s.dated, s.config)


def weekly_active_blogs(spark, folder):
    """Blogs with at least one post per week, filled over the calendar."""
    s = Stages(spark, folder)
    return rep.weekly_active_blogs(s.posts, s.config)


def monthly_focus_share(spark, folder):
    """Monthly focus pairs, all pairs with a department, and the focus share."""
    s = Stages(spark, folder)
    return rep.monthly_focus_share(s.pairs, s.dated, s.config)


def monthly_department_panel(spark, folder):
    """Monthly post-department pairs of every department, filled over the calendar."""
    s = Stages(spark, folder)
    return rep.monthly_department_panel(s.pairs, s.dated, s.config)


def weekly_department_panel(spark, folder):
    """Weekly post-department pairs of every department, filled over the calendar."""
    s = Stages(spark, folder)
    return rep.weekly_department_panel(s.pairs, s.dated, s.config)


def monthly_top_blogs(spark, folder):
    """Monthly posts of the all-time top ten blogs (ties kept), filled."""
    s = Stages(spark, folder)
    return rep.monthly_top_blogs(s.linked, s.dated, s.config)


def monthly_top_departments(spark, folder):
    """Monthly pairs of the top ten departments plus the focus, filled."""
    s = Stages(spark, folder)
    return rep.monthly_top_departments(s.pairs, s.dated, s.config)


def annual_top_departments(spark, folder):
    """Yearly pairs of the top ten departments plus the focus, up to the last full year."""
    s = Stages(spark, folder)
    return rep.annual_top_departments(s.pairs, s.config, s.departments)


def annual_current_departments(spark, folder):
    """Yearly posts per department under its present name, renamed and merged ones included."""
    s = Stages(spark, folder)
    return rep.annual_current_departments(s.posts, s.catalog, s.tables.department_changes, s.config)


def monthly_active_departments(spark, folder):
    """Departments with at least one dated pair, per month."""
    s = Stages(spark, folder)
    return rep.monthly_active_departments(s.pairs, s.dated, s.config)


def monthly_active_blogs(spark, folder):
    """Blogs with at least one dated post, per month."""
    return rep.monthly_active_blogs(Stages(spark, folder).posts)


def posts_per_active_department(spark, folder):
    """Monthly pairs, active departments and pairs per active department."""
    s = Stages(spark, folder)
    return rep.posts_per_active_department(s.pairs, s.dated, s.config)


def posts_per_active_blog(spark, folder):
    """Monthly posts, active blogs and posts per active blog."""
    return rep.posts_per_active_blog(Stages(spark, folder).posts)


def monthly_active_focus_blogs(spark, folder):
    """Focus blogs with at least one dated post, per month."""
    s = Stages(spark, folder)
    return rep.monthly_active_focus_blogs(s.focused, s.dated, s.config)


def posts_per_active_focus_blog(spark, folder):
    """Monthly focus-blog posts, active focus blogs and their ratio."""
    s = Stages(spark, folder)
    return rep.posts_per_active_focus_blog(s.focused, s.dated, s.config)


def loess_trend(spark, folder):
    """LOESS trend shown on weekly posts (series 'all')."""
    return rep.weekly_posts_trend(Stages(spark, folder).posts)


def weekly_posts_trend(spark, folder):
    """LOESS trend of weekly posts."""
    return rep.weekly_posts_trend(Stages(spark, folder).posts)


def weekly_focus_vs_other_trend(spark, folder):
    """LOESS trends of weekly focus and other pairs, fitted apart."""
    s = Stages(spark, folder)
    return rep.weekly_focus_vs_other_trend(s.pairs, s.dated, s.config)


def weekly_focus_trend(spark, folder):
    """LOESS trend of weekly focus pairs."""
    s = Stages(spark, folder)
    return rep.weekly_focus_trend(s.pairs, s.dated, s.config)


# ---- extraction and crawl over stored pages ----------------------------------------

def _pages(spark, folder):
    return Tables(spark, folder).crawl_pages


def page_lookup(spark, folder):
    """Stored page of every listing URL of the frontier, with a found flag."""
    from pubtrends.plans import crawl

    pages = _pages(spark, folder)
    frontier = crawl.page_frontier(crawl.blog_page_counts(pages))
    return crawl.page_lookup(frontier.select("url"), pages)


def html_select_all(spark, folder):
    """Every link target on every stored page, in document order."""
    from pubtrends.operators.extract import html_select_all as select_all

    return select_all(_pages(spark, folder), "a", "href")


def html_select_first(spark, folder):
    """The first link target of every stored page."""
    from pubtrends.operators.extract import html_select_first as select_first

    return select_first(_pages(spark, folder), "a", "href")


def html_records(spark, folder):
    """Title and link of every ``.hentry`` item on every stored page."""
    from pubtrends.operators.extract import Field
    from pubtrends.operators.extract import html_records as records

    fields = [Field("title", ".entry-title"), Field("href", ".entry-title a", "href")]
    return records(_pages(spark, folder), ".hentry", fields)


def page_count(spark, folder):
    """Each crawled blog's number of listing pages read from its home page pager."""
    from pubtrends.plans import crawl

    return crawl.blog_page_counts(_pages(spark, folder))


def page_frontier(spark, folder):
    """Every listing page URL of every crawled blog."""
    from pubtrends.plans import crawl

    return crawl.page_frontier(crawl.blog_page_counts(_pages(spark, folder)))


def post_listing(spark, folder):
    """Raw post rows from every stored listing page."""
    from pubtrends.plans import crawl

    return crawl.post_listing(_pages(spark, folder))


def crawl_discontinued_urls(spark, folder):
    """Blogs linked from the stored archive index but missing from the stored directory."""
    from pubtrends.plans import crawl

    pages = _pages(spark, folder)
    return crawl.crawl_discontinued_urls(pages, crawl.crawl_blog_directory(pages))


def crawl_blog_directory(spark, folder):
    """Raw catalogue rows from the stored directory page; writes the raw catalogue snapshot."""
    from pubtrends.plans import crawl

    rows = crawl.crawl_blog_directory(_pages(spark, folder))
    return snapshot_stage(rows, os.path.join(run_folder(spark, "snapshots"), "blogs_raw"))


def discontinued_blog_meta(spark, folder):
    """Name and department links read from each discontinued blog's home page."""
    from pubtrends.plans import crawl

    pages = _pages(spark, folder)
    discontinued = crawl.crawl_discontinued_urls(pages, crawl.crawl_blog_directory(pages))
    return crawl.discontinued_blog_meta(pages, discontinued)


def crawl_reconcile(spark, folder):
    """Listing pages whose entry count in the stored crawl differs from post_entries."""
    from pubtrends.plans import crawl

    return crawl.crawl_reconcile(_pages(spark, folder), Tables(spark, folder).post_entries)


def crawl_post_listings(spark, folder):
    """Crawl all listing pages into per-blog shards; flags bad pagers; returns the shards' rows."""
    from pubtrends.plans import crawl

    pages = _pages(spark, folder)
    entries, counts = crawl.crawl_post_listings(pages)
    run = run_folder(spark, "crawl")
    flagged = counts.where(F.col("bad_pager"))
    write_snapshot(flagged, os.path.join(run, "bad_pagers"))
    root = os.path.join(run, "shards")
    shards.write_shards(entries, root, counts.select(site_slug("blog_url").alias("blog_key")))
    cols = ["blog_key", "page_no", "post_url", "post_datetime", "post_title", "post_blurb"]
    return shards.shard_scan(spark, root).select(*cols)


def posts_from_pages(spark, folder):
    """Stored pages alone to cleaned posts; the count of rejected entries is written beside them.

    Links are made absolute before repeats are dropped, so that an entry shown
    on two listing pages of a blog is one post.
    """
    return _posts_from_pages(_pages(spark, folder), run_folder(spark, "posts-from-pages"))


def _posts_from_pages(pages: DataFrame, run: str, directory: DataFrame | None = None) -> DataFrame:
    from pubtrends.plans import crawl

    entries, _ = crawl.crawl_post_listings(pages, directory=directory, page_url=True)
    distinct = snapshot_stage(clean.dedup_listing_entries(crawl.absolute_links(entries)), os.path.join(run, "entries"))
    reasons = clean.flag_bad_urls(distinct).where("reason is not null").groupBy("reason").count()
    write_snapshot(reasons, os.path.join(run, "rejected_counts"))
    return snapshot_stage(clean.clean_posts_unfixed(distinct), os.path.join(run, "posts"))


def reports_from_pages(spark: SparkSession, folder: str, config: SiteConfig = DEFAULT) -> DataFrame:
    """The whole job on stored pages alone: monthly posts per active blog, department and focus blog.

    Catalogue and posts both come from the crawl.  They are written, as are
    the panels of the top blogs and departments.
    """
    from pubtrends.plans import crawl

    pages, run = _pages(spark, folder), run_folder(spark, "reports-from-pages")
    path = lambda name: os.path.join(run, name)
    directory = snapshot_stage(crawl.crawl_blog_directory(pages, config), path("blogs_raw"))
    gone = snapshot_stage(crawl.crawl_discontinued_urls(pages, directory, config), path("discontinued_urls"))
    catalog = snapshot_stage(cat.build_blog_catalog(directory, crawl.discontinued_blog_meta(pages, gone, config)), path("blogs"))
    posts = _posts_from_pages(pages, run, directory)
    pairs = cat.post_departments(posts, catalog, config)
    write_snapshot(rep.monthly_top_blogs(cat.posts_with_blogs(posts, catalog, config), posts, config), path("monthly_top_blogs"))
    write_snapshot(rep.monthly_top_departments(pairs, posts, config), path("monthly_top_departments"))
    return rep.monthly_activity(posts, pairs, cat.focus_blog_posts(posts, catalog, config), config)


# ---- history, words and checks -----------------------------------------------------

def department_year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each department publishes more or less than a year before."""
    s = Stages(spark, folder)
    return rep.department_year_on_year(s.pairs, s.dated)


def publishing_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which each department's publishing changed its level most."""
    s = Stages(spark, folder)
    return rep.publishing_shifts(s.pairs, s.dated)


def monthly_count_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's post count grew from crawl to crawl."""
    t = Tables(spark, folder)
    found = clean.posts_with_find_time(t.post_entries, t.time_fixes)
    return rep.monthly_count_vintages(found, t.post_entries.agg(F.max("crawled_at")))


def apply_recrawl(spark: SparkSession, folder: str) -> DataFrame:
    """New, edited, removed and unseen posts after a later crawl; writes the post entries with the new ones added."""
    from pubtrends.plans import recrawl

    entries = Tables(spark, folder).post_entries
    pages = spark.read.parquet(f"{folder}/recrawl_pages.parquet")
    run = run_folder(spark, "recrawl")
    again = snapshot_stage(recrawl.recrawled_entries(pages), os.path.join(run, "recrawled_entries"))
    write_snapshot(entries.unionByName(again), os.path.join(run, "post_entries"))
    return recrawl.apply_recrawl(entries, again, pages)


def post_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's edit history across crawls."""
    return revisions.post_revisions(Tables(spark, folder).post_entries)


def annual_word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each year's posts that use a word, beside the year before."""
    return words.annual_word_trends(Stages(spark, folder).posts)


def blog_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Blog hosts of the directory, the archive, the discontinued blogs and the posts, reconciled."""
    s = Stages(spark, folder)
    t = s.tables
    return audit.blog_registry(t.directory_entries, t.archive_links, t.lapsed_blogs, s.posts, s.catalog)


def crawl_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Faults per crawled blog; writes the list of posts whose time needs a correction."""
    t, run = Tables(spark, folder), run_folder(spark, "crawl-audit")
    checked = snapshot_stage(audit.checked_entries(t.post_entries, t.time_fixes), os.path.join(run, "checked_entries"))
    write_snapshot(audit.posts_to_correct(checked), os.path.join(run, "posts_to_correct"))
    return audit.crawl_audit(checked)


# ---- streaming ---------------------------------------------------------------------------

def stream_clean_posts(spark, folder):
    """Clean post entries as a stream into a table, restart once, and read the table."""
    from pubtrends.sources.tables import table_path
    from pubtrends.streaming import posts as stream

    run = run_folder(spark, "stream-clean")
    source = stream.table_glob(table_path(folder, "post_entries"))
    fixes = Tables(spark, folder).time_fixes
    sink, ckpt = os.path.join(run, "posts"), os.path.join(run, "checkpoint")
    for _ in range(2):
        stream.start_clean_posts(spark, source, fixes, sink, ckpt).awaitTermination()
    return spark.read.parquet(sink)


def stream_monthly_posts(spark, folder):
    """Keep monthly post counts from the entry stream, restart once, and read the table."""
    from pubtrends.sources.tables import table_path
    from pubtrends.streaming import posts as stream

    run = run_folder(spark, "stream-months")
    source = stream.table_glob(table_path(folder, "post_entries"))
    fixes = Tables(spark, folder).time_fixes
    sink, ckpt = os.path.join(run, "months"), os.path.join(run, "checkpoint")
    for _ in range(2):
        stream.start_monthly_posts(spark, source, fixes, sink, ckpt).awaitTermination()
    return stream.read_monthly_posts(spark, sink)


def full_refresh(spark, folder):
    """Run the whole job into a fresh run folder; one summary row per output written."""
    from pubtrends.plans.refresh import full_refresh as run

    return run(spark, folder, run_folder(spark, "full-refresh"))


# ---- further reports ---------------------------------------------------------------

def department_turnover(spark, folder):
    """Departments whose first, and whose latest, post falls in each month."""
    s = Stages(spark, folder)
    return rep.department_turnover(s.pairs, s.dated, s.config)


def blog_turnover(spark, folder):
    """Blogs whose first, and whose latest, post falls in each month."""
    s = Stages(spark, folder)
    return rep.blog_turnover(s.posts, s.config)


def blog_activity(spark, folder):
    """Posts, dates and active months per blog, with a catalogue flag."""
    s = Stages(spark, folder)
    return rep.blog_activity(s.posts, s.catalog, s.config)


def posts_by_department_slug(spark, folder):
    """Post-department pairs per department slug."""
    return rep.posts_by_department_slug(Stages(spark, folder).pairs)


def blogs_by_department_slug(spark, folder):
    """Catalogue blogs per department slug."""
    return rep.blogs_by_department_slug(Stages(spark, folder).catalog)


def monthly_posts_trend(spark, folder):
    """LOESS trend of monthly posts."""
    return rep.monthly_posts_trend(Stages(spark, folder).posts)


# ---- building blocks, each shown over the tables ------------------------------------

def top_blog_posts(spark, folder):
    """Dated posts of the top ten blogs, with their focus flag."""
    s = Stages(spark, folder)
    return rep.top_blog_posts(s.linked, s.config)


def top_department_posts(spark, folder):
    """Dated pairs of the top ten departments plus the focus."""
    s = Stages(spark, folder)
    return rep.top_department_posts(s.pairs, s.config, s.departments)


def calendar_grid(spark, folder):
    """Every month paired with every department."""
    s = Stages(spark, folder)
    return rep.calendar_grid(s.pairs, s.dated, s.config)


def group_first_seen(spark, folder):
    """Dated pairs with their department's earliest post."""
    s = Stages(spark, folder)
    return rep.group_first_seen(s.pairs, s.config, s.departments)


def group_last_seen(spark, folder):
    """Dated pairs with their department's latest post."""
    s = Stages(spark, folder)
    return rep.group_last_seen(s.pairs, s.config, s.departments)


def count_sorted(spark, folder):
    """Posts per department label with their place in descending count order."""
    s = Stages(spark, folder)
    return rep.count_sorted(s.linked, s.labels)


def union_series(spark, folder):
    """Monthly focus series stacked on the series of all other departments."""
    s = Stages(spark, folder)
    return rep.union_series(s.pairs, s.dated, s.config)


def focus_flag(spark, folder):
    """Post-department pairs labelled for the focus department."""
    return rep.focus_flag(Stages(spark, folder).pairs)


def year_cutoff(spark, folder):
    """Post-department pairs up to the last full year."""
    return rep.year_cutoff(Stages(spark, folder).pairs)


def timestamp_fallback(spark, folder):
    """Distinct kept entries with the parsed time, or the URL's date when none was given."""
    t = Tables(spark, folder)
    kept = clean.dedup_listing_entries(t.post_entries).where(clean.reject_reason("post_url").isNull())
    return kept.select("post_url", F.col("post_datetime").alias("raw"), clean.post_time().alias("post_datetime"))


def regex_keep(spark, folder):
    """Archive links whose target mentions the blog host suffix."""
    from pubtrends.config import DEFAULT as cfg

    return Tables(spark, folder).archive_links.where(F.col("href").rlike(cfg.host_suffix_regex))


def nest_departments(spark, folder):
    """Live directory rows with their department string as URL and slug arrays."""
    from pubtrends.functions import department_labels, split_departments

    d = Tables(spark, folder).directory_entries
    return d.select("blog_url", "blog_name", "blog_topic",
                    split_departments("blog_department").alias("blog_departments")).withColumn(
        "department_names", department_labels("blog_departments"))


def group_count(spark, folder):
    """Cleaned posts per (month, blog slug), undated posts in a null month."""
    from pubtrends.functions import floor_month

    posts = Stages(spark, folder).posts
    return posts.groupBy(floor_month("post_datetime").alias("month"), "blog_name").agg(
        F.count(F.lit(1)).alias("n"))
