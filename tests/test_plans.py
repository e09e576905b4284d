"""Properties of the physical plans that matter at scale."""

from __future__ import annotations

import re

import pytest

from pubtrends.config import SiteConfig
from pubtrends.plans import crawl, queries
from pubtrends.sources.tables import Tables
from tests.compare import bag
from tests.conftest import data_dir

REPORTS = [
    "weekly_posts", "weekly_focus_vs_other", "monthly_focus", "monthly_department_panel",
    "weekly_department_panel",
    "monthly_top_blogs", "monthly_top_departments", "annual_top_departments",
    "monthly_active_departments", "posts_per_active_department", "posts_per_active_focus_blog",
    "timeline_by_name", "department_orders", "unmatched_post_blogs", "weekly_focus_vs_other_trend",
    "top_blog_posts", "calendar_grid", "group_first_seen", "union_series", "blog_activity",
    "department_turnover", "blog_turnover", "monthly_focus_share", "weekly_active_departments",
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_and_never_cross_join(spark, name):
    plan = executed_plan(getattr(queries, name)(spark, data_dir("sf0.01")))
    for banned in ["CartesianProduct", "BroadcastNestedLoopJoin", "Python", "MapInArrow", "ArrowEval"]:
        assert banned not in plan, banned


def test_posts_scan_reads_only_needed_columns(spark):
    df = queries.posts_by_blog(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted)
    post_scans = [s for s in schemas if "post_title" in s]
    assert post_scans and all("crawled_at" not in s and "page_no" not in s and "blog_key" not in s
                              for s in post_scans)
    assert "Scan parquet" in plan or "FileScan parquet" in plan


def moved_operators(df) -> list[str]:
    """One block for each exchange of the executed plan, with the columns that it is given."""
    df.write.format("noop").mode("overwrite").save()
    formatted = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [block for block in formatted.split("\n\n") if "Exchange" in block.strip().split("\n")[0]]


def test_long_url_lists_leave_page_bodies_in_place(spark, monkeypatch):
    monkeypatch.setattr(crawl, "BITMAP_BITS", 1 << 12)  # small, so that it lets some pages through wrongly
    pages = Tables(spark, data_dir("sf0.01")).crawl_pages
    some = pages.select("url").where("hash(url) % 3 = 0")
    wanted = some.union(some.where("hash(url) % 5 = 0")).union(spark.createDataFrame([(None,), ("no such page",), ("no such page",)], "url string"))
    default = bag(crawl.page_lookup(wanted, pages).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        short, none = (crawl.page_lookup(wanted, pages, SiteConfig(broadcast_rows=n)) for n in (wanted.count() - 1, 0))
        assert bag(short.collect()) == default
        assert not any("html#" in block for block in moved_operators(short))
        assert bag(none.collect()) == default
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_page_bodies_are_neither_broadcast_nor_shuffled(spark):
    pages = Tables(spark, data_dir("sf0.01")).crawl_pages
    entries, _ = crawl.crawl_post_listings(pages)
    for df in (entries, crawl.page_lookup(pages.select("url"), pages)):
        moved = moved_operators(df)
        assert any("Broadcast" in block and "url#" in block for block in moved)
        assert not any("html#" in block for block in moved), moved


def test_reconcile_reads_page_bodies_once(spark):
    df = queries.crawl_reconcile(spark, data_dir("sf0.01"))
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted)
    assert sum("html:" in s for s in schemas) == 1, schemas
