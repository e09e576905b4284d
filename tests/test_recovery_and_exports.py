"""Links and broken markup as browsers read them, short trends, emptied shards, exact exports.

All pages and entries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pubtrends.operators.htmldom import attribute_text, parse
from pubtrends.plans import crawl, queries
from pubtrends.schemas import POST_ENTRIES
from pubtrends.sources import shards
from tests.conftest import data_dir


@pytest.mark.parametrize("written, read", [
    ("?p=1&region=uk&section=2", "?p=1&region=uk&section=2"),
    ("?a=1&amp;b=2", "?a=1&b=2"),
    ("&copy", "\u00a9"), ("&copy;=1", "\u00a9=1"), ("&copy=1", "&copy=1"), ("&#65;&#x42", "AB"), ("&nosuch; &", "&nosuch; &"),
])
def test_references_in_attributes(written, read):
    assert attribute_text(written) == read
    link = parse(f'<a class=x href="{written}" HREF="again">t</a>').elements()[0]
    assert link.attrs["href"] == read and link.attrs["class"] == "x"


def _outline(element):
    return [(c.tag, _outline(c)) if c.elements() else (c.tag, c.text()) for c in element.elements()]


@pytest.mark.parametrize("html, tree", [
    ("<table><tr><td>a<td>b<tr><th>c</table>", [("table", [("tr", [("td", "a"), ("td", "b")]), ("tr", [("th", "c")])])]),
    ("<select><option>a<option>b</select>", [("select", [("option", "a"), ("option", "b")])]),
    ("<h2>a<h3>b</h3>", [("h2", "a"), ("h3", "b")]),
    ("<span><article><b>a</b></span><i>b</i></article></span>", [("span", [("article", [("b", "a"), ("i", "b")])])]),
    ("<title>a &amp; <b>b</b></title><textarea><p>c</textarea>", [("title", "a & <b>b</b>"), ("textarea", "<p>c")]),
])
def test_unclosed_and_misplaced_tags(html, tree):
    assert _outline(parse(html)) == tree


@pytest.mark.parametrize("points", range(1, 13))
def test_short_series_have_a_trend_or_none(spark, points):
    from pubtrends.operators.trend import loess_trend

    months = [("posts", dt.datetime(2017, 1 + k, 1), k + 1) for k in range(points)]
    rows = loess_trend(spark.createDataFrame(months, "series string, period timestamp, n long")).collect()
    assert len(rows) == points
    if points < 10:
        assert all(r["trend"] is None for r in rows)


def test_a_crawled_blog_without_entries_loses_its_old_shard(spark, scratch):
    at = dt.datetime(2018, 1, 1)
    entry = lambda blog: {"blog_key": blog, "page_no": 1, "post_url": f"https://{blog}.blog.example.org/x", "crawled_at": at}
    first = spark.createDataFrame([{**dict.fromkeys(POST_ENTRIES.names), **entry(b)} for b in "abc"], POST_ENTRIES)
    shards.write_shards(first, scratch)
    shards.write_shards(first.where("blog_key = 'a'"), scratch, spark.createDataFrame([("a",), ("b",)], "blog_key string"))
    assert sorted(r["blog_key"] for r in shards.shard_scan(spark, scratch).collect()) == ["a", "c"]


def test_export_returns_a_title_that_looks_like_a_missing_value(spark, scratch):
    row = {**dict.fromkeys(POST_ENTRIES.names), "blog_key": "a", "page_no": 1, "post_title": "NA",
           "post_url": "https://a.blog.example.org/2017/01/02/x-1/", "crawled_at": dt.datetime(2018, 1, 1)}
    spark.createDataFrame([row], POST_ENTRIES).write.parquet(f"{scratch}/post_entries.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/time_fixes.parquet").write.parquet(f"{scratch}/time_fixes.parquet")
    assert [r["post_title"] for r in queries.export_posts_tsv(spark, scratch).collect()] == ["NA"]


def test_calendars_shuffle_no_post_text(spark):
    plan = queries.month_spine(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "post_title" not in plan and "post_blurb" not in plan


def test_relative_links_are_resolved_against_their_page(spark):
    page = "https://a.blog.example.org/page/2"
    rows = [(page, "/2016/04/27/x/"), (page, "https://B.example.org/%7e"), (page, None), (page, "y")]
    got = crawl.absolute_links(spark.createDataFrame(rows, "page_url string, post_url string")).collect()
    assert [r["post_url"] for r in got] == [
        "https://a.blog.example.org/2016/04/27/x/", "https://B.example.org/%7e", None, "https://a.blog.example.org/page/y"]


def test_posts_from_pages_are_distinct_and_absolute(spark):
    posts = queries.posts_from_pages(spark, data_dir("sf0.01"))
    assert posts.count() == posts.distinct().count() > 0
    assert posts.where("post_url is null or post_url not like 'http%'").count() == 0
