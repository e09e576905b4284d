"""Edit history, yearly comparisons, word trends and checks on hand-worked rows.

All posts, blogs and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.operators import audit, renames, revisions, words
from pubtrends.plans import crawl, queries, recrawl
from pubtrends.plans import reports as rep
from pubtrends.schemas import CRAWL_PAGES, DEPARTMENT_CHANGES, POST_ENTRIES
from pubtrends.session import checkpoint_dir
from tests.test_extract import FETCHED, home

DAY = dt.timedelta(days=1)
START = dt.datetime(2017, 1, 5)
BLOG = "https://{}.blog.example.org"


def entries(spark, rows):
    """Post entries from dictionaries; what is not given is null."""
    return spark.createDataFrame([{**dict.fromkeys(POST_ENTRIES.names), **r} for r in rows], POST_ENTRIES)


def test_content_that_returns_is_a_new_revision(spark):
    seen = [("old", 0), ("old", 3), ("new", 5), (None, 6), (None, 7), ("old", 9), ("old", 9)]
    rows = [{"post_url": BLOG.format("a") + "/x", "post_title": t, "crawled_at": START + d * DAY} for t, d in seen]
    rows += [{"post_url": None}, {"post_url": BLOG.format("a") + "/201/06/x"}, {"post_url": "only"}]
    found = revisions.post_revisions(entries(spark, rows)).orderBy("post_url", "revision").collect()
    assert [(r["revision"], r["post_title"], r["first_seen"], r["last_seen"], r["n_seen"], r["current"]) for r in found] == [
        (1, "old", START, START + 3 * DAY, 2, False), (2, "new", START + 5 * DAY, START + 5 * DAY, 1, False),
        (3, None, START + 6 * DAY, START + 7 * DAY, 2, False), (4, "old", START + 9 * DAY, START + 9 * DAY, 2, True),
        (1, None, None, None, 1, True)]
    assert sum(r["n_seen"] for r in found) == len(rows) - 2


def test_revisions_shuffle_entries_once(spark):
    plan = revisions.post_revisions(entries(spark, [{"post_url": "u"}]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def pairs(spark, months):
    """A post of department d in each of the given months, counted from January 2015."""
    rows = [(dt.datetime(2015 + m // 12, m % 12 + 1, 9), d, d) for d, ms in months.items() for m in ms]
    return spark.createDataFrame(rows, "post_datetime timestamp, department string, blog_url string")


def test_year_on_year(spark):
    posts = pairs(spark, {"a": [0, 0, 3, 13, 13, 13, 26], "b": [30], None: [31]})
    rows = {(r["department"], (r["month"].year - 2015) * 12 + r["month"].month - 1): tuple(r)[2:] for r in rep.department_year_on_year(posts, posts).collect()}
    assert len(rows) == 2 * 32
    assert rows["a", 0] == (2, None, None, None)
    assert rows["a", 10] == (0, None, None, None)
    assert rows["a", 11] == (0, 3, None, None)
    assert rows["a", 13] == (3, 4, None, None)
    assert rows["a", 23] == (0, 3, 3, 1.0)
    assert rows["a", 26] == (1, 1, 4, 0.25)
    assert rows["b", 30] == (1, 1, 0, None)


def test_empty_periods_are_zero_only_when_asked_for(spark):
    posts = pairs(spark, {"a": [0, 2], DEFAULT.focus: [2]})
    zero = replace(DEFAULT, empty_as_zero=True)
    series = {
        "weekly_posts": lambda c: rep.weekly_posts(posts, c), "monthly_focus": lambda c: rep.monthly_focus(posts, posts, c),
        "panel": lambda c: rep.monthly_department_panel(posts, posts, c), "active": lambda c: rep.monthly_active_blogs(posts, c),
        "top": lambda c: rep.monthly_top_departments(posts, posts, c)}
    for name, report in series.items():
        assert report(DEFAULT).where("n is null").count() > 0, name
        assert report(zero).where("n is null").count() == 0, name
        assert report(zero).agg(F.sum("n")).first() == report(DEFAULT).agg(F.sum("n")).first(), name
    ratio = rep.posts_per_active_blog(posts, zero).orderBy("month").collect()[1]
    assert tuple(ratio)[1:] == (0, 0, None)


def test_words_of_a_year(spark):
    at = lambda year: dt.datetime(year, 12, 31, 23)
    rows = [(at(2012), "Café CAFÉ", "don't"), (at(2012), None, None), (at(2013), "café naïve x-y", "Café 2013"), (at(2015), "café", None), (None, "café", "lost")]
    posts = spark.createDataFrame(rows, "post_datetime timestamp, post_title string, post_blurb string")
    found = {(r["year"].year, r["word"]): tuple(r)[2:] for r in words.annual_word_trends(posts).collect()}
    assert found == {
        (2012, "café"): (1, 0.5, None), (2012, "don"): (1, 0.5, None), (2012, "t"): (1, 0.5, None),
        # Written with a combining accent it is another word.
        (2013, "café"): (1, 1.0, 0.5), (2013, "café"): (1, 1.0, 0.0), (2013, "naïve"): (1, 1.0, 0.0),
        (2013, "x"): (1, 1.0, 0.0), (2013, "y"): (1, 1.0, 0.0), (2013, "2013"): (1, 1.0, 0.0), (2015, "café"): (1, 1.0, None)}


def test_hosts_are_told_apart_by_name_alone(spark):
    table = lambda column, values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    directory = table("blog_url", ["http://A.blog.example.org/", "https://a.blog.example.org", "https://elsewhere.example.org", None])
    archive = table("href", ["https://web.archive.example.net/2018*/https://a.blog.example.org/?x", "https://web.archive.example.net/https://b.blog.example.org#top"])
    posts = table("blog_url", ["https://a.blog.example.org"] * 3 + ["http://a.blog.example.org", "https://c.blog.example.org", None])
    found = audit.blog_registry(directory, archive, table("blog_url", ["HTTPS://B.blog.example.org"]), posts, directory)
    assert sorted(map(tuple, found.collect())) == [
        ("a.blog.example.org", True, True, False, 4, 1), ("b.blog.example.org", False, True, True, 0, 0), ("c.blog.example.org", False, False, False, 1, 1)]


def test_crawl_audit(spark):
    url = BLOG.format("a") + "/{}"
    rows = [
        {"blog_key": "a", "post_url": url.format("one"), "post_datetime": "2017-01-01"}, {"blog_key": "a", "post_url": url.format("one"), "post_datetime": "2017-01-01"},
        {"blog_key": "a", "post_url": url.format("two"), "post_datetime": "soon"}, {"blog_key": "b", "post_url": url.format("two"), "post_datetime": "soon"},
        {"blog_key": "a", "post_url": url.format("three")}, {"blog_key": "a", "post_url": url.format("2017/02/03/four")},
        {"blog_key": "a", "post_url": None}, {"blog_key": "a", "post_url": url.format("201/06/x")}, {"blog_key": None, "post_url": url.format("three")}]
    fixes = spark.createDataFrame([(url.format("two"), START)] * 2, "post_url string, post_datetime timestamp")
    checked = audit.checked_entries(entries(spark, rows), fixes)
    assert sorted(map(tuple, audit.crawl_audit(checked).collect()), key=str) == [
        ("a", 7, 6, 2, 2, 1, 1, 0), ("b", 1, 1, 0, 0, 1, 0, 1), (None, 1, 1, 0, 1, 0, 1, 1)]
    assert [tuple(r) for r in audit.posts_to_correct(checked).collect()] == [(url.format("three"),)]


@pytest.mark.parametrize("link, whole", [
    ("/x/?", "https://a.example.org/x/?"), ("/x/#", "https://a.example.org/x/#"), ("//[x/", "https://[x/"), ("", "https://a.example.org/page/2"),
    ("?p=1", "https://a.example.org/page/2?p=1"), ("../x/./y/..", "https://a.example.org/x/"), ("/../a//b", "https://a.example.org/a//b"),
    ("y:z", "y:z"), ("é b", "https://a.example.org/page/é b"),
])
def test_links_keep_their_characters(link, whole):
    assert crawl.resolved("https://a.example.org/page/2#top", link) == whole


def test_long_ranges_of_pages_are_listed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(crawl, "FRONTIER_PART", 10)
    counts = spark.createDataFrame([("a", 31), ("b", 10), ("c", 1)], "blog_url string, n_pages long")
    listed = crawl.page_frontier(counts).collect()
    assert sorted((r["blog_url"], r["page_no"]) for r in listed) == [(b, n) for b, last in (("a", 31), ("b", 10), ("c", 1)) for n in range(1, last + 1)]
    assert {r["url"] for r in listed if r["page_no"] == 31} == {"a/page/31"}


def site():
    """Two blogs, one with a pager that shows an absurd number, and one only in the archive."""
    post = '<article class="hentry"><h2 class="entry-title"><a href="{}">{}</a></h2><time class="updated" datetime="{}">t</time></article>'
    item = '<li data-blog-item data-blog-departments="https://www.example.org/organisations/{}"><a href="{}">{}</a></li>'
    return [
        (DEFAULT.directory_prefix, FETCHED, 200, item.format(DEFAULT.focus, BLOG.format("a"), "A") + item.format("other", BLOG.format("b"), "B")),
        (DEFAULT.archive_prefix, FETCHED, 200, f'<div class="entry-content"><ul><li><a href="{DEFAULT.archive_prefix}2018*/{BLOG.format("gone")}/">g</a></li></ul></div>'),
        (BLOG.format("a"), FETCHED, 200, home("A", [], "Page 999999999999")), (BLOG.format("b"), FETCHED, 200, home("B", [], None)),
        (BLOG.format("gone"), FETCHED, 200, home("Gone", [("https://www.example.org/organisations/other", "Other")], None)),
        (BLOG.format("a") + "/page/1", FETCHED, 200, post.format("/1/", "one", "2017-01-01") + post.format("/2/", "two", "2017-03-01")),
        (BLOG.format("a") + "/page/3000000000", FETCHED, 200, post.format("/1/", "one", "2017-01-01")),
        (BLOG.format("b") + "/page/1", FETCHED, 200, post.format("//[x/", "odd", "2017-01-05") + post.format("/201/06/", "bad", "2017-01-05")),
        (BLOG.format("b") + "/page/2", FETCHED, 200, post.format("/9/", "beyond the last page", "2017-01-05")),
        (BLOG.format("gone") + "/page/1", FETCHED, 200, post.format("/3/", "three", "2017-03-07")),
    ]


def written(spark, job, name):
    """The newest table that a job of this name wrote."""
    root = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "pubtrends-runs")
    newest = max((f for f in os.listdir(root) if f.startswith(job + "-")), key=lambda f: os.path.getmtime(os.path.join(root, f)))
    return spark.read.parquet(os.path.join(root, newest, name))


@pytest.mark.parametrize("config", [DEFAULT, SiteConfig(broadcast_rows=0)])
def test_reports_from_a_small_site(spark, scratch, config):
    spark.createDataFrame(site(), CRAWL_PAGES).write.parquet(f"{scratch}/crawl_pages.parquet")
    rows = queries.reports_from_pages(spark, scratch, config).orderBy("month").collect()
    # The post on another host has no blog that the catalogue knows, but is a post of that month.
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2017, 1, 1), 2, 2, 1.0, 1, 1, 1.0, 1, 1, 1.0),
        (dt.datetime(2017, 2, 1), *[None] * 9),
        (dt.datetime(2017, 3, 1), 2, 2, 1.0, 2, 2, 1.0, 1, 1, 1.0)]
    assert written(spark, "reports-from-pages", "blogs").count() == 3
    assert written(spark, "reports-from-pages", "monthly_top_departments").where("n is not null").count() == 3
    assert written(spark, "reports-from-pages", "monthly_top_blogs").where("blog_url is not null and n is not null").count() == 3


def test_rejected_entries_are_counted_beside_the_posts(spark, scratch):
    rows = [{"post_url": u, "post_title": t} for u, t in ((None, "a"), (None, "a"), (None, "b"), ("https://x/201/06/", "a"), ("https://x/", "a"))]
    entries(spark, rows).write.parquet(f"{scratch}/post_entries.parquet")
    spark.createDataFrame([], "post_url string, post_datetime timestamp, note string").write.parquet(f"{scratch}/time_fixes.parquet")
    assert queries.clean_posts(spark, scratch).count() == 1
    assert {tuple(r) for r in written(spark, "snapshots", "rejected_counts").collect()} == {("null_url", 2), ("bad_path", 1)}


def test_a_later_crawl_tells_what_changed(spark):
    post = '<article class="hentry"><h2 class="entry-title"><a href="{}">{}</a></h2></article>'
    a, b = BLOG.format("a"), BLOG.format("b")
    later = START + 99 * DAY
    pages = spark.createDataFrame([
        (a + "/page/1", later, 200, post.format("/1/", "one") + post.format("/2/", "two, edited")), (a + "/page/2", later, 200, post.format("/4/", "four")),
        (b + "/page/1", later, 200, post.format("/1/", "one")), (b + "/page/2", later, 404, None)], CRAWL_PAGES)
    old = [(a + "/1/", "one"), (a + "/1/", "first"), (a + "/2/", "two"), (a + "/3/", "three"), (b + "/3/", "three"), (BLOG.format("c") + "/1/", "one"), (None, "x")]
    stored = entries(spark, [{"post_url": u, "post_title": t, "crawled_at": START - k * DAY} for k, (u, t) in enumerate(old)])
    again = recrawl.recrawled_entries(pages)
    assert {(r["blog_key"], r["page_no"], r["crawled_at"]) for r in again.collect()} == {("a", 1, later), ("a", 2, later), ("b", 1, later)}
    found = recrawl.apply_recrawl(stored, again, pages).select("post_url", "change", "post_title").collect()
    assert sorted(map(tuple, found)) == [
        (a + "/1/", "same", "one"), (a + "/2/", "edited", "two, edited"), (a + "/3/", "removed", "three"), (a + "/4/", "new", "four"),
        (b + "/1/", "new", "one"), (b + "/3/", "unseen", "three")]


def test_the_largest_shift_of_a_department(spark):
    posts = pairs(spark, {"up": [0, 4, 4, 4, 5, 5, 5], "flat": range(6), "ends": [0, 0, 5, 5]})
    found = {r["department"]: tuple(r)[1:] for r in rep.publishing_shifts(posts, posts).collect()}
    assert found["flat"] == (None,) * 4
    month, before, after, explained = found["up"]
    assert (month, before, after) == (dt.datetime(2015, 5, 1), 0.25, 3.0) and explained == pytest.approx(10.0833333 / 10.8333333)
    # Splits after the first and before the last month remove as much; the earlier one counts.
    assert found["ends"][0] == dt.datetime(2015, 2, 1)


def test_months_grow_as_posts_are_found(spark):
    at = lambda month, day=1: dt.datetime(2017, month, day)
    rows = [(at(1), at(1, 31)), (at(1), at(3)), (at(3), at(1)), (at(3), None), (None, at(1))]
    found = spark.createDataFrame(rows, "post_datetime timestamp, found_at timestamp")
    until = spark.createDataFrame([(at(4, 2),)], "t timestamp")
    got = [(r["month"].month, r["as_of"].month, r["n"], r["share"]) for r in rep.monthly_count_vintages(found, until).orderBy("month", "as_of").collect()]
    assert got == [(1, 1, 1, 0.5), (1, 2, 1, 0.5), (1, 3, 2, 1.0), (1, 4, 2, 1.0), (2, 2, 0, None), (2, 3, 0, None), (2, 4, 0, None), (3, 3, 1, 0.5), (3, 4, 2, 1.0)]


def test_names_are_followed_to_the_present_one(spark):
    at = lambda year: dt.datetime(year, 1, 1)
    changes = [
        ("a", "b", at(2001)), ("b", "c", at(2002)), ("c", "d", at(2000)), ("closed", None, at(2003)), ("e", "closed", at(2003)), ("same", "same", at(2001)),
        # x and y took turns; z led there.  p, q and r changed at one time.
        ("z", "x", at(2020)), ("x", "y", at(2010)), ("y", "x", at(2012)), ("p", "q", at(2001)), ("q", "r", at(2001)), ("r", "p", at(2001))]
    changes += [(f"chain-{k}", f"chain-{k + 1}", at(2001)) for k in range(37)]
    found = {r["old_department"]: r["present"] for r in renames.present_names(spark.createDataFrame(changes, DEPARTMENT_CHANGES)).collect()}
    assert {k: v for k, v in found.items() if "chain" not in k} == {
        "a": "d", "b": "d", "c": "d", "e": "closed", "same": "same", "z": "x", "x": "x", "y": "x", "p": "p", "q": "p", "r": "p"}
    assert [found[f"chain-{k}"] for k in range(37)] == ["chain-37"] * 37


def test_posts_count_once_under_a_present_name(spark):
    url = "https://www.example.org/organisations/{}"
    blogs = [("a", ["old", "older"]), ("a", ["old"]), ("b", ["old", "new"]), ("c", ["other", None])]
    catalog = spark.createDataFrame([(b, [d and url.format(d) for d in ds]) for b, ds in blogs], "blog_url string, blog_departments array<string>")
    changes = spark.createDataFrame([("old", "new", START), ("older", "old", START)], DEPARTMENT_CHANGES)
    posts = spark.createDataFrame([("a", START), ("a", START), ("b", START), ("c", START), ("a", None), ("d", START), (None, START)], "blog_url string, post_datetime timestamp")
    got = rep.annual_current_departments(posts, catalog, changes).collect()
    assert sorted(map(tuple, got)) == [(dt.datetime(2017, 1, 1), "new", 3, 2), (dt.datetime(2017, 1, 1), "other", 1, 0)]
    unchanged = rep.annual_current_departments(posts, catalog, changes.limit(0)).agg(F.sum("n"), F.sum("n_former")).first()
    assert tuple(unchanged) == (7, 0)
