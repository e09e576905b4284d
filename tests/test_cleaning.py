"""Cleaning and catalogue rules on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt



from pubtrends.functions import floor_week, last_path_segment, parse_post_time, trailing_letters, url_date
from pubtrends.operators import catalog as cat
from pubtrends.operators import clean
from pubtrends.schemas import DIRECTORY_ENTRIES, LAPSED_BLOGS, POST_ENTRIES, TIME_FIXES

H = "https://{}.blog.example.org"
D = "https://www.example.org/organisations/{}"


def entries(spark, rows):
    full = [("k", 1, u, t, "title", "blurb", dt.datetime(2018, 4, 1)) for u, t in rows]
    return spark.createDataFrame(full, POST_ENTRIES)


def test_parse_post_time_accepts_only_the_listed_shapes(spark):
    raw = ["2018-04-01T00:30:00+01:00", "2018-01-06T12:00:00Z", "20170304T101010", "2017-03-04",
           "2017-02-30", "2018", "Sunday 12 March 2017", " 2017-03-04", "2017-03-04\n", "2017-03-04T10:10:10-05:30"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = dict(df.select("raw", parse_post_time("raw").alias("t")).collect())
    assert got["2018-04-01T00:30:00+01:00"] == dt.datetime(2018, 3, 31, 23, 30)
    assert got["2018-01-06T12:00:00Z"] == dt.datetime(2018, 1, 6, 12)
    assert got["20170304T101010"] == dt.datetime(2017, 3, 4, 10, 10, 10)
    assert got["2017-03-04"] == dt.datetime(2017, 3, 4)
    assert got["2017-03-04T10:10:10-05:30"] == dt.datetime(2017, 3, 4, 15, 40, 10)
    for bad in ["2017-02-30", "2018", "Sunday 12 March 2017", " 2017-03-04", "2017-03-04\n"]:
        assert got[bad] is None, bad


def test_url_date_reads_only_the_date_after_the_host(spark):
    urls = [H.format("a") + "/2018/01/07/b/", H.format("a") + "/x/2018/01/07/b/",
            H.format("a") + "/2018/02/30/b/", H.format("a") + "/201/06/01/c/"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(url_date("u")).collect()]
    assert got == [dt.datetime(2018, 1, 7), None, None, None]


def test_clean_posts_order_of_steps(spark):
    a, b = H.format("alpha"), H.format("beta")
    rows = [
        (a + "/2018/01/06/a/", "2018-01-06T12:00:00+00:00"),
        (a + "/2018/01/06/a/", "2018-01-06T12:00:00+00:00"),  # exact repeat
        (a + "/2018/01/07/b/", None),                          # date from the URL
        (a + "/201/06/01/c/", None),                           # malformed, rejected
        (a + "/2016/06/01/d/", None),                          # '2016/06' is not malformed
        (None, "2018-01-01T00:00:00Z"),                        # null URL, rejected
        (b + "/undated/", None),                               # corrected below
        (b + "/2018/03/01/e/", "1 March 2018"),                # unparseable: no URL fallback
    ]
    fixes = spark.createDataFrame([(b + "/undated/", dt.datetime(2018, 1, 23), None),
                                   (b + "/missing/", dt.datetime(2000, 1, 1), None)], TIME_FIXES)
    got = {r.post_url: r for r in clean.clean_posts(entries(spark, rows), fixes).collect()}
    assert len(got) == 5
    assert got[a + "/2018/01/07/b/"].post_datetime == dt.datetime(2018, 1, 7)
    assert got[a + "/2016/06/01/d/"].post_datetime == dt.datetime(2016, 6, 1)
    assert got[b + "/undated/"].post_datetime == dt.datetime(2018, 1, 23)
    assert got[b + "/2018/03/01/e/"].post_datetime is None
    assert got[a + "/2018/01/06/a/"].blog_url == a and got[a + "/2018/01/06/a/"].blog_name == "alpha"


def test_edited_title_gives_two_posts(spark):
    url = H.format("alpha") + "/2018/01/06/a/"
    df = spark.createDataFrame([
        ("k", 1, url, None, "Old", "b", dt.datetime(2018, 4, 1)),
        ("k", 2, url, None, "New", "b", dt.datetime(2018, 5, 1)),
        ("k", 3, url, None, "New", "b", dt.datetime(2018, 6, 1)),
    ], POST_ENTRIES)
    fixes = spark.createDataFrame([], TIME_FIXES)
    assert clean.clean_posts(df, fixes).count() == 2


def test_reject_reasons(spark):
    df = entries(spark, [(None, None), ("https://x.blog.example.org/201/06/01/a", None),
                         ("https://x.blog.example.org/2011/06/01/a", None)])
    got = sorted((r.post_url or "", r.reason or "") for r in
                 clean.flag_bad_urls(clean.dedup_listing_entries(df)).collect())
    assert got == [("", "null_url"), ("https://x.blog.example.org/201/06/01/a", "bad_path"),
                   ("https://x.blog.example.org/2011/06/01/a", "")]


def test_department_strings(spark):
    df = spark.createDataFrame([(D.format("digital"),), (D.format("hs3-rail-ltd"),), (D.format("x") + "/",),
                                ("",), (None,), ("no-slash",)], "d string")
    got = [tuple(r) for r in df.select(last_path_segment("d"), trailing_letters("d")).collect()]
    assert got == [("digital", "digital"), ("hs3-rail-ltd", "-rail-ltd"), (None, None),
                   (None, None), (None, None), (None, "no-slash")]


def catalog_fixture(spark):
    directory = spark.createDataFrame([
        (H.format("alpha"), "Alpha", D.format("digital"), "t", dt.datetime(2018, 4, 1)),
        (H.format("beta"), " Beta\n", D.format("digital") + " " + D.format("cabinet"), None, dt.datetime(2018, 4, 1)),
        (H.format("gamma"), "Gamma", "", "t", dt.datetime(2018, 4, 1)),
        (H.format("delta"), "Delta", None, "t", dt.datetime(2018, 4, 1)),
        (H.format("eps"), "Eps", D.format("a") + "  " + D.format("b"), "t", dt.datetime(2018, 4, 1)),
    ], DIRECTORY_ENTRIES)
    lapsed = spark.createDataFrame([
        (H.format("old"), "Old", [D.format("cabinet")], ["Cabinet"]),
        (H.format("bare"), None, [], []),
        (H.format("pair"), "Pair", [D.format("x") + " " + D.format("y"), None], ["X", "", None]),
    ], LAPSED_BLOGS)
    return cat.build_blog_catalog(directory, lapsed)


def test_build_blog_catalog_arrays(spark):
    got = {r.blog_url.split("//")[1].split(".")[0]: r for r in catalog_fixture(spark).collect()}
    assert got["beta"].blog_departments == [D.format("digital"), D.format("cabinet")]
    assert got["beta"].department_names == ["digital", "cabinet"]
    assert got["gamma"].blog_departments == [""] and got["gamma"].department_names == [None]
    assert got["delta"].blog_departments == [None] and got["delta"].department_names == [None]
    assert got["eps"].blog_departments == [D.format("a"), "", D.format("b")]
    assert got["old"].blog_topic is None and got["old"].department_names == ["Cabinet"]
    assert got["bare"].blog_departments == []
    assert got["pair"].blog_departments == [D.format("x"), D.format("y"), None]
    assert got["pair"].department_names == ["X", "", None]


def test_post_departments_and_focus(spark):
    catalog = catalog_fixture(spark)
    posts = spark.createDataFrame([
        ("p1", dt.datetime(2018, 1, 1), "t", "b", H.format("alpha"), "alpha"),
        ("p2", dt.datetime(2018, 1, 2), "t", "b", H.format("beta"), "beta"),
        ("p3", None, "t", "b", H.format("gamma"), "gamma"),
        ("p4", dt.datetime(2018, 1, 3), "t", "b", H.format("bare"), "bare"),
        ("p5", dt.datetime(2018, 1, 4), "t", "b", H.format("orphan"), "orphan"),
        ("p6", dt.datetime(2018, 1, 5), "t", "b", H.format("alpha") + "/", "alpha"),
    ], "post_url string, post_datetime timestamp, post_title string, post_blurb string, blog_url string, blog_name string")
    pairs = sorted((r.post_url, r.department or "") for r in cat.post_departments(posts, catalog).collect())
    assert pairs == [("p1", "digital"), ("p2", "cabinet"), ("p2", "digital"), ("p3", "")]
    from pubtrends.config import SiteConfig

    cfg = SiteConfig(focus="digital")
    focus = sorted((r.blog_name, r.sole) for r in cat.focus_blogs(catalog, cfg).collect())
    assert focus == [(" Beta\n", False), ("Alpha", True)]
    assert sorted(r.post_url for r in cat.focus_blog_posts(posts, catalog, cfg).collect()) == ["p1", "p2"]
    linked = {r.post_url: r.matched for r in cat.posts_with_blogs(posts, catalog).collect()}
    assert linked == {"p1": True, "p2": True, "p3": True, "p4": True, "p5": False, "p6": False}
    unmatched = sorted((r.blog_url, r.n) for r in cat.unmatched_post_blogs(posts, catalog).collect())
    assert unmatched == [(H.format("alpha") + "/", 1), (H.format("orphan"), 1)]


def test_floor_week_starts_on_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 6, 12),), (dt.datetime(2018, 1, 7),),
                                (dt.datetime(2018, 3, 31, 23, 30),)], "t timestamp")
    got = [r[0] for r in df.select(floor_week("t")).collect()]
    assert got == [dt.datetime(2017, 12, 31), dt.datetime(2018, 1, 7), dt.datetime(2018, 3, 25)]
    monday = [r[0] for r in df.select(floor_week("t", "Monday")).collect()]
    assert monday == [dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 1), dt.datetime(2018, 3, 26)]


def test_archive_reconciliation_null_safe(spark):
    links = spark.createDataFrame([
        ("https://web.archive.example.net/web/2018*/https://a.blog.example.org/", "i", "A"),
        ("https://web.archive.example.net/web/2018*/https://a.blog.example.org/", "i", "A"),
        ("https://web.archive.example.net/web/2018*/http://b.blog.example.org/", "i", "B"),
        ("https://web.archive.example.net/web/2018*/https://www.example.org/help", "i", "Help"),
    ], "href string, index_page string, link_text string")
    urls = cat.archive_blog_urls(links)
    assert sorted((r.blog_url or "") for r in urls.collect()) == ["", "https://a.blog.example.org",
                                                                  "https://a.blog.example.org"]
    directory = spark.createDataFrame([
        ("https://a.blog.example.org", "A", "", None, dt.datetime(2018, 4, 1)),
        ("https://c.blog.example.org", "C", "", None, dt.datetime(2018, 4, 1)),
    ], DIRECTORY_ENTRIES)
    assert [r.blog_url for r in cat.unarchived_blogs(directory, urls).collect()] == ["https://c.blog.example.org"]
    assert [r.blog_url for r in cat.discontinued_urls(urls, directory).collect()] == [None]

