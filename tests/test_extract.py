"""HTML extraction: round trips of rendered rows, and broken markup."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re

import pytest

from pubtrends.operators.extract import html_select_all, html_select_first
from pubtrends.operators.htmldom import parse, select, value_of
from pubtrends.plans import crawl

H = "https://{}.blog.example.org"
D = "https://www.example.org/organisations/{}"
FETCHED = dt.datetime(2018, 4, 2)
SCHEMA = "url string, fetched_at timestamp, status int, html string"


def esc(s):
    return htmllib.escape(s, quote=True)


def listing(posts):
    items = "".join(
        f'<article class="post hentry"><h2 class="entry-title"><a href="{esc(u)}">{esc(t)}</a></h2>'
        f'<time class="updated" datetime="{esc(d)}">x</time>'
        f'<div class="entry-summary"><p>{esc(b)}</p></div></article>'
        for u, d, t, b in posts
    )
    return f"<!DOCTYPE html><html><head><script>var s='<article class=\"hentry\">';</script></head><body>{items}</body></html>"


def home(name, depts, last_label):
    meta = "".join(f'<a href="{esc(u)}">{esc(n)}</a>' for u, n in depts)
    pager = f'<ul class="list-inline"><li><a>Page 2</a></li><li><a>{esc(last_label)}</a></li></ul>' if last_label else ""
    return (f'<html><body><span class="blog">Blog</span> <a href="x">{esc(name)}</a>'
            f'<div class="blog-meta">{meta}</div>{pager}</body></html>')


def test_listing_round_trip(spark):
    # Made-up posts for the test, with characters that need escaping.
    posts = [
        (H.format("a") + "/2018/01/06/x/", "2018-01-06T12:00:00Z", "Tabs\tand \"quotes\" & <b>", "  padded blurb "),
        ("/2017/02/03/relative/", "2017-02-03T01:02:03+01:00", "Ünïcode ✓", "line\nbreak"),
    ]
    pages = spark.createDataFrame([(H.format("a") + "/page/1", FETCHED, 200, listing(posts)),
                                   (H.format("a") + "/page/2", FETCHED, 404, None),
                                   (H.format("a") + "/about", FETCHED, 200, listing(posts))], SCHEMA)
    got = crawl.post_listing(pages).orderBy("position").collect()
    assert [(r.post_url, r.post_datetime, r.post_title, r.post_blurb) for r in got] == posts
    assert [r.position for r in got] == [1, 2]


def test_broken_listing_markup(spark):
    page = ('<article class="hentry"><h2 class="entry-title"><a href="/a/">One &amp; two</a></h2>'
            '<div class="entry-summary"><p>first<p>second</div></article>'
            '<article class="hentry"><h2 class="entry-title">No link</h2>'
            '<time class="updated">t</time></article>'
            '<article class="hentry"><h2 class="entry-title"><a href="/c/">Unclosed')
    pages = spark.createDataFrame([(H.format("b") + "/page/3", FETCHED, 200, page)], SCHEMA)
    got = crawl.post_listing(pages).orderBy("position").collect()
    assert [(r.post_title, r.post_url, r.post_datetime, r.post_blurb) for r in got] == [
        ("One & two", "/a/", None, "first"),
        ("No link", None, None, None),
        ("Unclosed", "/c/", None, None),
    ]


def test_directory_items_and_unclosed_paragraphs(spark):
    page = ('<html><head><script>var s = "<li data-blog-item><a href=\'bad\'>no</a></li></p>";</script></head>'
            '<body><ul><li data-blog-item data-blog-departments="' + D.format("a") + '  ' + D.format("b") + '/">'
            '<a href="' + H.format("one") + '"> One &amp; <b>Only</b>\n</a><p>Topic<b>new</p></li>'
            '<li data-blog-item><a href="' + H.format("two") + '/">Two</a></li>'
            '<li data-blog-item><span>no link</span><p>T</li></ul></body></html>')
    pages = spark.createDataFrame([("https://www.blog.example.org/all-blogs/?p=0", FETCHED, 200, page),
                                   ("https://www.blog.example.org/other", FETCHED, 200, page)], SCHEMA)
    got = [tuple(r) for r in crawl.crawl_blog_directory(pages).collect()]
    assert sorted(got, key=str) == sorted([
        (H.format("one"), " One & Only\n", D.format("a") + "  " + D.format("b") + "/", "Topicnew"),
        (H.format("two") + "/", "Two", None, None),
        (None, None, None, "T"),
    ], key=str)


def test_page_count_and_frontier(spark):
    blogs = ["a", "b", "c", "d", "e", "f"]
    pages = spark.createDataFrame([
        (H.format("a"), FETCHED, 200, home("A", [], "Page 12")),
        (H.format("b"), FETCHED, 200, home("B", [], "Next")),
        (H.format("c"), FETCHED, 200, home("C", [], "Page 1,204")),
        (H.format("d"), FETCHED, 200, home("D", [], None)),
        (H.format("e"), FETCHED, 404, None),
        (H.format("f"), FETCHED, 200, home("F", [], "Page 0")),
    ], SCHEMA)
    blog_df = spark.createDataFrame([(H.format(b),) for b in blogs + ["g"]], "blog_url string")
    got = {r.blog_url.split("//")[1][0]: (r.home_found, r.n_pages, r.bad_pager)
           for r in crawl.page_count(blog_df, pages).collect()}
    assert got == {"a": (True, 12, False), "b": (True, 1, True), "c": (True, 1204, False),
                   "d": (True, 1, False), "e": (False, 1, False), "f": (True, 1, True), "g": (False, 1, False)}
    frontier = crawl.page_frontier(crawl.page_count(blog_df, pages))
    assert frontier.where(f"blog_url = '{H.format('a')}'").count() == 12
    assert frontier.where(f"blog_url = '{H.format('a')}' and page_no = 12").collect()[0].url == H.format("a") + "/page/12"


def test_discontinued_meta_and_lookup(spark):
    pages = spark.createDataFrame([
        (H.format("old"), FETCHED, 200,
         home("Old &amp; gone", [(D.format("x") + " " + D.format("y"), "X Dept"), (D.format("z"), "")], None)),
        (H.format("nometa"), FETCHED, 200, "<html><body><p>nothing</p></body></html>"),
    ], SCHEMA)
    gone = spark.createDataFrame([(H.format("old"),), (H.format("nometa"),), (H.format("missing"),)], "blog_url string")
    got = {r.blog_url: r for r in crawl.discontinued_blog_meta(pages, gone).collect()}
    assert set(got) == {H.format("old"), H.format("nometa")}
    old = got[H.format("old")]
    assert old.blog_name == "Old &amp; gone"
    assert old.blog_departments == [D.format("x"), D.format("y"), D.format("z")]
    assert old.department_names == ["X Dept", ""]
    assert got[H.format("nometa")].blog_departments == [] and got[H.format("nometa")].blog_name is None
    wanted = spark.createDataFrame([(H.format("old"),), (H.format("old"),), (None,), (H.format("old") + "/",)], "url string")
    found = [r.found for r in crawl.page_lookup(wanted, pages).collect()]
    assert sorted(found) == [False, False, True, True]


def test_select_all_and_first(spark):
    page = '<div class="x"><a href="1">a</a><p><a>b</a></p></div><a href="3">c</a><!-- <a href="4"> -->'
    pages = spark.createDataFrame([("u", FETCHED, 200, page), ("v", FETCHED, 200, "<p>none</p>"),
                                   ("w", FETCHED, 404, None)], SCHEMA)
    allrows = [tuple(r) for r in html_select_all(pages, "a", "href").orderBy("url", "position").collect()]
    assert allrows == [("u", 1, "1"), ("u", 2, None), ("u", 3, "3")]
    first = {r.url: r.value for r in html_select_first(pages, ".x a").collect()}
    assert first == {"u": "a", "v": None}


def test_selector_combinators():
    root = parse('<div class="blog">B</div> <a>next</a><a>later</a><ul><li><a>in</a></li></ul><p><a>out</a></p>')
    assert [value_of(e, None) for e in select(root, ".blog + a")] == ["next"]
    assert [value_of(e, None) for e in select(root, "ul > li > a")] == ["in"]
    assert [value_of(e, None) for e in select(root, "li a")] == ["in"]


def test_crawl_round_trip_from_rendered_site(spark):
    """Render a small made-up network into stored pages and crawl it back."""
    import random

    rng = random.Random(3)
    blogs = {"alpha": 12, "beta": 1, "gamma": 7, "gone": 4}
    live = ["alpha", "beta", "gamma"]
    pages = []
    directory = "".join(
        f'<li data-blog-item data-blog-departments="{D.format("dept")}"><a href="{H.format(b)}">{b}</a><p>t</p></li>'
        for b in live)
    pages.append(("https://www.blog.example.org/all-blogs/?p=0", FETCHED, 200, f"<ul>{directory}</ul>"))
    archive = "".join(f'<li><a href="https://web.archive.example.net/web/2018*/{H.format(b)}/">{b}</a></li>'
                      for b in ["alpha", "gone", "gone"])
    pages.append(("https://web.archive.example.net/web/2018/x", FETCHED, 200,
                  f'<div class="entry-content"><ul>{archive}</ul></div>'))
    expected = []
    for blog, n in blogs.items():
        n_pages = (n + 4) // 5
        label = f"Page {n_pages}" if n_pages > 1 else None
        pages.append((H.format(blog), FETCHED, 200, home(blog.title(), [(D.format("dept"), "Dept")], label)))
        for page in range(1, n_pages + 1):
            posts = []
            for i in range((page - 1) * 5, min(n, page * 5)):
                day = rng.randint(1, 28)
                posts.append((f"{H.format(blog)}/2017/03/{day:02d}/p{i}/", f"2017-03-{day:02d}T10:00:00Z",
                              f"{blog} post {i}", f"blurb {i}"))
                expected.append((blog, page) + posts[-1])
            pages.append((f"{H.format(blog)}/page/{page}", FETCHED, 200, listing(posts)))
    pages.append((H.format("stray") + "/page/1", FETCHED, 200, listing([("u", "d", "t", "b")])))
    df = spark.createDataFrame(pages, SCHEMA)
    entries, counts = crawl.crawl_post_listings(df)
    got = sorted(tuple(r) for r in entries.collect())
    assert got == sorted(expected)
    assert {r.blog_url: r.n_pages for r in counts.collect()} == {
        H.format(b): (n + 4) // 5 for b, n in blogs.items()}


def _without_scripts(html: str) -> str:
    return re.sub(r"(?is)<script\b.*?</script>", "", html)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_counts_match_a_regex_count_on_stored_pages(spark, folder):
    from tests.conftest import data_dir

    pages = spark.read.parquet(f"{data_dir(folder)}/crawl_pages.parquet")
    rows = pages.where("status = 200 and html is not null").select("url", "html").collect()
    listing = [r for r in rows if re.search(r"/page/[0-9]+\Z", r.url)]
    want_entries = sum(len(re.findall(r"""class="[^"]*\bhentry\b""", _without_scripts(r.html))) for r in listing)
    assert crawl.post_listing(pages).count() == want_entries
    directory = [r for r in rows if r.url.startswith("https://www.blog.example.org/all-blogs/")]
    want_items = sum(len(re.findall(r"<[a-z]+[^>]*\sdata-blog-item[\s>=]", _without_scripts(r.html))) for r in directory)
    assert crawl.crawl_blog_directory(pages).count() == want_items


def test_crawl_reconcile_reports_pages_whose_counts_differ(spark):
    """A made-up crawl of two blogs against made-up stored entries."""
    directory = "".join(
        f'<li data-blog-item data-blog-departments="{D.format("dept")}"><a href="{H.format(b)}">{b}</a></li>'
        for b in ["alpha", "beta"])
    post = ("u", "2017-03-01T10:00:00Z", "t", "b")
    pages = [
        ("https://www.blog.example.org/all-blogs/?p=0", FETCHED, 200, f"<ul>{directory}</ul>"),
        (H.format("alpha"), FETCHED, 200, home("Alpha", [], "Page 4")),
        (H.format("alpha") + "/page/1", FETCHED, 200, listing([post, post])),
        (H.format("alpha") + "/page/2", FETCHED, 404, None),
        (H.format("alpha") + "/page/3", FETCHED, 200, listing([])),
        (H.format("beta"), FETCHED, 200, home("Beta", [], None)),
        (H.format("beta") + "/page/1", FETCHED, 200, listing([post])),
    ]
    cols = "blog_key string, page_no int, post_url string, post_datetime string, post_title string, post_blurb string"
    entries = spark.createDataFrame(
        [("alpha", 1) + post] * 2          # agrees with the stored page
        + [("alpha", 2) + post]            # page not stored
        + [("alpha", 3) + post] * 3        # stored page is empty
        + [("alpha", 5) + post]            # beyond the stored frontier
        + [("gamma", 1) + post],           # blog not in the stored crawl
        cols)
    got = sorted(tuple(r) for r in crawl.crawl_reconcile(spark.createDataFrame(pages, SCHEMA), entries).collect())
    assert got == [("alpha", 2, True, None, 1), ("alpha", 3, True, 0, 3), ("alpha", 5, False, None, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_reconcile_matches_a_brute_force_count(spark, folder):
    from collections import Counter

    from tests.conftest import data_dir

    pages = spark.read.parquet(f"{data_dir(folder)}/crawl_pages.parquet")
    entries = spark.read.parquet(f"{data_dir(folder)}/post_entries.parquet")
    frontier = crawl.page_frontier(crawl.blog_page_counts(pages)).collect()
    stored = {r.url: r.html for r in pages.where("status = 200 and html is not null").select("url", "html").collect()}
    crawl_counts, in_frontier = {}, set()
    for r in frontier:
        key = (re.match(r"https?://([-a-zA-Z0-9]+)", r.blog_url).group(1), int(r.page_no))
        in_frontier.add(key)
        if r.url in stored:
            n = len(re.findall(r"""class="[^"]*\bhentry\b""", _without_scripts(stored[r.url])))
            crawl_counts[key] = crawl_counts.get(key, 0) + n
    entry_counts = Counter((r.blog_key, r.page_no) for r in entries.select("blog_key", "page_no").collect())
    both_blogs = {k for k, _ in in_frontier} & {k for k, _ in entry_counts}
    want = set()
    for key in {k for k in in_frontier | set(entry_counts) if k[0] in both_blogs}:
        n_crawl, n_entries = crawl_counts.get(key), entry_counts.get(key, 0)
        if (n_crawl is None and n_entries > 0) or (n_crawl is not None and n_crawl != n_entries):
            want.add(key + (key in in_frontier, n_crawl, n_entries))
    got = {tuple(r) for r in crawl.crawl_reconcile(pages, entries).collect()}
    assert want and got == want
