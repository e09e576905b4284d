"""Reports on a small hand-built network of blogs, with values worked out by hand.

Focus department: 'digital'.  Blogs: alpha (digital), beta (digital and
cabinet, shared), gamma (empty department string), old (discontinued,
cabinet), bare (discontinued, no departments); posts also come from an
'orphan' blog that is in no catalogue.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pubtrends.config import SiteConfig
from pubtrends.operators import catalog as cat
from pubtrends.operators import clean
from pubtrends.operators.ranking import top_n_with_ties
from pubtrends.operators.trend import loess_trend
from pubtrends.plans import reports as rep
from pubtrends.schemas import DIRECTORY_ENTRIES, LAPSED_BLOGS, POST_ENTRIES, TIME_FIXES

CFG = SiteConfig(focus="digital", top_n=1)
H = "https://{}.blog.example.org"
D = "https://www.example.org/organisations/{}"
T = dt.datetime


@pytest.fixture(scope="module")
def stages(spark):
    listed = T(2018, 4, 1)
    directory = spark.createDataFrame([
        (H.format("alpha"), "Alpha", D.format("digital"), "x", listed),
        (H.format("beta"), "Beta", D.format("digital") + " " + D.format("cabinet"), "x", listed),
        (H.format("gamma"), "Gamma", "", "x", listed),
    ], DIRECTORY_ENTRIES)
    lapsed = spark.createDataFrame([
        (H.format("old"), "Old", [D.format("cabinet")], ["Cabinet"]),
        (H.format("bare"), "Bare", [], []),
    ], LAPSED_BLOGS)
    raw = [
        ("alpha", "/2018/01/06/a/", "2018-01-06T12:00:00+00:00"),
        ("alpha", "/2018/01/06/a/", "2018-01-06T12:00:00+00:00"),
        ("alpha", "/2018/01/07/b/", None),
        ("alpha", "/201/06/01/c/", None),
        ("beta", "/undated/", None),
        ("beta", "/2018/04/01/d/", "2018-04-01T00:30:00+01:00"),
        ("gamma", "/2018/03/05/e/", "2018-03-05T09:00:00+00:00"),
        ("old", "/2018/01/08/f/", "2018-01-08T09:00:00+00:00"),
        ("bare", "/2018/03/06/g/", "2018-03-06T09:00:00+00:00"),
        ("orphan", "/2018/03/07/h/", "2018-03-07T09:00:00+00:00"),
    ]
    entries = spark.createDataFrame(
        [(b, 1, H.format(b) + p, t, "Title", "Blurb", listed) for b, p, t in raw], POST_ENTRIES
    )
    fixes = spark.createDataFrame([(H.format("beta") + "/undated/", T(2018, 1, 23), "hand fix")], TIME_FIXES)
    posts = clean.clean_posts(entries, fixes, CFG).cache()
    catalog = cat.build_blog_catalog(directory, lapsed).cache()
    pairs = cat.post_departments(posts, catalog, CFG).cache()
    return {
        "posts": posts, "catalog": catalog, "pairs": pairs,
        "linked": cat.posts_with_blogs(posts, catalog, CFG),
        "focused": cat.focus_blog_posts(posts, catalog, CFG),
    }


def by_period(df, period="month"):
    return {r[period]: tuple(r)[1:] for r in df.collect()}


def test_clean_and_pairs(stages):
    assert stages["posts"].count() == 8
    counts = {r.department: r.n for r in stages["pairs"].groupBy("department").count().withColumnRenamed("count", "n").collect()}
    assert counts == {"digital": 4, "cabinet": 3, None: 1}


def test_weekly_posts_is_filled_with_null(stages):
    got = by_period(rep.weekly_posts(stages["posts"], CFG), "week")
    assert len(got) == 13
    assert sum(1 for v in got.values() if v[0] is None) == 8
    assert {k: v[0] for k, v in got.items() if v[0] is not None} == {
        T(2017, 12, 31): 1, T(2018, 1, 7): 2, T(2018, 1, 21): 1, T(2018, 3, 4): 3, T(2018, 3, 25): 1}
    assert sum(v[0] for v in got.values() if v[0]) == 8


def test_monthly_series(stages):
    posts, pairs, focused = stages["posts"], stages["pairs"], stages["focused"]
    months = [T(2018, 1, 1), T(2018, 2, 1), T(2018, 3, 1)]

    def col(df, i=0):
        got = by_period(df)
        return [got[m][i] for m in months]

    assert col(rep.monthly_focus(pairs, posts, CFG)) == [3, None, 1]
    assert col(rep.monthly_active_departments(pairs, posts, CFG)) == [2, None, 3]
    assert col(rep.monthly_active_blogs(posts, CFG)) == [3, None, 4]
    ppad = by_period(rep.posts_per_active_department(pairs, posts, CFG))
    assert [ppad[m][:2] for m in months] == [(5, 2), (None, None), (3, 3)]
    ppab = by_period(rep.posts_per_active_blog(posts, CFG))
    assert [ppab[m][:2] for m in months] == [(4, 3), (None, None), (4, 4)]
    assert col(rep.monthly_active_focus_blogs(focused, posts, CFG)) == [2, None, 1]
    ppfb = by_period(rep.posts_per_active_focus_blog(focused, posts, CFG))
    assert [ppfb[m] for m in months] == [(3, 2, 1.5), (None, None, None), (1, 1, 1.0)]


def test_weekly_active_counts(stages):
    posts, pairs = stages["posts"], stages["pairs"]
    blogs = {k: v[0] for k, v in by_period(rep.weekly_active_blogs(posts, CFG), "week").items() if v[0]}
    assert blogs == {T(2017, 12, 31): 1, T(2018, 1, 7): 2, T(2018, 1, 21): 1, T(2018, 3, 4): 3, T(2018, 3, 25): 1}
    # The gamma blog's null department counts as one active department in its week.
    depts = {k: v[0] for k, v in by_period(rep.weekly_active_departments(pairs, posts, CFG), "week").items() if v[0]}
    assert depts == {T(2017, 12, 31): 1, T(2018, 1, 7): 2, T(2018, 1, 21): 2, T(2018, 3, 4): 1, T(2018, 3, 25): 2}


def test_focus_share_leaves_out_the_null_department(stages):
    months = [T(2018, 1, 1), T(2018, 2, 1), T(2018, 3, 1)]
    got = by_period(rep.monthly_focus_share(stages["pairs"], stages["posts"], CFG))
    assert [got[m] for m in months] == [(3, 5, 0.6), (None, None, None), (1, 2, 0.5)]


def test_turnover_counts_first_and_last_months(stages):
    posts, pairs = stages["posts"], stages["pairs"]
    months = [T(2018, 1, 1), T(2018, 2, 1), T(2018, 3, 1)]
    depts = by_period(rep.department_turnover(pairs, posts, CFG))
    # digital and cabinet both start in January and end on 31 March; the null department is left out.
    assert [depts[m] for m in months] == [(2, None), (None, None), (None, 2)]
    blogs = by_period(rep.blog_turnover(posts, CFG))
    assert [blogs[m] for m in months] == [(3, 2), (None, None), (3, 4)]


def test_focus_vs_other_counts_shared_posts_on_both_sides(stages):
    got = rep.weekly_focus_vs_other(stages["pairs"], stages["posts"], CFG).collect()
    assert len(got) == 26
    focus = {r.week: r.n for r in got if r.is_focus and r.n}
    other = {r.week: r.n for r in got if not r.is_focus and r.n}
    assert focus == {T(2017, 12, 31): 1, T(2018, 1, 7): 1, T(2018, 1, 21): 1, T(2018, 3, 25): 1}
    assert other == {T(2018, 1, 7): 1, T(2018, 1, 21): 1, T(2018, 3, 25): 1}
    weekly_focus = {r.week: r.n for r in rep.weekly_focus(stages["pairs"], stages["posts"], CFG).collect() if r.n}
    assert weekly_focus == focus


def test_top_blogs_keep_ties(spark, stages):
    counts = stages["posts"].groupBy("blog_name").count().withColumnRenamed("count", "n")
    top = sorted(r.blog_name for r in top_n_with_ties(counts, "n", 1).collect())
    assert top == ["alpha", "beta"]
    panel = rep.monthly_top_blogs(stages["linked"], stages["posts"], CFG).collect()
    groups = {(r.blog_name, r.is_focus) for r in panel}
    assert groups == {("alpha", True), ("beta", True)}
    assert len(panel) == 3 * 2


def test_top_departments_always_add_focus(stages):
    cfg = SiteConfig(focus="cabinet", top_n=1)
    got = rep.monthly_top_departments(stages["pairs"], stages["posts"], cfg).collect()
    assert {(r.department, r.is_focus) for r in got} == {("digital", False), ("cabinet", True)}
    annual = rep.annual_top_departments(stages["pairs"], SiteConfig(focus="cabinet", top_n=1, last_year=2018)).collect()
    assert sorted((r.department, r.n) for r in annual) == [("cabinet", 3), ("digital", 4)]
    none = rep.annual_top_departments(stages["pairs"], SiteConfig(focus="cabinet", top_n=1, last_year=2017)).collect()
    assert none == []


def test_timelines_and_orders(stages):
    orders = {r.department: r for r in rep.department_axis_orders(stages["pairs"]).collect()}
    assert set(orders) == {"digital", "cabinet"}
    assert (orders["cabinet"].by_name, orders["digital"].by_name) == (1, 2)
    assert (orders["digital"].by_volume, orders["cabinet"].by_volume) == (1, 2)
    rows = rep.timeline_by_first_post(stages["pairs"], CFG).collect()
    assert len(rows) == 8
    null_rows = [r for r in rows if r.department is None]
    assert len(null_rows) == 1 and null_rows[0].position is None
    assert null_rows[0].first_post == T(2018, 3, 5, 9)


def test_empty_input_gives_empty_calendar(spark, stages):
    empty = stages["posts"].limit(0)
    assert rep.weekly_posts(empty, CFG).count() == 0
    assert rep.post_date_range(empty).collect()[0] == (None, None)


# ---- LOESS -------------------------------------------------------------------

def brute_force_loess(xs, ys, grid, span):
    """Direct weighted least squares of a quadratic in x at every grid point."""
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    q = int(np.floor(span * len(xs)))
    out = []
    for x0 in grid:
        if q < 1:
            out.append(None)
            continue
        d = np.abs(xs - x0)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) if h > 0 else np.zeros_like(d)
        if (w > 0).sum() < 3:
            out.append(None)
            continue
        X = np.vstack([np.ones_like(xs), xs - x0, (xs - x0) ** 2]).T
        W = np.diag(w)
        beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ ys)
        out.append(beta[0])
    return out


def _series(spark, name, start, values):
    rows = [(name, start + dt.timedelta(days=7 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, period timestamp, n long")


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    values = [int(v) for v in rng.integers(0, 40, size=60)]
    for i in (3, 4, 17, 40):
        values[i] = None
    start = T(2015, 1, 4)
    df = _series(spark, "s", start, values)
    got = {r.period: r for r in loess_trend(df, 0.2).collect()}
    xs = [(start + dt.timedelta(days=7 * i) - T(1970, 1, 1)).days for i, v in enumerate(values) if v is not None]
    ys = [v for v in values if v is not None]
    grid = [(start + dt.timedelta(days=7 * i) - T(1970, 1, 1)).days for i in range(len(values))]
    want = brute_force_loess(xs, ys, grid, 0.2)
    assert len(got) == len(values)
    for i, w in enumerate(want):
        r = got[start + dt.timedelta(days=7 * i)]
        assert r.i == i
        if w is None:
            assert r.trend is None
        else:
            assert r.trend == pytest.approx(w, rel=1e-9, abs=1e-9)


def test_loess_recovers_a_quadratic_and_skips_short_series(spark):
    values = [3 + 0.5 * i - 0.02 * i * i for i in range(30)]
    df = spark.createDataFrame([("q", T(2016, 1, 3) + dt.timedelta(days=7 * i), v) for i, v in enumerate([None, *values[1:]])], "series string, period timestamp, n double")
    got = loess_trend(df.selectExpr("series", "period", "n"), 0.5).collect()
    assert len(got) == 29
    for r in got:
        assert r.trend == pytest.approx(values[r.i + 1], abs=1e-7)
    short = loess_trend(_series(spark, "t", T(2016, 1, 3), [1, 2, 3, 4]), 0.2).collect()
    assert all(r.trend is None for r in short)


def test_positions_in_parallel_equal_single_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from pubtrends.operators.ranking import positions

    keys = spark.createDataFrame([(f"d{i % 977:04d}-{i}", (i * 37) % 101) for i in range(3000)], "department string, n long")
    order = [F.col("n").desc(), F.col("department").asc()]
    want = {r.department: r.p for r in keys.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    got = {r.department: r.p for r in positions(keys.repartition(7), order, "p", single_task_rows=10).collect()}
    assert got == want


def test_weekly_trend_on_real_tables_matches_brute_force(spark):
    from pubtrends.plans.stages import Stages
    from tests.conftest import data_dir

    posts = Stages(spark, data_dir("sf0.01")).posts
    weekly = sorted((r.week, r.n) for r in rep.weekly_posts(posts).collect())
    epoch = T(1970, 1, 1)
    xs = [(w - epoch).days for w, n in weekly if n is not None]
    ys = [n for w, n in weekly if n is not None]
    first = min(w for w, n in weekly if n is not None)
    last = max(w for w, n in weekly if n is not None)
    grid = [w for w, _ in weekly if first <= w <= last]
    want = brute_force_loess(xs, ys, [(w - epoch).days for w in grid], 0.2)
    got = {r.period: r.trend for r in rep.weekly_posts_trend(posts).collect()}
    assert set(got) == set(grid)
    for w, expected in zip(grid, want):
        if expected is None:
            assert got[w] is None
        else:
            assert got[w] == pytest.approx(expected, rel=1e-8, abs=1e-8)


def test_top_blogs_sole_membership_flags_only_single_department_blogs(stages):
    panel = rep.monthly_top_blogs(stages["linked"], stages["posts"], CFG, membership="sole").collect()
    assert {(r.blog_name, r.is_focus) for r in panel} == {("alpha", True), ("beta", False)}
