"""The whole job against the single queries, and invariants between reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pubtrends.plans import queries
from pubtrends.plans.refresh import full_refresh
from pubtrends.plans.stages import Stages
from pubtrends.plans import reports as rep
from tests.compare import bag
from tests.conftest import data_dir


def test_full_refresh_outputs_equal_single_queries(spark, scratch):
    folder = data_dir("sf0.001")
    summary = {(r.stage, r.name): r for r in full_refresh(spark, folder, os.path.join(scratch, "run")).collect()}
    for key in [("snapshots", "posts"), ("snapshots", "blogs"), ("snapshots", "post_departments"),
                ("exports", "posts_tsv"), ("crawl", "shards"), ("reports", "monthly_top_departments"),
                ("reports", "weekly_focus_vs_other_trend"), ("quarantine", "rejected_entries")]:
        assert key in summary, key
    for name in ["monthly_top_departments", "timeline_by_last_post", "posts_per_active_focus_blog",
                 "weekly_posts_trend", "annual_top_departments"]:
        written = spark.read.parquet(summary[("reports", name)].path)
        assert bag(written.collect()) == bag(getattr(queries, name)(spark, folder).collect()), name
    assert summary[("snapshots", "posts")].rows == queries.clean_posts(spark, folder).count()


@pytest.fixture(scope="module")
def stage(spark):
    return Stages(spark, data_dir("sf0.01"))


def _total(df, col="n"):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_counts_add_up(stage):
    posts = stage.posts
    n_posts = posts.count()
    n_dated = posts.where("post_datetime is not null").count()
    assert _total(rep.posts_by_blog(posts)) == n_posts
    assert _total(rep.weekly_posts(posts)) == n_dated
    assert _total(rep.monthly_posts(posts)) == n_dated
    assert _total(rep.posts_per_active_blog(posts), "n_posts") == n_dated


def test_focus_series_agree(stage):
    vs = {r.week: r.n for r in rep.weekly_focus_vs_other(stage.pairs, stage.posts).collect() if r.is_focus}
    focus = {r.week: r.n for r in rep.weekly_focus(stage.pairs, stage.posts).collect()}
    assert vs == focus
    trend_vs = {r.period: r.trend for r in rep.weekly_focus_vs_other_trend(stage.pairs, stage.posts).collect()
                if r.series == "focus"}
    trend = {r.period: r.trend for r in rep.weekly_focus_trend(stage.pairs, stage.posts).collect()}
    assert trend_vs == trend


def test_active_counts_are_ratio_denominators(stage):
    def pair(a, a_col, b, b_col):
        left = {r.month: r[a_col] for r in a.collect()}
        right = {r.month: r[b_col] for r in b.collect()}
        assert left == right

    pair(rep.monthly_active_departments(stage.pairs, stage.posts), "n",
         rep.posts_per_active_department(stage.pairs, stage.posts), "n_departments")
    pair(rep.monthly_active_blogs(stage.posts), "n", rep.posts_per_active_blog(stage.posts), "n_blogs")
    pair(rep.monthly_active_focus_blogs(stage.focused, stage.posts), "n",
         rep.posts_per_active_focus_blog(stage.focused, stage.posts), "n_blogs")


def test_results_do_not_depend_on_partitioning(spark, stage):
    before = bag(rep.monthly_top_departments(stage.pairs, stage.posts).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = bag(rep.monthly_top_departments(stage.pairs.repartition(5), stage.posts.repartition(2)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
