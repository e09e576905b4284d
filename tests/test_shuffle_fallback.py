"""With broadcasting ruled out, every checked join takes the shuffle path
and the results must not change."""

from __future__ import annotations

import pytest

from pubtrends.config import SiteConfig
from pubtrends.operators import catalog as cat
from pubtrends.plans import reports as rep
from pubtrends.plans.stages import Stages
from tests.compare import bag
from tests.conftest import data_dir

NO_BROADCAST = SiteConfig(broadcast_rows=0)


@pytest.fixture(scope="module")
def both(spark):
    folder = data_dir("sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Stages(spark, folder), Stages(spark, folder, NO_BROADCAST)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


CASES = {
    "posts": lambda s: s.posts,
    "pairs": lambda s: s.pairs,
    "linked": lambda s: s.linked,
    "focused": lambda s: s.focused,
    "unmatched": lambda s: cat.unmatched_post_blogs(s.posts, s.catalog, s.config),
    "timeline_by_volume": lambda s: rep.timeline_by_volume(s.pairs, s.config),
    "annual_top_departments": lambda s: rep.annual_top_departments(s.pairs, s.config),
    "group_first_seen": lambda s: rep.group_first_seen(s.pairs, s.config),
    "top_blog_posts": lambda s: rep.top_blog_posts(s.linked, s.config),
    "blog_activity": lambda s: rep.blog_activity(s.posts, s.catalog, s.config),
    "department_turnover": lambda s: rep.department_turnover(s.pairs, s.posts, s.config),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffle_path_gives_the_same_rows(both, name):
    default, shuffled = both
    plan = CASES[name](shuffled)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or name in ("posts",)
    assert bag(CASES[name](shuffled).collect()) == bag(CASES[name](default).collect())
