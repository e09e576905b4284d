"""Every query with reference SQL returns the same rows as DuckDB runs of that SQL."""

from __future__ import annotations

import pytest

from pubtrends.plans import queries
from pubtrends.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(queries, name)(spark, path)
    assert_same(df, path, REFERENCE_SQL[name])
