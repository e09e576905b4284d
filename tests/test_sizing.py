"""The broadcast size check and the reuse of its results."""

from __future__ import annotations

import os

from pubtrends.operators.sizing import broadcast_if_bounded, is_small, remembered_sizes


def test_checks_tell_apart_similar_plans(spark, scratch):
    one = spark.createDataFrame([(1,)], "x int")
    three = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    assert is_small(one, 2) and not is_small(three, 2)
    a = spark.range(3).checkpoint()
    b = spark.range(30).checkpoint()
    assert is_small(a, 10) and not is_small(b, 10)


def test_rewritten_table_is_checked_again(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    assert is_small(spark.read.parquet(path), 10)
    spark.range(50).write.mode("overwrite").parquet(path)
    assert not is_small(spark.read.parquet(path), 10)


def test_file_replaced_under_its_name_is_checked_again(spark, scratch):
    import pandas as pd

    path = os.path.join(scratch, "t.parquet")
    pd.DataFrame({"x": range(5)}).to_parquet(path)
    with remembered_sizes():
        assert is_small(spark.read.parquet(path), 10)
    pd.DataFrame({"x": range(500)}).to_parquet(path)
    assert not is_small(spark.read.parquet(path), 10)


def test_few_wide_rows_are_not_small(spark):
    wide = spark.range(3).selectExpr("repeat('x', 1000) AS text")
    assert is_small(wide, 10) and not is_small(wide, 10, max_bytes=3000)


def test_bounded_broadcast_uses_the_bound(spark):
    big = spark.range(100)
    plan = broadcast_if_bounded(big, spark.range(3), 10).join(spark.range(1000), "id")
    assert "Broadcast" in plan._jdf.queryExecution().executedPlan().toString()
    plan = broadcast_if_bounded(big, None, 10).join(spark.range(1000).hint("merge"), "id")
    assert "SortMergeJoin" in plan._jdf.queryExecution().executedPlan().toString()
