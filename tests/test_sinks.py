"""Shards, snapshots, TSV export and the streaming jobs: exact round trips."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pubtrends.operators import clean
from pubtrends.schemas import CATALOG, POST_ENTRIES, POSTS, TIME_FIXES
from pubtrends.sources import shards, tsv
from pubtrends.sources.snapshot import table_snapshot
from pubtrends.streaming import posts as stream

T = dt.datetime


def entry_rows(key, n, title="t"):
    return [(key, i % 3 + 1, f"https://{key}.blog.example.org/2018/01/0{i % 9 + 1}/p{i}/",
             None, f"{title}{i}", "b", T(2018, 4, 1)) for i in range(n)]


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_shards_replace_only_their_blogs(spark, scratch):
    root = os.path.join(scratch, "shards")
    a = spark.createDataFrame(entry_rows("alpha", 5) + entry_rows("beta", 4), POST_ENTRIES)
    b = spark.createDataFrame(entry_rows("gamma", 3) + entry_rows("gamma", 1), POST_ENTRIES)
    shards.write_shards(a, root)
    shards.write_shards(b, root)
    shards.write_shards(b, root)  # a repeated batch after a stop
    rerun = spark.createDataFrame(entry_rows("alpha", 2, "edited"), POST_ENTRIES)
    shards.write_shards(rerun, root)
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not a shard")
    os.makedirs(os.path.join(root, "_temporary"), exist_ok=True)
    got = shards.shard_scan(spark, root)
    assert got.schema == POST_ENTRIES
    want = spark.createDataFrame(entry_rows("alpha", 2, "edited") + entry_rows("beta", 4)
                                 + entry_rows("gamma", 3) + entry_rows("gamma", 1), POST_ENTRIES)
    assert bag(got) == bag(want)


@pytest.mark.parametrize("stopped", ["while rows are written", "before the blogs are listed", "while the blogs are listed"])
def test_a_stopped_write_leaves_the_old_shards(spark, scratch, monkeypatch, stopped):
    root = os.path.join(scratch, "shards")
    old = spark.createDataFrame(entry_rows("alpha", 5) + entry_rows("beta", 4) + [(None, *entry_rows("x", 1)[0][1:])], POST_ENTRIES)
    shards.write_shards(old, root)
    new = spark.createDataFrame(entry_rows("alpha", 3, "new") + entry_rows("gamma", 30), POST_ENTRIES)
    with monkeypatch.context() as patch:
        if stopped == "while rows are written":
            failing = new.withColumn("post_title", F.when(F.col("post_title") == "t29", F.raise_error("stopped")).otherwise(F.col("post_title")))
            with pytest.raises(Exception, match="stopped"):
                shards.write_shards(failing, root)
        elif stopped == "before the blogs are listed":
            patch.setattr(shards, "_shards", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                shards.write_shards(new, root)
        else:
            crawled = new.select(F.when(F.col("blog_key") == "gamma", F.raise_error("stopped")).otherwise(F.col("blog_key")).alias("blog_key"))
            with pytest.raises(Exception, match="stopped"):
                shards.write_shards(new, root, crawled)
    assert bag(shards.shard_scan(spark, root).fillna("")) == bag(old.fillna(""))
    shards.write_shards(new, root)
    want = old.where("blog_key is null or blog_key = 'beta'").union(new)
    assert bag(shards.shard_scan(spark, root).fillna("")) == bag(want.fillna(""))
    assert [r["blog_key"] for r in shards.replaced_shards(spark, root).collect()] == ["alpha"]


def test_replaced_shards_are_not_read(spark, scratch):
    root = os.path.join(scratch, "shards")
    for title in ("first", "second"):
        shards.write_shards(spark.createDataFrame(entry_rows("alpha", 2, title), POST_ENTRIES), root)
    plan = shards.shard_scan(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_only_versions_with_current_shards_are_listed(spark, scratch):
    root = os.path.join(scratch, "shards")
    for title in ("first", "second"):
        shards.write_shards(spark.createDataFrame(entry_rows("alpha", 2, title), POST_ENTRIES), root)
    listed = {f.split("version=")[1].split("/")[0] for f in shards.shard_scan(spark, root).inputFiles() if "/shards/version=" in f}
    assert listed == {max(f.split("=")[1] for f in os.listdir(os.path.join(root, "shards")) if "=" in f)}
    none = spark.createDataFrame([], POST_ENTRIES)
    shards.write_shards(none, root, spark.createDataFrame([("alpha",)], "blog_key string"))
    assert shards.shard_scan(spark, root).count() == 0


def test_snapshot_keeps_arrays_and_times(spark, scratch):
    rows = [("u1", "n", None, ["a", None, ""], [None]), ("u2", None, "t", [], []),
            ("u3", "n", "t", None, ["x"])]
    df = spark.createDataFrame(rows, CATALOG)
    path = os.path.join(scratch, "blogs")
    table_snapshot(df.limit(1), path)
    back = table_snapshot(df, path)  # a rerun replaces the first write
    assert back.schema == CATALOG and bag(back) == bag(df)
    times = spark.createDataFrame([(T(2018, 1, 2, 3, 4, 5, 123456),)], "t timestamp")
    assert table_snapshot(times, os.path.join(scratch, "t")).collect()[0].t == T(2018, 1, 2, 3, 4, 5, 123456)


def test_exported_files_have_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(tsv, "FILE_ROWS", 10)
    df = spark.range(35).select(F.concat(F.lit("line\n"), "id").alias("value")).coalesce(1)
    tsv.write_tsv(df, scratch)
    parts = [os.path.join(scratch, f) for f in os.listdir(scratch) if f.endswith(".csv")]
    assert sorted(tsv.read_tsv(spark, p, df.schema).count() for p in parts) == [5, 10, 10, 10]
    assert bag(tsv.read_tsv(spark, scratch, df.schema)) == bag(df)


def test_tsv_round_trip(spark, scratch):
    # Made-up titles and blurbs with the characters the export must quote.
    rows = [
        ("https://a.blog.example.org/1/", T(2018, 1, 6, 12), "tab\there", 'say "hi"', "https://a.blog.example.org", "a"),
        ("https://a.blog.example.org/2/", None, "line\nbreak", "  padded  ", None, "a"),
        ("https://a.blog.example.org/3/", T(2017, 3, 4), "", None, "https://a.blog.example.org", None),
    ]
    df = spark.createDataFrame(rows, POSTS).repartition(2)
    path = os.path.join(scratch, "posts_tsv")
    tsv.write_tsv(df, path)
    assert bag(tsv.read_tsv(spark, path, POSTS)) == bag(df)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    for name in parts:
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            text = fh.read()
        if text:
            assert text.startswith("post_url\tpost_datetime\tpost_title\tpost_blurb\tblog_url\tblog_name\n")
    whole = "".join(open(os.path.join(path, n), encoding="utf-8").read() for n in parts)
    assert "2018-01-06T12:00:00Z" in whole and "\tNA\t" in whole and '"tab\there"' in whole


def test_blogs_export_pads_shorter_array(spark):
    df = spark.createDataFrame([("u", "n", None, ["d1", "d2"], ["N1"]), ("v", "m", None, [], [])], CATALOG)
    got = bag(tsv.blogs_export_rows(df))
    assert got == [("u", "n", None, "d1", "N1"), ("u", "n", None, "d2", None)]


def test_stream_restart_equals_batch(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    batches = [entry_rows("alpha", 6), entry_rows("beta", 5) + entry_rows("alpha", 2), entry_rows("alpha", 6)]
    fixes = spark.createDataFrame([("https://beta.blog.example.org/2018/01/01/p0/", T(2010, 1, 1), None)], TIME_FIXES)
    sink, ckpt = os.path.join(scratch, "posts"), os.path.join(scratch, "ckpt")
    msink, mckpt = os.path.join(scratch, "months"), os.path.join(scratch, "mckpt")
    for i, rows in enumerate(batches):
        staged = os.path.join(scratch, f"staged{i}")
        spark.createDataFrame(rows, POST_ENTRIES).coalesce(1).write.parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staged, name), os.path.join(land, f"b{i}-{name}"))
        stream.start_clean_posts(spark, land, fixes, sink, ckpt).awaitTermination()
        stream.start_monthly_posts(spark, land, fixes, msink, mckpt).awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], POST_ENTRIES)
    want = clean.clean_posts(everything, fixes)
    assert bag(spark.read.parquet(sink)) == bag(want)
    months = want.groupBy(F.date_trunc("month", "post_datetime").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    assert bag(stream.read_monthly_posts(spark, msink)) == bag(months)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")


def test_local_copy_dropping_keeps_one_row_per_key_and_partition(spark):
    # Made-up entries: one entry repeated many times, as after a crawler loop.
    rows = [("k-hot", i % 3) for i in range(3000)] + [("k-a", 0), ("k-b", 1), ("k-a", 2)]
    keyed = spark.createDataFrame(rows, "_entry_key string, part int").repartition(4, "part")
    got = stream.drop_local_copies(keyed).collect()
    per_key = {}
    for r in got:
        per_key[r["_entry_key"]] = per_key.get(r["_entry_key"], 0) + 1
    assert per_key["k-hot"] <= 3 and per_key["k-a"] in (1, 2) and per_key["k-b"] == 1
    assert {r["_entry_key"] for r in got} == {"k-hot", "k-a", "k-b"}


def test_worker_package_is_written_under_the_checkpoint_folder(spark):
    import glob
    import zipfile

    from pubtrends.session import checkpoint_dir, ship_package

    ship_package(spark)
    root = checkpoint_dir(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    zips = glob.glob(os.path.join(root, "pubtrends-runs", "pyfiles-*", "pubtrends.zip"))
    assert zips
    with zipfile.ZipFile(zips[0]) as zf:
        assert "pubtrends/__init__.py" in zf.namelist()


def test_stream_drops_copies_before_the_dedup_shuffle(spark, scratch):
    land = os.path.join(scratch, "land")
    spark.createDataFrame(entry_rows("alpha", 2), POST_ENTRIES).write.parquet(land)
    fixes = spark.createDataFrame([], TIME_FIXES)
    df = stream.cleaned_stream(stream.read_entries_stream(spark, land), fixes)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    dedup = plan.index("StreamingDeduplicate")
    shuffle = plan.index("Exchange hashpartitioning(_entry_key", dedup)
    python = plan.index("ArrowEvalPython", shuffle)
    assert python > shuffle and "_first_copies(_entry_key" in plan[python:].split("\n")[0]
