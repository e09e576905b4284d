"""Exact search and hard negatives against all scores at once."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pubtrends.llm import tiles
from pubtrends.llm.exact_search import NEAREST_SQL, exact_top, nearest_vectors
from pubtrends.llm.hard_negatives import hard_negatives, product
from tests.conftest import data_dir

VECTORS = "vec_id long, embedding array<float>, label int, row string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", None) for i, v, label in rows], VECTORS).repartition(3)


def made_up(seed=5, count=400, width=9):
    """Vectors of three labels: a third are one vector, some are shorter, some unusable."""
    rng = np.random.default_rng(seed)
    rows = [(i, [0.5] * width if i % 3 == 0 else rng.normal(size=width if i % 11 else width - 2).tolist(), i * i % 3) for i in range(count)]
    return rows + [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")], 0), (1030, [float("-inf")], 2), (None, [1.0], 1), (1040, [], 1)]


def usable(rows):
    ids = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in ids)
    whole = np.array([np.floor(256 * np.pad(np.array(r[1], np.float32).astype(float), (0, width - len(r[1])))) for r in ids]).astype(int)
    return [r[0] for r in ids], [r[2] for r in ids], whole @ whole.T


@pytest.fixture(params=["broadcast", "partition by partition"])
def small_tiles(spark, monkeypatch, request):
    monkeypatch.setattr(tiles, "TILE_BYTES", 2000)
    monkeypatch.setattr(tiles, "PARTITION_TILES", 3)
    if request.param != "broadcast":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_exact_top(spark, small_tiles):
    rows = made_up()
    ids, _, scores = usable(rows)
    want = []
    for q, own in enumerate(ids):
        if own % 10 == 0:
            order = sorted((-scores[q][c], ids[c]) for c in range(len(ids)) if c != q)[:5]
            want += [(own, rank, other, -score) for rank, (score, other) in enumerate(order, 1)]
    assert sorted(map(tuple, exact_top(table(spark, rows), F.col("vec_id") % 10 == 0).collect())) == sorted(want)


def test_hard_negatives(spark, small_tiles):
    rows = [*made_up(), (2000, [1.0, 1.0], None), (2010, [1.0, 1.0], 77)]
    ids, labels, scores = usable([r for r in rows if r[2] is not None])
    want = []
    for a, own in enumerate(ids):
        if own % 10:
            continue
        ranked = sorted((-scores[a][c], ids[c], c) for c in range(len(ids)) if c != a)
        for goal, positive, _ in [r for r in ranked if labels[r[2]] == labels[a]][:5]:
            window = [r for r in ranked if labels[r[2]] != labels[a] and 30 * -goal <= 100 * -r[0] <= 90 * -goal][:10]
            want += [(own, positive, rank, other, -goal, -score) for rank, (score, other, _) in enumerate(window, 1)]
    assert len(want) > 500
    assert sorted(map(tuple, hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect())) == sorted(want)


def test_rows_that_repeat_an_id_count_by_themselves(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (5, [0.5], 1)]
    found = exact_top(table(spark, rows), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 0, 65536)] * 2 + [(2, 5, 32768)] * 2
    assert hard_negatives(table(spark, rows), F.col("vec_id") == 0).count() == 2


def test_empty_tables(spark):
    for rows in ([], [(1, None, None)], [(0, [1.0], 1)]):
        assert exact_top(table(spark, rows), F.col("vec_id") == 0).count() == 0
        assert hard_negatives(table(spark, rows), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 130), (129, 200, 65), (3, 0, 2)])
def test_strassen_product_is_exact(shape):
    rng = np.random.default_rng(7)
    n, k, m = shape
    a, b = rng.integers(-(1 << 20), 1 << 20, (n, k)), rng.integers(-(1 << 20), 1 << 20, (k, m))
    assert (product(a, b) == a @ b).all()
    wider = np.pad(b, ((0, 3), (0, 0)), constant_values=9)
    assert (product(a, wider) == a @ b).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_vectors_match_sql(spark, folder):
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{data_dir(folder)}/embeddings.parquet')")
    assert sorted(map(tuple, nearest_vectors(spark, data_dir(folder)).collect())) == sorted(duck.execute(NEAREST_SQL).fetchall())
