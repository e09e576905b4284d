"""Exact top-k search by inner product with a table of distances to pivots.

One more coordinate puts all vectors on a sphere, where a larger inner product
with a query means a smaller distance from it.  Distances to a set of pivots
are computed once per vector; by the triangle inequality they bound its
distance from any query.  Vectors are scored in the order of their bounds until
no later one can be among the best, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pubtrends.llm.tiles import fixed_point, meetings, opened, tiles
from pubtrends.session import prepare

PIVOTS = 48
#: Rows that pivots are chosen from.  The choice affects speed, never the result.
PIVOT_SAMPLE = 1_000
#: Vectors that are scored before the first look back at the bounds.
STEP = 64
#: Share of the largest squared distance by which rounding can move a bound, and more.
SLACK = 4e-6

#: What :func:`nearest_vectors` returns, over the table ``embeddings``.
NEAREST_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _pivots(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors of sampled rows that lie far from each other."""
    sample = rows.select("row", "vector").orderBy(F.xxhash64("vector"), "row").limit(PIVOT_SAMPLE).collect()
    if not sample:
        return np.empty(0, np.int64), np.empty((0, 0))
    points = np.zeros((len(sample), max(len(r["vector"]) for r in sample)))
    for i, r in enumerate(sample):
        points[i, : len(r["vector"])] = r["vector"]
    chosen, near = [0], np.full(len(points), np.inf)
    while len(chosen) < min(PIVOTS, len(points)):
        near = np.minimum(near, ((points - points[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(near.argmax()))
    chosen = sorted(set(chosen))
    return np.array([sample[i]["row"] for i in chosen]), points[chosen]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Approximate products of all rows of ``a`` with all of ``b``; missing coordinates are zero."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width].astype(float) @ b[:, :width].astype(float).T


def exact_top(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on vec_id.
    Components are taken as ``floor(scale * x)``, so scores are exact integers.
    A row is not its own partner; ties go to the smaller vec_id.  Rows without
    id or a finite vector take no part; of rows that repeat a vec_id each
    counts by itself.
    """
    rows = fixed_point(vectors, scale)
    pivot_rows, pivots = _pivots(rows)
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    radius = float(rows.agg(F.coalesce(F.max(norm), F.lit(0.0))).first()[0])
    lift = np.sqrt(np.maximum(radius - (pivots**2).sum(1), 0))
    everything = _with_distances(tiles(rows, "vec_id", "row"), pivots, lift, radius)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(batch.num_rows):
                q, tile = opened(batch.column("q")[at].as_py()), batch.column("c")[at].as_py()
                distances = np.frombuffer(tile.pop("distances"), np.float32).reshape(-1, tile["n"])
                c, own = opened(tile), q["row"][:, 0]
                squares = (q["vector"].astype(float) ** 2).sum(1) + radius
                to_pivots = _products(q["vector"], pivots)
                if own[0] not in reached:
                    # Pivots are rows too: the k-th best of them is a first bar.
                    others = np.where(own[:, None] == pivot_rows, -np.inf, to_pivots)
                    bars = np.sort(others, 1)[:, ::-1][:, :k]
                    reached[own[0]] = np.pad(bars, ((0, 0), (0, k - bars.shape[1])), constant_values=-np.inf)[:, -1]
                bar = reached[own[0]]
                to_pivots = np.sqrt(np.maximum(squares[:, None] - 2 * to_pivots, 0)).astype(np.float32)
                found = []
                for i in range(len(own)):
                    apart = np.abs(distances - to_pivots[i, :, None]).max(0, initial=0).astype(float)
                    most = (squares[i] * (1 + SLACK) - apart**2) / 2
                    rows_, scores = _in_bound_order(q["vector"][i], c, most, own[i], bar[i], k)
                    if len(rows_) == k:
                        bar[i] = max(bar[i], scores[-1])
                    found.append(np.stack([
                        np.full(len(rows_), own[i]), np.full(len(rows_), q["vec_id"][i, 0]), c["vec_id"][rows_, 0], c["row"][rows_, 0], scores]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, 1)], names)

    names = ["query", "query_id", "vec_id", "row", "score"]
    found = meetings(tiles(rows.where(queries), "vec_id", "row"), everything).mapInArrow(search, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    # Spark applies a bound on row_number before the shuffle too.
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_distances(all_tiles: DataFrame, pivots: np.ndarray, lift: np.ndarray, radius: float) -> DataFrame:
    """Add each vector's distances to the pivots, all raised to the sphere."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for tile in batch.to_pylist():
                own = opened(tile)["vector"].astype(float)
                raised = np.sqrt(np.maximum(radius - (own**2).sum(1), 0))
                apart = np.sqrt(np.maximum(2 * (radius - _products(pivots, own) - lift[:, None] * raised), 0))
                packed.append(apart.astype(np.float32).tobytes())
            yield batch.append_column("distances", pa.array(packed, pa.binary()))

    return all_tiles.mapInArrow(measure, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in all_tiles.schema) + ", distances binary")


def _in_bound_order(query: np.ndarray, c: dict, most: np.ndarray, own: int, bar: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The tile's best rows for one query, and their scores; ``most`` bounds each score, lower ones than ``bar`` don't count."""
    left = np.flatnonzero((most >= bar) & (c["row"][:, 0] != own))
    left = left[np.argsort(-most[left], kind="stable")]
    width = min(len(query), c["vector"].shape[1])
    best, scores, at = left[:0], np.empty(0, np.int64), 0
    while at < len(left) and most[left[at]] >= bar:
        # Steps double, as bounds that eliminated little so far will hardly eliminate much next.
        step = left[at : at + max(STEP, at)]
        at += len(step)
        own = c["vector"][step, :width] @ query[:width]
        good = own >= bar
        best, scores = np.append(best, step[good]), np.append(scores, own[good])
        keep = np.lexsort((c["row"][best, 0], c["vec_id"][best, 0], -scores))[:k]
        best, scores = best[keep], scores[keep]
        if len(best) == k:
            bar = max(bar, scores[-1])
    return best, scores


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector, among all vectors."""
    return exact_top(prepare(spark).read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
