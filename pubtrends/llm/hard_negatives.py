"""Hard negatives for contrastive training, from exact integer scores.

Anchors meet all rows in tiles, which Strassen's recursion multiplies in
int64, so scores are exact.  Each task keeps a heap of the best rows per anchor
(first the positives, then the negatives in the window below each positive)
and passes on only what can still be among the best; Spark merges the heaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pubtrends.llm.common import stored
from pubtrends.llm.tiles import fixed_point, meetings, opened, tiles

#: Matrices with a shorter side are multiplied directly.
LEAF = 32
_NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices by Strassen's seven products of quarters, recursively.

    Rows and columns of zeros make all sides divisible; inner sides of
    different length are filled up in the same way.
    """
    shape, inner = (a.shape[0], b.shape[1]), max(a.shape[1], b.shape[0])
    depth = max(0, (min(*shape, inner) // LEAF).bit_length() - 1)
    up = lambda n: -(-n >> depth) << depth
    if depth or a.shape[1] != b.shape[0]:
        a = np.pad(a, ((0, up(shape[0]) - shape[0]), (0, up(inner) - a.shape[1])))
        b = np.pad(b, ((0, up(inner) - b.shape[0]), (0, up(shape[1]) - shape[1])))
    return _quarters(a, b, depth)[: shape[0], : shape[1]]


def _quarters(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return a @ b
    (n, k), m = (side // 2 for side in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1 = _quarters(a11 + a22, b11 + b22, depth - 1)
    p2 = _quarters(a21 + a22, b11, depth - 1)
    p3 = _quarters(a11, b12 - b22, depth - 1)
    p4 = _quarters(a22, b21 - b11, depth - 1)
    p5 = _quarters(a11 + a12, b22, depth - 1)
    p6 = _quarters(a21 - a11, b11 + b12, depth - 1)
    p7 = _quarters(a12 - a22, b21 + b22, depth - 1)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Heaps:
    """The best scores that a task has seen, for each row of each query tile."""

    def __init__(self, size: int):
        self.size, self.seen = size, {}

    def still_best(self, key: tuple, scores: np.ndarray) -> int:
        """How many of ``scores`` (falling) can still be among the best under ``key``; they are remembered.

        A score equal to the last of the best counts, since its row may come first by id.
        """
        before = self.seen.get(key, np.empty(0, np.int64))
        last = before[self.size - 1] if len(before) >= self.size else _NONE
        good = int(np.searchsorted(-scores, -last, "right"))
        if good:
            self.seen[key] = np.sort(np.concatenate([before, scores[:good]]))[::-1][: self.size]
        return good


def _best(pairs: DataFrame, size: int, choose: Callable, given: str) -> DataFrame:
    """The ``size`` best rows per anchor and place, of those that ``choose`` yields for pairs of tiles."""
    names = ["anchor", "place", "vec_id", "row", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(size)
        for batch in batches:
            for at in range(batch.num_rows):
                q, c = (opened(batch.column(side)[at].as_py()) for side in "qc")
                # Rows lie in the order of their ids, so a stable sort settles ties.
                order = np.lexsort((c["row"][:, 0], c["vec_id"][:, 0]))
                c = {name: m[order] for name, m in c.items()}
                scores, found = product(q["vector"], c["vector"].T), []
                for i, anchor in enumerate(q["row"][:, 0]):
                    for place, rows in choose(scores[i], {n: m[i] for n, m in q.items()}, c):
                        rows = rows[: heaps.still_best((anchor, place), scores[i][rows])]
                        if len(rows):
                            found.append(np.stack([
                                np.full(len(rows), anchor), np.full(len(rows), place), c["vec_id"][rows, 0], c["row"][rows, 0], scores[i][rows]]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, 1)], names)

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id", "row")
    # Spark applies a bound on row_number before the shuffle too.
    found = pairs.mapInArrow(search, ", ".join(f"{n} long" for n in names))
    return found.withColumn(given, F.row_number().over(order)).where(F.col(given) <= size)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
    least: int = 30, most: int = 90, scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score clearly less than the positive.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition on
    vec_id.  Components are taken as ``floor(scale * x)`` and a score is the
    inner product.  An anchor's positives are the ``positives`` best other rows
    of its label.  A negative's score is ``least`` to ``most`` percent of the
    positive's.  Ties go to the smaller vec_id.  Rows without id, label or a
    finite vector take no part; an anchor or positive without partners gives no
    row; of rows that repeat a vec_id each counts by itself.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = fixed_point(vectors, scale, "label")
    everything, chosen = tiles(rows, "label", "vec_id", "row"), rows.where(anchors)

    def alike(scores: np.ndarray, anchor: dict, c: dict):
        mine = np.flatnonzero((c["label"][:, 0] == anchor["label"][0]) & (c["row"][:, 0] != anchor["row"][0]))
        yield 0, mine[np.argsort(-scores[mine], kind="stable")[:positives]]

    same = (F.col("q.low") <= F.col("c.high")) & (F.col("c.low") <= F.col("q.high"))
    best = stored(_best(meetings(tiles(chosen, "label", "vec_id", "row"), everything, same), positives, alike, "rank"), "positives")

    def between(scores: np.ndarray, anchor: dict, c: dict):
        other = np.flatnonzero(c["label"][:, 0] != anchor["label"][0])
        other = other[np.argsort(-scores[other], kind="stable")]
        falling = -100 * scores[other]
        for place in range(anchor["count"][0]):
            goal = anchor["goals"][place]
            first, last = np.searchsorted(falling, -most * goal, "left"), np.searchsorted(falling, -least * goal, "right")
            yield place + 1, other[first : min(last, first + negatives)]

    goals = best.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
    aimed = chosen.join(goals, "row").select("row", "vec_id", "label", "vector", F.size("p").cast("long").alias("count"), F.col("p.score").alias("goals"))
    windows = _best(
        meetings(tiles(aimed, "label", "vec_id", "row"), everything, ~((F.col("q.low") == F.col("q.high")) & (F.col("c.low") == F.col("c.high")) & (F.col("q.low") == F.col("c.low")))),
        negatives, between, "rank")
    named = best.join(chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor", "anchor_id", F.col("rank").cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return windows.select("anchor", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        named, ["anchor", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
