"""Integer vectors in tiles: matrices of many rows that are multiplied at once.

A set of stated rows (queries, anchors) meets all rows tile by tile.  Spark
deals the pairs of tiles to tasks, so no task holds more than two tiles and
what it has found so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from pubtrends.llm.common import stored
from pubtrends.session import ship_package

#: Bytes of the vectors in one tile.
TILE_BYTES = 1 << 20
#: Tiles of one partition: with as many on the other side, a task has some minutes of work.
PARTITION_TILES = 32


def fixed_point(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """Number the usable rows and turn each component x into ``floor(scale * x)``: row, vec_id, others, vector.

    Rows that lack vec_id, vector or one of ``others``, and vectors with a null
    or non-finite component, take no part.  Sums of products must fit in 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    known = vectors.where(finite).dropna(subset=["vec_id", *others])
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return stored(known.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        *[F.col(c).cast("long").alias(c) for c in others], whole.alias("vector")), "vectors")


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per value; short lists end in zeros."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False).astype(np.int64)[:, None]
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    filled = np.zeros((len(column), max(sizes, default=0)), np.int64)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return filled


def tiles(rows: DataFrame, *order: str) -> DataFrame:
    """Rows as tiles: ``n`` rows each, every column as the bytes of an int64 matrix, ``low`` and ``high`` of the first ``order`` column.

    ``order`` brings like rows together; a value that many rows share fills several tiles.
    """
    ship_package(rows.sparkSession)
    count, widest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    high = max(1, TILE_BYTES // (8 * max(1, widest)))
    parts = max(-(-count // (high * PARTITION_TILES)), min(rows.sparkSession.sparkContext.defaultParallelism, -(-count // high)), 1)
    names, first = rows.columns, order[0]

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, high):
                part = batch.slice(at, high)
                columns = {c: _matrix(part.column(c)) for c in names}
                yield pa.RecordBatch.from_pylist([{
                    "n": part.num_rows, "low": int(columns[first].min()), "high": int(columns[first].max()),
                    **{c: m.tobytes() for c, m in columns.items()}}], schema=schema)

    schema = pa.schema([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), *[(c, pa.binary()) for c in names]])
    dealt = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return dealt.mapInArrow(pack, "n long, low long, high long, " + ", ".join(f"`{c}` binary" for c in names))


def meetings(queries: DataFrame, candidates: DataFrame, condition: Column | None = None) -> DataFrame:
    """Each tile of the stated queries (q) beside each tile of all rows (c).

    The rows of this join are tiles, not vectors.  Spark broadcasts the queries
    if they are below its size limit, else every task takes one partition of each.
    """
    pairs = F.lit(True) if condition is None else condition
    names = queries.columns
    both = candidates.alias("c").join(queries.alias("q"), pairs)
    return both.select(F.struct(*[f"q.{c}" for c in names]).alias("q"), F.struct(*[f"c.{c}" for c in candidates.columns]).alias("c"))


def opened(tile: dict) -> dict[str, np.ndarray]:
    """The int64 matrices of a tile."""
    return {c: np.frombuffer(b, np.int64).reshape(tile["n"], -1) for c, b in tile.items() if isinstance(b, bytes)}
