"""Joins against sides whose size is measured before they are broadcast."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, functions as F

#: Larger sides are never broadcast, however few rows they have.
BROADCAST_BYTES = 256 << 20

_LOCK = threading.Lock()
#: Sizes measured inside :func:`remembered_sizes`, and the number of such blocks that are open.
_MEASURED: dict[tuple, tuple[int, int]] = {}
_BLOCKS = 0


@contextmanager
def remembered_sizes() -> Iterator[None]:
    """Measure equal sides once within the block.

    For jobs that write many reports from the same tables.  The files behind
    those tables must not change while any such block is open; outside of them
    every side is measured anew.
    """
    global _BLOCKS
    with _LOCK:
        _BLOCKS += 1
    try:
        yield
    finally:
        with _LOCK:
            _BLOCKS -= 1
            if not _BLOCKS:
                _MEASURED.clear()


def _plan_key(df: DataFrame) -> tuple:
    """What tells a side's plan apart from others in the same application."""
    text = df._jdf.queryExecution().analyzed().canonicalized().toString()
    # The text omits in-memory rows and checkpoint identity; the semantic hash covers those.
    return df.sparkSession.sparkContext.applicationId, hashlib.sha256(text.encode()).hexdigest(), df.semanticHash()


def measured(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and their bytes as JSON text, from one distributed pass."""
    size = F.octet_length(F.to_json(F.struct("*")))
    return tuple(df.select(size.alias("size")).agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first())


def is_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, both measured."""
    key = _plan_key(df) if _BLOCKS else None
    size = _MEASURED.get(key)
    if size is None:
        size = measured(df)
        with _LOCK:
            if key and _BLOCKS:
                _MEASURED[key] = size
    return size[0] <= max_rows and size[1] <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it is small by rows and bytes.

    Beyond the bound the side is left to a shuffle join, which adaptive
    execution can still turn into a broadcast from runtime statistics, or
    split when one key is skewed.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def broadcast_if_bounded(df: DataFrame, bound: DataFrame | None, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when ``bound``, a table with at least as many rows, is small.

    Used where ``df`` is an aggregate of the large table whose keys all come
    from a small one: checking the small one proves the bound without a
    pass over the large table.  Without ``bound``, ``df`` itself is checked.
    """
    return F.broadcast(df) if is_small(bound if bound is not None else df, max_rows) else df
