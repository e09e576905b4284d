"""Saving a stage to Parquet and reading it back unchanged.

Parquet keeps array element order, nulls inside arrays, empty arrays apart
from null arrays, and timestamps to the microsecond (stored as UTC instants).
Each stage has its own path; a rerun overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing what a previous run left there."""
    df.write.mode("overwrite").parquet(path)


def table_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stage read back from it.

    Reading back also cuts the lineage: later steps start from the files,
    so a lost executor does not recompute the stage from its sources.
    """
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
