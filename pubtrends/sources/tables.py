"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pubtrends import schemas
from pubtrends.session import prepare


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference and fixes the column types even when
    a file was written by another engine; Parquet still prunes columns and
    pushes filters down to the scan.
    """
    prepare(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).post_entries``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
