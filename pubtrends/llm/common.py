"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pubtrends.session import prepare, run_folder

#: One or more of the characters that separate words: space, tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole document table of ``folder``."""
    return prepare(spark).read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared file system and read it back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and the optimizer knows the table's real size.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def large(side: DataFrame) -> DataFrame:
    """``side`` of a join, marked as one that grows with the documents, so that it is shuffled and never broadcast.

    A broadcast table must fit in the driver's memory several times over, and
    Spark judges its size by compressed files, which says little of that.
    """
    return side.hint("merge")


#: Keys with more than one in so many of all rows are broadcast; there can be no more of them than this.
HEAVY_KEYS = 10_000


def with_value(rows: DataFrame, table: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """``rows`` with ``value`` from ``table``, null where the keys are not in it.

    ``table`` has each key once, with ``weight``, the rows that share it.  Keys
    of very many rows are joined where those rows are, the others by a shuffle.
    """
    bar = table.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0] // HEAVY_KEYS
    heavy = table.where(F.col(weight) > bar).select(*keys, F.col(value).alias("_large"))
    light = table.where(F.col(weight) <= bar).select(*keys, F.col(value).alias("_small"))
    met = rows.join(F.broadcast(heavy), keys, "left")
    near = met.where("_large is not null").withColumnRenamed("_large", value)
    return near.unionByName(met.where("_large is null").drop("_large").join(large(light), keys, "left").withColumnRenamed("_small", value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda over array elements a plain expression would be evaluated
    again for every element; a lambda variable is not.
    """
    return F.transform(F.array(value), body).getItem(0)


def running_sums(numbers: Column, block: int = 512) -> Column:
    """The running totals of an array of numbers, in SQL.

    Appending to an array copies it, so totals are built in blocks, which are
    then raised by the total of the blocks before them.
    """

    def totals(part: Column) -> Column:
        return F.aggregate(
            part,
            F.array().cast("array<bigint>"),
            lambda done, x: F.concat(done, F.array(x.cast("bigint") + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))),
        )

    def raised(blocks: Column) -> Column:
        ends = totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return let(ends, lambda e: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(b, lambda x: x + F.when(i > 0, F.get(e, i - 1)).otherwise(0)))))

    starts = lambda a: F.sequence(F.lit(1), F.size(a), F.lit(block))
    return let(numbers, lambda a: F.when(F.size(a) == 0, F.array().cast("array<bigint>")).otherwise(
        let(F.transform(starts(a), lambda s: totals(F.slice(a, s, block))), raised)))
