"""From raw documents to packed training sequences.

Each stage takes the table that the one before it wrote and does its whole
job on it: bad texts go, one document of each near-duplicate group stays,
repeated lines go, personal data is replaced, and what is left is packed.
Stages before the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pubtrends.llm.common import documents, stored
from pubtrends.llm.near_duplicates import keep_one_of_each_group
from pubtrends.llm.packing import packed
from pubtrends.llm.passages import drop_repeated_lines
from pubtrends.llm.quality import keep_good
from pubtrends.llm.surrogates import replace_entities


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; labelled ones in ``sf_dir`` are the model of good text."""
    return keep_good(spark, docs, sf_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return keep_one_of_each_group(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines and long passages that an earlier one already has."""
    return _recounted(drop_repeated_lines(docs).select(*[f"`{c}`" for c in docs.columns]))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data.

    The key comes from the setting ``spark.pubtrends.surrogateKey``; set a
    secret one wherever results leave the cluster.
    """
    return _recounted(replace_entities(docs, spark.conf.get("spark.pubtrends.surrogateKey", "pubtrends").encode()))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    return packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated lines", repeated_lines),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
