"""Tab-separated export of posts and of the catalogue.

Format: a header line per file, tab between fields, newline after each
line, ``NA`` for null, ``""`` for an empty string, times as ``YYYY-MM-DDTHH:MM:SSZ`` (UTC).  A value with
a tab, newline or double quote is quoted, inner quotes doubled.  Values are
written as they are: no trimming of surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "NA",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "NA",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


#: Rows of one part file at most.  Values may hold line breaks, so a reader cannot split a file between tasks.
FILE_ROWS = 100_000


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of TSV part files, replacing an earlier export."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported folder back with the schema it was written with."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def blogs_export_rows(catalog: DataFrame) -> DataFrame:
    """One row per catalogue row and position up to the longer of its two arrays.

    ``arrays_zip`` pads the shorter array with null; rows with both arrays
    empty give nothing.
    """
    zipped = catalog.select(
        "blog_url", "blog_name", "blog_topic",
        F.explode(F.arrays_zip(
            F.coalesce(F.col("blog_departments"), F.array().cast("array<string>")).alias("d"),
            F.coalesce(F.col("department_names"), F.array().cast("array<string>")).alias("n"),
        )).alias("z"),
    )
    return zipped.select(
        "blog_url", "blog_name", "blog_topic",
        F.col("z.d").alias("blog_departments"), F.col("z.n").alias("department_names"),
    )
