"""What posts write about: the words that each year's posts use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pubtrends.functions import floor_year

#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def distinct_words(*texts: str) -> Column:
    """The words of some text columns in lower case, each once; null texts have none."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.concat_ws("\n", *texts), F.lit(WORD), F.lit(0)), F.lower))


def annual_word_trends(posts: DataFrame) -> DataFrame:
    """Per year and word: the posts that use it, their share of the year's dated posts, and the share a year before.

    A post counts once per word, so words are made distinct within the post,
    and counting starts before the shuffle, so common words burden no task.
    The share before is 0 if no post of that year used the word, and null if
    that year has no dated posts.
    """
    dated = posts.where("post_datetime is not null").select(
        floor_year("post_datetime").alias("year"), distinct_words("post_title", "post_blurb").alias("words"))
    used = dated.select("year", F.explode("words").alias("word")).groupBy("year", "word").agg(F.count(F.lit(1)).alias("n"))
    # One row per year.
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("_posts"))
    before = totals.select((F.col("year") + F.expr("INTERVAL 1 YEAR")).alias("year"), F.col("_posts").alias("_posts_before"))
    years = F.broadcast(totals.join(before, "year", "left"))
    order = Window.partitionBy("word").orderBy("year")
    follows = F.lag("year").over(order) + F.expr("INTERVAL 1 YEAR") == F.col("year")
    counted = used.withColumn("_n_before", F.when(follows, F.lag("n").over(order)).otherwise(0)).join(years, "year")
    return counted.select("year", "word", "n", (F.col("n") / F.col("_posts")).alias("share"), (F.col("_n_before") / F.col("_posts_before")).alias("share_before"))
