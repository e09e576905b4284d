"""Quality rules for documents, in SQL expressions.

Two fixed rules reject texts that are very short or repeat themselves.  The
others are judged by a log-likelihood ratio: words and word pairs are hashed
into buckets, one multinomial over the buckets is fitted to trusted documents
and one to the whole corpus, and a document's score is the mean of
``log(trusted / corpus)`` over its n-grams.  Documents that score below a
fixed threshold look unlike anything trusted and are rejected.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pubtrends.llm.common import WORD_GAP, documents, let

BUCKETS = 1 << 16
#: The trusted model is fitted on at most so many labelled documents.
MAX_TRUSTED = 100_000
#: Trusted n-grams of each bucket that are assumed to be as frequent as in the corpus.
PRIOR = 30
#: Mean log-likelihood ratio below which a document is rejected.
THRESHOLD = -0.2
LEAST_WORDS = 10
WINDOW = 5
MOST_REPEATED_PERCENT = 20


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def _buckets(hashes: Column, buckets: int) -> Column:
    """Buckets of all words and all pairs of neighbouring words."""
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(buckets)).cast("int"))
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window found more than once, given the words' hashes."""
    windows = F.when(F.size(hashes) < window, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(hashes) - window), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, x: total + x)

    def found_again(placed: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))
        starts = F.transform(
            F.filter(placed, lambda x, k: same(x, k + 1) | (F.when(k > 0, same(x, k - 1)).otherwise(False))), lambda x: x["i"])
        return let(F.sort_array(starts), covered)

    placed = lambda w: F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(
        let(placed(w), found_again)))


def ratio_table(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED) -> list[float]:
    """``log(trusted / corpus)`` of every bucket.

    ``trusted`` has the ``doc_id`` of trusted documents, of which at most
    ``max_trusted`` are used, chosen by hash.  Corpus counts cover every
    document, scaled to the size of the trusted text.  Each bucket also gets
    ``PRIOR`` n-grams in both, so that few trusted documents pull the ratios
    towards 0, however large the corpus is.  With no trusted document every
    ratio is 0.  The result has one number per bucket, whatever the size of
    the corpus.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left")
    grams = marked.select("good", F.explode(let(_hashes(F.col("text")), lambda h: _buckets(h, buckets))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("good").alias("good"), F.count(F.lit(1)).alias("all")).collect()
    share = sum(r["good"] for r in counts) / max(1, sum(r["all"] for r in counts))
    ratios = [0.0] * buckets
    for row in counts if share else ():
        ratios[row["bucket"]] = math.log((row["good"] + PRIOR) / (row["all"] * share + PRIOR))
    return ratios


def likelihood_ratio(hashes: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a text's n-grams; null without words."""
    table = F.from_json(F.lit(json.dumps([round(x, 5) for x in ratios])), "array<double>")
    score = lambda b: F.aggregate(b, F.lit(0.0), lambda total, x: total + F.get(table, x)) / F.nullif(F.size(b), F.lit(0))
    return let(_buckets(hashes, len(ratios)), score)


def signals(text: Column, ratios: list[float]) -> Column:
    """A struct of the counts behind the rules and the score."""
    clean = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(clean, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(_hashes(text), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"),
        F.length(F.regexp_replace(clean, WORD_GAP, "")).cast("long").alias("word_chars"),
        (F.length(clean) - F.length(F.translate(clean, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(h).alias("n_repeat_words"),
        likelihood_ratio(h, ratios).alias("score")))


def base_failed(s: Column) -> Column:
    """Too few words, or too many in passages that the text repeats."""
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED_PERCENT * s["n_words"])


def accepted(s: Column, threshold: float = THRESHOLD) -> Column:
    return ~base_failed(s) & (F.coalesce(s["score"], F.lit(0.0)) >= threshold)


def trusted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people judged to be good and harmless."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of every document.

    A null or blank text has no words and is rejected; repeated rows are each judged.
    """
    docs = documents(spark, folder)
    ratios = ratio_table(docs, trusted_labels(spark, folder))
    judged = docs.select("doc_id", signals(F.col("text"), ratios).alias("s"))
    return judged.select(
        "doc_id", *[f"s.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(F.col("s")).alias("base_failed"), accepted(F.col("s")).alias("kept"), "s.score")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, unchanged."""
    ratios = ratio_table(docs, trusted_labels(spark, folder))
    return docs.where(let(signals(F.col("text"), ratios), accepted))
