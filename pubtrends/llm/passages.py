"""Removing lines and passages that repeat across a corpus.

Texts are cut into units at words that their own neighbourhood picks, whatever
the line breaks, so a passage is cut alike wherever it stands and however it is
wrapped.  Groups of neighbouring units, groups of neighbouring lines and single
lines are normalised and hashed.  Equal digests are grouped over the whole
corpus, and only the earliest occurrence stays: the one in the document with
the smallest id, and there the first.  What stays keeps its original offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pubtrends.llm.common import documents, stored
from pubtrends.llm.shingles import mixed, slices, word_hashes
from pubtrends.session import ship_package

#: Shorter lines may repeat: greetings, headings, list marks.
LEAST_WORDS = 4
#: Inside a line, shorter repeats stay.
PASSAGE_WORDS = 20
#: Lines and groups that are compared inside a task before they are shuffled.
COMPARED_UNITS = 1 << 20
#: A unit begins at a word whose hash is the lowest among so many words on either side.
REACH = 3

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _picked(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether a unit begins at each word, given every word's hash and text number."""
    lowest = np.ones(len(words), bool)
    for k in range(1, REACH + 1):
        apart = text[k:] != text[:-k]
        lowest[k:] &= apart | (words[k:] < words[:-k])
        lowest[:-k] &= apart | (words[:-k] <= words[k:])
    return lowest | _changes(text)


def _changes(number: np.ndarray) -> np.ndarray:
    return np.append(True, number[1:] != number[:-1])


def _groups(edges: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the smallest groups of neighbours with ``PASSAGE_WORDS`` words, from each edge on and back.

    Together they cover every run of neighbours that has so many words.
    """
    on = np.searchsorted(edges, edges[:-1] + PASSAGE_WORDS)
    back = np.searchsorted(edges, edges[1:] - PASSAGE_WORDS, "right") - 1
    first = np.concatenate([edges[:-1][on < len(edges)], edges[back[back >= 0]]])
    end = np.concatenate([edges[on[on < len(edges)]], edges[1:][back >= 0]])
    inside = text[first] == text[end - 1]
    return first[inside], end[inside]


def _spans(words: np.ndarray, text: np.ndarray, line: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and digest of all that is compared."""
    lines = np.append(np.flatnonzero(_changes(line)), len(words))
    long = np.diff(lines) >= least_words
    found = [_groups(np.append(np.flatnonzero(_picked(words, text)), len(words)), text), _groups(lines, text), (lines[:-1][long], lines[1:][long])]
    both = np.unique(np.concatenate([first << 32 | end for first, end in found]))
    first, end = both >> 32, both & 0xFFFFFFFF
    sums = np.append(np.uint64(0), np.cumsum(words * np.cumprod(np.full(len(words), _STEP))))
    return first, end, mixed((sums[end] - sums[first]) * np.cumprod(np.full(len(words), _STEP_BACK))[first])


def _ranks(ids: pa.Array, versions: pa.Array) -> np.ndarray:
    """The rank of each document by id, null first, then version; equal ones share it."""
    table = pa.table({"id": ids, "version": versions, "known": pc.is_valid(ids)})
    order = pc.sort_indices(table, [("known", "ascending"), ("id", "ascending"), ("version", "ascending")]).to_numpy()
    same = [pc.fill_null(pc.equal(c[1:], c[:-1]), True) for c in (ids.take(pa.array(order)), versions.take(pa.array(order)))]
    known = pc.is_valid(ids).to_numpy(zero_copy_only=False)[order]
    new = ~(same[0].to_numpy(zero_copy_only=False) & same[1].to_numpy(zero_copy_only=False)) | (known[1:] != known[:-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.append(0, np.cumsum(new))[: len(order)]
    return ranks


def _later(digest: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which digests have an equal one at a smaller place."""
    order = np.argsort(digest, kind="stable")
    starts = np.flatnonzero(_changes(digest[order]))
    least = np.minimum.reduceat(place[order], starts)
    later = np.empty(len(digest), bool)
    later[order] = place[order] != np.repeat(least, np.diff(np.append(starts, len(digest))))
    return later


def units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row for each line and group of every text: doc_id, version (a hash of the text), at (words before it), words, digest, later.

    Digests have 64 bits and ignore case, line breaks and the width of white
    space.  ``later`` marks those that the same task has seen at an earlier
    place, so however often a line occurs, few rows are left to compare.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "version", "at", "words", "digest", "later"]

    def compared(batch: pa.RecordBatch, ranks: np.ndarray, found: list[tuple]) -> pa.RecordBatch:
        owner, at, words, digest = map(np.concatenate, zip(*found, strict=True))
        rows = pa.array(owner)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at, pa.int32()), pa.array(words, pa.int32()),
             pa.array(digest.view(np.int64)), pa.array(_later(digest, ranks[owner] << 32 | at))], names)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, found, ranks = 0, [], _ranks(batch.column(0), batch.column(1))
            for data, edges in slices(batch.column(2)):
                words, starts, bounds = word_hashes(data, edges)
                if len(words):
                    text = np.repeat(np.arange(len(edges) - 1), np.diff(bounds))
                    first, end, digest = _spans(words, text, np.cumsum(data == 10)[starts] + text, least_words)
                    if len(first):
                        found.append((text[first] + done, first - bounds[text[first]], end - first, digest))
                    if sum(len(f[0]) for f in found) >= COMPARED_UNITS:
                        yield compared(batch, ranks, found)
                        found = []
                done += len(edges) - 1
            if found:
                yield compared(batch, ranks, found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.lower("text").alias("text")).mapInArrow(
        divide, f"doc_id {kind}, version long, at int, words int, digest long, later boolean")


def _dropped(repeated: list[dict]) -> Iterator[tuple[int, int]]:
    """First word and end of each run of words that repeated lines and groups cover."""
    begin = end = 0
    for unit in sorted(repeated, key=lambda u: u["at"]):
        if unit["at"] > end:
            if end > begin:
                yield begin, end
            begin = unit["at"]
        end = max(end, unit["at"] + unit["words"])
    if end > begin:
        yield begin, end


def kept_spans(text: str, dropped: Iterator[tuple[int, int]]) -> list[dict]:
    """What stays of a text without some runs of words; whole lines go with their line break."""
    words, spans, at = [m.span() for m in _WORD.finditer(text)], [], 0
    for first, last in dropped:
        start, end = words[first][0], words[last - 1][1]
        before = text[words[first - 1][1] if first else 0 : start]
        after = text[end : words[last][0] if last < len(words) else len(text)]
        if (first == 0 or "\n" in before) and (last == len(words) or "\n" in after):
            start -= len(before) - before.rfind("\n") - 1
            if "\n" in after:
                end += after.index("\n") + 1
            else:
                start, end = max(at, start - 1), len(text)
        elif "\n" not in after:
            end += len(after)
        if start > at:
            spans.append({"start": at, "end": start})
        at = end
    return [*spans, {"start": at, "end": len(text)}] if at < len(text) else spans


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the lines and passages of ``text`` that an earlier place has.

    Lines of at least ``least_words`` words go, and passages of
    ``PASSAGE_WORDS`` words or more that one earlier place has as a whole,
    however they are wrapped; up to a unit at either end of such a passage may
    stay.  Adds ``kept_spans``: the original offsets
    (code points, the end exclusive) of what stays, which joined together is
    the new text.  A document may end up empty, with no span.  Null texts stay
    null.  Rows that repeat both id and text count as one, so each keeps what
    the first does; rows without an id are left whole.
    """
    place = F.struct("doc_id", "version", "at")
    # Units that are known to repeat are spread over all tasks; each of the others meets its equals.
    key = F.when(F.col("later"), F.xxhash64(place)).otherwise(F.col("digest"))
    equal = Window.partitionBy("key", "later").orderBy("doc_id", "version", "at")
    found = units(docs, least_words).withColumn("key", key).drop("digest").withColumn("first", F.first(place).over(equal))
    later = found.where(F.col("later") | (place != F.col("first")))
    drop = later.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "words")).alias("_repeated"))
    drop = stored(drop.withColumnsRenamed({"doc_id": "_doc", "version": "_version"}), "units-to-drop")

    def without(text: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, gone in zip(text, repeated, strict=True):
            spans = None if gone is None or whole is None else kept_spans(whole, _dropped(gone))
            rows.append((None if spans is None else "".join(whole[s["start"] : s["end"]] for s in spans), spans))
        return pd.DataFrame(rows, columns=["text", "kept"])

    without = F.pandas_udf(without, "text string, kept array<struct<start:long,end:long>>")
    marked = docs.join(drop, (docs["doc_id"] == drop["_doc"]) & (F.xxhash64(docs["text"]) == drop["_version"]), "left")
    marked = marked.withColumn("_cut", without(F.when(F.col("_repeated").isNotNull(), F.col("text")), "_repeated"))
    whole = F.when(F.col("text") == "", F.array().cast("array<struct<start:long,end:long>>")).otherwise(
        F.array(F.struct(F.lit(0).cast("long").alias("start"), F.length("text").cast("long").alias("end"))))
    return marked.select(
        *[F.coalesce("_cut.text", "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce("_cut.kept", F.when(F.col("text").isNotNull(), whole)).alias("kept_spans"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and passages that an earlier place already has."""
    return drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
