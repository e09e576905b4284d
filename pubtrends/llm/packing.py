"""Packing tokenised documents into training sequences with little padding.

Documents are cut into pieces that fit a sequence.  Pieces above a third of
the capacity fit a sequence at most twice, so they are paired first, each
with the largest partner that fits; smaller pieces then go, largest first,
to the tightest remaining gap.  Pieces of equal length are interchangeable,
so a plan is made from the number of pieces of each length and then dealt out.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from pubtrends.llm.common import documents, stored
from pubtrends.session import ship_package

CAPACITY = 2048
#: Pieces that are packed together; a group wastes less than one sequence.
GROUP_PIECES = 100_000
#: Follows every document.
END_ID = 0
#: Text that stands for one token of its own, numbered after all others.
SPECIAL = "<|endoftext|>"
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class WordTokenizer:
    """Byte-level BPE ids of texts as little-endian unsigned 32-bit numbers.

    The split pattern of byte-level BPE starts a new part at a space that has
    text on either side, so words can be encoded apart and remembered.  Texts
    with wider gaps or special tokens are encoded whole.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as source:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all")
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, f"{_SPACE} {_SPACE}|{_SPACE} $| $").to_pylist()
        for text, whole in zip(texts.to_pylist(), wide, strict=True):
            if whole or not text or SPECIAL in text:
                yield self._encode(text)
                continue
            first, *rest = text.split(" ")
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for word in rest:
                if word not in self.known:
                    self.known[word] = self._encode(" " + word)
            yield self._encode(first) + b"".join(map(self.known.__getitem__, rest))


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, in pieces of at most ``capacity``.

    ``tokenizer`` is the path of a file of ``tiktoken`` ranks, the same on every
    machine.  Columns: doc_id, piece (from 0), start (the document's ids
    before it), length, and ids as binary little-endian 32-bit numbers.  Each
    document ends with id 0; a null or empty text has that id alone.  Only
    the first piece of a longer document is shorter than ``capacity``.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        end = np.asarray([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, ids in zip(part.column(0), words.encode(part.column(1)), strict=True):
                    ids += end
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    rows += [(doc_id.as_py(), k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                columns = list(zip(*rows, strict=True))
                kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How many sequences to fill with which lengths; ``counts[n]`` pieces have length n."""
    left, third = counts.astype(np.int64).copy(), capacity // 3
    gaps: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, bool)

    def put(times: int, held: list[int], gap: int) -> None:
        gaps[gap].append((times, held))
        is_open[gap] = True

    for large in range(capacity, third, -1):
        while n := int(left[large]):
            fits = np.flatnonzero(left[third + 1 : min(large, capacity - large) + 1])
            if fits.size and third + 1 + fits[-1] == large and n == 1:
                fits = fits[:-1]
            if not fits.size:
                left[large] = 0
                put(n, [large], capacity - large)
                break
            partner = third + 1 + int(fits[-1])
            times = n // 2 if partner == large else min(n, int(left[partner]))
            left[large] -= times
            left[partner] -= times
            put(times, [large, partner], capacity - large - partner)
    for small in range(third, 0, -1):
        while n := int(left[small]):
            fits = np.flatnonzero(is_open[small:])
            if not fits.size:
                put(-(-n // (capacity // small)), [], capacity)
                continue
            gap = small + int(fits[0])
            times, held = gaps[gap].pop()
            if times > n:
                gaps[gap].append((times - n, held))
            is_open[gap] = bool(gaps[gap])
            left[small] -= min(n, times)
            put(min(n, times), [*held, small], gap - small)
    return [x for filled in gaps for x in filled if x[1]]


def pack(parts: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows are dealt by hash into groups of about ``group_pieces``, each packed
    in one task.  ``parts`` should be a stored table of narrow rows; join the
    ids back by document and piece.  Repeated rows are packed one by one; an
    empty table gives an empty one.
    """
    ship_package(parts.sparkSession)
    groups = max(1, -(-parts.count() // group_pieces))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in parts.schema)}, sequence_id long, offset long"

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        length = rows["length"].to_numpy(np.int64)
        if length.min() < 1 or length.max() > capacity:
            raise ValueError(f"piece lengths must be from 1 to {capacity}")
        counts = np.bincount(length, minlength=capacity + 1)
        order, at = np.argsort(length, kind="stable"), np.cumsum(counts) - counts
        sequence, offset, first = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64), int(key[0]) << 32
        for times, held in plan(counts, capacity):
            before = 0
            for n in held:
                who = order[at[n] : at[n] + times]
                sequence[who], offset[who] = np.arange(first, first + times), before
                at[n] += times
                before += n
            first += times
        return rows.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return parts.withColumn("_group", group).groupBy("_group").applyInPandas(fill, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    cut = pieces(docs, tokenizer or default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(cut, "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens."""
    return packed(documents(spark, folder))
