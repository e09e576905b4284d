"""SentencePiece encoding and decoding, with giant documents split over tasks.

An encoding is the best path through the lattice of a text's pieces.  For a
unigram model a path's weight is the sum of its pieces' scores.  For a BPE
model a path is allowed if the model itself would leave each two neighbouring
pieces as they are, which only its own encoding satisfies; allowed steps
weigh nothing and others minus infinity.

A giant document is cut into chunks at fixed places, wherever they fall.  A
boundary's states are the pieces that may lie across it.  Each chunk yields a
matrix of the best weights from its entry to its exit states.  The matrices
are multiplied in the (max, +) algebra, which is associative, so blocks of
neighbouring chunks are multiplied in parallel and their products then joined.
The best state at each boundary follows, first between blocks and then inside
them, and each chunk traces back its own part.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pubtrends.llm.common import documents, stored
from pubtrends.session import ship_package

#: Characters from which a document is split, and those of one chunk.
GIANT_CHARS = 32_768
CHUNK_CHARS = 16_384
#: Chunks whose matrices one task multiplies.
BLOCK_CHUNKS = 128
#: Bytes of words and their ids that a worker remembers, about.
REMEMBERED_BYTES = 48 << 20
#: Bytes that Python needs for a remembered word besides its characters and ids.
_ENTRY_BYTES = 200

_SPACE = "▁"
#: A word with the spaces before it.  No piece has a space after another character.
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_BPE = 2

#: The last piece before a place and how far it reaches beyond; ("", 0) at the start.
State = tuple[str, int]
Matrix = dict[State, dict[State, float]]
START: State = ("", 0)


class Model:
    """A SentencePiece model as a lattice of pieces."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as source:
            proto.ParseFromString(source.read())
        norm = proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is can be decoded exactly")
        self.prefix = _SPACE if norm.add_dummy_prefix else ""
        norm.add_dummy_prefix = False
        self.solver = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.bpe = proto.trainer_spec.model_type == _BPE
        self.names = [p.piece for p in proto.pieces]
        self.scores = [p.score for p in proto.pieces]
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == 1}
        if any(_SPACE in p.lstrip(_SPACE) for p in self.ids):
            raise ValueError("the model has pieces that run over word ends")
        self.longest = max(map(len, self.ids))
        self.unknown = min(self.scores[k] for k in self.ids.values()) - 10
        self.bytes = [bytes([int(n[3:5], 16)]) if p.type == 6 else n.replace(_SPACE, " ").encode() for n, p in zip(self.names, proto.pieces, strict=True)]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0
        self.stays = lru_cache(maxsize=100_000)(self._stays)

    def normal(self, text: str) -> str:
        return self.prefix + text.replace(" ", _SPACE) if text else ""

    def words(self, text: str) -> bytes:
        """Ids of whole words as little-endian 32-bit numbers."""
        parts = _WORD.findall(text)
        if self.known_bytes > REMEMBERED_BYTES // 2:
            # Words that are still in use come back from the older half.
            self.older, self.known, self.known_bytes = self.known, {}, 0
        if missing := {w for w in parts if w not in self.known}:
            found = {w: self.older[w] for w in missing if w in self.older}
            new = list(missing - found.keys())
            found.update((w, np.asarray(ids, "<u4").tobytes()) for w, ids in zip(new, self.solver.encode(new, num_threads=1), strict=True))
            self.known.update(found)
            self.known_bytes += sum(len(w) + len(ids) + _ENTRY_BYTES for w, ids in found.items())
        return b"".join(map(self.known.__getitem__, parts))

    def _stays(self, left: str, right: str) -> bool:
        """Whether the model encodes the two pieces' text as just these two."""
        parts = [p for p in (left, right) if p]
        return self.solver.encode("".join(parts)) == [i for p in parts for i in self.piece_ids(p)]

    @lru_cache(maxsize=100_000)
    def piece_ids(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else self.solver.encode(piece)

    def weight(self, left: str, right: str) -> float:
        if self.bpe:
            return 0.0 if self.stays(left, right) else -math.inf
        return self.scores[self.ids[right]] if right in self.ids else self.unknown

    def starting(self, text: str, at: int) -> Iterator[str]:
        """Pieces that start at a place; any single character may stand for itself."""
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.ids or end == at + 1:
                yield text[at:end]

    def paths(self, text: str, at: int, entry: State, end: int) -> dict[State, tuple[float, list[str]]]:
        """Best weight and pieces from ``entry`` at ``at`` to every state at ``end``."""
        first = at + entry[1]
        if first >= end:
            return {(entry[0], first - end): (0.0, [])}
        # At each place: the last piece, with the best weight so far and the place and piece before.
        open_at: dict[int, dict[str, tuple[float, int, str]]] = {first: {entry[0]: (0.0, -1, "")}}
        exits: dict[State, tuple[float, int, str]] = {}
        for i in range(first, end):
            for piece in self.starting(text, i) if i in open_at else ():
                to = i + len(piece)
                known = open_at.setdefault(to, {}) if to < end else None
                for last, (score, _, _) in open_at[i].items():
                    new = score + self.weight(last, piece)
                    # Without a pair rule only the place matters, not the piece that led there.
                    name = piece if self.bpe else ""
                    if known is None:
                        if new > exits.get((piece, to - end), (-math.inf,))[0]:
                            exits[piece, to - end] = (new, i, last)
                    elif new > max((s[0] for p, s in known.items() if name == "" or p == piece), default=-math.inf):
                        if not self.bpe:
                            known.clear()
                        known[piece] = (new, i, last)
        found = {}
        for (piece, over), (score, i, last) in exits.items():
            back = [piece]
            while i > first or (i == first and last != entry[0]):
                back.append(last)
                _, i, last = open_at[i][last]
            found[piece, over] = (score, back[::-1])
        return found

    def across(self, text: str, at: int) -> list[State]:
        """The states at a boundary: pieces that start before it and end there or beyond."""
        return [(piece, i + len(piece) - at) for i in range(max(0, at - self.longest), at) for piece in self.starting(text, i) if i + len(piece) >= at]

    def chunk_paths(self, text: str, at: int, end: int, entry: State, with_ids: bool = True) -> dict[State, tuple[float, bytes]]:
        """As :meth:`paths`, with ids if wanted; whole words inside the chunk are not searched again."""
        cuts = [m.start() for m in _WORD.finditer(text, at) if at + entry[1] <= m.start() < end and m.start() > at and text[m.start()] == _SPACE and text[m.start() - 1] != _SPACE]
        ids = lambda found: b"".join(np.asarray(self.piece_ids(p), "<u4").tobytes() for p in found) if with_ids else b""
        if not cuts:
            return {s: (w, ids(p)) for s, (w, p) in self.paths(text, at, entry, end).items()}
        heads = [found for (_, over), found in self.paths(text[: cuts[0]], at, entry, cuts[0]).items() if over == 0]
        if not heads:
            return {}
        best, path = max(heads, key=lambda found: found[0])
        head = best, ids(path)
        middle = self.words(text[cuts[0] : cuts[-1]]) if with_ids or not self.bpe else b""
        known = 0.0 if self.bpe else math.fsum(self.scores[i] for i in np.frombuffer(middle, "<u4"))
        tail = self.paths(text, cuts[-1], START, end)
        return {s: (head[0] + known + w, head[1] + middle + ids(p)) for s, (w, p) in tail.items()}

    def decode(self, ids: bytes) -> str:
        """The text of ids; the space that encoding puts first is dropped."""
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text[len(self.prefix) :]


@lru_cache(maxsize=2)
def _model(path: str) -> Model:
    """A model that a worker loads once."""
    return Model(path)


def product(left: Matrix, right: Matrix) -> Matrix:
    """The (max, +) product: best weights through both parts."""
    out: Matrix = {}
    for a, row in left.items():
        best = out.setdefault(a, {})
        for b, w in row.items():
            for c, more in right.get(b, {}).items():
                if w + more > best.get(c, -math.inf):
                    best[c] = w + more
    return out


def boundary_states(matrices: list[Matrix], start: State = START, end: State | None = None) -> list[State]:
    """The states of the best path at the start, at each boundary, and at the end (the best one there, unless given)."""
    so_far = [{start: 0.0}]
    for matrix in matrices:
        so_far.append(product({start: so_far[-1]}, matrix)[start])
    state = end or max((s for s in so_far[-1] if s[1] == 0), key=so_far[-1].__getitem__)
    states = [state]
    for before, matrix in zip(reversed(so_far[:-1]), reversed(matrices), strict=True):
        state = max((s for s in before if state in matrix.get(s, {})), key=lambda s: before[s] + matrix[s][state])
        states.append(state)
    return states[::-1]


_CHUNK = "row long, chunk int, before string, body string, after string"
_ENDS = ["entry", "entry_over", "exit", "exit_over"]
_CELLS = "array<struct<entry:string,entry_over:int,exit:string,exit_over:int,weight:double>>"


def _cells(matrix: Matrix) -> list[dict]:
    """A matrix as Spark stores it."""
    return [{"entry": a[0], "entry_over": a[1], "exit": b[0], "exit_over": b[1], "weight": w} for a, row in matrix.items() for b, w in row.items()]


def _matrices(rows: pd.DataFrame) -> list[Matrix]:
    matrices: list[Matrix] = []
    for cells in rows["matrix"]:
        matrices.append({})
        for c in cells:
            matrices[-1].setdefault((c["entry"], c["entry_over"]), {})[c["exit"], c["exit_over"]] = c["weight"]
    return matrices


def _transfer(model: Model, before: str, body: str, after: str) -> Matrix:
    text, at = before + body + after, len(before)
    entries = model.across(text, at) if before else [START]
    return {e: {s: w for s, (w, _) in model.chunk_paths(text, at, at + len(body), e, with_ids=False).items()} for e in entries}


def encode(docs: DataFrame, model_path: str, giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per row of ``docs``: doc_id and ``ids``, the model's encoding of ``text``.

    ``ids`` is binary, little-endian 32-bit numbers.  Null and empty texts
    have no ids; repeated rows are encoded one by one.  ``model_path`` must
    name the same file on every machine.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = F.coalesce(F.length("text"), F.lit(0))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [model.words(model.normal(t or "")) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(model_path)
        for frame in frames:
            for row, text in zip(frame["row"], map(model.normal, frame["text"]), strict=True):
                for k, at in enumerate(range(0, len(text), chunk_chars)):
                    end = at + chunk_chars
                    yield pd.DataFrame([(row, k, text[max(0, at - model.longest) : at], text[at:end], text[end : end + model.longest])],
                                       columns=["row", "chunk", "before", "body", "after"])

    def transfers(before: pd.Series, body: pd.Series, after: pd.Series) -> pd.Series:
        model = _model(model_path)
        return pd.Series([_cells(_transfer(model, *texts)) for texts in zip(before, body, after, strict=True)])

    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        whole = reduce(product, _matrices(rows.sort_values("chunk")))
        return pd.DataFrame({"row": rows["row"][:1], "block": rows["block"][:1], "matrix": [_cells(whole)]})

    def between(part: str, rows: pd.DataFrame) -> pd.DataFrame:
        """The states at both ends of each part, in a document or between the given ends of a block."""
        rows = rows.sort_values(part)
        first = rows.iloc[0]
        given = [(first["entry"], first["entry_over"]), (first["exit"], first["exit_over"])] if "entry" in rows else []
        ends = [(*a, *b) for a, b in pairwise(boundary_states(_matrices(rows), *given))]
        return pd.concat([rows[["row", part]].reset_index(drop=True), pd.DataFrame(ends, columns=_ENDS)], axis=1)

    def trace(before: pd.Series, body: pd.Series, after: pd.Series, entry: pd.Series, entry_over: pd.Series, leave: pd.Series, leave_over: pd.Series) -> pd.Series:
        model, out = _model(model_path), []
        for b, t, a, *ends in zip(before, body, after, entry, entry_over, leave, leave_over, strict=True):
            out.append(model.chunk_paths(b + t + a, len(b), len(b) + len(t), (ends[0], ends[1]))[ends[2], ends[3]][1])
        return pd.Series(out, dtype=object)

    small = docs.where(size < giant_chars).select("doc_id", "text").mapInArrow(whole, f"doc_id {kind}, ids binary")
    giant = docs.where(size >= giant_chars).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    giant = stored(giant, "giant-documents")
    cut = stored(giant.select("row", "text").mapInPandas(chunks, _CHUNK), "chunks")
    matrix = F.pandas_udf(transfers, _CELLS)("before", "body", "after").alias("matrix")
    block = F.floor(F.col("chunk") / BLOCK_CHUNKS).cast("int").alias("block")
    single = stored(cut.repartition("row", "chunk").select("row", "chunk", block, matrix), "transfer-matrices")
    ends = "entry string, entry_over int, exit string, exit_over int"
    blocks = single.groupBy("row", "block").applyInPandas(multiply, f"row long, block int, matrix {_CELLS}")
    outer = blocks.groupBy("row").applyInPandas(lambda rows: between("block", rows), f"row long, block int, {ends}")
    states = single.join(outer, ["row", "block"]).groupBy("row", "block").applyInPandas(lambda rows: between("chunk", rows), f"row long, chunk int, {ends}")
    ids = F.pandas_udf(trace, "binary")("before", "body", "after", "entry", "entry_over", "exit", "exit_over").alias("ids")
    traced = cut.join(states, ["row", "chunk"]).select("row", "chunk", ids)
    joined = traced.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", F.hex("ids").alias("ids")))).alias("parts"))
    joined = joined.select("row", F.unhex(F.array_join("parts.ids", "")).alias("ids"))
    return small.unionByName(giant.select("doc_id", "row").join(joined, "row").select("doc_id", "ids"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids``."""
    ship_package(encoded.sparkSession)
    text = F.pandas_udf(lambda ids: ids.map(lambda x: _model(model_path).decode(bytes(x))), "string")
    return encoded.withColumn("decoded", text("ids"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number and checksum of its ids, digest of the decoded text."""
    model = default_model()
    seen = decode(encode(documents(spark, folder), model), model)
    return seen.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
