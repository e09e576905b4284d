"""The trie of conversation prefixes: which openings conversations share, and what that saves.

Every conversation is a path of turns from an empty root.  A count-min sketch
of all prefixes is built first.  Where it says "one", no other conversation has
the prefix, nor any longer one, so the rest of that conversation is emitted in
place.  Only prefixes that may be shared are shuffled and grouped exactly.

Figures of whole subtrees need no walk through the trie.  The smallest member
of a node names it.  A conversation that names a node also names all nodes
further down its own path, so it is enough to know where each conversation's
named part starts.  Each node then sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from pubtrends.llm.common import stored, with_value
from pubtrends.llm.shingles import mixed
from pubtrends.session import cut_lineage, ship_package

#: Rows of counters in the sketch.
SKETCH_ROWS = 4
#: Counters of one row at most, one bit each once built: the sketch never exceeds 64 MB.
#: With more prefixes than it can tell apart, more are shuffled; results stay exact.
MOST_COUNTERS = 1 << 27
#: Counters that are merged together.
BLOCK = 1 << 17
NOTHING = hashlib.sha256(b"").hexdigest()
_BASES = np.array([0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B], np.uint64)
_PATH = ["high", "low"]


class _Walk:
    """Place in a sequence of turns sorted by conversation, carried from batch to batch."""

    def __init__(self, conv=None, turns: int = 0, path=(0, 0), words: int = 0):
        self.conv, self.turns, self.path, self.words = conv, turns, np.array(path, np.uint64), words
        # The partition's first conversation, and whether there is no other.
        self.first, self.one = None, True

    def over(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Depth, path digest and words in earlier turns, for every row of ``batch``.

        The digest of a prefix is the sum of its turns' digests, each times a
        power of its depth, so parts of a long conversation can be added up.
        """
        convs, n = batch.column("conv_id"), batch.num_rows
        begins = np.append(convs[0].as_py() != self.conv, pc.not_equal(convs[1:], convs[:-1]).to_numpy(zero_copy_only=False))
        self.one = self.one and not begins[self.first is None :].any()
        self.first = convs[0].as_py() if self.first is None else self.first
        starts = np.flatnonzero(begins)
        since = np.maximum.accumulate(np.where(begins, np.arange(n), -1))
        goes_on = since < 0
        depth = np.arange(n) - np.maximum(since, 0) + 1 + goes_on * self.turns
        own = np.frombuffer(b"".join(batch.column("own").to_pylist()), np.uint64).reshape(-1, 2)
        terms = own * np.power(_BASES, depth[:, None].astype(np.uint64))
        words = batch.column("words").to_numpy(zero_copy_only=False).astype(np.int64)

        def totals(x: np.ndarray, before) -> np.ndarray:
            sums = np.cumsum(x, 0, dtype=x.dtype)
            offset = np.zeros_like(sums)
            offset[starts] = sums[starts] - x[starts]
            offset = offset[np.maximum(since, 0)]
            offset[goes_on] = np.zeros_like(before) - before
            return sums - offset

        paths, through = totals(terms, self.path), totals(words, np.int64(self.words))
        self.conv, self.turns, self.path, self.words = convs[n - 1].as_py(), int(depth[-1]), paths[-1], int(through[-1])
        return depth, paths, through - words


def _digests(turns: DataFrame) -> DataFrame:
    """Per turn, sorted by conversation and turn: conv_id, own (its digest), words.  Long conversations span partitions."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    known = stored(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("own"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")), "turn-digests")
    order = ["conv_id", "turn", "own"]
    return cut_lineage(known.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "own", "words"))


def paths(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: conv_id, depth, high and low (its digest), before, words, last."""
    ship_package(turns.sparkSession)
    digests, kind = _digests(turns), turns.schema["conv_id"].dataType.simpleString()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = _Walk()
        for batch in batches:
            if batch.num_rows:
                walk.over(batch)
        if walk.first is not None:
            part = TaskContext.get().partitionId()
            high, low = walk.path.view(np.int64).tolist()
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first": walk.first, "conv": walk.conv, "one": walk.one, "turns": walk.turns, "high": high, "low": low, "words": walk.words}])

    # One row per partition tells where a conversation goes on in the next one.
    known = digests.mapInArrow(ends, f"part long, first {kind}, conv {kind}, one boolean, turns long, high long, low long, words long").collect()
    known, begun, follows, so_far = sorted(known, key=lambda r: r["part"]), {}, {}, None
    for at, r in enumerate(known):
        here = (r["conv"], r["turns"], np.array([r["high"], r["low"]]).view(np.uint64), r["words"])
        if so_far and so_far[0] == r["first"]:
            begun[r["part"]] = so_far
            if r["one"]:
                here = (r["conv"], so_far[1] + r["turns"], so_far[2] + here[2] * np.power(_BASES, np.uint64(so_far[1])), so_far[3] + r["words"])
        follows[r["part"]] = known[at + 1]["first"] if at + 1 < len(known) else None
        so_far = here

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        walk, batches = _Walk(*begun.get(part, ())), (b for b in batches if b.num_rows)
        batch = next(batches, None)
        while batch is not None:
            after = next(batches, None)
            depth, path, before = walk.over(batch)
            convs = batch.column("conv_id")
            upcoming = after.column("conv_id")[0].as_py() if after is not None else follows.get(part)
            last = np.append(pc.not_equal(convs[1:], convs[:-1]).to_numpy(zero_copy_only=False), convs[len(convs) - 1].as_py() != upcoming)
            high, low = np.ascontiguousarray(path.T).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [convs, *map(pa.array, (depth, high, low, before)), batch.column("words").cast(pa.int64()), pa.array(last)],
                ["conv_id", "depth", *_PATH, "before", "words", "last"])
            batch = after

    return stored(digests.mapInArrow(walked, f"conv_id {kind}, depth long, high long, low long, before long, words long, last boolean"), "prefixes")


def _counters(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The counter of each prefix in each row of the sketch."""
    high, low = (mixed(batch.column(c).to_numpy().view(np.uint64)) for c in _PATH)
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    return ((mixed(high + rows * (low | np.uint64(1))) & np.uint64(width - 1)) + rows * np.uint64(width)).astype(np.int64)


def shared_counters(prefixes: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of all prefixes, as one bit per counter: whether it reached two.

    Tasks count their own prefixes in blocks of counters, and blocks are merged.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = (np.zeros(-(-SKETCH_ROWS * width // 8), np.uint8) for _ in range(2))
        for batch in batches:
            cells, times = np.unique(_counters(batch, width), return_counts=True)
            place, bit = cells >> 3, (1 << (cells & 7)).astype(np.uint8)
            np.bitwise_or.at(twice, place, np.where((times > 1) | (once[place] & bit > 0), bit, 0).astype(np.uint8))
            np.bitwise_or.at(once, place, bit)
        for at in range(0, len(once), BLOCK // 8):
            part = slice(at, at + BLOCK // 8)
            if once[part].any():
                yield pa.RecordBatch.from_pylist([{"at": at, "once": once[part].tobytes(), "twice": twice[part].tobytes()}])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = once = twice = None
        for batch in batches:
            for block in batch.to_pylist():
                one, two = (np.frombuffer(block[c], np.uint8) for c in ("once", "twice"))
                if block["at"] != at:
                    if at is not None:
                        yield pa.RecordBatch.from_pylist([{"at": at, "twice": twice.tobytes()}])
                    at, once, twice = block["at"], one, two
                else:
                    once, twice = once | one, twice | two | (once & one)
        if at is not None:
            yield pa.RecordBatch.from_pylist([{"at": at, "twice": twice.tobytes()}])

    counted = prefixes.select(*_PATH).mapInArrow(count, "at long, once binary, twice binary")
    merged = counted.repartition("at").sortWithinPartitions("at").mapInArrow(merge, "at long, twice binary")
    sketch = np.zeros(-(-SKETCH_ROWS * width // 8), np.uint8)
    for r in merged.toLocalIterator():
        sketch[r["at"] : r["at"] + len(r["twice"])] = np.frombuffer(r["twice"], np.uint8)
    return sketch


def screened(prefixes: DataFrame) -> DataFrame:
    """Add ``tail``: 0 if the prefix may be shared, 1 at the first that is surely not, 2 after it."""
    width = 1 << min(max(4 * prefixes.count(), 8).bit_length(), MOST_COUNTERS.bit_length() - 1)
    sketch = prefixes.sparkSession.sparkContext.broadcast(shared_counters(prefixes, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, convs = _counters(batch, width), batch.column("conv_id")
            alone = ~(sketch.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).all(0).astype(bool)
            begins = np.append(True, pc.not_equal(convs[1:], convs[:-1]).to_numpy(zero_copy_only=False))[: len(alone)]
            # Longer prefixes than one that is not shared are not shared either.
            seen = np.cumsum(alone)
            seen -= np.maximum.accumulate(np.where(begins, seen - alone, 0))
            tail = np.where(seen == 0, 0, np.where(alone & (seen == 1), 1, 2))
            yield batch.append_column("tail", pa.array(tail, pa.int64()))

    return stored(prefixes.mapInArrow(screen, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema) + ", tail long"), "screened-prefixes")


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """Per path, the SHA-256 of its conv_ids in ascending order, joined by commas.

    Ids are joined in many tasks first, so that one task reads few rows even of
    a path where a large share of all conversations ends.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (batch.column(c).to_numpy() for c in _PATH)
            starts = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(high)])
            names = batch.column("name").to_pylist()
            texts = [",".join(names[a:b]) for a, b in zip(starts, np.append(starts[1:], len(high)), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(high[starts]), pa.array(low[starts]), batch.column("conv_id").take(pa.array(starts)), pa.array(texts, pa.string())], [*_PATH, "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = state = None
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if (r["high"], r["low"]) == path:
                    state.update(b"," + r["ids"].encode())
                    continue
                if path:
                    done.append({"high": path[0], "low": path[1], "ends_sha256": state.hexdigest()})
                path, state = (r["high"], r["low"]), hashlib.sha256(r["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if path:
            yield pa.RecordBatch.from_pylist([{"high": path[0], "low": path[1], "ends_sha256": state.hexdigest()}], schema=schema)

    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    kind, order = ends.schema["conv_id"].dataType.simpleString(), [*_PATH, "conv_id"]
    named = ends.select(*order, F.col("conv_id").cast("string").alias("name"))
    joined = named.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, f"high long, low long, conv_id {kind}, ids string")
    return joined.repartition(*_PATH).sortWithinPartitions(*order).mapInArrow(digest, "high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest of the conversations that begin so), depth,
    parent_conv_id (null at the root), n_convs, n_children, n_leaves,
    saved_tokens (words that need not be read again, over the whole subtree,
    if shared prefixes are read once) and ends_sha256 (of the ids of
    conversations that end here).

    Turns are put in order by ``turn``, null first, and those that tie by a
    digest of their content; a null role or text counts as empty.  Rows
    without conv_id belong to no conversation.  ``conversations`` may name
    conversations (conv_id) that have no turns; they end at the root.  Without
    any conversation there is no root.
    """
    rows = screened(paths(turns))
    shared = rows.where("tail = 0")
    first = lambda c: F.min(c).alias(c)
    nodes = stored(shared.groupBy(*_PATH).agg(
        first("conv_id"), first("depth"), first("before"), F.count(F.lit(1)).alias("n_convs"), F.every("last").alias("leaf")), "shared-nodes")

    # Where each conversation starts to name nodes, and the words before that.
    start = F.struct("depth", "before")
    led = nodes.groupBy("conv_id").agg(F.min(start).alias("led"), F.max("leaf").alias("leaf"))
    each = rows.groupBy("conv_id").agg(F.max(F.col("before") + F.col("words")).alias("all_words"), F.min(F.when(F.col("tail") > 0, start)).alias("alone"))
    if conversations is not None:
        each = each.join(conversations.select("conv_id").dropna().distinct(), "conv_id", "full")
    names = F.least("led", "alone")
    chains = stored(each.join(led, "conv_id", "left").select(
        "conv_id", F.col("all_words").isNull().alias("empty"), names["depth"].alias("start"),
        F.coalesce(names["before"], "all_words", F.lit(0)).alias("unnamed"),
        (F.col("alone").isNotNull() | F.coalesce("leaf", F.lit(False))).cast("long").alias("leaf")), "named-parts")

    def figures(depth: Column, before: Column, last: Column) -> list[Column]:
        """What a node sums over its members."""
        later = F.coalesce(F.col("start") > depth, F.lit(True))
        # Each child has one member that names it; the member that names this node may go on.
        heir = (F.col("start") == depth + 1) | ((F.col("start") <= depth) & ~last)
        return [
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            F.count(F.when(heir, 1)).alias("n_children"), F.sum("leaf").alias("n_leaves"),
            F.sum(F.when(later, F.col("unnamed") - before).otherwise(0)).alias("saved_tokens")]

    root = chains.agg(*figures(F.lit(0), F.lit(0), F.lit(True))).where("n_convs > 0").withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
    root = stored(root, "root")
    smallest = root.agg(F.min("conv_id")).first()[0]
    members = stored(shared.join(chains, "conv_id"), "members")
    grouped = members.groupBy(*_PATH, "depth").agg(*figures(F.col("depth"), F.col("before"), F.col("last")))

    # A conversation's first named node hangs on a node that another one names.
    hangs = members.where("depth = start - 1").select("conv_id", "start", *_PATH)
    named = nodes.select(*_PATH, F.col("conv_id").alias("parent"), "n_convs")
    heads = with_value(hangs, named, _PATH, "parent", "n_convs").select("conv_id", "start", "parent").unionByName(
        chains.where("start = 1").select("conv_id", "start", F.lit(smallest).cast(chains.schema["conv_id"].dataType).alias("parent")))
    heads = stored(heads, "parents").select("conv_id", F.col("start").alias("depth"), F.col("parent").alias("parent_conv_id"))

    ends = _hashed_ends(shared.where("last").select(*_PATH, "conv_id").unionByName(
        chains.where("empty").select(F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"), "conv_id")))
    top = root.withColumns({"depth": F.lit(0).cast("long"), "high": F.lit(0).cast("long"), "low": F.lit(0).cast("long")})
    exact = grouped.unionByName(top).join(ends, _PATH, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))).drop(*_PATH)

    local = rows.where("tail > 0").select(
        "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(F.lit(NOTHING)).alias("ends_sha256"), "tail")
    placed = exact.unionByName(local.where("tail = 1").drop("tail")).join(heads, ["conv_id", "depth"], "left")
    placed = placed.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")))
    whole = placed.unionByName(local.where("tail = 2").drop("tail").withColumn("parent_conv_id", F.col("conv_id")))
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
