"""Near-duplicate documents by an inverted join over MinHash coordinates.

Each document's shingle set gets a signature of independent minima.  The
share of coordinates on which two signatures agree estimates the sets'
similarity, so similar documents agree on many.  Documents are posted under
their coordinate-value pairs; two that agree on enough coordinates must share
one of their rarest pairs, so only those are posted and frequent ones are
skipped.  Pairs that agree often enough are confirmed on the full sets.

A group of thousands of near copies is never expanded into all its pairs:
members are first compared with neighbours that chance gives them in each
posting, and after that only members of different components are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pubtrends.llm.common import documents, large, stored, with_value
from pubtrends.llm.shingles import mixed, shingles
from pubtrends.session import ship_package

COORDINATES = 32
#: Coordinates on which a pair must agree.  Sets of similarity 0.8 agree on
#: fewer with a probability below 3 in 100 million.
AGREE = 12
PERCENT = 80
#: Bits of a set's parity map, in which two sets differ at most as often as in members.
PARITY_BITS = 1024
#: Times that sets are compared with chance neighbours before what is left is compared.
ROUNDS = 2
#: Sets of one posting that are put in order together.
SORTED_SETS = 50_000
#: The lowest bit of each 4-bit digit of a 64-bit number.
_DIGITS = 0x1111111111111111
_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the shingle set, its signature and parity map (all null if it is empty)."""
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, minima, maps = [], [], [], []
            for hashes, bounds in shingles(batch.column(1), words):
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = np.unique(hashes[a:b])
                    sizes.append(len(own))
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    odd = np.bincount((own & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
                    maps.append(np.packbits(odd.astype(np.uint8)).view(np.int64) if len(own) else None)
                filled = bounds[:-1][np.diff(bounds) > 0]
                if len(filled):
                    low = [np.minimum.reduceat(mixed(hashes ^ s) >> np.uint64(32), filled) for s in _SEEDS]
                    minima.append(np.stack(low, 1).astype(np.uint32).view(np.int32))
            has = np.asarray(sizes) > 0
            values = np.concatenate(minima).ravel() if minima else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(has * COORDINATES)), pa.int32()), pa.array(values), mask=pa.array(~has))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, pa.array(maps, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key", "signature", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, key binary, signature array<int>, parity array<long>")


def distinct_sets(keyed: DataFrame) -> DataFrame:
    """Each shingle set once, numbered, with what comparisons need: node, key, n_shingles, signature, front, back, parity."""
    sets = keyed.where("key is not null").groupBy("key").agg(F.min(F.struct("n_shingles", "signature", "parity")).alias("s")).select("key", "s.*")
    # Four bits of each coordinate are enough to compare two signatures; half of the coordinates fill one number.
    digits = lambda first: F.aggregate(
        F.slice("signature", first, COORDINATES // 2), F.lit(0).cast("long"),
        lambda done, x: F.shiftleft(done, 4).bitwiseOR(x.bitwiseAND(F.lit(15)).cast("long")))
    sets = sets.withColumns({"front": digits(1), "back": digits(COORDINATES // 2 + 1), "node": F.monotonically_increasing_id()})
    return stored(sets, "shingle-sets")


def postings(sets: DataFrame) -> DataFrame:
    """Each set under the rarest of its coordinate-value pairs: pair, sets (that have it), node, n_shingles, front, back.

    With all pairs in one order, rare ones first, two signatures that agree on
    ``AGREE`` coordinates share a pair among the first
    ``COORDINATES - AGREE + 1`` of each.  Pairs that only one set has lead to
    nothing and are left out after counting.
    """
    pairs = sets.select("node", F.posexplode("signature").alias("at", "value")).select("node", F.xxhash64("at", "value").alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = pairs.join(large(shared), "pair").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("sets", "pair"))).alias("pairs"))
    room = F.size("pairs") - (AGREE - 1)
    rare = own.where(room > 0).select("node", F.slice("pairs", 1, room).alias("pairs"))
    known = rare.join(large(sets.select("node", "n_shingles", "front", "back")), "node")
    return known.withColumn("p", F.explode("pairs")).select("p.pair", "p.sets", "node", "n_shingles", "front", "back")


def signatures_agree(a: str, b: str) -> Column:
    """Sizes allow the similarity and the signatures agree on enough coordinates."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")

    def differing(half: str) -> Column:
        bits = F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))
        pairs = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(pairs.bitwiseOR(F.shiftrightunsigned(pairs, 1)).bitwiseAND(F.lit(_DIGITS)))

    return (100 * small >= PERCENT * large) & (differing("front") + differing("back") <= COORDINATES - AGREE)


def parities_agree(a: str, b: str) -> Column:
    """The parity maps differ no more than those of similar sets can."""
    apart = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    # Similar sets differ in at most this share of their members together.
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def confirmed(candidates: DataFrame, docs: DataFrame, keyed: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose full shingle sets are similar enough."""
    nodes = candidates.select(F.col("a").alias("node")).union(candidates.select("b")).distinct()
    wanted = stored(nodes.join(large(sets.select("node", "key")), "node"), "sets-to-compare")
    # One document stands for each set.
    chosen = keyed.select("key", "doc_id").join(large(wanted), "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored(chosen.select("doc_id").distinct(), "documents-to-compare")
    texts = docs.select("doc_id", "text").join(large(chosen), "doc_id", "left_semi")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, bounds in shingles(batch.column(1), words):
                own = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in own]
                ends = np.append(0, np.cumsum([len(x) for x in own]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(own).view(np.int64)))],
                    ["key", "members"])

    whole = texts.mapInArrow(full, "key binary, members array<long>").join(large(wanted), "key").dropDuplicates(["node"])
    whole = stored(whole.select("node", "members"), "full-sets")
    left, right = (whole.select(F.col("node").alias(c), F.col("members").alias(f"of_{c}")) for c in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return candidates.join(large(left), "a").join(large(right), "b").where(
        100 * both >= PERCENT * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest node (root) that each linked node reaches, from pairs (a, b).

    Every round hangs each node's neighbours on its smallest neighbour, first
    the larger ones, then the smaller ones, until nothing changes; the number
    of rounds grows with the logarithm of a chain's length.
    """
    edges, before = stored(links.select("a", "b"), "links"), None
    while True:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = ways.where("b > a").join(large(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(large(low), "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.*").where("a != b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _placed(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """Posts with their component's root, under those pairs that more than one component has."""
    placed = posts.join(large(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("pair").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return placed.join(large(several.select("pair")), "pair")


def between_neighbours(posts: DataFrame, roots: DataFrame, sets: DataFrame, turn: int) -> DataFrame:
    """Pairs that may be linked, of sets that chance puts side by side in a posting.

    Each posting has its own order, so a set meets another neighbour in each,
    and a large group of near copies grows together from few pairs.
    """
    chance = F.xxhash64("node", "pair", F.lit(turn))
    part = F.pmod(chance, F.ceil(F.col("sets") / SORTED_SETS))
    order = Window.partitionBy("pair", "part").orderBy("chance")
    placed = _placed(posts, roots).select(
        "pair", chance.alias("chance"), part.alias("part"), F.struct("node", "root", "n_shingles", "front", "back").alias("x"))
    beside = placed.select("x", F.lag("x").over(order).alias("y")).where((F.col("x.root") != F.col("y.root")) & signatures_agree("x", "y"))
    met = beside.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    maps = sets.select("node", "n_shingles", "parity")
    both = met.join(large(maps.alias("x")), F.col("a") == F.col("x.node")).join(large(maps.alias("y")), F.col("b") == F.col("y.node"))
    return both.where(parities_agree("x", "y")).select("a", "b")


def between_components(posts: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of sets that may be linked but lie in different components so far."""
    rest = stored(_placed(posts, roots).join(large(sets.select("node", "parity")), "node"), "postings-left")
    apart = (F.col("x.pair") == F.col("y.pair")) & (F.col("x.root") < F.col("y.root"))
    across = rest.alias("x").join(large(rest.alias("y")), apart & signatures_agree("x", "y") & parities_agree("x", "y"))
    return across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents whose sets of ``words``-word shingles have a Jaccard similarity
    of 0.8 or more are linked; ``component_id`` is the smallest doc_id that
    links reach, and ``kept`` marks the document that has it.  Texts that are
    null or have no words are linked with nothing.  Rows that repeat a doc_id
    each get their own text's component.
    """
    keyed = stored(signatures(docs, words), "signatures")
    sets = distinct_sets(keyed)
    posts = stored(postings(sets), "postings")

    links, roots = None, posts.select("node", F.col("node").alias("root")).limit(0)
    for turn in range(ROUNDS):
        near = stored(between_neighbours(posts, roots, sets, turn), "candidates")
        found = confirmed(near, docs, keyed, sets, words)
        links = stored(found if links is None else links.unionByName(found), "links")
        roots = components(links)
    rest = stored(between_components(posts, roots, sets), "candidates")
    if not rest.isEmpty():
        roots = components(links.unionByName(confirmed(rest, docs, keyed, sets, words)))

    # Copies are reduced to one row per set before sets are joined to their component.
    copies = keyed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("documents"))
    rooted = sets.select("key", "node").join(large(roots), "node", "left").select("key", F.coalesce("root", "node").alias("root"))
    rooted = stored(rooted.join(large(copies), "key"), "sets-of-components")
    ids = stored(rooted.groupBy("root").agg(F.min("least").alias("smallest"), F.count(F.lit(1)).alias("sets")), "components")
    named = stored(with_value(rooted, ids, ["root"], "smallest", "sets").select("key", "smallest", "documents"), "named-sets")
    named = with_value(keyed.select("doc_id", "n_shingles", "key"), named, ["key"], "smallest", "documents")
    named = named.withColumn("component_id", F.coalesce("smallest", "doc_id"))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by their pairs of neighbouring words."""
    return near_duplicates(documents(spark, folder), words=2)


def keep_one_of_each_group(docs: DataFrame, words: int = 5) -> DataFrame:
    """The rows of ``docs`` whose document its near-duplicate group keeps.

    Of rows that repeat both id and text one stays.
    """
    kept = near_duplicates(docs, words).where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = stored(kept, "kept-documents")
    rows_of = lambda ids: docs.join(large(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    several = kept.where("rows > 1")
    if several.isEmpty():
        return rows_of(kept)
    return rows_of(kept.where("rows = 1")).unionByName(rows_of(several).dropDuplicates(["doc_id", "text"]))
