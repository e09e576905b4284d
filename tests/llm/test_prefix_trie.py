"""The prefix trie against a plain walk through all prefixes.  The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pubtrends.llm import prefix_trie
from tests.llm.prefixes import expected_nodes

TURNS = "conv_id long, turn long, role string, text string, depth string, high string, parent string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], TURNS).repartition(3)


def nodes(df):
    return sorted(map(tuple, df.collect()), key=str)


def plain(rows, others=()):
    """Conversations as lists of (role, text), null first and null as empty."""
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [t[1:] for t in sorted(own)] for c, own in turns.items()}


def test_random_conversations(spark):
    random.seed(11)
    rows = []
    for conv in range(-20, 300):
        # Few words, so that openings are shared at every depth; a third are copies.
        said = ["hi", "so so"] * 3 if conv % 3 == 0 else random.choices(["hi", "so so", "", " \n"], k=random.randint(1, 6))
        rows += [(conv, turn, "user", text) for turn, text in enumerate(said)]
    assert nodes(prefix_trie.prefix_trie(table(spark, rows))) == sorted(expected_nodes(plain(rows)), key=str)


def test_giant_conversations_span_partitions(spark):
    rows = [(conv, turn, "user", f"turn {turn % 7}" if turn < cut else f"{conv}") for conv, cut in ((5, 4000), (3, 3000)) for turn in range(4000)]
    rows += [(conv, 0, "user", "turn 0") for conv in range(10, 1500)]
    found = prefix_trie.prefix_trie(table(spark, rows)).orderBy("depth", "conv_id").collect()
    # Both share 3,000 turns of two words; all 1,492 share the first.
    assert len(found) == 1 + 3000 + 2 * 1000
    assert tuple(found[0])[:7] == (3, 0, None, 1492, 1, 2, 2 * 1491 + 2 * 2999)
    assert found[1]["ends_sha256"] == hashlib.sha256(",".join(map(str, range(10, 1500))).encode()).hexdigest()
    assert [tuple(r)[:7] for r in found if r["depth"] in (2999, 3000)] == [(3, 2999, 3, 2, 1, 2, 4), (3, 3000, 3, 2, 2, 2, 2)]
    assert {(r["conv_id"], r["parent_conv_id"]) for r in found if r["depth"] == 3001} == {(3, 3), (5, 3)}


def test_missing_values_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b b"), (2, 0, "", ""), (2, 1, "user", "b b"), (None, 0, "user", "lost"), (3, 0, "use", "rb b")]
    named = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    assert nodes(prefix_trie.prefix_trie(table(spark, rows), named)) == sorted(expected_nodes(plain(rows, [9])), key=str)
    assert prefix_trie.prefix_trie(table(spark, [])).count() == 0
    only = prefix_trie.prefix_trie(table(spark, []), named.where("conv_id = 9")).collect()
    assert [tuple(r)[:7] for r in only] == [(9, 0, None, 1, 0, 1, 0)]


@pytest.mark.parametrize("counters", [1, 64])
def test_a_full_sketch_costs_no_rows(spark, monkeypatch, counters):
    monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", counters)
    rows = [(conv, turn, "user", f"{conv * (turn > 1)} {turn}") for conv in range(90) for turn in range(4)]
    assert nodes(prefix_trie.prefix_trie(table(spark, rows))) == sorted(expected_nodes(plain(rows)), key=str)


def test_ids_may_be_text(spark):
    rows = table(spark, [(conv, 0, "user", "same") for conv in (3, 1, 2)]).withColumn("conv_id", F.concat(F.lit("c"), F.col("conv_id").cast("string")))
    found = prefix_trie.prefix_trie(rows).orderBy("depth").collect()
    assert [r["conv_id"] for r in found] == ["c1", "c1"]
    assert found[1]["ends_sha256"] == hashlib.sha256(b"c1,c2,c3").hexdigest()
