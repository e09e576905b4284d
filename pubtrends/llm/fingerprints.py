"""Document fingerprints as Merkle trees over sections, paragraphs and clauses.

Blank lines separate sections, line ends separate paragraphs, and paragraphs
are cut into clauses after punctuation; long ones without spaces are cut where
their own characters decide, so an edit changes few of them.  A node's digest covers its
children's, so equal roots mean equal texts, and where two trees differ only
the differing branches need following to find an edit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from pubtrends.llm.shingles import mixed
from pubtrends.session import ship_package

#: Up to 64 characters, then the rest of the word with its punctuation and space.
_ENDS = ".,;:!?。，、；：！？．｡､"
_CLAUSE = re.compile(rf"[^{_ENDS}]{{1,64}}[^\s{_ENDS}]*[{_ENDS}]*\s?|[{_ENDS}]+\s?")
#: Longer clauses are cut again.
LONGEST = 128
#: They are cut before a character whose hash is the lowest among so many on either side.
REACH = 12


def _digest(parts: bytes) -> bytes:
    return blake2b(parts, digest_size=16).digest()


def _clauses(line: str) -> Iterator[str]:
    for clause in _CLAUSE.findall(line):
        if len(clause) <= LONGEST:
            yield clause
            continue
        codes = np.frombuffer(clause.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        hashes = mixed(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:])
        lowest = np.ones(len(hashes), bool)
        for k in range(1, REACH + 1):
            lowest[k:] &= hashes[k:] < hashes[:-k]
            lowest[:-k] &= hashes[:-k] <= hashes[k:]
        cuts = [0, *(np.flatnonzero(lowest[1:]) + 1).tolist(), len(clause)]
        for start, end in pairwise(cuts):
            # One character over and over has no lowest hash.
            yield from (clause[k : min(k + LONGEST, end)] for k in range(start, end, LONGEST))


@lru_cache(maxsize=2048)
def _paragraph(line: str) -> tuple[bytes, tuple[tuple[bytes, int], ...]]:
    """A paragraph's digest and its clauses' digests and lengths."""
    leaves = tuple((_digest(x.encode("utf-8", "surrogatepass")), len(x)) for x in _clauses(line))
    return _digest(b"p" + b"".join(d for d, _ in leaves)), leaves


class Tree:
    """The tree of one text."""

    def __init__(self, text: str) -> None:
        self.sections = []
        for part in text.split("\n\n"):
            paragraphs = [_paragraph(line) for line in part.split("\n")]
            self.sections.append((_digest(b"s" + b"".join(d for d, _ in paragraphs)), paragraphs))
        self.root = _digest(b"d" + b"".join(d for d, _ in self.sections))
        self.length = len(text)
        self.weights: dict[bytes, int] = {}
        for _, paragraphs in self.sections:
            for _, leaves in paragraphs:
                for digest, length in leaves:
                    self.weights[digest] = self.weights.get(digest, 0) + length

    def likeness(self, other: Tree) -> float:
        """Share of both texts' characters that lie in clauses they have in common."""
        if self.root == other.root:
            return 1.0
        mine, theirs = self.weights, other.weights
        common = sum(min(mine[d], theirs[d]) for d in mine.keys() & theirs.keys())
        whole = sum(mine.values()) + sum(theirs.values())
        return min(2 * common / whole, 1.0) if whole else 0.0

    def first_change(self, other: Tree) -> int | None:
        """Offset of the first clause that ``other`` has not at the same place; None for equal texts."""
        if self.root == other.root:
            return None
        at, mine, theirs = 0, self.sections, other.sections
        for gap in (2, 1, 0):
            k = next((i for i, (a, b) in enumerate(zip(mine, theirs, strict=False)) if a[0] != b[0]), min(len(mine), len(theirs)))
            at += sum(_length(x) + gap for x in mine[:k])
            if k >= len(mine) or k >= len(theirs) or gap == 0:
                return min(at, self.length)
            mine, theirs = mine[k][1], theirs[k][1]
        return at


def _length(node: tuple) -> int:
    """Characters below a node, with the line ends between paragraphs."""
    below = node[1]
    if isinstance(below, int):
        return below
    inner = sum(map(_length, below))
    return inner + len(below) - 1 if below and not isinstance(below[0][1], int) else inner


@lru_cache(maxsize=4)
def _tree(text: str) -> Tree:
    """A text's tree, kept while neighbouring rows compare with it."""
    return Tree(text)


def _compared(*texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text, *others in zip(*texts, strict=True):
        tree, seen = _tree(text or ""), []
        for other in others:
            its = _tree(other or "")
            seen.append({"fingerprint": its.root.hex(), "likeness": tree.likeness(its), "first_change": tree.first_change(its)})
        rows.append((tree.root.hex(), seen))
    return pd.DataFrame(rows, columns=["fingerprint", "others"])


def fingerprint(text: Column, *others: Column) -> Column:
    """A struct of a text's ``fingerprint`` (root digest in hex) and its comparison with others.

    ``others`` has for each of the other texts its fingerprint, its likeness
    from 0 to 1, and the offset in ``text`` of the first clause that differs
    (null if none does).  A null text counts as empty.  Call
    :func:`pubtrends.session.ship_package` first where workers lack the package.
    """
    kind = "fingerprint string, others array<struct<fingerprint:string,likeness:double,first_change:long>>"
    return F.pandas_udf(_compared, kind)(text, *others)


def fingerprints(docs, *others: str):
    """``doc_id``, ``n_chars`` and the comparison of ``text`` with the named columns, for every row.

    Repeated rows each get their own result; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    seen = docs.select("doc_id", size, *[F.sha2(F.coalesce(c, F.lit("")), 256).alias(f"{c}_sha256") for c in others],
                       fingerprint(F.col("text"), *[F.col(c) for c in others]).alias("f"))
    return seen.select("*", "f.*").drop("f")
