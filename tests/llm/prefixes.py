"""All prefixes of some conversations, listed without Spark."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict


def expected_nodes(conversations: dict) -> list[tuple]:
    """The trie's rows for conversations given as id -> list of (role, text)."""
    members, below, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv in sorted(conversations):
        path = tuple(conversations[conv])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                below[path[: depth - 1]].add(path[:depth])
    rows = []
    for path in sorted(members, key=len, reverse=True):
        own, words = members[path], len(re.findall("[^\x20\x09-\x0d]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(own) - 1) * words + sum(saved[p] for p in below[path])
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        rows.append((own[0], len(path), members[path[:-1]][0] if path else None, len(own), len(below[path]), leaves[path], saved[path],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows
