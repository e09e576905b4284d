"""Results over whole tables, against plain versions that look at every text in turn."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from pubtrends.llm import archives, quality, secrets
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
SECRETS = {
    "assign": (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
               r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(folder: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{data_dir(folder)}/{table}.parquet')").fetchall()


@FOLDERS
def test_secrets_of_every_document(spark, folder):
    want = []
    for doc, text in rows(folder, "documents", "doc_id, text"):
        found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, least)) in enumerate(SECRETS.items())
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        kinds = Counter(f[2] for f in found)
        want.append((doc, *[kinds[k] for k in SECRETS], hashlib.sha256(listed.encode()).hexdigest()))
    got = secrets.document_secrets(spark, data_dir(folder)).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert Counter(map(tuple, got.collect())) == Counter(want)


@FOLDERS
def test_records_of_every_page(spark, folder):
    pages = [(page, (html or "").encode()) for page, html in rows(folder, "pages", "page_id, html")]
    latest = defaultdict(int)
    for page, payload in pages:
        latest[payload] = max(latest[payload], page)
    want = []
    for page, payload in pages:
        first = latest[payload] if len(payload) >= 1000 else page
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "response" if first == page else "revisit", None if first == page else first))
    got = archives.archived_pages(spark, data_dir(folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(map(tuple, got.collect())) == Counter(want)


@FOLDERS
def test_counts_of_every_document(spark, folder):
    want = []
    for doc, text in rows(folder, "documents", "doc_id, text"):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        repeated = {k + i for at in places.values() if len(at) > 1 for k in at for i in range(5)}
        want.append((doc, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                     len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    got = quality.document_quality(spark, data_dir(folder))
    assert got.where("base_failed and kept").isEmpty()
    counts = got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, counts.collect())) == Counter(want)


def test_pages_that_share_an_id_are_each_found(spark, scratch):
    # Made-up pages.
    made = [(1, "https://a.example.org/", "one"), (1, "https://a.example.org/", "two"), (None, "https://a.example.org/", "three"), (-4, None, "x" * 2000), (5, "", "x" * 2000)]
    spark.createDataFrame(made, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = archives.archived_pages(spark, scratch).select("page_id", "payload_digest", "record_type", "refers_to").collect()
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert Counter(map(tuple, got)) == Counter(
        [(1, digest("one"), "response", None), (1, digest("two"), "response", None), (None, digest("three"), "response", None),
         (-4, digest("x" * 2000), "revisit", 5), (5, digest("x" * 2000), "response", None)])


def test_the_pipeline_packs_what_it_keeps(spark):
    import corpus_pipeline

    ids = {doc for doc, in rows("sf0.001", "documents", "doc_id")}
    held, pieces = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, data_dir("sf0.001")).collect():
        held[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], r["length"]))
    assert pieces and pieces.keys() <= ids
    for parts, most in [(p, 2048) for p in held.values()] + [(p, None) for p in pieces.values()]:
        parts.sort()
        ends = [start + length for start, length in parts]
        assert [start for start, _ in parts] == [0, *ends[:-1]]
        assert most is None or ends[-1] <= most
