"""Replacing personal data by keyed surrogates of the same type and format.

Mail addresses, phone numbers, payment cards, network addresses and names
after a title are found in every text.  One value gets one surrogate wherever
it occurs, so texts still agree on who is who; different values get different
ones.  Surrogates come from a keyed hash.  Where two values would share one,
or a surrogate is itself somebody's real value, the value tries again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pubtrends.llm.common import documents, stored, with_value
from pubtrends.session import ship_package

#: Titles before names, with the gender that they tell.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин")
OTHER_TITLES = ("Dr", "Prof")

_NAME = r"[^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)*"
_NAMES = rf"(?:[^\W\d_]\.[ ]?)*{_NAME}"
#: A North American number without country code; other numbers end before it.
_LOCAL = r"\d{3}[.-]\d{3}[.-]\d{4}(?!\w)"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": rf"(?<![\w+])(?!{_LOCAL})\d(?:(?:[ -](?!{_LOCAL}))?\d){{12,18}}(?!\w|\.\d)",
    "phone": rf"(?<![\w+])(?:\+1[ .-]?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?:[ .-](?!{_LOCAL}))?\d{{2,4}}){{1,4}}|\(\d{{3}}\)[ .-]?\d{{3}}[ .-]\d{{4}}|{_LOCAL})(?!\w)",
    "name": rf"\b(?:{'|'.join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)})\.?[ ]{_NAMES}(?:[ ]{_NAMES})?",
}
_ANY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
_WORD, _PART, _DIGITS = re.compile(_NAME), re.compile(r"[^\W\d_]+"), re.compile(r"\d+")
#: What a text must have to hold any of them, as a quick test in SQL.
_HINT = rf"@|[0-9][ .)-]?[0-9]|({'|'.join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)})[. ]"

#: Consonants and vowels of invented names, by script.
SYLLABLES = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдзклмнпрстф", "аеиоу"), "greek": ("βγδζθκλμνπρστφ", "αειου")}
FEMALE_ENDING = {"latin": "na", "cyrillic": "на", "greek": "να"}
MALE_ENDING = {"latin": "rt", "cyrillic": "рт", "greek": "ρος"}


def luhn(digits: str) -> int:
    """The checksum of a card number; 0 for a valid one."""
    doubled = [2 * int(d) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def script(word: str) -> str:
    """The script of a word's first letter; latin for those that names are not invented in."""
    code = ord(word[0])
    return "cyrillic" if 0x400 <= code < 0x530 else "greek" if 0x370 <= code < 0x400 else "latin"


def _found(text: str) -> Iterator[tuple[int, int, str, list[re.Match]]]:
    """Start, end and kind of what the patterns find, and the parts of names.

    Where digits are no valid card, the search goes on after their first group.
    """
    at = 0
    while found := _ANY.search(text, at):
        kind, (start, at), parts = found.lastgroup, found.span(), []
        if kind == "card":
            ends = [m.end() for m in _DIGITS.finditer(text, start, at)]
            at = next((e for e in reversed(ends) if _is_card(re.sub(r"\D", "", text[start:e]))), None)
            if at is None:
                at = ends[0]
                continue
        elif kind == "name":
            at = text.index(" ", start) + 1
            parts = list(takewhile(lambda m: m.group()[0].isupper(), _WORD.finditer(text, at, found.end())))
            at = parts[-1].end() if parts else at
        yield start, at, kind, parts


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and not luhn(digits)


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of each entity, in order.

    Spelling variants of a value share a canonical one.  A name gives one
    entity for each part, so that a surname alone stays with its bearer, and
    is found again wherever the text has it without a title.  An initial
    stands for the given name that the text has before the same surname.
    """
    found, roles, given = list(_found(text)), {}, {}
    for start, _, kind, parts in found:
        if kind == "name":
            title, names = re.split(r"[. ]", text[start : start + 20])[0], [p.group().lower() for p in parts]
            gender = "f" if title in FEMALE_TITLES else "m" if title in MALE_TITLES else "x"
            for k, name in enumerate(names):
                if len(name) > 1:
                    roles.setdefault(name, "surname" if k == len(names) - 1 else f"given-{gender}")
                    given.setdefault((name[0], names[-1]), name) if k < len(names) - 1 else None
    common = {w for w in _PART.findall(text) if w in roles} if roles else set()
    at = 0
    for start, end, kind, parts in found:
        yield from _again(text, at, start, roles, common)
        at, whole = end, text[start:end]
        if kind == "name":
            for part in parts:
                name = part.group().lower()
                name = given.get((name, parts[-1].group().lower()), name) if len(name) == 1 else name
                yield *part.span(), roles.get(name, "surname"), name
        elif kind == "phone":
            digits = re.sub(r"\D", "", whole)
            yield start, end, kind, digits[-10:] if whole[0] != "+" or len(digits) == 11 and digits[0] == "1" else f"+{digits}"
        else:
            yield start, end, kind, whole.lower() if kind == "email" else whole if kind == "ip" else re.sub(r"\D", "", whole)
    yield from _again(text, at, len(text), roles, common)


def _again(text: str, start: int, end: int, roles: dict[str, str], common: set[str]) -> Iterator[tuple[int, int, str, str]]:
    """Known names without a title.

    A name that the text also has as a common word is left where a sentence begins.
    """
    for word in _WORD.finditer(text, start, end) if roles else ():
        for part in [word] if word.group().lower() in roles else _PART.finditer(text, *word.span()):
            name = part.group().lower()
            if name in roles and part.group()[0].isupper():
                before = text[max(0, part.start() - 9) : part.start()].rstrip(" ")
                if name not in common or before and before[-1] not in ".!?:\n\"“":
                    yield *part.span(), roles[name], name


def _stream(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless keyed random bytes for a value."""
    block = 0
    while True:
        yield from hmac.new(key, f"{kind}|{attempt}|{block}|{value}".encode("utf-8", "surrogatepass"), hashlib.sha256).digest()
        block += 1


def _alike(text: str, random: Iterator[int]) -> str:
    """Letters for letters and digits for digits; the rest stays."""
    letter = lambda c: "abcdefghijklmnopqrstuvwxyz"[next(random) % 26]
    return "".join(str(next(random) % 10) if c.isdigit() else letter(c) if c.isalpha() else c for c in text)


@lru_cache(maxsize=100_000)
def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical value; later attempts differ."""
    random = _stream(key, kind, value, attempt)
    if kind == "email":
        local, _, domain = value.partition("@")
        hosts = domain.split(".")
        host = _alike("".join(hosts[:-1]).ljust(4, "x"), _stream(key, "domain", domain, 0))
        # Names under .example belong to nobody.  Short names get longer when they have collided.
        return f"{_alike(local + 'x' * (attempt // 2), random)}@{host}.example"
    if kind == "ip":
        return ".".join(str(next(random) % 254 + 1) for _ in range(4))
    if kind == "card":
        body = value[0] + "".join(str(next(random) % 10) for _ in value[2:])
        return next(body + str(d) for d in range(10) if not luhn(body + str(d)))
    if kind == "phone":
        if value[0] != "+":
            # Exchange 555 is set aside for invented North American numbers.
            area, line = (f"{(next(random) << 8 | next(random)) % n:0{w}}" for n, w in ((800, 3), (10_000, 4)))
            if attempt < 3:
                return f"{int(area) + 200}555{line}"
            # There are 8 million of these.  No area code begins with 0 or 1, so such numbers belong to nobody either.
            return f"{next(random) % 2}{int(area) % 100:02}{next(random) % 10}{next(random) % 10}{next(random) % 10}{line}"
        return value[:3] + "".join(str(next(random) % 10) for _ in value[3:])
    used = script(value)
    consonants, vowels = SYLLABLES[used]
    stem = "".join(consonants[next(random) % len(consonants)] + vowels[next(random) % 5] for _ in range(3 + attempt // 2))
    return stem + {"given-f": FEMALE_ENDING, "given-m": MALE_ENDING}.get(kind, {used: ""})[used]


def shaped(found: str, kind: str, replacement: str) -> str:
    """A canonical surrogate in the spelling of the text it replaces."""
    if kind in ("card", "phone"):
        country = "1" if kind == "phone" and replacement[0] != "+" and found[0] == "+" else ""
        digits = iter(country + replacement.strip("+"))
        return "".join(next(digits) if c.isdigit() else c for c in found)
    if kind == "email":
        return replacement.upper() if found.isupper() else replacement
    if kind == "ip":
        return replacement
    if len(found) == 1:
        return replacement[0].upper()
    return replacement.upper() if found.isupper() else replacement.capitalize() if found[0].isupper() else replacement


def _hinted(text: Column) -> Column:
    return F.when(text.rlike(_HINT), text)


def find_entities(docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, kind, value) over all texts."""
    found = F.pandas_udf(
        lambda texts: texts.map(lambda t: [] if t is None else [{"kind": k, "value": v} for k, v in dict.fromkeys(e[2:] for e in entities(t))]),
        "array<struct<kind:string,value:string>>")
    return docs.where(F.col("text").rlike(_HINT)).select("doc_id", F.explode(found("text")).alias("e")).select("doc_id", "e.*")


def later_attempts(values: DataFrame, key: bytes) -> DataFrame:
    """The values (kind, value, attempt) whose first surrogate would collide.

    ``values`` are the distinct real values.  Of those that share a surrogate
    the first in hash order has it; the others, and any whose surrogate is a
    real value, try again until no collision is left.
    """

    def candidates(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, a) for k, v, a in zip(kind, value, attempt, strict=True)], dtype=object)

    candidate = F.pandas_udf(candidates, "string")
    settled, attempt = stored(values.select("kind", "value", F.lit(0).alias("attempt")), "surrogates"), 0
    group = F.regexp_replace("kind", "-.*", "")
    while True:
        tried = stored(settled.withColumn("surrogate", candidate("kind", "value", "attempt")), "surrogates")
        # An earlier attempt keeps what it has.
        owner = tried.groupBy(group.alias("g"), "surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = owner.where("n > 1").select("g", "surrogate", "owner")
        real = values.select(group.alias("g"), F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        marked = tried.withColumn("g", group).join(shared, ["g", "surrogate"], "left").join(real, ["g", "surrogate"], "left")
        again = F.coalesce("real", F.lit(False)) | (F.col("owner").isNotNull() & (F.col("owner") != F.struct("attempt", "kind", "value")))
        moved = stored(marked.select("kind", "value", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")), "surrogates")
        settled, attempt = moved.drop("again"), attempt + 1
        if moved.where("again").isEmpty():
            return settled.where("attempt > 0")


def settled_genders(found: DataFrame) -> DataFrame:
    """Given names that the corpus has under titles of different gender: value, settled (the kind for all of them), rows.

    The more frequent gender counts; a title such as Dr. tells none.
    """
    votes = found.where(F.col("kind").startswith("given-")).groupBy("value").agg(
        *[F.count_if(F.col("kind") == f"given-{g}").alias(g) for g in "fmx"])
    several = votes.where("cast(f > 0 as int) + cast(m > 0 as int) + cast(x > 0 as int) > 1")
    return several.select("value", F.when(F.col("f") >= F.col("m"), "given-f").otherwise("given-m").alias("settled"), (F.col("f") + F.col("m") + F.col("x")).alias("rows"))


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns stay.

    ``key`` must be kept secret and the same for texts that belong together.
    Null texts stay null and texts without entities unchanged.  Repeated rows
    get equal results.
    """
    ship_package(docs.sparkSession)
    found = stored(find_entities(docs), "entities")
    # A name keeps its surrogate under every title, so its gender is settled for the whole corpus.
    named = with_value(found, stored(settled_genders(found), "genders"), ["value"], "settled", "rows")
    named = stored(named.select(
        "doc_id", "kind", "value", F.when(F.col("kind").startswith("given-"), F.coalesce("settled", "kind")).otherwise(F.col("kind")).alias("settled")), "entities")
    later = later_attempts(named.select(F.col("settled").alias("kind"), "value").distinct(), key)
    later = stored(later.withColumnRenamed("kind", "settled"), "later-attempts")
    tried = named.join(later, ["settled", "value"], "left").where("attempt is not null or settled != kind")
    by_doc = stored(tried.groupBy("doc_id").agg(F.collect_set(F.struct(
        "kind", "value", "settled", F.coalesce("attempt", F.lit(0)).alias("attempt"))).alias("_later")), "later-attempts")

    def rewrite(texts: pd.Series, later: pd.Series) -> pd.Series:
        out = []
        for text, exceptions in zip(texts, later, strict=True):
            if text is None:
                out.append(None)
                continue
            tries = {(x["kind"], x["value"]): (x["settled"], x["attempt"]) for x in (exceptions if exceptions is not None else ())}
            parts, at = [], 0
            for a, b, kind, value in entities(text):
                settled, attempt = tries.get((kind, value), (kind, 0))
                parts += [text[at:a], shaped(text[a:b], kind, surrogate(key, settled, value, attempt))]
                at = b
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    new = F.pandas_udf(rewrite, "string")(_hinted(F.col("text")), F.col("_later"))
    # The stored table's size decides how it is joined; without collisions it is empty.
    return docs.join(by_doc, "doc_id", "left").withColumn("_new", new).select(
        *[F.coalesce("_new", "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def documents_without_personal_data(spark: SparkSession, folder: str, key: bytes = b"pubtrends") -> DataFrame:
    """Every document with its personal data replaced, and whether anything was."""
    docs = documents(spark, folder).select("doc_id", "text")
    return replace_entities(docs.withColumn("original", F.sha2("text", 256)), key).select(
        "doc_id", "text", (~F.sha2("text", 256).eqNullSafe(F.col("original"))).alias("changed"))
