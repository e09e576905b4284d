"""Secret scanning over every version of every file, scanning each text once.

Versions are content-addressed: paths with equal text share one blob, and a
ledger remembers which rule versions a blob has been scanned with.  A run
scans only unseen pairs of blob and rule version, appends them to the ledger
and joins the findings back to all paths.  Everything is SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pubtrends.llm.common import documents, let, running_sums
from pubtrends.session import run_folder


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost non-overlapping matches are findings.

    A match counts only if its ``group`` has at least ``least`` characters.
    Raise ``version`` with every change, so that old blobs are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


#: Findings at the same place are listed in this order.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[opsur]_[A-Za-z0-9]+", 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")

_SPAN = "array<struct<start:bigint,kind_order:int,kind:string,end:bigint>>"


def matches(text: Column, rule: Rule, order: int = 0) -> Column:
    """Spans of a rule's findings in code points, the end exclusive.

    The text between matches and the matches themselves give the offsets.
    A text that holds no match long enough is passed over after one search.
    """
    # For a plain character run, only runs that are long enough need matching.
    pattern = f"{rule.pattern[:-1]}{{{rule.least},}}" if rule.kind == "hex" else rule.pattern
    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda whole: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)), lambda part: let(
            running_sums(F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(whole)), whole,
                                    lambda gap, m: F.length(gap) + F.length(m))),
            lambda ends: F.filter(
                F.transform(whole, lambda m, i: F.when(F.length(F.get(part, i)) >= rule.least, F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"), F.lit(order).alias("kind_order"),
                    F.lit(rule.kind).alias("kind"), F.get(ends, i).alias("end")))),
                lambda s: s.isNotNull()))))
    return F.when(text.rlike(pattern), found.cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def scan_unseen(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the ``text`` of ``versions`` and return its rows' blobs and findings.

    ``ledger`` is the folder of a table that this function creates and only
    appends to: one row per blob and run, with the rules it was scanned with
    and what they found.  Returns ``versions`` without ``text``, with ``blob``
    (the SHA-256 of the text) and ``findings``, ordered by place and rule.
    A null text counts as empty; repeated rows each get the findings.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    addressed = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    blobs = addressed.groupBy("blob").agg(F.first("text").alias("text"))
    schema = f"blob string, checked array<string>, findings {_SPAN}"
    known = spark.createDataFrame([], schema)
    if _exists(spark, ledger):
        known = spark.read.schema(schema).parquet(ledger)
        seen = known.select("blob", F.explode("checked").alias("tag")).groupBy("blob").agg(F.collect_set("tag").alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    todo = F.array_except(F.array(*[F.lit(r.tag) for r in rules]), F.coalesce("seen", F.array().cast("array<string>")))
    due = lambda r: F.col("seen").isNull() | ~F.array_contains("seen", r.tag)
    none = F.array().cast(_SPAN)
    new = blobs.withColumn("checked", todo).where(F.size("checked") > 0).select(
        "blob", "checked",
        F.concat(*[F.when(due(r), matches(F.col("text"), r, k)).otherwise(none) for k, r in enumerate(rules)]).alias("findings"))
    new.write.mode("append").parquet(ledger)

    current = F.array(*[F.lit(r.tag) for r in rules])
    by_kind = {r.kind: r.tag for r in rules}
    found = spark.read.schema(schema).parquet(ledger)
    # A kind's findings count only if the run that made them used its current version.
    tag_of = F.create_map(*[F.lit(x) for pair in by_kind.items() for x in pair])
    fresh = F.filter("findings", lambda s: F.array_contains(F.col("checked"), tag_of[s["kind"]]))
    found = found.where(F.arrays_overlap("checked", current) & (F.size("findings") > 0)).select("blob", fresh.alias("findings"))
    found = found.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings"))
    keys = [F.col(f"`{c}`") for c in versions.columns if c not in ("text", "blob", "findings")]
    return versions.select(*keys, F.sha2(text, 256).alias("blob")).join(found, "blob", "left").withColumn(
        "findings", F.coalesce("findings", none))


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def span_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans, and a digest of the basic kinds' spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    scanned = scan_unseen(docs, f"{run_folder(spark, 'secrets')}/ledger")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    return scanned.select(
        "doc_id", *[count(k) for k in BASE_KINDS],
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("findings")).alias("spans"))
