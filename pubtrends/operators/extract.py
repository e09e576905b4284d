"""Extraction jobs over a table of stored pages ``(url, html)``.

Each job is one ``mapInArrow`` pass: a task takes an Arrow batch of pages,
parses each page once, evaluates every selector it needs on that tree and
emits plain rows.  HTML never leaves the task that parsed it, is never
shuffled for extraction and never sits on the broadcast side of a join;
only the extracted rows go on to joins and aggregations.  Select and filter
pages before calling these, since column pruning stops at the Python step.

A field is ``Field(name, path, attr, many)``: ``path`` is one selector or a
chain of selectors, each applied to the first match of the previous one
(``None`` means the item itself); ``attr`` names an attribute, or ``None``
for the element's text; ``many`` returns the values of all matches of the
last selector as an array instead of the first value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pubtrends.session import ship_package


@dataclass(frozen=True)
class Field:
    name: str
    path: str | tuple[str, ...] | None
    attr: str | None = None
    many: bool = False


def _field_values(item, field: Field, compiled):
    from pubtrends.operators.htmldom import select, value_of

    chain = compiled[field.name]
    node = item
    for sel in chain[:-1]:
        found = select(node, sel)
        if not found:
            return [] if field.many else None
        node = found[0]
    if not chain:
        return [value_of(node, field.attr)] if field.many else value_of(node, field.attr)
    found = select(node, chain[-1])
    if field.many:
        return [value_of(el, field.attr) for el in found]
    return value_of(found[0], field.attr) if found else None


def _compile(fields: Sequence[Field]):
    from pubtrends.operators.htmldom import compile_selector

    out = {}
    for f in fields:
        path = () if f.path is None else ((f.path,) if isinstance(f.path, str) else tuple(f.path))
        out[f.name] = [compile_selector(p) for p in path]
    return out


def _arrow_schema(fields: Sequence[Field], with_position: bool) -> pa.Schema:
    cols = [pa.field("url", pa.string())]
    if with_position:
        cols.append(pa.field("position", pa.int64()))
    for f in fields:
        cols.append(pa.field(f.name, pa.list_(pa.string()) if f.many else pa.string()))
    return pa.schema(cols)


def _spark_schema(fields: Sequence[Field], with_position: bool) -> str:
    cols = ["url string"] + (["position long"] if with_position else [])
    cols += [f"{f.name} {'array<string>' if f.many else 'string'}" for f in fields]
    return ", ".join(cols)


def _records_fn(item_selector: str | None, fields: Sequence[Field], one_per_page: bool):
    """The per-batch function: pages in, one row per item (or per page) out."""
    fields = list(fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pubtrends.operators.htmldom import compile_selector, parse, select

        compiled = _compile(fields)
        item_sel = compile_selector(item_selector) if item_selector else None
        schema = _arrow_schema(fields, not one_per_page)
        for batch in batches:
            urls = batch.column("url").to_pylist()
            pages = batch.column("html").to_pylist()
            out = {name: [] for name in schema.names}
            for url, html in zip(urls, pages):
                if html is None:
                    continue
                root = parse(html)
                if item_sel is None:
                    items = [root]
                elif one_per_page:
                    found = select(root, item_sel)
                    items = [found[0] if found else None]
                else:
                    items = select(root, item_sel)
                for pos, item in enumerate(items, start=1):
                    out["url"].append(url)
                    if not one_per_page:
                        out["position"].append(pos)
                    for f in fields:
                        if item is None:
                            out[f.name].append([] if f.many else None)
                        else:
                            out[f.name].append(_field_values(item, f, compiled))
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def html_records(pages: DataFrame, item_selector: str, fields: Sequence[Field]) -> DataFrame:
    """One row per item matching ``item_selector`` on each page: url, position, fields."""
    ship_package(pages.sparkSession)
    src = pages.select("url", "html").where(F.col("html").isNotNull())
    return src.mapInArrow(_records_fn(item_selector, fields, False), _spark_schema(fields, True))


def page_fields(pages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """One row per page, with fields looked up in the whole page."""
    ship_package(pages.sparkSession)
    src = pages.select("url", "html").where(F.col("html").isNotNull())
    return src.mapInArrow(_records_fn(None, fields, True), _spark_schema(fields, False))


def html_select_all(pages: DataFrame, selector: str, attr: str | None = None) -> DataFrame:
    """Every match of ``selector`` per page: url, position (document order), value."""
    rows = page_fields(pages, [Field("_values", selector, attr, many=True)])
    return rows.select("url", F.posexplode("_values").alias("_pos", "value")).select(
        "url", (F.col("_pos") + 1).cast("long").alias("position"), "value"
    )


def html_select_first(pages: DataFrame, selector: str, attr: str | None = None) -> DataFrame:
    """The first match of ``selector`` per page (null when none): url, value."""
    return page_fields(pages, [Field("value", selector, attr)])
