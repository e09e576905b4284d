"""The crawl over stored pages: directory, archive, home pages and listings.

The live directory and the archive index give the blogs; each blog's home
page gives its number of listing pages from the pager; the listing pages
give the raw post entries.  Fetching is replaced by joins against the
stored pages table.  Extraction runs where the pages are (one pass per
kind of page).  The blog list is broadcast after a size check, so that only
its pages are parsed; if it is too long for that, all pages of the kind are
parsed and the extracted rows are joined.  Page bodies are never shuffled.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import site_slug, unwrap_archive_url
from pubtrends.operators.extract import Field, html_records, html_select_all, page_fields
from pubtrends.operators.sizing import broadcast_if_small, is_small
from pubtrends.session import cut_lineage, ship_package

LISTING_FIELDS = [
    Field("post_title", ".entry-title"),
    Field("post_url", (".entry-title", "a"), "href"),
    Field("post_datetime", ".updated", "datetime"),
    Field("post_blurb", (".entry-summary", "p")),
]

DIRECTORY_FIELDS = [
    Field("blog_url", "a", "href"),
    Field("blog_name", "a"),
    Field("blog_department", None, "data-blog-departments"),
    Field("blog_topic", "p"),
]

META_FIELDS = [
    Field("blog_name", ".blog + a"),
    Field("hrefs", ".blog-meta a", "href", many=True),
    Field("department_names", ".blog-meta a", None, many=True),
]

LISTING_URL = r"/page/[0-9]+\z"
#: Listing pages of one blog that one task lists.
FRONTIER_PART = 1_000_000
#: Places in the bitmap of wanted URLs, which so takes 128 MB at most.
BITMAP_BITS = 1 << 30
#: A link's scheme, authority, path, query and fragment, each with its marks.
_LINK = re.compile(r"([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL)


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and a body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def pages_of(keys: DataFrame, pages: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """The pages whose ``url`` is among ``keys``, or all pages if there are too many keys to broadcast.

    For steps that join what they extract to the keys again.
    """
    rows = pages.select("url", "status", "html")
    return rows.join(F.broadcast(keys), "url", "left_semi") if is_small(keys, config.broadcast_rows) else rows


def page_lookup(urls: DataFrame, pages: DataFrame, config: SiteConfig = DEFAULT,
                url: str = "url") -> DataFrame:
    """Each wanted URL (repeats kept) with ``found``, ``status`` and ``html``.

    A short URL list is broadcast to the pages, a long one is matched by
    :func:`pages_wanted`; either way page bodies stay where they are read.
    URLs without a stored page are added by comparing URLs alone.
    """
    wanted, rows = urls.select(F.col(url).alias("url")), pages.select("url", "status", "html")
    if is_small(wanted, config.broadcast_rows):
        hits, keys = rows.join(F.broadcast(wanted), "url"), F.broadcast(wanted)
    else:
        hits, keys = pages_wanted(wanted, rows, config), wanted
    found = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
    stored = pages.select("url").join(keys, "url", "left_semi").distinct()
    missing = wanted.join(stored, "url", "left_anti")
    return hits.select("url", found.alias("found"), "status", "html").unionByName(
        missing.withColumn("found", F.lit(False)), allowMissingColumns=True)


def pages_wanted(wanted: DataFrame, rows: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """``rows`` joined to more wanted URLs than can be broadcast, once for every time that a URL is wanted.

    A bitmap of the wanted URLs, whose size is fixed, goes to the rows.  URLs
    alone are then compared exactly, which finds those that the bitmap lets
    through wrongly and those wanted several times; rows are put right by
    that short list.  Only if it is too long as well are rows shuffled.
    """
    bits = cut_lineage(url_bitmap(wanted))
    times = wanted.where("url is not null").groupBy("url").agg(F.count(F.lit(1)).alias("_n"))
    passed = in_bitmap(rows.select("url"), bits).distinct().join(times, "url", "left")
    uneven = cut_lineage(passed.select("url", F.coalesce("_n", F.lit(0)).alias("_n")).where("_n != 1"))
    if not is_small(uneven, config.broadcast_rows):
        return in_bitmap(rows, bits).join(wanted, "url")
    put_right = in_bitmap(rows, bits).join(F.broadcast(uneven), "url", "left").withColumn("_n", F.coalesce("_n", F.lit(1)))
    return put_right.where("_n > 0").withColumn("_n", F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int")))).drop("_n")


def _bitmap_places(url: str = "url") -> list[F.Column]:
    """The places of a URL in the bitmap; one that is not wanted passes only if all of its places are taken."""
    return [F.pmod(F.xxhash64(F.lit(k), url), F.lit(BITMAP_BITS)) for k in range(2)]


def url_bitmap(urls: DataFrame) -> DataFrame:
    """A bitmap of hashed URLs, in pieces of 4 KB: bucket, bits."""
    places = urls.where("url is not null").select(F.explode(F.array(*_bitmap_places())).alias("place"))
    return places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))


def in_bitmap(rows: DataFrame, bits: DataFrame) -> DataFrame:
    """The rows whose ``url`` may be among those that ``bits`` was made of; no row of those is lost."""
    out = rows
    for place in _bitmap_places():
        at = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        piece = F.broadcast(bits.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits")))
        out = out.join(piece, F.bitmap_bucket_number(place) == F.col("_bucket")).where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0)
        out = out.select(*rows.columns)
    return out


def crawl_blog_directory(pages: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """One raw catalogue row per ``[data-blog-item]`` on the stored directory pages."""
    directory = ok_pages(pages).where(F.col("url").startswith(config.directory_prefix))
    rows = html_records(directory, "[data-blog-item]", DIRECTORY_FIELDS)
    return rows.select("blog_url", "blog_name", "blog_department", "blog_topic")


def archive_index_urls(pages: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Blog URLs unwrapped from the links of the stored archive index pages."""
    index = ok_pages(pages).where(F.col("url").startswith(config.archive_prefix))
    links = html_select_all(index, ".entry-content ul li a", "href")
    return links.where(F.instr(F.col("value"), config.host_suffix) > 0).select(
        unwrap_archive_url("value", config.host_suffix).alias("blog_url")
    )


def crawl_discontinued_urls(pages: DataFrame, directory: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct archived blog URLs that the stored directory does not list."""
    archived = archive_index_urls(pages, config).where(F.col("blog_url").isNotNull()).distinct()
    live = broadcast_if_small(
        directory.select(F.col("blog_url").alias("_live")).where(F.col("_live").isNotNull()).distinct(),
        config.broadcast_rows,
    )
    return archived.join(live, archived["blog_url"] == live["_live"], "left_anti").select("blog_url")


def crawl_blogs(directory: DataFrame, discontinued: DataFrame) -> DataFrame:
    """Blogs to crawl: distinct non-null directory URLs plus the discontinued ones."""
    live = directory.select("blog_url").where(F.col("blog_url").isNotNull())
    return live.unionByName(discontinued.select("blog_url")).distinct()


def parse_page_number(text) -> F.Column:
    """The first number in a pager label, grouping commas ignored, as a long."""
    digits = F.nullif(F.regexp_extract(text, r"([0-9][0-9,]*)", 1), F.lit(""))
    return F.regexp_replace(digits, ",", "").try_cast("long")


def page_count(blogs: DataFrame, pages: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Each blog's number of listing pages from the last pager link of its home page.

    No pager, or no home page: 1.  A last link without a number, or with a
    number below 1: 1 and ``bad_pager``.  The last link is picked with
    ``max_by`` over the extracted links, not with a window.
    """
    homes = pages_of(blogs.select(F.col("blog_url").alias("url")), pages, config)
    found = homes.where(F.col("status") == 200).select(F.col("url").alias("_home")).distinct()
    links = html_select_all(ok_pages(homes), ".list-inline a")
    last = links.groupBy("url").agg(F.max_by("value", "position").alias("_label"))
    number = parse_page_number(F.col("_label"))
    last = last.select(
        F.col("url").alias("_last_url"),
        (number.isNull() | (number < 1)).alias("_bad"),
        F.when(number >= 1, number).alias("_n"),
    )
    out = blogs.join(found, blogs["blog_url"] == found["_home"], "left").join(
        last, blogs["blog_url"] == last["_last_url"], "left"
    )
    return out.select(
        "blog_url",
        F.col("_home").isNotNull().alias("home_found"),
        F.coalesce(F.col("_n"), F.lit(1)).cast("long").alias("n_pages"),
        F.coalesce(F.col("_bad"), F.lit(False)).alias("bad_pager"),
    )


def page_frontier(counts: DataFrame) -> DataFrame:
    """Listing page URLs ``<blog>/page/1`` to ``<blog>/page/n`` of every blog.

    A long range is listed in parts by several tasks.
    """
    one, size = F.lit(1).cast("long"), F.lit(FRONTIER_PART).cast("long")
    long = counts.where(F.col("n_pages") > size).select("blog_url", "n_pages", F.explode(F.sequence(one, "n_pages", size)).alias("from"))
    long = long.repartition(counts.sparkSession.sparkContext.defaultParallelism, "blog_url", "from")
    parts = counts.where(F.col("n_pages") <= size).select("blog_url", "n_pages", one.alias("from")).unionByName(long)
    pages = parts.select("blog_url", F.explode(F.sequence("from", F.least("n_pages", F.col("from") + size - 1))).alias("page_no"))
    return pages.select("blog_url", "page_no",
                        F.concat(F.col("blog_url"), F.lit("/page/"), F.col("page_no").cast("string")).alias("url"))


def post_listing(pages: DataFrame) -> DataFrame:
    """One raw post row per ``.hentry`` on every stored listing page."""
    listings = ok_pages(pages).where(F.col("url").rlike(LISTING_URL))
    rows = html_records(listings, ".hentry", LISTING_FIELDS)
    return rows.select("url", "position", "post_url", "post_datetime", "post_title", "post_blurb")


def blog_page_counts(pages: DataFrame, config: SiteConfig = DEFAULT,
                     directory: DataFrame | None = None) -> DataFrame:
    """Page counts of every blog to crawl, materialised in the checkpoint folder.

    The blog list and the counts (one row per blog) feed several joins and
    size checks, which then read them instead of parsing the directory,
    archive and home pages again.  ``directory`` may pass rows already
    extracted from the directory pages.
    """
    if directory is None:
        directory = crawl_blog_directory(pages, config)
    blogs = cut_lineage(crawl_blogs(directory, crawl_discontinued_urls(pages, directory, config)))
    return cut_lineage(page_count(blogs, pages, config))


def crawl_post_listings(pages: DataFrame, config: SiteConfig = DEFAULT, directory: DataFrame | None = None,
                        page_url: bool = False):
    """Raw post entries of every live or discontinued blog, and the page counts.

    Returns ``(entries, counts)``: entries carry ``blog_key`` (the home
    host's first label) and ``page_no``, and the listing page's ``page_url``
    if that is asked for; ``counts`` flags bad pagers.

    The blog list and page counts come from :func:`blog_page_counts`.
    """
    counts = blog_page_counts(pages, config, directory)
    few = is_small(counts, config.broadcast_rows)

    def of_blogs(df: DataFrame) -> DataFrame:
        """Rows whose ``url`` is a listing page of a blog, up to its last one; no list of pages is needed."""
        number = F.regexp_extract("url", r"(?s)^(.*)/page/([1-9][0-9]*)\z", 2).try_cast("long")
        home = F.regexp_extract("url", r"(?s)^(.*)/page/([1-9][0-9]*)\z", 1)
        blogs = F.broadcast(counts) if few else counts
        found = df.withColumns({"blog_url": home, "page_no": number}).join(blogs, "blog_url")
        return found.where(F.col("page_no") <= F.col("n_pages"))

    listed = of_blogs(post_listing(of_blogs(pages).select("url", "status", "html") if few else pages))
    entries = listed.select(
        site_slug("blog_url").alias("blog_key"),
        F.col("page_no").try_cast("int").alias("page_no"),
        "post_url", "post_datetime", "post_title", "post_blurb",
        *([F.col("url").alias("page_url")] if page_url else []),
    )
    return entries, counts


def _without_dots(path: str) -> str:
    """A path without its ``.`` and ``..`` parts; all else stays as written."""
    parts, out = path.split("/"), []
    for part in parts:
        if part == ".." and len(out) > 1:
            out.pop()
        elif part not in (".", ".."):
            out.append(part)
    return "/".join(out + [""] * (parts[-1] in (".", "..")))


def resolved(page: str, link: str) -> str:
    """``link`` as it leads from ``page``, by the standard rules for references, characters kept as written."""
    scheme, host, path, query, _ = (part or "" for part in _LINK.fullmatch(page).groups())
    own_scheme, own_host, own_path, own_query, fragment = (part or "" for part in _LINK.fullmatch(link).groups())
    if own_scheme:
        return link
    if own_host:
        return scheme + own_host + _without_dots(own_path) + own_query + fragment
    if not own_path:
        return scheme + host + path + (own_query or query) + fragment
    if not own_path.startswith("/"):
        own_path = (path[: path.rfind("/") + 1] or "/") + own_path
    return scheme + host + _without_dots(own_path) + own_query + fragment


def absolute_links(entries: DataFrame) -> DataFrame:
    """``post_url`` resolved against ``page_url``, which is dropped; absolute links stay as written."""
    ship_package(entries.sparkSession)
    joined = F.pandas_udf(
        lambda page, link: pd.Series([None if x is None else resolved(p, x) for p, x in zip(page, link, strict=True)], dtype=object), "string")
    relative = ~F.col("post_url").rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:")
    absolute = joined("page_url", F.when(relative, F.col("post_url")))
    return entries.withColumn("post_url", F.coalesce(absolute, "post_url")).drop("page_url")


def discontinued_blog_meta(pages: DataFrame, discontinued: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Name and department links read from each discontinued blog's home page."""
    keys = discontinued.select(F.col("blog_url").alias("url")).distinct()
    meta = page_fields(ok_pages(pages_of(keys, pages, config)), META_FIELDS).join(keys, "url", "left_semi")
    split = F.flatten(F.transform(
        "hrefs", lambda x: F.when(x.isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.split(x, " ", -1))
    ))
    return meta.select(F.col("url").alias("blog_url"), "blog_name",
                       split.alias("blog_departments"), "department_names")


def crawl_reconcile(pages: DataFrame, entries: DataFrame, config: SiteConfig = DEFAULT,
                    directory: DataFrame | None = None) -> DataFrame:
    """Listing pages whose entry count differs between the stored crawl and ``entries``.

    The stored side is one parse of each frontier listing page that counts
    its entries (a stored page without entries counts 0, a page not stored
    has no count); ``entries`` is counted per (blog_key, page_no) with
    map-side partial aggregation.  Only these page-grain tables are joined,
    and only blogs present on both sides are compared.  ``in_frontier``
    tells whether the stored crawl lists the page; ``n_crawl`` is null when
    the page is not stored; ``n_entries`` counts rows of ``entries``,
    repeats included, 0 when none.  A page is reported when a stored count
    differs from ``n_entries``, or when it is not stored but ``entries`` has
    rows for it.
    """
    counts = blog_page_counts(pages, config, directory)
    frontier = page_frontier(counts).select(
        site_slug("blog_url").alias("blog_key"), F.col("page_no").cast("int").alias("page_no"), "url"
    )
    listings = ok_pages(pages).where(F.col("url").rlike(LISTING_URL)).select("url", "html")
    if is_small(frontier, config.broadcast_rows):
        frontier = F.broadcast(frontier)
        listings = listings.join(frontier.select("url"), "url", "left_semi")
    items = page_fields(listings, [Field("_items", ".hentry", "class", many=True)]).select(
        F.col("url").alias("_stored"), F.size("_items").cast("long").alias("_n")
    )
    crawl_side = frontier.join(items, frontier["url"] == items["_stored"], "left").groupBy(
        "blog_key", "page_no"
    ).agg(F.sum("_n").alias("n_crawl"))
    entry_side = entries.groupBy("blog_key", "page_no").agg(F.count(F.lit(1)).alias("n_entries"))
    crawl_keys = broadcast_if_small(frontier.select("blog_key").distinct(), config.broadcast_rows)
    entry_side = entry_side.join(crawl_keys, "blog_key", "left_semi")
    entry_keys = entry_side.select("blog_key").distinct()
    crawl_side = crawl_side.join(entry_keys, "blog_key", "left_semi").withColumn("_in_frontier", F.lit(True))
    both = crawl_side.join(entry_side, ["blog_key", "page_no"], "full_outer")
    n_entries = F.coalesce(F.col("n_entries"), F.lit(0)).cast("long")
    n_crawl = F.col("n_crawl").cast("long")
    differs = F.when(n_crawl.isNull(), n_entries > 0).otherwise(n_crawl != n_entries)
    return both.where(differs).select(
        "blog_key", "page_no",
        F.coalesce(F.col("_in_frontier"), F.lit(False)).alias("in_frontier"),
        n_crawl.alias("n_crawl"), n_entries.alias("n_entries"),
    )
