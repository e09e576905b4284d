"""Declared schemas of the input tables and the main stages."""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIRECTORY_ENTRIES = _struct(
    ("blog_url", S), ("blog_name", S), ("blog_department", S), ("blog_topic", S), ("listed_at", TS)
)
LAPSED_BLOGS = _struct(
    ("blog_url", S), ("blog_name", S),
    ("blog_departments", T.ArrayType(S, True)), ("department_names", T.ArrayType(S, True)),
)
ARCHIVE_LINKS = _struct(("href", S), ("index_page", S), ("link_text", S))
POST_ENTRIES = _struct(
    ("blog_key", S), ("page_no", T.IntegerType()), ("post_url", S), ("post_datetime", S),
    ("post_title", S), ("post_blurb", S), ("crawled_at", TS),
)
TIME_FIXES = _struct(("post_url", S), ("post_datetime", TS), ("note", S))
DEPARTMENT_CHANGES = _struct(("old_department", S), ("new_department", S), ("changed_at", TS))
CRAWL_PAGES = _struct(("url", S), ("fetched_at", TS), ("status", T.IntegerType()), ("html", S))

TABLES = {
    "directory_entries": DIRECTORY_ENTRIES,
    "lapsed_blogs": LAPSED_BLOGS,
    "archive_links": ARCHIVE_LINKS,
    "post_entries": POST_ENTRIES,
    "time_fixes": TIME_FIXES,
    "crawl_pages": CRAWL_PAGES,
    "department_changes": DEPARTMENT_CHANGES,
}

RAW_POST_COLUMNS = ["post_url", "post_datetime", "post_title", "post_blurb"]

CATALOG = _struct(
    ("blog_url", S), ("blog_name", S), ("blog_topic", S),
    ("blog_departments", T.ArrayType(S, True)), ("department_names", T.ArrayType(S, True)),
)
POSTS = _struct(
    ("post_url", S), ("post_datetime", TS), ("post_title", S), ("post_blurb", S),
    ("blog_url", S), ("blog_name", S),
)
