"""Reference SQL for DuckDB, stating what each report returns.

Each query runs over views named after the input tables (``post_entries``,
``time_fixes``, ``directory_entries``, ``lapsed_blogs``, ``archive_links``)
and returns the same bag of rows as the Spark query of the same name.  The
tests compare the two engines.  Times are returned as UTC wall-clock
``TIMESTAMP`` values.  DuckDB's regular expressions are RE2, whose ``$``
only matches at the very end, like ``\\z`` in the Spark expressions.
"""

from __future__ import annotations

# Host suffix and focus department the SQL is written for (the defaults of SiteConfig).
HOST = r"\.blog\.example\.org"
FOCUS = "digital-delivery-office"
TOP_N = 10
LAST_YEAR = 2017

ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"

CLEAN_POSTS_CTES = rf"""
dedup AS (
  SELECT DISTINCT post_url, post_datetime, post_title, post_blurb FROM post_entries
),
kept AS (
  SELECT * FROM dedup WHERE post_url IS NOT NULL AND strpos(post_url, '201/06') = 0
),
unfixed AS (
  SELECT post_url,
    CASE
      WHEN post_datetime IS NULL THEN try_strptime(
        nullif(regexp_extract(post_url, '{HOST}/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1), ''), '%Y/%m/%d')
      WHEN regexp_matches(post_datetime, '{ISO}') THEN
        try_strptime(regexp_replace(post_datetime, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
      WHEN regexp_matches(post_datetime, '^[0-9]{{8}}T[0-9]{{6}}$') THEN try_strptime(post_datetime, '%Y%m%dT%H%M%S')
      WHEN regexp_matches(post_datetime, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(post_datetime, '%Y-%m-%d')
    END AS post_datetime,
    post_title, post_blurb,
    nullif(regexp_extract(post_url, '^(.*{HOST})', 1, 's'), '') AS blog_url,
    nullif(regexp_extract(post_url, '/([-a-zA-Z0-9]+)', 1), '') AS blog_name,
    kept.post_datetime AS raw
  FROM kept
),
fixed AS (
  SELECT u.post_url,
    CASE WHEN f.post_url IS NOT NULL THEN f.post_datetime AT TIME ZONE 'UTC' ELSE u.post_datetime END AS post_datetime,
    u.post_title, u.post_blurb, u.blog_url, u.blog_name, f.post_url IS NOT NULL AS fixed
  FROM unfixed u LEFT JOIN time_fixes f ON u.post_url = f.post_url
),
posts AS (
  SELECT post_url, post_datetime, post_title, post_blurb, blog_url, blog_name FROM fixed
)"""

CATALOG_CTES = r"""
live AS (
  SELECT blog_url, blog_name, blog_topic,
    CASE WHEN blog_department IS NULL THEN [NULL::VARCHAR] ELSE string_split(blog_department, ' ') END
      AS blog_departments
  FROM directory_entries
),
catalog AS (
  SELECT blog_url, blog_name, blog_topic, blog_departments,
    list_transform(blog_departments, lambda x: nullif(regexp_extract(x, '([-a-zA-Z]+)$', 1), ''))
      AS department_names
  FROM live
  UNION ALL
  SELECT blog_url, blog_name, NULL::VARCHAR AS blog_topic,
    flatten(list_transform(blog_departments,
      lambda x: CASE WHEN x IS NULL THEN [NULL::VARCHAR] ELSE string_split(x, ' ') END)) AS blog_departments,
    department_names
  FROM lapsed_blogs
),
cat_depts AS (
  SELECT blog_url, nullif(regexp_extract(d, '/([^/]+)$', 1), '') AS department
  FROM (SELECT blog_url, unnest(blog_departments) AS d FROM catalog)
)"""

PAIRS_CTES = r"""
pairs AS (
  SELECT p.post_url, p.post_datetime, p.blog_url, p.blog_name, c.department
  FROM posts p JOIN cat_depts c ON p.blog_url = c.blog_url
),
dated_pairs AS (SELECT * FROM pairs WHERE post_datetime IS NOT NULL)"""

CALENDAR_CTES = r"""
bounds AS (SELECT min(post_datetime) AS lo, max(post_datetime) AS hi FROM posts),
months AS (
  SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS month
  FROM bounds
),
weeks AS (
  SELECT unnest(generate_series(date_trunc('week', lo + INTERVAL 1 DAY) - INTERVAL 1 DAY,
                                date_trunc('week', hi + INTERVAL 1 DAY) - INTERVAL 1 DAY,
                                INTERVAL 7 DAY)) AS week
  FROM bounds
)"""

WEEK = "(date_trunc('week', post_datetime + INTERVAL 1 DAY) - INTERVAL 1 DAY)"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_POSTS = _with(CLEAN_POSTS_CTES)
_ALL = _with(CLEAN_POSTS_CTES, CATALOG_CTES, PAIRS_CTES, CALENDAR_CTES)
_POSTS_CAL = _with(CLEAN_POSTS_CTES, CALENDAR_CTES)
_CATALOG = _with(CATALOG_CTES)

DEDUP_LISTING_ENTRIES = _POSTS + "\nSELECT * FROM dedup"

REJECT_BAD_URLS = _POSTS + """
SELECT post_url, post_datetime, post_title, post_blurb,
  CASE WHEN post_url IS NULL THEN 'null_url' WHEN strpos(post_url, '201/06') > 0 THEN 'bad_path' END AS reason
FROM dedup"""

POST_BLOG_KEYS = rf"""
SELECT post_url,
  nullif(regexp_extract(post_url, '^(.*{HOST})', 1, 's'), '') AS blog_url,
  nullif(regexp_extract(post_url, '/([-a-zA-Z0-9]+)', 1), '') AS blog_name
FROM (SELECT DISTINCT post_url FROM post_entries WHERE post_url IS NOT NULL)"""

URL_DATE = rf"""
SELECT post_url,
  try_strptime(nullif(regexp_extract(post_url, '{HOST}/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1), ''), '%Y/%m/%d')
    AS url_date
FROM (SELECT DISTINCT post_url FROM post_entries WHERE post_url IS NOT NULL)"""

PARSE_POST_TIME = rf"""
SELECT raw,
  CASE
    WHEN regexp_matches(raw, '{ISO}') THEN
      try_strptime(regexp_replace(raw, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
    WHEN regexp_matches(raw, '^[0-9]{{8}}T[0-9]{{6}}$') THEN try_strptime(raw, '%Y%m%dT%H%M%S')
    WHEN regexp_matches(raw, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(raw, '%Y-%m-%d')
  END AS parsed
FROM (SELECT DISTINCT post_datetime AS raw FROM post_entries WHERE post_datetime IS NOT NULL)"""

APPLY_TIME_FIXES = _POSTS + "\nSELECT post_url, post_datetime, fixed FROM fixed"

CLEAN_POSTS = _POSTS + "\nSELECT * FROM posts"

BUILD_BLOG_CATALOG = _CATALOG + "\nSELECT * FROM catalog"

CATALOG_DEPARTMENTS = _CATALOG + r"""
SELECT blog_url, CAST(pos AS BIGINT) AS position, blog_departments[pos] AS department_url,
  nullif(regexp_extract(blog_departments[pos], '/([^/]+)$', 1), '') AS department,
  department_names[pos] AS department_name
FROM (SELECT *, unnest(generate_series(1, len(blog_departments))) AS pos FROM catalog
      WHERE len(blog_departments) > 0)"""

FOCUS_BLOGS = _CATALOG + f"""
SELECT blog_url, blog_name, len(blog_departments) = 1 AS sole FROM catalog
WHERE coalesce(list_bool_or(list_transform(blog_departments,
  lambda d: nullif(regexp_extract(d, '/([^/]+)$', 1), '') = '{FOCUS}')), false)"""

POSTS_WITH_BLOGS = _with(CLEAN_POSTS_CTES, CATALOG_CTES) + """
SELECT p.post_url, p.post_datetime, p.blog_url, p.blog_name, c.blog_name AS catalogue_name, c.blog_topic,
  c.blog_departments, c.department_names, c.blog_url IS NOT NULL AS matched
FROM posts p LEFT JOIN catalog c ON p.blog_url = c.blog_url"""

POST_DEPARTMENTS = _ALL + "\nSELECT * FROM pairs"

FOCUS_BLOG_POSTS = _ALL + f"""
SELECT p.post_url, p.post_datetime, p.blog_url, p.blog_name
FROM posts p JOIN cat_depts c ON p.blog_url = c.blog_url WHERE c.department = '{FOCUS}'"""

UNMATCHED_POST_BLOGS = _with(CLEAN_POSTS_CTES, CATALOG_CTES) + """
SELECT blog_url, count(*)::BIGINT AS n FROM posts p
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.blog_url = p.blog_url)
GROUP BY blog_url"""

ARCHIVE_BLOG_URLS = rf"""
SELECT nullif(regexp_extract(href, '/(https://[-a-zA-Z0-9.]*{HOST})', 1), '') AS blog_url
FROM archive_links WHERE strpos(href, '.blog.example.org') > 0"""

UNARCHIVED_BLOGS = f"""
WITH arc AS ({ARCHIVE_BLOG_URLS})
SELECT blog_url, blog_name, blog_department, blog_topic FROM directory_entries d
WHERE NOT EXISTS (SELECT 1 FROM arc a WHERE a.blog_url IS NOT DISTINCT FROM d.blog_url)"""

DISCONTINUED_URLS = f"""
WITH arc AS ({ARCHIVE_BLOG_URLS})
SELECT blog_url FROM arc a
WHERE NOT EXISTS (SELECT 1 FROM directory_entries d WHERE a.blog_url IS NOT DISTINCT FROM d.blog_url)"""

EXPORT_POSTS_TSV = CLEAN_POSTS

EXPORT_BLOGS_TSV = _CATALOG + """
SELECT blog_url, blog_name, blog_topic, blog_departments[pos] AS blog_departments,
  department_names[pos] AS department_names
FROM (SELECT *, unnest(generate_series(1, greatest(len(blog_departments), len(department_names)))) AS pos
      FROM catalog WHERE greatest(len(blog_departments), len(department_names)) > 0)"""

TABLE_SNAPSHOT = BUILD_BLOG_CATALOG

SHARD_SCAN = """
SELECT blog_key, page_no, post_url, post_datetime, post_title, post_blurb,
  crawled_at AT TIME ZONE 'UTC' AS crawled_at
FROM post_entries"""

REFRESH_BLOG_SHARDS = SHARD_SCAN

POST_DATE_RANGE = _POSTS + "\nSELECT min(post_datetime) AS first_post, max(post_datetime) AS last_post FROM posts"

WEEK_SPINE = _POSTS_CAL + "\nSELECT week FROM weeks"

MONTH_SPINE = _POSTS_CAL + "\nSELECT month FROM months"

BLOGS_BY_DEPARTMENT = _CATALOG + """
SELECT department_name, count(*)::BIGINT AS n
FROM (SELECT unnest(department_names) AS department_name FROM catalog) GROUP BY department_name"""

POSTS_BY_DEPARTMENT = _with(CLEAN_POSTS_CTES, CATALOG_CTES) + """
SELECT department_name, count(*)::BIGINT AS n
FROM (SELECT unnest(c.department_names) AS department_name
      FROM posts p JOIN catalog c ON p.blog_url = c.blog_url)
GROUP BY department_name"""

POSTS_BY_BLOG = _POSTS + "\nSELECT blog_name, count(*)::BIGINT AS n FROM posts GROUP BY blog_name"

_STATS = """,
stats AS (
  SELECT department, count(*)::BIGINT AS n, min(post_datetime) AS first_post, max(post_datetime) AS last_post
  FROM dated_pairs GROUP BY department
),
orders AS (
  SELECT department, n, first_post, last_post,
    row_number() OVER (ORDER BY department)::BIGINT AS by_name,
    row_number() OVER (ORDER BY n DESC, department)::BIGINT AS by_volume,
    row_number() OVER (ORDER BY first_post, department)::BIGINT AS by_first,
    row_number() OVER (ORDER BY last_post, department)::BIGINT AS by_last
  FROM stats WHERE department IS NOT NULL
)"""

DEPARTMENT_ORDERS = _ALL + _STATS + "\nSELECT * FROM orders"


def _timeline(order: str, extra: str = "") -> str:
    extra_col = f", s.{extra}" if extra else ""
    return _ALL + _STATS + f"""
SELECT d.post_url, d.post_datetime, d.department{extra_col}, o.{order} AS position
FROM dated_pairs d
LEFT JOIN stats s ON d.department IS NOT DISTINCT FROM s.department
LEFT JOIN orders o ON d.department = o.department"""


TIMELINE_BY_NAME = _timeline("by_name")
TIMELINE_BY_VOLUME = _timeline("by_volume")
TIMELINE_BY_FIRST_POST = _timeline("by_first", "first_post")
TIMELINE_BY_LAST_POST = _timeline("by_last", "last_post")

WEEKLY_POSTS = _POSTS_CAL + f"""
SELECT w.week, c.n FROM weeks w LEFT JOIN (
  SELECT {WEEK} AS week, count(*)::BIGINT AS n FROM posts WHERE post_datetime IS NOT NULL GROUP BY 1
) c USING (week)"""

MONTHLY_POSTS = _POSTS_CAL + """
SELECT m.month, c.n FROM months m LEFT JOIN (
  SELECT date_trunc('month', post_datetime) AS month, count(*)::BIGINT AS n
  FROM posts WHERE post_datetime IS NOT NULL GROUP BY 1
) c USING (month)"""

WEEKLY_FOCUS_VS_OTHER = _ALL + f"""
SELECT g.week, g.is_focus, c.n
FROM (SELECT week, is_focus FROM weeks, (VALUES (true), (false)) f(is_focus)) g
LEFT JOIN (
  SELECT {WEEK} AS week, department = '{FOCUS}' AS is_focus, count(*)::BIGINT AS n
  FROM dated_pairs WHERE department IS NOT NULL GROUP BY 1, 2
) c ON g.week = c.week AND g.is_focus = c.is_focus"""

WEEKLY_FOCUS = _ALL + f"""
SELECT w.week, c.n FROM weeks w LEFT JOIN (
  SELECT {WEEK} AS week, count(*)::BIGINT AS n FROM dated_pairs WHERE department = '{FOCUS}' GROUP BY 1
) c USING (week)"""

MONTHLY_FOCUS = _ALL + f"""
SELECT m.month, c.n FROM months m LEFT JOIN (
  SELECT date_trunc('month', post_datetime) AS month, count(*)::BIGINT AS n
  FROM dated_pairs WHERE department = '{FOCUS}' GROUP BY 1
) c USING (month)"""

MONTHLY_DEPARTMENT_PANEL = _ALL + """
SELECT g.month, g.department, c.n
FROM (SELECT month, department FROM months,
      (SELECT DISTINCT department FROM dated_pairs WHERE department IS NOT NULL) d) g
LEFT JOIN (
  SELECT date_trunc('month', post_datetime) AS month, department, count(*)::BIGINT AS n
  FROM dated_pairs WHERE department IS NOT NULL GROUP BY 1, 2
) c ON g.month = c.month AND g.department = c.department"""

MONTHLY_FOCUS_SHARE = _ALL + f"""
SELECT m.month, nullif(c.n_focus, 0)::BIGINT AS n_focus, c.n_all::BIGINT AS n_all,
  c.n_focus / c.n_all AS focus_share
FROM months m LEFT JOIN (
  SELECT date_trunc('month', post_datetime) AS month,
    count(*) FILTER (WHERE department = '{FOCUS}') AS n_focus, count(*) AS n_all
  FROM dated_pairs WHERE department IS NOT NULL GROUP BY 1
) c ON c.month = m.month"""

WEEKLY_DEPARTMENT_PANEL = _ALL + """
SELECT g.week, g.department, c.n
FROM (SELECT week, department FROM weeks,
      (SELECT DISTINCT department FROM dated_pairs WHERE department IS NOT NULL) d) g
LEFT JOIN (
  SELECT date_trunc('week', post_datetime + INTERVAL 1 DAY) - INTERVAL 1 DAY AS week,
    department, count(*)::BIGINT AS n
  FROM dated_pairs WHERE department IS NOT NULL GROUP BY 1, 2
) c ON g.week = c.week AND g.department = c.department"""

MONTHLY_TOP_BLOGS = _with(CLEAN_POSTS_CTES, CATALOG_CTES, CALENDAR_CTES) + f""",
linked AS (
  SELECT p.post_datetime, p.blog_url, p.blog_name,
    coalesce(list_bool_or(list_transform(c.blog_departments,
      lambda d: nullif(regexp_extract(d, '/([^/]+)$', 1), '') = '{FOCUS}')), false) AS is_focus
  FROM posts p LEFT JOIN catalog c ON p.blog_url = c.blog_url
  WHERE p.post_datetime IS NOT NULL
),
totals AS (SELECT blog_url, blog_name, is_focus, count(*) AS n FROM linked GROUP BY ALL),
top AS (
  SELECT blog_url, blog_name, is_focus FROM (
    SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM totals) WHERE r <= {TOP_N}
),
counts AS (
  SELECT date_trunc('month', post_datetime) AS month, blog_url, blog_name, is_focus, count(*)::BIGINT AS n
  FROM linked GROUP BY ALL
)
SELECT m.month, t.blog_url, t.blog_name, t.is_focus, c.n
FROM months m, top t
LEFT JOIN counts c ON c.month = m.month AND c.blog_url IS NOT DISTINCT FROM t.blog_url
  AND c.blog_name IS NOT DISTINCT FROM t.blog_name AND c.is_focus = t.is_focus"""

_SELECTED = f""",
dept_totals AS (SELECT department, count(*) AS n FROM dated_pairs GROUP BY department),
ranked AS (SELECT department, rank() OVER (ORDER BY n DESC) AS r FROM dept_totals),
selected AS (
  SELECT department FROM ranked
  WHERE r <= {TOP_N} AND department IS NOT NULL AND department <> '{FOCUS}'
  UNION ALL SELECT '{FOCUS}'
)"""

MONTHLY_TOP_DEPARTMENTS = _ALL + _SELECTED + f"""
SELECT m.month, s.department, s.department = '{FOCUS}' AS is_focus, c.n
FROM months m, selected s
LEFT JOIN (
  SELECT date_trunc('month', post_datetime) AS month, department, count(*)::BIGINT AS n
  FROM dated_pairs GROUP BY 1, 2
) c ON c.month = m.month AND c.department = s.department"""

ANNUAL_TOP_DEPARTMENTS = _ALL + _SELECTED + f"""
SELECT date_trunc('year', d.post_datetime) AS year, d.department, d.department = '{FOCUS}' AS is_focus,
  count(*)::BIGINT AS n
FROM dated_pairs d JOIN selected s ON d.department = s.department
WHERE year(d.post_datetime) <= {LAST_YEAR}
GROUP BY 1, 2, 3"""


ANNUAL_CURRENT_DEPARTMENTS = _with(" RECURSIVE" + CLEAN_POSTS_CTES, CATALOG_CTES) + """,
changes AS (SELECT * FROM department_changes WHERE new_department IS NOT NULL),
-- Every name's way through the changes, up to the first name that it meets again.
ways AS (
  SELECT old_department, new_department AS name, [old_department] AS before FROM changes
  UNION ALL
  SELECT w.old_department, c.new_department, list_append(w.before, w.name)
  FROM ways w JOIN changes c ON c.old_department = w.name WHERE NOT list_contains(w.before, w.name)
),
ends AS (SELECT * FROM ways w WHERE list_contains(before, name) OR name NOT IN (SELECT old_department FROM changes)),
present AS (
  SELECT old_department, CASE WHEN list_contains(before, name) THEN (
    SELECT c.new_department FROM changes c WHERE list_contains(before[list_position(before, name):], c.old_department)
    ORDER BY c.changed_at DESC, c.new_department LIMIT 1) ELSE name END AS present
  FROM ends
),
named AS (
  SELECT blog_url, coalesce(present, department) AS name, bool_and(coalesce(present, department) <> department) AS former
  FROM cat_depts LEFT JOIN present ON department = old_department WHERE department IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('year', post_datetime) AS year, name AS department, count(*) AS n, count(*) FILTER (former) AS n_former
FROM posts JOIN named USING (blog_url) WHERE post_datetime IS NOT NULL GROUP BY ALL"""


_PERIOD_OF = {
    "month": "date_trunc('month', post_datetime)",
    "week": "date_trunc('week', post_datetime + INTERVAL 1 DAY) - INTERVAL 1 DAY",
}


def _activity(source: str, key: str, n_events: str, n_keys: str, ratio: str | None, head: str,
              where: str = "", unit: str = "month") -> str:
    ratio_col = f", c.{n_events}::DOUBLE / c.{n_keys} AS {ratio}" if ratio else ""
    return head + f"""
SELECT m.{unit}, c.{n_events}, c.{n_keys}{ratio_col} FROM {unit}s m LEFT JOIN (
  SELECT {unit}, sum(k)::BIGINT AS {n_events}, count(*)::BIGINT AS {n_keys} FROM (
    SELECT {_PERIOD_OF[unit]} AS {unit}, {key}, count(*) AS k
    FROM {source} WHERE post_datetime IS NOT NULL {where} GROUP BY 1, 2)
  GROUP BY {unit}
) c USING ({unit})"""


def _only(sql: str, cols: str) -> str:
    return f"SELECT {cols} FROM ({sql})"


_FOCUS_POSTS = f"""(SELECT p.post_url, p.post_datetime, p.blog_url FROM posts p
   JOIN cat_depts c ON p.blog_url = c.blog_url WHERE c.department = '{FOCUS}')"""

MONTHLY_ACTIVE_DEPARTMENTS = _only(
    _activity("dated_pairs", "department", "e", "n", None, _ALL), "month, n")
MONTHLY_ACTIVE_BLOGS = _only(
    _activity("posts", "blog_url", "e", "n", None, _POSTS_CAL), "month, n")
WEEKLY_ACTIVE_DEPARTMENTS = _only(
    _activity("dated_pairs", "department", "e", "n", None, _ALL, unit="week"), "week, n")
WEEKLY_ACTIVE_BLOGS = _only(
    _activity("posts", "blog_url", "e", "n", None, _POSTS_CAL, unit="week"), "week, n")
POSTS_PER_ACTIVE_DEPARTMENT = _activity(
    "dated_pairs", "department", "n_posts", "n_departments", "n_posts_per_active_department", _ALL)
POSTS_PER_ACTIVE_BLOG = _activity(
    "posts", "blog_url", "n_posts", "n_blogs", "n_posts_per_active_blog", _POSTS_CAL)
MONTHLY_ACTIVE_FOCUS_BLOGS = _only(
    _activity(_FOCUS_POSTS, "blog_url", "e", "n", None, _ALL), "month, n")
POSTS_PER_ACTIVE_FOCUS_BLOG = _activity(
    _FOCUS_POSTS, "blog_url", "n_posts", "n_blogs", "n_posts_per_active_blog", _ALL)

STREAM_CLEAN_POSTS = CLEAN_POSTS

STREAM_MONTHLY_POSTS = _POSTS + """
SELECT date_trunc('month', post_datetime) AS month, count(*)::BIGINT AS n
FROM posts WHERE post_datetime IS NOT NULL GROUP BY 1"""

BLOG_ACTIVITY = _with(CLEAN_POSTS_CTES, CATALOG_CTES) + """
SELECT p.blog_url, count(*)::BIGINT AS n_posts, count(p.post_datetime)::BIGINT AS n_dated,
  min(p.post_datetime) AS first_post, max(p.post_datetime) AS last_post,
  count(DISTINCT date_trunc('month', p.post_datetime))::BIGINT AS active_months,
  coalesce(bool_or(c.blog_url IS NOT NULL), false) AS in_catalogue
FROM posts p LEFT JOIN (SELECT DISTINCT blog_url FROM catalog) c ON p.blog_url = c.blog_url
GROUP BY p.blog_url"""

_TURNOVER = """,
spans AS (
  SELECT {key}, min(post_datetime) AS first_post, max(post_datetime) AS last_post
  FROM {rows} WHERE post_datetime IS NOT NULL AND {key} IS NOT NULL GROUP BY {key}
),
firsts AS (SELECT date_trunc('month', first_post) AS month, count(*)::BIGINT AS n FROM spans GROUP BY 1),
lasts AS (SELECT date_trunc('month', last_post) AS month, count(*)::BIGINT AS n FROM spans GROUP BY 1)
SELECT m.month, f.n AS n_first, l.n AS n_last
FROM months m LEFT JOIN firsts f ON f.month = m.month LEFT JOIN lasts l ON l.month = m.month"""

DEPARTMENT_TURNOVER = _ALL + _TURNOVER.format(key="department", rows="pairs")

BLOG_TURNOVER = _POSTS_CAL + _TURNOVER.format(key="blog_url", rows="posts")

POSTS_BY_DEPARTMENT_SLUG = _ALL + """
SELECT department, count(*)::BIGINT AS n FROM pairs GROUP BY department"""

BLOGS_BY_DEPARTMENT_SLUG = _CATALOG + """
SELECT department, count(*)::BIGINT AS n FROM cat_depts GROUP BY department"""

TOP_BLOG_POSTS = _with(CLEAN_POSTS_CTES, CATALOG_CTES) + f""",
linked AS (
  SELECT p.post_url, p.post_datetime, p.blog_url, p.blog_name,
    coalesce(list_bool_or(list_transform(c.blog_departments,
      lambda d: nullif(regexp_extract(d, '/([^/]+)$', 1), '') = '{FOCUS}')), false) AS is_focus
  FROM posts p LEFT JOIN catalog c ON p.blog_url = c.blog_url
  WHERE p.post_datetime IS NOT NULL
),
ranked AS (
  SELECT blog_url, blog_name, is_focus, rank() OVER (ORDER BY count(*) DESC) AS r
  FROM linked GROUP BY ALL
)
SELECT l.* FROM linked l WHERE EXISTS (
  SELECT 1 FROM ranked t WHERE t.r <= {TOP_N} AND t.blog_url IS NOT DISTINCT FROM l.blog_url
    AND t.blog_name IS NOT DISTINCT FROM l.blog_name AND t.is_focus = l.is_focus)"""

TOP_DEPARTMENT_POSTS = _ALL + _SELECTED + """
SELECT * FROM dated_pairs d WHERE d.department IN (SELECT department FROM selected)"""

CALENDAR_GRID = _ALL + """
SELECT month, department FROM months,
  (SELECT DISTINCT department FROM dated_pairs WHERE department IS NOT NULL)"""

GROUP_FIRST_SEEN = _ALL + """
SELECT post_url, post_datetime, department,
  min(post_datetime) OVER (PARTITION BY department) AS first_post FROM dated_pairs"""

GROUP_LAST_SEEN = _ALL + """
SELECT post_url, post_datetime, department,
  max(post_datetime) OVER (PARTITION BY department) AS last_post FROM dated_pairs"""

COUNT_SORTED = _with(CLEAN_POSTS_CTES, CATALOG_CTES) + """
SELECT department_name, n, row_number() OVER (ORDER BY n DESC, department_name NULLS FIRST)::BIGINT AS position
FROM (SELECT department_name, count(*)::BIGINT AS n
      FROM (SELECT unnest(c.department_names) AS department_name
            FROM posts p JOIN catalog c ON p.blog_url = c.blog_url)
      GROUP BY department_name)"""

UNION_SERIES = _ALL + f"""
SELECT m.month, 'focus' AS series, c.n FROM months m LEFT JOIN (
  SELECT date_trunc('month', post_datetime) AS month, count(*)::BIGINT AS n
  FROM dated_pairs WHERE department = '{FOCUS}' GROUP BY 1) c USING (month)
UNION ALL
SELECT m.month, 'other' AS series, c.n FROM months m LEFT JOIN (
  SELECT date_trunc('month', post_datetime) AS month, count(*)::BIGINT AS n
  FROM dated_pairs WHERE department <> '{FOCUS}' GROUP BY 1) c USING (month)"""

FOCUS_FLAG = _ALL + f"\nSELECT *, department = '{FOCUS}' AS is_focus FROM pairs"

YEAR_CUTOFF = _ALL + f"\nSELECT * FROM pairs WHERE year(post_datetime) <= {LAST_YEAR}"

TIMESTAMP_FALLBACK = _POSTS + "\nSELECT post_url, raw, post_datetime FROM unfixed"

REGEX_KEEP = rf"""SELECT * FROM archive_links WHERE regexp_matches(href, '{HOST}')"""

NEST_DEPARTMENTS = _CATALOG + """
SELECT blog_url, blog_name, blog_topic, blog_departments,
  list_transform(blog_departments, lambda x: nullif(regexp_extract(x, '([-a-zA-Z]+)$', 1), ''))
    AS department_names
FROM live"""

GROUP_COUNT = _POSTS + """
SELECT date_trunc('month', post_datetime) AS month, blog_name, count(*)::BIGINT AS n FROM posts GROUP BY 1, 2"""

DEPARTMENT_YEAR_ON_YEAR = _ALL + """,
counted AS (
  SELECT date_trunc('month', post_datetime) AS month, department, count(*) AS n
  FROM dated_pairs WHERE department IS NOT NULL GROUP BY ALL
),
panel AS (
  SELECT m.month, d.department, coalesce(c.n, 0) AS n
  FROM months m CROSS JOIN (SELECT DISTINCT department FROM counted) d LEFT JOIN counted c USING (month, department)
),
yearly AS (
  SELECT a.month, a.department, a.n,
    CASE WHEN a.month >= (SELECT min(month) FROM months) + INTERVAL 11 MONTH THEN
      (SELECT CAST(sum(b.n) AS BIGINT) FROM panel b
       WHERE b.department = a.department AND b.month <= a.month AND b.month > a.month - INTERVAL 12 MONTH) END AS n_year
  FROM panel a
)
SELECT y.month, y.department, y.n, y.n_year, p.n_year AS n_year_before,
  CASE WHEN p.n_year > 0 THEN y.n_year / CAST(p.n_year AS DOUBLE) END AS ratio
FROM yearly y LEFT JOIN yearly p ON p.department = y.department AND p.month = y.month - INTERVAL 12 MONTH"""

POST_REVISIONS = """
WITH ordered AS (
  SELECT *, row_number() OVER (
      PARTITION BY post_url ORDER BY crawled_at NULLS FIRST, post_title NULLS FIRST, post_blurb NULLS FIRST, post_datetime NULLS FIRST) AS place
  FROM post_entries WHERE post_url IS NOT NULL AND strpos(post_url, '201/06') = 0
),
marked AS (
  SELECT b.*, a.place IS NULL OR a.post_datetime IS DISTINCT FROM b.post_datetime
      OR a.post_title IS DISTINCT FROM b.post_title OR a.post_blurb IS DISTINCT FROM b.post_blurb AS starts
  FROM ordered b LEFT JOIN ordered a ON a.post_url = b.post_url AND a.place = b.place - 1
),
numbered AS (SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY post_url ORDER BY place) AS BIGINT) AS revision FROM marked)
SELECT post_url, revision, post_datetime, post_title, post_blurb,
  min(crawled_at) AT TIME ZONE 'UTC' AS first_seen, max(crawled_at) AT TIME ZONE 'UTC' AS last_seen, count(*) AS n_seen,
  revision = max(revision) OVER (PARTITION BY post_url) AS current
FROM numbered GROUP BY post_url, revision, post_datetime, post_title, post_blurb"""

ANNUAL_WORD_TRENDS = _POSTS + r"""
, dated AS (
  SELECT date_trunc('year', post_datetime) AS year,
    list_distinct(list_transform(regexp_extract_all(concat_ws(' ', post_title, post_blurb), '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM posts WHERE post_datetime IS NOT NULL
),
totals AS (SELECT year, count(*) AS posts FROM dated GROUP BY year),
used AS (SELECT year, word, count(*) AS n FROM (SELECT year, unnest(words) AS word FROM dated) GROUP BY year, word)
SELECT u.year, u.word, u.n, u.n / CAST(t.posts AS DOUBLE) AS share, coalesce(b.n, 0) / CAST(tb.posts AS DOUBLE) AS share_before
FROM used u JOIN totals t USING (year)
LEFT JOIN totals tb ON tb.year = u.year - INTERVAL 1 YEAR
LEFT JOIN used b ON b.year = u.year - INTERVAL 1 YEAR AND b.word = u.word"""

_HOST_OF = r"lower(nullif(regexp_extract({}, '^.*://([^/?#]*)', 1, 's'), ''))"

BLOG_REGISTRY = _with(CLEAN_POSTS_CTES, CATALOG_CTES) + f"""
, found AS (
  SELECT {_HOST_OF.format('blog_url')} AS host, 'live' AS source, 0 AS n, 0 AS unmatched FROM directory_entries
  UNION ALL SELECT {_HOST_OF.format('href')}, 'archived', 0, 0 FROM archive_links
  UNION ALL SELECT {_HOST_OF.format('blog_url')}, 'lapsed', 0, 0 FROM lapsed_blogs
  UNION ALL SELECT {_HOST_OF.format('blog_url')}, 'posts', 1,
    CASE WHEN EXISTS (SELECT 1 FROM catalog c WHERE c.blog_url = p.blog_url) THEN 0 ELSE 1 END FROM posts p
)
SELECT host, bool_or(source = 'live') AS live, bool_or(source = 'archived') AS archived, bool_or(source = 'lapsed') AS lapsed,
  CAST(sum(n) AS BIGINT) AS n_posts, CAST(sum(unmatched) AS BIGINT) AS n_unmatched_posts
FROM found WHERE host LIKE '%.blog.example.org' GROUP BY host"""

CRAWL_AUDIT = _with(CLEAN_POSTS_CTES) + """
, entries AS (
  SELECT blog_key, post_url, post_datetime, post_title, post_blurb, count(*) AS seen FROM post_entries GROUP BY ALL
),
parsed AS (
  SELECT e.*, e.post_url IS NOT NULL AND strpos(e.post_url, '201/06') = 0 AS kept, f.post_datetime AS final, u.post_datetime AS unfixed, f.blog_name
  FROM entries e
  LEFT JOIN (SELECT DISTINCT * FROM unfixed) u ON u.post_url = e.post_url AND u.raw IS NOT DISTINCT FROM e.post_datetime
    AND u.post_title IS NOT DISTINCT FROM e.post_title AND u.post_blurb IS NOT DISTINCT FROM e.post_blurb
  LEFT JOIN (SELECT DISTINCT post_url, blog_name, fixed, CASE WHEN fixed THEN post_datetime END AS post_datetime FROM fixed) f ON f.post_url = e.post_url
)
SELECT blog_key, CAST(sum(seen) AS BIGINT) AS n_rows, count(*) AS n_entries, count(*) FILTER (NOT kept) AS n_rejected,
  count(*) FILTER (kept AND post_datetime IS NULL) AS n_no_time,
  count(*) FILTER (kept AND post_datetime IS NOT NULL AND unfixed IS NULL) AS n_unreadable_time,
  count(*) FILTER (kept AND final IS NULL AND unfixed IS NULL) AS n_undated,
  count(*) FILTER (kept AND blog_name IS DISTINCT FROM blog_key) AS n_other_blog
FROM parsed GROUP BY blog_key"""

PUBLISHING_SHIFTS = _ALL + """,
counted AS (
  SELECT date_trunc('month', post_datetime) AS month, department, count(*) AS n
  FROM dated_pairs WHERE department IS NOT NULL GROUP BY ALL
),
panel AS (
  SELECT m.month, d.department, coalesce(c.n, 0) AS n
  FROM months m CROSS JOIN (SELECT DISTINCT department FROM counted) d LEFT JOIN counted c USING (month, department)
),
splits AS (
  SELECT s.department, s.month, count(*) FILTER (p.month < s.month) AS k, count(*) AS total,
    avg(p.n) FILTER (p.month < s.month) AS a, avg(p.n) FILTER (p.month >= s.month) AS b, var_pop(p.n) * count(*) AS deviation
  FROM panel s JOIN panel p USING (department) GROUP BY s.department, s.month
),
gains AS (SELECT *, k * (total - k) * (a - b) ** 2 / total AS gain FROM splits),
best AS (
  SELECT * FROM gains QUALIFY gain > 0 AND gain >= (1 - 1e-9) * max(gain) OVER (PARTITION BY department)
)
SELECT d.department, b.month AS shift_month, b.a AS mean_before, b.b AS mean_after, b.gain / b.deviation AS explained
FROM (SELECT DISTINCT department FROM panel) d
LEFT JOIN (SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY department ORDER BY month) = 1) b USING (department)"""

MONTHLY_COUNT_VINTAGES = _POSTS_CAL + """,
seen AS (SELECT post_url, post_datetime, post_title, post_blurb, min(crawled_at) AT TIME ZONE 'UTC' AS found FROM post_entries GROUP BY ALL),
dated AS (
  SELECT date_trunc('month', CASE WHEN f.post_url IS NOT NULL THEN f.post_datetime AT TIME ZONE 'UTC' ELSE u.post_datetime END) AS month, s.found
  FROM unfixed u JOIN seen s ON s.post_url = u.post_url AND s.post_datetime IS NOT DISTINCT FROM u.raw
    AND s.post_title IS NOT DISTINCT FROM u.post_title AND s.post_blurb IS NOT DISTINCT FROM u.post_blurb
  LEFT JOIN time_fixes f ON f.post_url = u.post_url
),
stop AS (SELECT greatest((SELECT max(month) FROM months), (SELECT date_trunc('month', max(crawled_at) AT TIME ZONE 'UTC') FROM post_entries)) AS last),
grid AS (SELECT month, unnest(generate_series(month, last, INTERVAL 1 MONTH)) AS as_of FROM months, stop),
counted AS (
  SELECT g.month, g.as_of, count(d.month) AS n FROM grid g
  LEFT JOIN dated d ON d.month = g.month AND (d.found < g.as_of + INTERVAL 1 MONTH OR (d.found IS NULL AND g.as_of = (SELECT last FROM stop)))
  GROUP BY g.month, g.as_of
)
SELECT month, as_of, n, n / CAST(nullif(max(n) OVER (PARTITION BY month), 0) AS DOUBLE) AS share FROM counted"""

REFERENCE_SQL = {
    "top_blog_posts": TOP_BLOG_POSTS,
    "top_department_posts": TOP_DEPARTMENT_POSTS,
    "calendar_grid": CALENDAR_GRID,
    "group_first_seen": GROUP_FIRST_SEEN,
    "group_last_seen": GROUP_LAST_SEEN,
    "count_sorted": COUNT_SORTED,
    "union_series": UNION_SERIES,
    "focus_flag": FOCUS_FLAG,
    "year_cutoff": YEAR_CUTOFF,
    "regex_keep": REGEX_KEEP,
    "timestamp_fallback": TIMESTAMP_FALLBACK,
    "nest_departments": NEST_DEPARTMENTS,
    "group_count": GROUP_COUNT,
    "blog_activity": BLOG_ACTIVITY,
    "department_turnover": DEPARTMENT_TURNOVER,
    "blog_turnover": BLOG_TURNOVER,
    "posts_by_department_slug": POSTS_BY_DEPARTMENT_SLUG,
    "blogs_by_department_slug": BLOGS_BY_DEPARTMENT_SLUG,
    "stream_clean_posts": STREAM_CLEAN_POSTS,
    "stream_monthly_posts": STREAM_MONTHLY_POSTS,
    "dedup_listing_entries": DEDUP_LISTING_ENTRIES,
    "reject_bad_urls": REJECT_BAD_URLS,
    "post_blog_keys": POST_BLOG_KEYS,
    "url_date": URL_DATE,
    "parse_post_time": PARSE_POST_TIME,
    "apply_time_fixes": APPLY_TIME_FIXES,
    "clean_posts": CLEAN_POSTS,
    "build_blog_catalog": BUILD_BLOG_CATALOG,
    "catalog_departments": CATALOG_DEPARTMENTS,
    "focus_blogs": FOCUS_BLOGS,
    "posts_with_blogs": POSTS_WITH_BLOGS,
    "post_departments": POST_DEPARTMENTS,
    "focus_blog_posts": FOCUS_BLOG_POSTS,
    "unmatched_post_blogs": UNMATCHED_POST_BLOGS,
    "archive_blog_urls": ARCHIVE_BLOG_URLS,
    "unarchived_blogs": UNARCHIVED_BLOGS,
    "discontinued_urls": DISCONTINUED_URLS,
    "export_posts_tsv": EXPORT_POSTS_TSV,
    "export_blogs_tsv": EXPORT_BLOGS_TSV,
    "table_snapshot": TABLE_SNAPSHOT,
    "shard_scan": SHARD_SCAN,
    "refresh_blog_shards": REFRESH_BLOG_SHARDS,
    "post_date_range": POST_DATE_RANGE,
    "week_spine": WEEK_SPINE,
    "month_spine": MONTH_SPINE,
    "blogs_by_department": BLOGS_BY_DEPARTMENT,
    "posts_by_department": POSTS_BY_DEPARTMENT,
    "posts_by_blog": POSTS_BY_BLOG,
    "department_orders": DEPARTMENT_ORDERS,
    "timeline_by_name": TIMELINE_BY_NAME,
    "timeline_by_volume": TIMELINE_BY_VOLUME,
    "timeline_by_first_post": TIMELINE_BY_FIRST_POST,
    "timeline_by_last_post": TIMELINE_BY_LAST_POST,
    "weekly_posts": WEEKLY_POSTS,
    "monthly_posts": MONTHLY_POSTS,
    "weekly_focus_vs_other": WEEKLY_FOCUS_VS_OTHER,
    "weekly_focus": WEEKLY_FOCUS,
    "monthly_focus": MONTHLY_FOCUS,
    "monthly_department_panel": MONTHLY_DEPARTMENT_PANEL,
    "weekly_department_panel": WEEKLY_DEPARTMENT_PANEL,
    "weekly_active_departments": WEEKLY_ACTIVE_DEPARTMENTS,
    "weekly_active_blogs": WEEKLY_ACTIVE_BLOGS,
    "monthly_focus_share": MONTHLY_FOCUS_SHARE,
    "monthly_top_blogs": MONTHLY_TOP_BLOGS,
    "monthly_top_departments": MONTHLY_TOP_DEPARTMENTS,
    "annual_top_departments": ANNUAL_TOP_DEPARTMENTS,
    "annual_current_departments": ANNUAL_CURRENT_DEPARTMENTS,
    "monthly_active_departments": MONTHLY_ACTIVE_DEPARTMENTS,
    "monthly_active_blogs": MONTHLY_ACTIVE_BLOGS,
    "posts_per_active_department": POSTS_PER_ACTIVE_DEPARTMENT,
    "posts_per_active_blog": POSTS_PER_ACTIVE_BLOG,
    "monthly_active_focus_blogs": MONTHLY_ACTIVE_FOCUS_BLOGS,
    "posts_per_active_focus_blog": POSTS_PER_ACTIVE_FOCUS_BLOG,
    "department_year_on_year": DEPARTMENT_YEAR_ON_YEAR,
    "publishing_shifts": PUBLISHING_SHIFTS,
    "monthly_count_vintages": MONTHLY_COUNT_VINTAGES,
    "post_revisions": POST_REVISIONS,
    "annual_word_trends": ANNUAL_WORD_TRENDS,
    "blog_registry": BLOG_REGISTRY,
    "crawl_audit": CRAWL_AUDIT,
}
