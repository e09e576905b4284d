"""Column functions: URL keys, times, calendar buckets and department arrays.

All are built from Spark's own expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from pubtrends.functions.arrays import (
    department_labels,
    last_path_segment,
    split_departments,
    split_flatten,
    trailing_letters,
)
from pubtrends.functions.times import (
    floor_month,
    floor_week,
    floor_year,
    parse_post_time,
    url_date,
)
from pubtrends.functions.urls import site_root, site_slug, unwrap_archive_url

__all__ = [
    "department_labels", "last_path_segment", "split_departments", "split_flatten",
    "trailing_letters", "floor_month", "floor_week", "floor_year", "parse_post_time",
    "url_date", "site_root", "site_slug", "unwrap_archive_url",
]
