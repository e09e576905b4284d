"""The shared stages of one data folder, built once per use.

``Stages`` wires the input tables to the cleaning and catalogue operators, so
a report needs one line: ``weekly_posts(Stages(spark, folder).posts)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.operators import catalog as cat
from pubtrends.operators import clean
from pubtrends.sources.tables import Tables


class Stages:
    def __init__(self, spark: SparkSession, folder: str, config: SiteConfig = DEFAULT):
        self.spark = spark
        self.folder = folder
        self.config = config
        self.tables = Tables(spark, folder)

    @cached_property
    def posts(self) -> DataFrame:
        """Cleaned posts."""
        return clean.clean_posts(self.tables.post_entries, self.tables.time_fixes, self.config)

    @cached_property
    def dated(self) -> DataFrame:
        """Times of all kept entries, for ranges and calendars."""
        return clean.post_times(self.tables.post_entries, self.tables.time_fixes, self.config)

    @cached_property
    def catalog(self) -> DataFrame:
        """Blog catalogue: live directory plus discontinued blogs."""
        return cat.build_blog_catalog(self.tables.directory_entries, self.tables.lapsed_blogs)

    @cached_property
    def pairs(self) -> DataFrame:
        """Post-department pairs."""
        return cat.post_departments(self.posts, self.catalog, self.config)

    @cached_property
    def departments(self) -> DataFrame:
        """Distinct department slugs of the catalogue (bounds per-department tables)."""
        return cat.catalog_department_slugs(self.catalog)

    @cached_property
    def labels(self) -> DataFrame:
        """Distinct department labels of the catalogue (bounds per-label tables)."""
        return cat.catalog_department_labels(self.catalog)

    @cached_property
    def linked(self) -> DataFrame:
        """Posts with catalogue attributes."""
        return cat.posts_with_blogs(self.posts, self.catalog, self.config)

    @cached_property
    def focused(self) -> DataFrame:
        """Posts of the focus department's blogs."""
        return cat.focus_blog_posts(self.posts, self.catalog, self.config)

    @cached_property
    def archive_urls(self) -> DataFrame:
        """Blog URLs unwrapped from the archive index links."""
        return cat.archive_blog_urls(self.tables.archive_links, self.config)
