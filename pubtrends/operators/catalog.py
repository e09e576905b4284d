"""The blog catalogue, its departments, and how posts attach to it.

The catalogue is small next to the posts (one row per blog), so every join
of posts to it broadcasts the catalogue side after a size check and leaves
the posts where they are.  This also makes the hot blog harmless: a
broadcast hash join does not group rows by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import (
    department_labels,
    last_path_segment,
    split_departments,
    split_flatten,
    unwrap_archive_url,
)
from pubtrends.operators.sizing import broadcast_if_small


def build_blog_catalog(directory: DataFrame, lapsed: DataFrame) -> DataFrame:
    """Live directory rows plus discontinued blogs, departments as parallel arrays.

    Directory rows: the department string split on single spaces (empty
    pieces kept, '' gives [''], null gives [null]); labels are each piece's
    trailing letters and hyphens.  Discontinued rows: each href split and
    flattened; labels are the display names as read.  Repeats are kept.
    """
    live = directory.select(
        "blog_url",
        "blog_name",
        "blog_topic",
        split_departments("blog_department").alias("blog_departments"),
    ).withColumn("department_names", department_labels("blog_departments"))
    gone = lapsed.select(
        "blog_url",
        "blog_name",
        F.lit(None).cast("string").alias("blog_topic"),
        split_flatten("blog_departments").alias("blog_departments"),
        "department_names",
    )
    return live.unionByName(gone)


def catalog_departments(catalog: DataFrame) -> DataFrame:
    """One row per catalogue row and department position (1-based)."""
    exploded = catalog.select(
        "blog_url",
        "department_names",
        F.posexplode("blog_departments").alias("_pos", "department_url"),
    )
    return exploded.select(
        "blog_url",
        (F.col("_pos") + 1).cast("long").alias("position"),
        "department_url",
        last_path_segment("department_url").alias("department"),
        F.get(F.col("department_names"), F.col("_pos")).alias("department_name"),
    )


def is_focus_blog(departments: str, focus: str, membership: str = "any"):
    """Whether a blog belongs to ``focus``; never null.

    ``membership="any"``: some department URL's last segment equals ``focus``.
    ``membership="sole"``: the focus is the blog's only department, so a
    blog shared with other departments is not counted as a focus blog.
    """
    hit = F.exists(F.col(departments), lambda d: last_path_segment(d) == F.lit(focus))
    if membership == "sole":
        hit = (F.size(departments) == 1) & hit
    elif membership != "any":
        raise ValueError(f"membership must be 'any' or 'sole', not {membership!r}")
    return F.coalesce(hit, F.lit(False))


def focus_blogs(catalog: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Catalogue rows with the focus among their departments; ``sole`` if it is the only one."""
    return catalog.where(is_focus_blog("blog_departments", config.focus)).select(
        "blog_url", "blog_name", (F.size("blog_departments") == 1).alias("sole")
    )


def _blog_departments(catalog: DataFrame) -> DataFrame:
    """(blog_url, department): one row per catalogue row and array element."""
    return catalog.select(
        "blog_url", F.explode("blog_departments").alias("_department_url")
    ).select("blog_url", last_path_segment("_department_url").alias("department"))


def present_departments(catalog: DataFrame, present: DataFrame) -> DataFrame:
    """The departments of each blog under their present names: blog_url, department, former.

    ``present`` comes from :func:`pubtrends.operators.renames.present_names`.
    A blog has each present name once, however many of its departments were
    merged into it.  ``former``: the blog has only earlier names of it.
    """
    named = _blog_departments(catalog).where("department is not null").join(
        present, F.col("department") == F.col("old_department"), "left")
    now = F.coalesce("present", "department")
    return named.groupBy("blog_url", now.alias("now")).agg(F.min(now != F.col("department")).alias("former")).withColumnRenamed("now", "department")


def catalog_department_slugs(catalog: DataFrame) -> DataFrame:
    """Distinct department slugs of the catalogue, null included.

    Every department of a post-department pair is one of these, so this
    small table bounds the size of any per-department aggregate of posts.
    """
    return _blog_departments(catalog).select("department").distinct()


def catalog_department_labels(catalog: DataFrame) -> DataFrame:
    """Distinct department labels of the catalogue, null included."""
    return catalog.select(F.explode("department_names").alias("department_name")).distinct()


def posts_with_blogs(posts: DataFrame, catalog: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Left join of posts to the catalogue on the exact blog URL, with ``matched``."""
    right = catalog.select(
        F.col("blog_url").alias("_cat_url"),
        F.col("blog_name").alias("catalogue_name"),
        "blog_topic",
        "blog_departments",
        "department_names",
        F.lit(True).alias("_hit"),
    )
    right = broadcast_if_small(right, config.broadcast_rows)
    joined = posts.join(right, posts["blog_url"] == right["_cat_url"], "left")
    return joined.select(
        "post_url", "post_datetime", "blog_url", "blog_name", "catalogue_name", "blog_topic",
        "blog_departments", "department_names",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
    )


def post_departments(posts: DataFrame, catalog: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Every post credited in full to each department of its blog.

    The catalogue is exploded to (blog, department) first, on the small side,
    so the join emits the pairs directly.  Posts of unknown blogs and blogs
    with no departments give no rows; a [null] array gives a null department.
    """
    right = _blog_departments(catalog).withColumnRenamed("blog_url", "_cat_url")
    right = broadcast_if_small(right, config.broadcast_rows)
    joined = posts.join(right, posts["blog_url"] == right["_cat_url"], "inner")
    return joined.select("post_url", "post_datetime", "blog_url", "blog_name", "department")


def focus_blog_posts(posts: DataFrame, catalog: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Posts of the focus department's blogs, once per matching catalogue element.

    The filter is applied to the catalogue before the join, so only focus
    blogs are broadcast and only their posts survive the join.
    """
    focus = (
        _blog_departments(catalog)
        .where(F.col("department") == F.lit(config.focus))
        .select(F.col("blog_url").alias("_cat_url"))
    )
    focus = broadcast_if_small(focus, config.broadcast_rows)
    joined = posts.join(focus, posts["blog_url"] == focus["_cat_url"], "inner")
    return joined.select("post_url", "post_datetime", "blog_url", "blog_name")


def unmatched_post_blogs(posts: DataFrame, catalog: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Blog URLs of posts with no catalogue entry (null a group), with post counts."""
    keys = broadcast_if_small(catalog.select(F.col("blog_url").alias("_cat_url")).distinct(), config.broadcast_rows)
    missing = posts.join(keys, posts["blog_url"] == keys["_cat_url"], "left_anti")
    return missing.groupBy("blog_url").agg(F.count(F.lit(1)).alias("n"))


def archive_blog_urls(links: DataFrame, config: SiteConfig = DEFAULT, href: str = "href") -> DataFrame:
    """Blog URLs unwrapped from archive links that mention the host suffix; repeats kept."""
    return links.where(F.instr(F.col(href), config.host_suffix) > 0).select(
        unwrap_archive_url(href, config.host_suffix).alias("blog_url")
    )


def unarchived_blogs(directory: DataFrame, archive_urls: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Directory rows whose blog URL is not in the archive (null equal to null)."""
    right = broadcast_if_small(
        archive_urls.select(F.col("blog_url").alias("_arc_url")).distinct(), config.broadcast_rows
    )
    return directory.join(right, directory["blog_url"].eqNullSafe(right["_arc_url"]), "left_anti").select(
        "blog_url", "blog_name", "blog_department", "blog_topic"
    )


def discontinued_urls(archive_urls: DataFrame, directory: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Archive blog URLs (repeats kept) that the live directory does not list."""
    right = broadcast_if_small(
        directory.select(F.col("blog_url").alias("_dir_url")).distinct(), config.broadcast_rows
    )
    return archive_urls.join(right, archive_urls["blog_url"].eqNullSafe(right["_dir_url"]), "left_anti").select(
        "blog_url"
    )
