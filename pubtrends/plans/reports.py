"""The trend reports, as functions of the cleaned posts and the catalogue.

Inputs are the stages built in :mod:`pubtrends.operators`, and optionally
``departments``, the catalogue's department slugs: every per-department
aggregate of the pairs has at most that many rows, so checking this small
table proves a broadcast safe without another pass over the posts.

``posts``   cleaned posts (``clean_posts``)
``pairs``   post-department pairs (``post_departments``)
``linked``  posts with catalogue attributes (``posts_with_blogs``)
``focused`` posts of the focus department's blogs (``focus_blog_posts``)

Every report aggregates first and fills or ranks the small aggregated table
afterwards; none runs a window over posts.  Calendars span all dated posts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import floor_month, floor_year
from pubtrends.operators.catalog import is_focus_blog, present_departments
from pubtrends.operators.ranking import department_orders, department_stats, top_n_with_ties
from pubtrends.operators.renames import present_names
from pubtrends.operators.series import (
    activity,
    calendar,
    calendar_column,
    count_by,
    date_range,
    fill_panel,
    fill_series,
    period_of,
)
from pubtrends.operators.sizing import broadcast_if_bounded, broadcast_if_small

T = "post_datetime"


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col(T).isNotNull())


# ---- ranges and calendars -------------------------------------------------

def post_date_range(posts: DataFrame) -> DataFrame:
    """Earliest and latest post time over all cleaned posts."""
    return date_range(posts, T)


def week_spine(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Every week start from the first to the last post's week."""
    return calendar(posts, "week", "week", T, config)


def month_spine(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Every month start from the first to the last post's month."""
    return calendar(posts, "month", "month", T, config)


def _period_counts(rows: DataFrame, posts: DataFrame, unit: str, config: SiteConfig) -> DataFrame:
    """Rows per period, filled over the calendar of all posts; empty periods null."""
    counts = count_by(_dated(rows).select(period_of(unit, F.col(T), config).alias(unit)), [unit])
    return fill_series(counts, calendar(posts, unit, unit, T, config), unit, config.empty_as_zero)


# ---- counts and rankings --------------------------------------------------

def blogs_by_department(catalog: DataFrame) -> DataFrame:
    """Catalogue rows per department label; a shared blog counts for each label."""
    labels = catalog.select(F.explode("department_names").alias("department_name"))
    return count_by(labels, ["department_name"])


def posts_by_department(linked: DataFrame) -> DataFrame:
    """Posts per department label, over posts whose blog is in the catalogue."""
    labels = linked.where(F.col("matched")).select(F.explode("department_names").alias("department_name"))
    return count_by(labels, ["department_name"])


def posts_by_blog(posts: DataFrame) -> DataFrame:
    """Cleaned posts per blog host slug, undated posts included."""
    return count_by(posts, ["blog_name"])


# ---- timelines --------------------------------------------------------------

def department_keys(pairs: DataFrame, departments: DataFrame | None = None) -> DataFrame:
    """Per department (null a group) of dated pairs: first and last post, and
    the four axis positions (null for the null department)."""
    rows = _dated(pairs)
    orders = department_orders(pairs, bound=departments).select(
        "department", "by_name", "by_volume", "by_first", "by_last")
    return department_stats(rows).join(orders, "department", "left").select(
        F.col("department").alias("_k_department"), "first_post", "last_post",
        "by_name", "by_volume", "by_first", "by_last",
    )


def _timeline(pairs: DataFrame, order: str, extra: str | None, config: SiteConfig,
              departments: DataFrame | None = None) -> DataFrame:
    """Dated pairs with their department's position (one table shared by all four orders).

    The keyed table has one row per department.  Its size is proven on
    ``departments`` (the catalogue's department slugs) when given, else on
    the department statistics themselves.
    """
    from pubtrends.operators.ranking import SINGLE_TASK_ROWS
    from pubtrends.operators.sizing import is_small

    rows = _dated(pairs)
    proof = departments if departments is not None else department_stats(rows)
    small = is_small(proof, min(config.broadcast_rows, SINGLE_TASK_ROWS))
    keyed = department_keys(pairs, departments)
    keyed = F.broadcast(keyed) if small else keyed
    joined = rows.join(keyed, rows["department"].eqNullSafe(keyed["_k_department"]), "left")
    cols = ["post_url", T, "department"] + ([extra] if extra else [])
    return joined.select(*cols, F.col(order).alias("position"))


def timeline_by_name(pairs: DataFrame, config: SiteConfig = DEFAULT,
                     departments: DataFrame | None = None) -> DataFrame:
    """Dated post-department rows with the department's alphabetical position."""
    return _timeline(pairs, "by_name", None, config, departments)


def timeline_by_volume(pairs: DataFrame, config: SiteConfig = DEFAULT,
                       departments: DataFrame | None = None) -> DataFrame:
    """Dated post-department rows, departments placed by their number of rows."""
    return _timeline(pairs, "by_volume", None, config, departments)


def timeline_by_first_post(pairs: DataFrame, config: SiteConfig = DEFAULT,
                           departments: DataFrame | None = None) -> DataFrame:
    """Dated post-department rows, departments placed by their earliest post."""
    return _timeline(pairs, "by_first", "first_post", config, departments)


def timeline_by_last_post(pairs: DataFrame, config: SiteConfig = DEFAULT,
                          departments: DataFrame | None = None) -> DataFrame:
    """Dated post-department rows, departments placed by their latest post."""
    return _timeline(pairs, "by_last", "last_post", config, departments)


# ---- weekly and monthly series -------------------------------------------------

def weekly_posts(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Dated posts per week; empty weeks null."""
    return _period_counts(posts, posts, "week", config)


def monthly_posts(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Dated posts per month; empty months null."""
    return _period_counts(posts, posts, "month", config)


def weekly_focus_vs_other(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Weekly pairs of the focus department against all other non-null departments."""
    rows = _dated(pairs).where(F.col("department").isNotNull()).select(
        period_of("week", F.col(T), config).alias("week"),
        (F.col("department") == F.lit(config.focus)).alias("is_focus"),
    )
    counts = count_by(rows, ["week", "is_focus"])
    flags = posts.sparkSession.createDataFrame([(True,), (False,)], "is_focus boolean")
    return fill_panel(counts, flags, calendar_column(posts, "week", T, config), "week", ["is_focus"], config.empty_as_zero)


def monthly_focus_share(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Per calendar month: focus pairs, all pairs with a department, and the focus share.

    One aggregation of the pairs to months (map-side partial counts), then
    the calendar fill.  Months without pairs are null in all three columns;
    a month with pairs but none of the focus has ``n_focus`` null and share 0.
    """
    rows = _dated(pairs).where(F.col("department").isNotNull()).select(
        period_of("month", F.col(T), config).alias("month"),
        (F.col("department") == F.lit(config.focus)).alias("_is_focus"),
    )
    counts = rows.groupBy("month").agg(
        F.count_if(F.col("_is_focus")).alias("_focus"), F.count(F.lit(1)).alias("n_all")
    ).select(
        "month",
        F.nullif(F.col("_focus"), F.lit(0)).cast("long").alias("n_focus"),
        F.col("n_all").cast("long").alias("n_all"),
        (F.col("_focus") / F.col("n_all")).alias("focus_share"),
    )
    return fill_series(counts, calendar(posts, "month", "month", T, config), "month", config.empty_as_zero)


def _focus_pairs(pairs: DataFrame, config: SiteConfig) -> DataFrame:
    return pairs.where(F.col("department") == F.lit(config.focus))


def weekly_focus(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Focus department pairs per week over the calendar of all posts."""
    return _period_counts(_focus_pairs(pairs, config), posts, "week", config)


def monthly_focus(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Focus department pairs per month over the calendar of all posts."""
    return _period_counts(_focus_pairs(pairs, config), posts, "month", config)


def department_panel(pairs: DataFrame, posts: DataFrame, unit: str,
                     config: SiteConfig = DEFAULT) -> DataFrame:
    """Pairs per period for every non-null department, filled over the calendar.

    The pairs are counted to (period, department) first; the grid is the
    distinct departments of that small table times the calendar, so its
    size is periods x departments whatever the number of posts.
    """
    rows = _dated(pairs).where(F.col("department").isNotNull()).select(
        period_of(unit, F.col(T), config).alias(unit), "department"
    )
    counts = count_by(rows, [unit, "department"])
    keys = counts.select("department").distinct()
    return fill_panel(counts, keys, calendar_column(posts, unit, T, config), unit, ["department"], config.empty_as_zero)


def monthly_department_panel(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Monthly pairs for every non-null department, filled over the calendar."""
    return department_panel(pairs, posts, "month", config)


def weekly_department_panel(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Weekly pairs for every non-null department, filled over the calendar."""
    return department_panel(pairs, posts, "week", config)


def department_year_on_year(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Each department's pairs over twelve months, beside the twelve months before.

    The panel has every month of the calendar, empty ones as 0, so rows and
    months agree and windows over rows of this small table are windows of time.
    The first eleven months have no full year and stay null.
    """
    panel = department_panel(pairs, posts, "month", replace(config, empty_as_zero=True))
    months = Window.partitionBy("department").orderBy("month")
    year = F.when(F.row_number().over(months) >= 12, F.sum("n").over(months.rowsBetween(-11, 0)))
    yearly = panel.withColumn("n_year", year).withColumn("n_year_before", F.lag("n_year", 12).over(months))
    return yearly.withColumn("ratio", F.try_divide(F.col("n_year").cast("double"), F.col("n_year_before").cast("double")))


def publishing_shifts(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """The month in which each department's monthly pairs changed their level most.

    Every month but the first may split the series in two; the best split
    leaves the least squared deviation from the two means.  Running sums over
    the panel, one row per department and month, give the means of all splits.
    Ties go to the earliest month; a level series has no split.
    """
    panel = department_panel(pairs, posts, "month", replace(config, empty_as_zero=True))
    whole, so_far = Window.partitionBy("department"), Window.partitionBy("department").orderBy("month")
    sums = panel.select(
        "department", "month", F.count(F.lit(1)).over(whole).alias("months"), F.sum("n").over(whole).alias("total"),
        F.sum(F.col("n") * F.col("n")).over(whole).alias("squares"),
        (F.row_number().over(so_far) - 1).alias("k"), (F.sum("n").over(so_far) - F.col("n")).alias("earlier"))
    means = sums.withColumns({
        "mean_before": F.try_divide(F.col("earlier").cast("double"), F.col("k").cast("double")),
        "mean_after": (F.col("total") - F.col("earlier")) / (F.col("months") - F.col("k"))})
    gain = F.col("k") * (F.col("months") - F.col("k")) * F.pow(F.col("mean_before") - F.col("mean_after"), F.lit(2)) / F.col("months")
    gains = means.withColumn("gain", gain).withColumn("best", F.max("gain").over(whole))
    deviation = (F.col("months") * F.col("squares") - F.col("total") * F.col("total")) / F.col("months")
    split = F.struct(F.col("month").alias("shift_month"), "mean_before", "mean_after", F.try_divide("gain", deviation).alias("explained"))
    chosen = F.min(F.when((F.col("best") > 0) & (F.col("gain") >= (1 - 1e-9) * F.col("best")), split))
    return gains.groupBy("department").agg(chosen.alias("s")).select("department", "s.*")


def monthly_count_vintages(found: DataFrame, crawled_until: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """How each month's number of posts grew as crawls found late posts: month, as_of, n, share of the last count.

    ``found`` has post_datetime and found_at of every post, ``crawled_until``
    one row with the time of the last crawl.  Posts found before their own
    month count from that month on; those without a find time from the last.
    """
    last = F.greatest(F.lit(found.agg(F.max(T)).scalar()), F.lit(crawled_until.scalar()))
    end = floor_month(last)
    month = floor_month(F.col(T))
    counts = _dated(found).select(month.alias("month"), F.greatest(month, F.coalesce(floor_month(F.col("found_at")), end)).alias("as_of"))
    counts = count_by(counts, ["month", "as_of"], "_found")
    grid = calendar(found, "month", "month", T, config).withColumn("as_of", F.explode(F.sequence("month", end, F.expr("INTERVAL 1 MONTH"))))
    order = Window.partitionBy("month").orderBy("as_of")
    grown = grid.join(counts, ["month", "as_of"], "left").withColumn("n", F.coalesce(F.sum("_found").over(order), F.lit(0)))
    final = F.max("n").over(Window.partitionBy("month"))
    return grown.select("month", "as_of", "n", F.try_divide(F.col("n").cast("double"), final.cast("double")).alias("share"))


def monthly_activity(posts: DataFrame, pairs: DataFrame, focused: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """The three reports of posts per active blog, department and focus blog side by side, by month."""
    focus = posts_per_active_focus_blog(focused, posts, config).withColumnsRenamed({
        "n_posts": "n_focus_posts", "n_blogs": "n_focus_blogs", "n_posts_per_active_blog": "n_posts_per_active_focus_blog"})
    departments = posts_per_active_department(pairs, posts, config).withColumnRenamed("n_posts", "n_department_posts")
    return posts_per_active_blog(posts, config).join(departments, "month", "left").join(focus, "month", "left")


def monthly_top_blogs(linked: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT,
                      membership: str = "any") -> DataFrame:
    """Monthly posts of the all-time top-n blogs (ties kept), filled over the calendar.

    A blog is a (blog_url, blog_name, is_focus) group; is_focus is true when
    any of its departments is the focus (``membership="sole"``: when the focus
    is its only department).  Monthly counts are aggregated once; totals,
    the ranking and the panel all come from that small table.
    """
    rows = _dated(linked).select(
        period_of("month", F.col(T), config).alias("month"),
        "blog_url", "blog_name",
        is_focus_blog("blog_departments", config.focus, membership).alias("is_focus"),
    )
    keys = ["blog_url", "blog_name", "is_focus"]
    monthly = count_by(rows, ["month", *keys])
    totals = monthly.groupBy(*keys).agg(F.sum("n").alias("total"))
    top = top_n_with_ties(totals, "total", config.top_n).select(*keys)
    return fill_panel(monthly, top, calendar_column(posts, "month", T, config), "month", keys, config.empty_as_zero)


def _top_departments(monthly: DataFrame, config: SiteConfig) -> DataFrame:
    """Top-n departments by all-time rows (null a group, ties kept), minus the
    focus and null, plus the focus always; with ``is_focus``."""
    totals = monthly.groupBy("department").agg(F.sum("n").alias("total"))
    top = top_n_with_ties(totals, "total", config.top_n).select("department")
    top = top.where(F.col("department").isNotNull() & (F.col("department") != F.lit(config.focus)))
    focus = monthly.sparkSession.createDataFrame([(config.focus,)], "department string")
    return top.unionByName(focus).withColumn("is_focus", F.col("department") == F.lit(config.focus))


def _monthly_department_counts(pairs: DataFrame, config: SiteConfig) -> DataFrame:
    rows = _dated(pairs).select(period_of("month", F.col(T), config).alias("month"), "department")
    return count_by(rows, ["month", "department"])


def monthly_top_departments(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Monthly pairs of the top-n departments plus the focus, filled over the calendar."""
    monthly = _monthly_department_counts(pairs, config)
    selected = _top_departments(monthly, config)
    panel = fill_panel(monthly, selected.select("department"),
                       calendar_column(posts, "month", T, config), "month", ["department"], config.empty_as_zero)
    return panel.select("month", "department",
                        (F.col("department") == F.lit(config.focus)).alias("is_focus"), "n")


def annual_current_departments(posts: DataFrame, catalog: DataFrame, changes: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Yearly posts of each department under its present name, with those that only its former names carried.

    Renaming and merging happen in the catalogue, before it meets the posts, so
    every post counts once per present name and is neither copied nor deduplicated again.
    """
    departments = broadcast_if_small(present_departments(catalog, present_names(changes)), config.broadcast_rows)
    named = _dated(posts).select("blog_url", floor_year(F.col(T)).alias("year")).join(departments, "blog_url")
    return named.groupBy("year", "department").agg(F.count(F.lit(1)).alias("n"), F.count_if("former").alias("n_former"))


def annual_top_departments(pairs: DataFrame, config: SiteConfig = DEFAULT,
                           departments: DataFrame | None = None) -> DataFrame:
    """Yearly pairs of the same departments, up to ``last_year``; empty years absent."""
    monthly = _monthly_department_counts(pairs, config)
    selected = _top_departments(monthly, config)
    yearly = (
        monthly.where(F.year("month") <= F.lit(config.last_year))
        .groupBy(period_of("year", F.col("month"), config).alias("year"), "department")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    # The focus is added even when no catalogue entry has it: one row more than the bound.
    chosen = broadcast_if_bounded(selected, departments, config.broadcast_rows - 1)
    return yearly.join(chosen, "department", "inner").select("year", "department", "is_focus", "n")


# ---- activity ---------------------------------------------------------------------

def _activity(rows: DataFrame, posts: DataFrame, key: str, n_events: str, n_keys: str,
              config: SiteConfig, unit: str = "month") -> DataFrame:
    dated = _dated(rows).select(period_of(unit, F.col(T), config).alias(unit), key)
    stats = activity(dated, unit, key, n_events, n_keys)
    return fill_series(stats, calendar(posts, unit, unit, T, config), unit, config.empty_as_zero)


def monthly_active_departments(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct departments (null one of them) with a dated pair, per month."""
    out = _activity(pairs, posts, "department", "_events", "n", config)
    return out.select("month", "n")


def monthly_active_blogs(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct blog URLs (null one of them) with a dated post, per month."""
    return _activity(posts, posts, "blog_url", "_events", "n", config).select("month", "n")


def weekly_active_departments(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct departments (null one of them) with a dated pair, per week."""
    return _activity(pairs, posts, "department", "_events", "n", config, "week").select("week", "n")


def weekly_active_blogs(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct blog URLs (null one of them) with a dated post, per week."""
    return _activity(posts, posts, "blog_url", "_events", "n", config, "week").select("week", "n")


def _with_ratio(df: DataFrame, n_events: str, n_keys: str, ratio: str) -> DataFrame:
    return df.withColumn(ratio, F.try_divide(F.col(n_events).cast("double"), F.col(n_keys).cast("double")))


def posts_per_active_department(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Monthly pairs, active departments and pairs per active department."""
    out = _activity(pairs, posts, "department", "n_posts", "n_departments", config)
    return _with_ratio(out, "n_posts", "n_departments", "n_posts_per_active_department")


def posts_per_active_blog(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Monthly posts, active blogs and posts per active blog."""
    out = _activity(posts, posts, "blog_url", "n_posts", "n_blogs", config)
    return _with_ratio(out, "n_posts", "n_blogs", "n_posts_per_active_blog")


def monthly_active_focus_blogs(focused: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Focus blogs with a dated post, per month, over the calendar of all posts."""
    return _activity(focused, posts, "blog_url", "_events", "n", config).select("month", "n")


def posts_per_active_focus_blog(focused: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Monthly focus-blog post rows, active focus blogs and their ratio."""
    out = _activity(focused, posts, "blog_url", "n_posts", "n_blogs", config)
    return _with_ratio(out, "n_posts", "n_blogs", "n_posts_per_active_blog")


def department_axis_orders(pairs: DataFrame, departments: DataFrame | None = None) -> DataFrame:
    """The four department orders used by the timelines."""
    return department_orders(pairs, bound=departments)



# ---- trends ---------------------------------------------------------------------------

def weekly_posts_trend(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """LOESS trend of weekly posts, as the series 'all'."""
    from pubtrends.operators.trend import loess_trend

    weekly = weekly_posts(posts, config).select(F.lit("all").alias("series"), F.col("week").alias("period"), "n")
    return loess_trend(weekly, config.loess_span)


def weekly_focus_vs_other_trend(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """LOESS trends of weekly focus ('focus') and other ('other') pairs, fitted apart."""
    from pubtrends.operators.trend import loess_trend

    weekly = weekly_focus_vs_other(pairs, posts, config).select(
        F.when(F.col("is_focus"), "focus").otherwise("other").alias("series"),
        F.col("week").alias("period"), "n",
    )
    return loess_trend(weekly, config.loess_span)


def weekly_focus_trend(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """LOESS trend of weekly focus pairs, as the series 'focus'."""
    from pubtrends.operators.trend import loess_trend

    weekly = weekly_focus(pairs, posts, config).select(
        F.lit("focus").alias("series"), F.col("week").alias("period"), "n"
    )
    return loess_trend(weekly, config.loess_span)


# ---- further reports ---------------------------------------------------------------

def blog_activity(posts: DataFrame, catalog: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Per blog URL of the cleaned posts (null a group): posts, dated posts, first
    and last post, months with a post, and whether the catalogue lists the blog.

    Aggregated in two steps, first per (blog, month), so a blog holding a large
    share of all posts is reduced map-side before it is shuffled.
    """
    per_month = posts.groupBy("blog_url", floor_month(F.col(T)).alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(T).alias("_first"), F.max(T).alias("_last")
    )
    per_blog = per_month.groupBy("blog_url").agg(
        F.sum("_n").cast("long").alias("n_posts"),
        F.sum(F.when(F.col("_month").isNotNull(), F.col("_n")).otherwise(0)).cast("long").alias("n_dated"),
        F.min("_first").alias("first_post"),
        F.max("_last").alias("last_post"),
        F.count("_month").cast("long").alias("active_months"),
    )
    listed = broadcast_if_small(
        catalog.select(F.col("blog_url").alias("_cat_url")).where(F.col("_cat_url").isNotNull()).distinct()
        .withColumn("_listed", F.lit(True)),
        config.broadcast_rows,
    )
    joined = per_blog.join(listed, per_blog["blog_url"] == listed["_cat_url"], "left")
    return joined.select("blog_url", "n_posts", "n_dated", "first_post", "last_post", "active_months",
                         F.coalesce(F.col("_listed"), F.lit(False)).alias("in_catalogue"))


def _turnover(rows: DataFrame, key: str, posts: DataFrame, config: SiteConfig) -> DataFrame:
    """Per calendar month: keys whose first dated row falls in it and keys whose last does.

    Rows are reduced to one (first, last) per non-null key with map-side
    partial aggregation, so a key holding a large share of the rows costs
    one partial result per task; the monthly counts come from that table.
    A month without any first or last is null in that measure.
    """
    spans = _dated(rows).where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(T).alias("_first"), F.max(T).alias("_last")
    )
    events = spans.select(F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), floor_month(F.col("_first")).alias("month")),
        F.struct(F.lit(False).alias("is_first"), floor_month(F.col("_last")).alias("month")),
    )).alias("_e")).select("_e.month", "_e.is_first")
    counts = events.groupBy("month").agg(
        F.nullif(F.count_if(F.col("is_first")), F.lit(0)).cast("long").alias("n_first"),
        F.nullif(F.count_if(~F.col("is_first")), F.lit(0)).cast("long").alias("n_last"),
    )
    return fill_series(counts, calendar(posts, "month", "month", T, config), "month", config.empty_as_zero)


def department_turnover(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Per month: departments whose first post falls in it (``n_first``) and
    departments whose latest post does (``n_last``), over the calendar."""
    return _turnover(pairs, "department", posts, config)


def blog_turnover(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Per month: blog URLs whose first post falls in it (``n_first``) and blog
    URLs whose latest post does (``n_last``), over the calendar."""
    return _turnover(posts, "blog_url", posts, config)


def posts_by_department_slug(pairs: DataFrame) -> DataFrame:
    """Post-department pairs per department slug (null a group)."""
    return count_by(pairs, ["department"])


def blogs_by_department_slug(catalog: DataFrame) -> DataFrame:
    """Catalogue rows per department slug (null a group); a shared blog counts for each."""
    from pubtrends.functions import last_path_segment

    slugs = catalog.select(F.explode("blog_departments").alias("_d")).select(
        last_path_segment("_d").alias("department")
    )
    return count_by(slugs, ["department"])


def monthly_posts_trend(posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """LOESS trend of monthly posts, as the series 'all'."""
    from pubtrends.operators.trend import loess_trend

    monthly = monthly_posts(posts, config).select(F.lit("all").alias("series"), F.col("month").alias("period"), "n")
    return loess_trend(monthly, config.loess_span)


# ---- building blocks of the reports, each over the real stages ----------------------

def top_blog_posts(linked: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Dated posts of the top-n blogs (ties kept), with the blog's focus flag."""
    rows = _dated(linked).select(
        "post_url", T, "blog_url", "blog_name",
        is_focus_blog("blog_departments", config.focus).alias("is_focus"),
    )
    from pubtrends.session import cut_lineage

    keys = ["blog_url", "blog_name", "is_focus"]
    # One row per blog group, stored once: the ranking and the size check read
    # it, so the posts are aggregated once and then filtered once.
    totals = cut_lineage(count_by(rows, keys))
    top = top_n_with_ties(totals, "n", config.top_n).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys]
    )
    top = broadcast_if_small(top, config.broadcast_rows)
    cond = [rows[k].eqNullSafe(top[f"_t_{k}"]) for k in keys]
    return rows.join(top, cond, "left_semi")


def top_department_posts(pairs: DataFrame, config: SiteConfig = DEFAULT,
                         departments: DataFrame | None = None) -> DataFrame:
    """Dated pairs of the selected departments (top-n with ties, plus the focus)."""
    rows = _dated(pairs)
    selected = _top_departments(_monthly_department_counts(pairs, config), config).select(
        F.col("department").alias("_s_department")
    )
    # The focus is added even when no catalogue entry has it: one row more than the bound.
    selected = broadcast_if_bounded(selected, departments, config.broadcast_rows - 1)
    return rows.join(selected, rows["department"] == selected["_s_department"], "left_semi")


def calendar_grid(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Every (month, department) pair of the calendar and the non-null departments."""
    keys = _dated(pairs).where(F.col("department").isNotNull()).select("department").distinct()
    return keys.select(F.explode(calendar_column(posts, "month", T, config)).alias("month"), "department")


def _group_seen(pairs: DataFrame, how: str, config: SiteConfig, departments: DataFrame | None) -> DataFrame:
    rows = _dated(pairs)
    agg = F.min(T) if how == "first" else F.max(T)
    name = f"{how}_post"
    per_dept = rows.groupBy(F.col("department").alias("_g_department")).agg(agg.alias(name))
    per_dept = broadcast_if_bounded(per_dept, departments, config.broadcast_rows)
    joined = rows.join(per_dept, rows["department"].eqNullSafe(per_dept["_g_department"]), "left")
    return joined.select("post_url", T, "department", name)


def group_first_seen(pairs: DataFrame, config: SiteConfig = DEFAULT,
                     departments: DataFrame | None = None) -> DataFrame:
    """Dated pairs with their department's earliest post (aggregated, joined back)."""
    return _group_seen(pairs, "first", config, departments)


def group_last_seen(pairs: DataFrame, config: SiteConfig = DEFAULT,
                    departments: DataFrame | None = None) -> DataFrame:
    """Dated pairs with their department's latest post (aggregated, joined back)."""
    return _group_seen(pairs, "last", config, departments)


def count_sorted(linked: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Posts per department label with its place when sorted by count, largest first.

    ``labels``, the catalogue's distinct labels, bounds the number of label
    counts; checking it avoids another pass over the posts.
    """
    from pubtrends.operators.ranking import SINGLE_TASK_ROWS, positions_by
    from pubtrends.operators.sizing import is_small

    counts = posts_by_department(linked)
    small = is_small(labels if labels is not None else counts, SINGLE_TASK_ROWS)
    order = [F.col("n").desc(), F.col("department_name").asc_nulls_first()]
    return positions_by(counts, {"position": order}, SINGLE_TASK_ROWS, small)


def union_series(pairs: DataFrame, posts: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """The monthly focus series stacked on the monthly series of all other departments."""
    focus = monthly_focus(pairs, posts, config).select("month", F.lit("focus").alias("series"), "n")
    others = pairs.where(F.col("department").isNotNull() & (F.col("department") != F.lit(config.focus)))
    other = _period_counts(others, posts, "month", config).select("month", F.lit("other").alias("series"), "n")
    return focus.unionByName(other)


def focus_flag(pairs: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Pairs labelled with whether the department is the focus (null department: null)."""
    return pairs.withColumn("is_focus", F.col("department") == F.lit(config.focus))


def year_cutoff(pairs: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Pairs dated in or before the last full year."""
    return pairs.where(F.year(T) <= F.lit(config.last_year))
