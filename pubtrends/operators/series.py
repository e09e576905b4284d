"""Calendars, gap-filled series and panels, and activity counts.

A calendar runs from the period of the first dated post to the period of
the last, always over *all* posts, even for a filtered series.  Its bounds
are scalar subqueries (one value each), so building a calendar or a panel
never joins against a one-row table and never pulls data to the driver.
Empty periods are null, unless zero is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from pubtrends.config import DEFAULT, SiteConfig
from pubtrends.functions import floor_month, floor_week, floor_year

STEPS = {"week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH", "year": "INTERVAL 1 YEAR"}


def period_of(unit: str, t, config: SiteConfig = DEFAULT) -> Column:
    """Floor a timestamp to the start of its week, month or year (UTC)."""
    if unit == "week":
        return floor_week(t, config.week_start)
    if unit == "month":
        return floor_month(t)
    if unit == "year":
        return floor_year(t)
    raise ValueError(f"unknown period unit: {unit}")


def date_range(posts: DataFrame, time: str = "post_datetime") -> DataFrame:
    """One row: earliest and latest non-null time (both null when there are none)."""
    return posts.agg(F.min(time).alias("first_post"), F.max(time).alias("last_post"))


def calendar_column(posts: DataFrame, unit: str, time: str = "post_datetime",
                    config: SiteConfig = DEFAULT) -> Column:
    """An array column holding every period from the first to the last post.

    Flooring is monotonic, so the floor of the minimum is the minimum of the
    floors.  Both bounds come from one scalar subquery over ``posts``, which
    Spark evaluates once and reuses for both references.
    """
    bounds = posts.agg(F.min(time).alias("lo"), F.max(time).alias("hi")).select(
        F.struct(period_of(unit, F.col("lo"), config).alias("lo"),
                 period_of(unit, F.col("hi"), config).alias("hi")).alias("b")
    ).scalar()
    return F.sequence(bounds.getField("lo"), bounds.getField("hi"), F.expr(STEPS[unit]))


def calendar(posts: DataFrame, unit: str, name: str, time: str = "post_datetime",
             config: SiteConfig = DEFAULT) -> DataFrame:
    """The calendar as rows ``(name)``; no rows when no post has a time."""
    seed = posts.sparkSession.range(1)
    return seed.select(F.explode(calendar_column(posts, unit, time, config)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key combination, null a group of its own (partial aggregation first)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _with_zeros(df: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts are 0 where they are null; a ratio of nothing to nothing stays null."""
    whole = [f.name for f in counts.schema if f.name not in keys and f.dataType.typeName() in ("long", "integer")]
    return df.fillna(0, whole) if whole else df


def fill_series(counts: DataFrame, spine: DataFrame, period: str, zero: bool = False) -> DataFrame:
    """Every spine period with its measures; where the period has no row they are null, or with ``zero`` counts are 0."""
    filled = spine.join(counts, period, "left")
    return _with_zeros(filled, counts, [period]) if zero else filled


def fill_panel(counts: DataFrame, keys: DataFrame, calendar_col: Column, period: str,
               key_cols: Sequence[str], zero: bool = False) -> DataFrame:
    """Every (period, key) of the grid with its measures; where there is no row they are null, or with ``zero`` counts are 0.

    The grid is built by exploding the calendar once per key row, so its size
    is periods x keys, and ``counts`` is already aggregated to that grain.
    Null keys match null keys.
    """
    grid = keys.select(*key_cols, F.explode(calendar_col).alias(period))
    measures = [c for c in counts.columns if c != period and c not in key_cols]
    # Fresh names on the counts side: the keys usually derive from the counts.
    right = counts.select(*[F.col(c).alias(f"_r_{c}") for c in counts.columns])
    cond = [grid[period] == right[f"_r_{period}"]] + [
        grid[k].eqNullSafe(right[f"_r_{k}"]) for k in key_cols
    ]
    filled = grid.join(right, cond, "left").select(
        period, *key_cols, *[F.col(f"_r_{m}").alias(m) for m in measures]
    )
    return _with_zeros(filled, counts, [period, *key_cols]) if zero else filled


def activity(df: DataFrame, period: str, key: str, n_events: str, n_keys: str) -> DataFrame:
    """Events and distinct active keys per period; a null key counts as one key.

    Two aggregations: first to (period, key), which also absorbs a hot key
    in the map-side partial aggregate, then to the period.
    """
    per_key = df.groupBy(period, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(period).agg(
        F.sum("_n").cast("long").alias(n_events), F.count(F.lit(1)).cast("long").alias(n_keys)
    )
