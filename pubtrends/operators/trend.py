"""LOESS trend of period series (local quadratic regression, tricube weights).

Input rows are ``(series, period, n)`` over a calendar, with null ``n`` for
empty periods.  Per series the points are the periods with a value: ``x`` is
the period start in days, ``y`` is ``n``; with ``N`` points, ``q = floor(span*N)``.
At every calendar period ``x0`` from the series' first to last point:

* ``h`` is the q-th smallest distance ``|x - x0|``;
* a point's weight is ``(1 - (d/h)^3)^3`` when ``d < h``, else 0;
* the trend is the value at ``x0`` of the weighted least-squares quadratic,
  null with fewer than three positively weighted points or a singular fit.

How it runs in Spark: the q nearest points of ``x0`` are consecutive in
``x`` order, so they lie among the 2q points around ``x0``'s insertion index.
Each evaluation point is expanded to those candidate indices and equi-joined
to the points, so the work is periods x 2q rows rather than all pairs.  The
fit is centred at ``x0`` and scaled by ``h`` (``u = (x - x0) / h``), which keeps
the normal equations well conditioned; the intercept is the trend.  The
3 x 3 system is solved by Cramer's rule in column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

SINGULAR = 1e-13


def _days(c):
    return F.unix_micros(c).cast("double") / F.lit(86_400_000_000.0)


def loess_trend(series: DataFrame, span: float = 0.2, key: str = "series", period: str = "period",
                value: str = "n") -> DataFrame:
    """Trend per series at every calendar period between its first and last point.

    Returns ``(series, i, period, trend)``; ``i`` is the 0-based position of
    the period in the series' calendar counted from its first point.
    """
    from pubtrends.session import cut_lineage

    # The series (periods x series rows) is read three times below; storing it
    # once in the checkpoint folder keeps the posts behind it from being
    # aggregated three times.
    cal = cut_lineage(series.select(F.col(key).alias("series"), F.col(period).alias("period"),
                                    F.col(value).cast("double").alias("y")))
    pts = cal.where(F.col("y").isNotNull())
    by_series = Window.partitionBy("series").orderBy("period")
    pts = pts.select("series", "period", "y", _days(F.col("period")).alias("x"),
                     (F.row_number().over(by_series) - 1).alias("j"))
    stats = pts.groupBy("series").agg(
        F.min("period").alias("first"), F.max("period").alias("last"), F.count(F.lit(1)).alias("N")
    ).withColumn("q", F.floor(F.lit(span) * F.col("N")).cast("long"))

    grid = cal.join(stats, "series").where(F.col("period").between(F.col("first"), F.col("last")))
    before = by_series.rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.select(
        "series", "period", "q", "N",
        (F.row_number().over(by_series) - 1).cast("long").alias("i"),
        F.coalesce(F.sum(F.when(F.col("y").isNotNull(), 1).otherwise(0)).over(before), F.lit(0)).alias("p"),
        _days(F.col("period")).alias("x0"),
    )
    lo = F.greatest(F.col("p") - F.col("q"), F.lit(0))
    hi = F.least(F.col("p") + F.col("q") - 1, F.col("N") - 1)
    cand = grid.where(F.col("q") >= 1).select(
        "series", "period", "i", "q", "x0", F.explode(F.sequence(lo, hi)).alias("j")
    )
    near = cand.join(pts.select("series", "j", "x", "y"), ["series", "j"])
    near = near.withColumn("d", F.abs(F.col("x") - F.col("x0")))
    per_point = Window.partitionBy("series", "period")
    ranked = near.withColumn("_r", F.row_number().over(per_point.orderBy("d", "j")))
    near = ranked.withColumn("h", F.max(F.when(F.col("_r") == F.col("q"), F.col("d"))).over(per_point))
    w = F.when(F.col("d") < F.col("h"), F.pow(1 - F.pow(F.col("d") / F.nullif("h", F.lit(0)), 3), 3)).otherwise(0.0)
    u = (F.col("x") - F.col("x0")) / F.nullif("h", F.lit(0))
    near = near.select("series", "period", "i", "y", w.alias("w"), u.alias("u"))
    moments = near.groupBy("series", "period", "i").agg(
        *[F.sum(F.col("w") * F.pow(F.col("u"), k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.pow(F.col("u"), k) * F.col("y")).alias(f"t{k}") for k in range(3)],
        F.sum(F.when(F.col("w") > 0, 1).otherwise(0)).alias("npos"),
    )
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    ok = (F.col("npos") >= 3) & (F.abs(det) > F.lit(SINGULAR) * F.pow(s0, 3))
    fitted = moments.select("series", "period", F.when(ok, det0 / det).alias("trend"))
    out = grid.select("series", "i", "period").join(fitted, ["series", "period"], "left")
    return out.select("series", F.col("i").cast("long").alias("i"), "period", "trend")
