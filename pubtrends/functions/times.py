"""Parsing post times and flooring them to calendar periods, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from pubtrends.config import DEFAULT, WEEKDAYS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The three accepted shapes of a raw datetime attribute, anchored at both ends.
ISO_WITH_OFFSET = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"
COMPACT = r"\A[0-9]{8}T[0-9]{6}\z"
DATE_ONLY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_post_time(raw) -> Column:
    """Parse a raw datetime attribute to a UTC timestamp.

    Accepts ``YYYY-MM-DDTHH:MM:SS`` with ``Z`` or a ``±HH:MM`` offset,
    compact ``YYYYMMDDTHHMMSS`` (taken as UTC) and a bare ``YYYY-MM-DD``
    (midnight UTC).  Anything else, including padded values and impossible
    dates, gives null.  The shape is checked first because Spark's lenient
    parser would accept some other forms (such as a bare year).
    """
    r = _col(raw)
    return (
        F.when(r.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(r, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
        .when(r.rlike(COMPACT), F.try_to_timestamp(r, F.lit("yyyyMMdd'T'HHmmss")))
        .when(r.rlike(DATE_ONLY), F.try_to_timestamp(r, F.lit("yyyy-MM-dd")))
    )


def url_date(url, host_suffix: str = DEFAULT.host_suffix) -> Column:
    """The ``YYYY/MM/DD`` right after ``<suffix>/`` as midnight UTC; null if absent or invalid."""
    suffix = host_suffix.replace(".", r"\.")
    pattern = rf"{suffix}/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})"
    found = F.nullif(F.regexp_extract(_col(url), pattern, 1), F.lit(""))
    return F.try_to_timestamp(found, F.lit("yyyy/MM/dd"))


def floor_week(t, week_start: str = DEFAULT.week_start) -> Column:
    """Start (00:00 UTC) of the week holding ``t``; weeks start on ``week_start``."""
    start = WEEKDAYS.index(week_start) + 1
    c = _col(t)
    back = F.pmod(F.dayofweek(c) - F.lit(start), F.lit(7))
    return F.date_sub(F.to_date(c), back).cast("timestamp")


def floor_month(t) -> Column:
    """First of the month, 00:00 UTC."""
    return F.date_trunc("month", _col(t))


def floor_year(t) -> Column:
    """1 January, 00:00 UTC."""
    return F.date_trunc("year", _col(t))
