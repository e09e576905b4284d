"""Keys read out of URLs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from pubtrends.config import DEFAULT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_group(c: Column, pattern: str) -> Column:
    """First match of group 1 of ``pattern``, null (not '') when there is none.

    Every pattern here has a non-empty group, so '' can only mean "no match";
    one regex pass instead of a test followed by an extraction.
    """
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def site_root(url, host_suffix: str = DEFAULT.host_suffix) -> Column:
    """The longest prefix of ``url`` ending in the host suffix; null if absent."""
    suffix = host_suffix.replace(".", r"\.")
    return _first_group(_col(url), rf"(?s)^(.*{suffix})")


def site_slug(url) -> Column:
    """The first run of ASCII letters, digits and hyphens right after a '/'."""
    return _first_group(_col(url), r"/([-a-zA-Z0-9]+)")


def unwrap_archive_url(href, host_suffix: str = DEFAULT.host_suffix) -> Column:
    """The ``https://<host><suffix>`` embedded after a '/' in an archive link."""
    suffix = host_suffix.replace(".", r"\.")
    return _first_group(_col(href), rf"/(https://[-a-zA-Z0-9.]*{suffix})")
