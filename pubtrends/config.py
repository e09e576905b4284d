"""Site constants and report parameters, kept in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    """Everything that is specific to one blog network or one report run.

    host_suffix       every blog lives on ``<slug><host_suffix>``
    focus             department slug compared against in the focus reports
    top_n             size of the top-n rankings (ties are always kept)
    last_year         last complete calendar year of the annual report
    week_start        first day of a calendar week
    bad_url_marker    substring that marks a malformed post URL
    directory_prefix  URL prefix of the stored live directory pages
    archive_prefix    URL prefix of the stored archive index pages
    loess_span        fraction of points in each local regression
    empty_as_zero     counts of empty periods in filled series and panels are 0, not null
    broadcast_rows    largest row count of a side that may be broadcast (its bytes are limited too)
    """

    host_suffix: str = ".blog.example.org"
    focus: str = "digital-delivery-office"
    top_n: int = 10
    last_year: int = 2017
    week_start: str = "Sunday"
    bad_url_marker: str = "201/06"
    directory_prefix: str = "https://www.blog.example.org/all-blogs/"
    archive_prefix: str = "https://web.archive.example.net/"
    loess_span: float = 0.2
    empty_as_zero: bool = False
    broadcast_rows: int = 2_000_000

    @property
    def host_suffix_regex(self) -> str:
        """The host suffix as a regular expression (dots escaped)."""
        return self.host_suffix.replace(".", r"\.")


DEFAULT = SiteConfig()

# Day names accepted for week_start, in the numbering of Spark's dayofweek (1 = Sunday).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
