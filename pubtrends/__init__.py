"""pubtrends: publishing-activity analytics for a network of blogs, on Spark.

The library turns stored crawl data (a directory of blogs, an archive index,
listing pages and raw post entries) into a cleaned post table, a blog
catalogue credited to departments, and trend reports: rankings, timelines,
gap-filled weekly and monthly series, annual totals, activity ratios and
LOESS trends.  Every step is a DataFrame-to-DataFrame function; only the
sinks in :mod:`pubtrends.sources` trigger Spark actions.
"""

from pubtrends.config import SiteConfig

__all__ = ["SiteConfig"]
