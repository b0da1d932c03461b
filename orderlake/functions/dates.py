"""Date expressions for the feed's text dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import unicode_trim

# Accepted date layouts: a Spark datetime pattern with the regular expression
# that the whole trimmed text must match. Month-first with one- or two-digit
# month and day, then ISO.
FEED_DATE_FORMATS: Sequence[tuple[str, str]] = (
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
)


def parse_feed_date(col: Column | str, formats: Sequence[tuple[str, str]] = FEED_DATE_FORMATS) -> Column:
    """Calendar date of a feed date text, trimmed first; NULL when no layout fits.

    Impossible dates such as 2/30/2021 and any trailing time of day give NULL.
    """
    c = unicode_trim(col)
    parsed = [F.when(c.rlike(pattern), F.try_to_date(c, fmt)) for fmt, pattern in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]
