"""Display labels for dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(col: Column) -> Column:
    """'$1,234.50'; a negative amount prints as '$-1.00'. Rounded half up first."""
    rounded = F.round(col.cast("decimal(38,4)"), 2)
    return F.concat(F.lit("$"), F.format_number(rounded, 2))


def count_label(col: Column) -> Column:
    """'1,234' for a whole count."""
    return F.format_number(col.cast("bigint"), 0)


def percent_label(col: Column) -> Column:
    """'12.3%' with one decimal and no thousands separator; NULL stays NULL."""
    rounded = F.round(col.cast("decimal(38,6)"), 1)
    return F.when(col.isNotNull(), F.concat(F.format_string("%.1f", rounded.cast("double")), F.lit("%")))
