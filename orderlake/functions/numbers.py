"""Numeric expressions: lenient parsing, exact rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parsing width: 20 integer and 18 fractional digits, so rounding to four
# places happens on the value as written.
PARSE_TYPE = "decimal(38,18)"


def parse_decimal(col: Column | str) -> Column:
    """Exact decimal value of a text number; NULL when it does not parse.

    Accepts signs, a decimal point and exponents; thousands separators, NaN and
    infinities do not parse. A value whose written magnitude needs more than 20
    integer digits does not parse either; that includes a zero written with a
    large exponent, such as 0E40.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(PARSE_TYPE)


def round_money(col: Column, scale: int = 4) -> Column:
    """Round half to even at ``scale`` places."""
    return F.bround(col, scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when the divisor is 0 or missing."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def pct_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, dividing by previous with its sign.

    NULL when previous is NULL or 0.
    """
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(prev.isNotNull() & (prev != 0), (cur - prev) / prev * 100.0)
