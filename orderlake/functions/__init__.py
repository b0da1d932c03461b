"""Column expressions shared by the operators: text, numbers, dates, labels."""

from orderlake.functions.dates import parse_feed_date
from orderlake.functions.numbers import parse_decimal, pct_change, ratio, round_money
from orderlake.functions.text import null_if_token, unicode_trim

__all__ = [
    "null_if_token",
    "parse_decimal",
    "parse_feed_date",
    "pct_change",
    "ratio",
    "round_money",
    "unicode_trim",
]
