"""Spark's lenient number and date parsing agrees with a plain Python parser on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_feed_date
from orderlake.functions.numbers import parse_decimal, round_money

# Values whose written magnitude needs more than 20 integer digits do not parse.
MAX_ADJUSTED_EXPONENT = 19


def python_number(text):
    try:
        value = Decimal(text.strip(" \t\n\r\x0b\x0c"))
    except InvalidOperation:
        return None
    if not value.is_finite() or value.adjusted() > MAX_ADJUSTED_EXPONENT or "_" in text:
        return None
    return value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)


def python_date(text):
    t = text.strip()
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        month, day, year = (int(g) for g in m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        year, month, day = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


numbers = st.text(alphabet="0123456789+-.eE ,x", max_size=8)
dates = st.one_of(
    st.builds(lambda m, d, y, pad: f"{pad}{m}/{d}/{y}{pad}", st.integers(0, 13), st.integers(0, 32),
              st.integers(1999, 2025), st.sampled_from(["", " ", "  "])),
    st.builds(lambda y, m, d: f"{y}-{m:02d}-{d:02d}", st.integers(1999, 2025), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789/- :", max_size=12),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=100, max_size=200))
def test_number_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(round_money(parse_decimal("t"))).collect()]
    assert got == [python_number(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=100, max_size=200))
def test_date_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_date(F.col("t"))).collect()]
    assert got == [python_date(t) for t in texts]
