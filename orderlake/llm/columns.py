"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def run_hashes(tokens: Column, doublings: int) -> Column:
    """A 64-bit hash of every run of 2 ** ``doublings`` words; none if there are fewer words."""
    def doubled(step: int) -> Callable[[Column], Column]:
        return lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h) + 1), lambda a, b: F.xxhash64(a, b))

    runs = F.transform(tokens, lambda w: F.xxhash64(w))
    for k in range(doublings):
        runs = let(runs, doubled(1 << k))
    return F.slice(runs, 1, F.greatest(F.size(tokens) - (1 << doublings) + 1, F.lit(0)))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
