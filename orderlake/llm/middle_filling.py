"""Rearrange texts so that a model learns to fill in their middle.

A text is cut twice between units, which are runs of letters or single other
characters. One counted pattern per row captures prefix, middle and suffix in
a single match: its quantifiers say how many units each part holds, and they
are possessive, so that the match neither backtracks nor recurses however
long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.columns import read_table

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = "1:"


def _number(digest: Column, place: int) -> Column:
    """The ``place``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    seed: str = SEED,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: texts left as they are, which
    are empty, hold a marker themselves or fall into ``plain_percent``. Cuts and
    form follow from ``seed`` and the id alone. A NULL text counts as empty; rows
    with a NULL id all draw alike.
    """
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest")).withColumn(
        "n", F.regexp_count("text", F.lit(UNIT)).cast("long")
    )
    first, second = (_number(F.col("digest"), place) % (F.col("n") + 1) for place in (0, 1))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (_number(F.col("digest"), 2) % 100 >= 100 - plain_percent)
    drawn = counted.select(
        "doc_id", "text", "n", F.least(first, second).alias("a"), F.greatest(first, second).alias("b"),
        F.when(plain, "plain").when(_number(F.col("digest"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
    )
    units = lambda count: F.concat(F.lit(f"((?:{UNIT}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), units(F.col("a")), units(F.col("b") - F.col("a")), F.lit(r"(.*)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    arranged = drawn.select("doc_id", "n", "form", output.alias("output"))
    after_prefix = F.when(F.col("form") == "psm", SUFFIX).otherwise(MIDDLE)
    return arranged.select(
        "doc_id", "n", "form",
        _unless_plain(F.length(_between(F.col("output"), F.lit(PREFIX), after_prefix))).alias("prefix_chars"),
        _unless_plain(F.length(F.substring_index("output", MIDDLE, -1))).alias("middle_chars"),
        "output",
    )


def _unless_plain(value: Column) -> Column:
    return F.when(F.col("form") != "plain", value.cast("long"))


def _between(output: Column, left: Column, right: Column) -> Column:
    """What stands between two markers, each of which occurs once."""
    return F.split_part(F.split_part(output, left, F.lit(2)), right, F.lit(1))


def restore_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    after_suffix = F.when(form == "psm", MIDDLE).otherwise(PREFIX)
    after_prefix = F.when(form == "psm", SUFFIX).otherwise(MIDDLE)
    parts = [_between(output, F.lit(PREFIX), after_prefix), F.substring_index(output, MIDDLE, -1), _between(output, F.lit(SUFFIX), after_suffix)]
    return F.when(form == "plain", output).otherwise(F.concat(*parts))


def middle_filling_documents(spark: SparkSession, location: str) -> DataFrame:
    """Rearrange every document of a corpus; digests show the output and that it gives the text back."""
    made = fill_in_middle(read_table(spark, location, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
