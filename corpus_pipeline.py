"""Turn a raw corpus into packed training sequences, stage by stage.

Each stage takes (spark, docs, location) and gives the documents that the next
one works on. All but the last keep the columns of ``docs``. ``location`` is the
data folder, from which the first stage reads quality labels.

Columns of ``docs`` pass through whatever they are called. A NULL text counts as
empty and passes until packing, where it has the end token alone. Of rows that
were delivered twice one goes on. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import exact_repeats, mixing, near_duplicates, packing, quality_rules, tokens
from orderlake.llm.columns import read_table
from orderlake.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = read_table(spark, location, "labels").where(~quality_rules.held_out(F.col("doc_id")))
    return docs.where(quality_rules.quality_score(F.col("text"), quality_rules.train(docs, labels)) >= quality_rules.THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each near-duplicate class, and one row of a text that was delivered twice."""
    return near_duplicates.keep_one_of_each_class(spark, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere out of the texts, but for one copy of each."""
    return exact_repeats.remove_repeats(spark, docs, keep_first=True)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat and drop documents so that sources have their target shares."""
    return mixing.mix_documents(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pack the documents into windows of tokens, with the token ids themselves."""
    return packing.pack_documents(spark, docs, tokens.tokenizer_file(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Run all stages over the documents of a data folder; each result is written and read again."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, location), name.replace(" ", "_"))
    return docs
