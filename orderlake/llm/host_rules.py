"""Quality rules that judge a document by itself and by its host.

Base rules fail single documents. Failures are then counted per host, each
host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, and hosts whose shrunk rate is too high lose
their other documents too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.columns import let, read_table, run_hashes, words
from orderlake.session import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5
# Weight of the prior when all hosts fail alike: as so many documents.
POOLED_WEIGHT = 1e6


def _covered(hashes: Column) -> Column:
    """Words inside runs whose hash occurs twice or more."""
    def repeats(s: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(s, i)["h"], F.lit(False))
        return F.filter(s, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))

    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.transform(let(by_hash, repeats), lambda x: x["i"]))
    gaps = let(starts, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p) + 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def document_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts that the base rules need, and whether a document fails them.

    A NULL text has no words, lines or symbols, and fails as too short.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", F.col(host).alias("host"), "text", words(F.col("text")).alias("_words")).select(
        "doc_id",
        "host",
        F.size(tokens).cast("long").alias("n_words"),
        F.aggregate(tokens, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        let(
            run_hashes(tokens, doublings=3),
            lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0),
        ).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by a beta prior.

    The prior's mean is the rate of all documents; its weight follows from how
    much the hosts' rates vary beyond chance (method of moments). NULL is a
    host like any other.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    # A single row of sums, however many hosts there are.
    sums = hosts.agg(
        F.sum("n").alias("n"), F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("hosts"),
        F.sum(rate).alias("rates"), F.sum(rate * rate).alias("squares"), F.sum(1 / F.col("n")).alias("noise"),
    ).first()
    mean = sums.failures / sums.n if sums.n else 0.0
    weight = POOLED_WEIGHT
    if sums.hosts and sums.hosts > 1:
        spread = sums.squares / sums.hosts - 2 * mean * sums.rates / sums.hosts + mean * mean
        chance = mean * (1 - mean) * sums.noise / sums.hosts
        if spread > chance:
            weight = min(POOLED_WEIGHT, max(1.0, mean * (1 - mean) / (spread - chance) - 1))
    shrunk = (F.col("failures") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.withColumn("host_failure_rate", shrunk)


def apply_host_rules(spark: SparkSession, docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every document with its counts, ``base_failed`` and the final verdict ``kept``.

    A document is kept if it passes the base rules and its host's shrunk
    failure rate is at most ``max_rate``. An empty table gives an empty result.
    """
    judged = materialize(spark, document_counts(docs, host), "document_counts")
    rates = host_rates(judged).select(F.col("host").alias("_host"), "host_failure_rate")
    return judged.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").select(
        *judged.columns, "host_failure_rate", (~F.col("base_failed") & (F.col("host_failure_rate") <= max_rate)).alias("kept")
    )


def host_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Judge every document of a corpus by the base rules and its source's record."""
    return apply_host_rules(spark, read_table(spark, location, "documents"))
