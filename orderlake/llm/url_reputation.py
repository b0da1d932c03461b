"""Filter pages by URL: a short list of rules first, the host's reputation for all others.

Pages that a rule decides are labelled outcomes. Their share of blocked pages
is counted per host and shrunk: a host's towards its registered domain's, the
domain's towards its suffix's, the suffix's towards that of all pages. Each
level has a beta prior whose weight follows from how much the groups of that
level differ beyond chance. A host is blocked once the lower bound of its
blocked share is above one half, so a few bad pages on a small host do not
block it, unless its neighbours are as bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.columns import read_table
from orderlake.session import materialize


class Rule(NamedTuple):
    """A verdict for all pages below ``prefix``: a host, its subdomains included, and the start of a path."""

    verdict: str
    prefix: str


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)
# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "org.uk")
MAX_BLOCKED_SHARE = 0.5
# Standard deviations between a host's mean and the bound: 95 % on one side.
BOUND_WIDTH = 1.645
# Weight of a prior when the groups of a level do not differ: as so many pages.
POOLED_WEIGHT = 1e6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty for NULL or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path, from its first slash up to ``?`` or ``#``; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (prefix, verdict); NULL if none does."""
    found = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        name, _, start = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_suffix(host: Column) -> Column:
    """The host's last label, or its last two if names are registered below them."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _prior_weight(groups: DataFrame) -> float:
    """How many pages the prior of a level counts for, by the method of moments.

    ``groups`` has pages ``n``, ``blocked`` ones and the expected share ``prior``.
    """
    labelled, rate, chance = F.col("n") > 0, F.col("blocked") / F.col("n"), F.col("prior") * (1 - F.col("prior"))
    # One row of sums, however many groups there are.
    sums = groups.where(labelled).agg(
        F.sum((rate - F.col("prior")) ** 2 - chance / F.col("n")).alias("excess"),
        F.sum(chance * (1 - 1 / F.col("n"))).alias("most"),
    ).first()
    if not sums.most or sums.excess <= 0:
        return POOLED_WEIGHT
    return min(POOLED_WEIGHT, max(1.0, sums.most / sums.excess - 1))


def _shrink(groups: DataFrame) -> DataFrame:
    """Add ``weight`` and the share ``mean`` that each group's own pages and its prior give."""
    weight = _prior_weight(groups)
    mean = (F.col("blocked") + weight * F.col("prior")) / (F.col("n") + F.lit(weight))
    return groups.withColumn("weight", F.lit(weight)).withColumn("mean", mean)


def host_reputations(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """(host, n, blocked, blocked_share, share_bound) for every host of ``outcomes`` (host, is_blocked).

    ``is_blocked`` is NULL for pages without a label; hosts that have none get
    their domain's share. Without any label at all the share is 0.
    """
    hosts = materialize(spark, outcomes.groupBy("host").agg(
        F.count("is_blocked").alias("n"), F.coalesce(F.sum(F.col("is_blocked").cast("long")), F.lit(0)).alias("blocked")
    ).select("host", "n", "blocked", registered_domain(F.col("host")).alias("domain"), host_suffix(F.col("host")).alias("suffix")), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    overall = total.blocked / total.n if total.n else 0.0

    counts = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    suffixes = _shrink(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(overall)))
    above = lambda level, key: level.select(key, F.col("mean").alias("prior"))
    domains = _shrink(hosts.groupBy("domain", "suffix").agg(*counts).join(above(suffixes, "suffix"), "suffix"))
    judged = _shrink(hosts.join(above(domains, "domain"), "domain"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("weight") + 1))
    return judged.select("host", "n", "blocked", F.col("mean").alias("blocked_share"), (F.col("mean") - BOUND_WIDTH * spread).alias("share_bound"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[Rule] = RULES, max_share: float = MAX_BLOCKED_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, share_bound) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides; else the page is blocked if the lower
    bound of its host's blocked share is above ``max_share``. Pages without a
    host form one group like any host. Repeated pages count, and come back, as
    often as they occur; an empty table gives an empty result.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = host_reputations(spark, judged.select("host", (F.col("_rule.verdict") == "block").alias("is_blocked")))
    by_host = F.when(F.col("share_bound") > max_share, "block").otherwise("allow")
    return judged.join(hosts.select("host", "share_bound"), "host", "left").select(
        "page_id", "host", "path", F.col("_rule.prefix").alias("rule"), F.coalesce("_rule.verdict", by_host).alias("verdict"), "share_bound"
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(spark, read_table(spark, location, "pages"))
