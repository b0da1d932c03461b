"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import materialize


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Move edges (u, v), u > v, to the least neighbour of one of their ends.

    With ``larger_only`` each node hands its larger neighbours to its least
    one, else its smaller neighbours. Both keep what is connected connected.
    """
    if larger_only:
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        moved = edges.join(least, edges.v == least.n).select("u", F.least("m", "v").alias("v"))
    else:
        least = edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        moved = edges.join(least, edges.u == least.n).select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
    return moved.where("u > v").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its least node.

    Repeats two steps that turn a component into a star around its least node.
    Hubs are summed before they are shuffled, so their size does not matter.
    """
    edges = materialize(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    state = lambda e: tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    seen, now = None, state(edges)
    while seen != now:
        edges = materialize(spark, _towards_least(_towards_least(edges, True), False), "links")
        seen, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
