"""Customer value: how recently, how often and for how much each customer ordered, scored from 1 to 5."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.schemas import TOTAL

SCORES = 5
# What each score ranks as a SQL expression; more is better.
MEASURES = {"recency_score": "-recency_days", "orders_score": "orders", "revenue_score": "revenue"}


def customer_activity(orders: DataFrame) -> DataFrame:
    """Days since the latest order, different orders, and revenue of every customer of the order facts."""
    own = orders.groupBy("customer_id").agg(F.max("order_date").alias("_last"), F.count_distinct("order_id").alias("orders"), F.sum("sales_total").cast(TOTAL).alias("revenue"))
    recency = F.date_diff(orders.agg(F.max("order_date")).scalar(), F.col("_last"))
    return own.select("customer_id", recency.alias("recency_days"), "orders", "revenue")


def value_counts(activity: DataFrame) -> DataFrame:
    """How many customers have each value of each measure, in ranges of ascending values that ``part`` numbers.

    Write the result before use: another run may draw the ranges elsewhere.
    """
    values = [F.struct(F.lit(score).alias("score"), F.expr(measure).cast(TOTAL).alias("value")) for score, measure in MEASURES.items()]
    counts = activity.select(F.explode(F.array(*values)).alias("_v")).groupBy("_v.score", "_v.value").agg(F.count(F.lit(1)).alias("n"))
    return counts.repartitionByRange("score", "value").withColumn("part", F.spark_partition_id())


def score_limits(counts: DataFrame) -> dict[str, list[Decimal]]:
    """For each score the values that a customer must exceed to get 2, 3, 4 and 5.

    Values are ranked within their range, and ranges by their totals, so no
    task sorts all customers.
    """
    totals = counts.groupBy("score", "part").agg(F.sum("n").alias("_n"))
    ahead = Window.partitionBy("score").orderBy("part")
    every = Window.partitionBy("score")
    placed = totals.select("score", "part", (F.sum("_n").over(ahead) - F.col("_n")).alias("_before"), F.sum("_n").over(every).alias("_all"))
    within = F.sum("n").over(Window.partitionBy("score", "part").orderBy("value"))
    ranked = counts.withColumn("_within", within).join(placed, ["score", "part"])
    # The least value that at least this share of all customers does not exceed.
    limit = [F.min(F.when((F.col("_before") + F.col("_within")) * SCORES >= F.col("_all") * share, F.col("value"))) for share in range(1, SCORES)]
    return {score: limits for score, limits in ranked.groupBy("score").agg(F.array(*limit)).collect()}


def customer_value_scores(activity: DataFrame, limits: dict[str, list[Decimal]]) -> DataFrame:
    """Each customer's activity with its scores: 1 + floor(5 * share of customers that do worse).

    Customers with equal values share a score.
    """
    def score(name: str, measure: str):
        passed = [(F.expr(measure) > F.lit(limit)).cast("int") for limit in limits.get(name, [])]
        return sum(passed, F.lit(1)).alias(name)

    return activity.select("*", *[score(name, measure) for name, measure in MEASURES.items()])


# Expected-result SQL (DuckDB) over fact_orders.
CUSTOMER_VALUE_SCORES_SQL = """
WITH activity AS (
  SELECT customer_id, (SELECT max(order_date) FROM fact_orders) - max(order_date) AS recency_days, count(DISTINCT order_id) AS orders,
         CAST(sum(sales_total) AS DECIMAL(24,4)) AS revenue
  FROM fact_orders GROUP BY 1
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (), 1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ()
FROM activity
"""
