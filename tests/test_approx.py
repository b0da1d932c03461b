"""Approximate distinct counts stay within 5 % of the exact ones (within 1 below 20)."""

from pyspark.sql import functions as F

from orderlake.operators import analytics
from orderlake.plans import jobs


def within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_daily_distinct_estimates(spark, odd):
    orders = spark.read.parquet(f"{odd}/fact_orders.parquet")
    exact = orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("x_orders"), F.count_distinct("customer_id").alias("x_customers")
    )
    got = analytics.approx_daily_distinct(orders).join(exact, "order_date", "full").collect()
    assert got and all(within(r.orders, r.x_orders) and within(r.customers, r.x_customers) for r in got)


def test_approx_kpis_against_exact(spark, odd):
    a = jobs.approx_kpis_job(spark, odd).first()
    k = jobs.kpis_job(spark, odd).first()
    assert within(a.orders, k.orders) and within(a.customers, k.customers)
    assert (a.items, a.revenue, a.profit, a.margin, a.avg_discount) == (k.items, k.revenue, k.profit, k.margin, k.avg_discount)
    assert abs(a.aov - k.aov) <= 0.06 * k.aov
