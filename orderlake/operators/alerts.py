"""Days on which a region's revenue leaves its usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.schemas import TOTAL

# The usual range of a day: mean and spread of so many days before it.
ALERT_DAYS = 28
ALERT_SPREADS = 3.0


def daily_region_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per region and order date, for days with orders."""
    return orders.where(F.col("order_date").isNotNull()).groupBy("region", "order_date").agg(F.sum("sales_total").cast(TOTAL).alias("revenue"))


def fill_calendar(daily: DataFrame) -> DataFrame:
    """Every region on every day between the first and last day of ``daily``; revenue 0 where it has none."""
    first, last = (daily.agg(end("order_date")).scalar() for end in (F.min, F.max))
    days = daily.select("region").distinct().select("region", F.explode(F.sequence(first, last)).alias("order_date"))
    known = daily.toDF("_region", "_day", "revenue")
    same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("order_date") == F.col("_day"))
    return days.join(known, same, "left").select("region", "order_date", F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"))


def sales_alerts(calendar: DataFrame, days: int = ALERT_DAYS, spreads: float = ALERT_SPREADS) -> DataFrame:
    """Days whose revenue differs from the mean of the ``days`` before by more than ``spreads`` standard deviations.

    ``calendar`` has a row per region and day. After days that are all equal any
    other revenue is an alert. A region's first ``days`` days never are.
    """
    before = Window.partitionBy("region").orderBy("order_date").rowsBetween(-days, -1)
    revenue = F.col("revenue")
    usual = calendar.select(
        "region", "order_date", "revenue",
        F.count(F.lit(1)).over(before).alias("_days"),
        # The sum is exact; only its division is not.
        (F.sum("revenue").over(before).cast("double") / days).alias("expected"),
        F.stddev_samp(revenue.cast("double")).over(before).alias("_spread"),
        F.min("revenue").over(before).alias("_least"),
        F.max("revenue").over(before).alias("_most"),
    )
    steady = F.col("_least") == F.col("_most")
    spread = F.when(steady, F.lit(0.0)).otherwise(F.col("_spread"))
    unusual = F.when(steady, revenue != F.col("_least")).otherwise(F.abs(revenue.cast("double") - F.col("expected")) > spreads * spread)
    return usual.where((F.col("_days") == days) & unusual).select(
        "region", "order_date", "revenue", "expected", spread.alias("spread"),
        F.when(revenue.cast("double") > F.col("expected"), "high").otherwise("low").alias("direction"),
    )


# Expected-result SQL (DuckDB) over fact_orders.
SALES_ALERTS_SQL = """
WITH daily AS (SELECT region, order_date, sum(sales_total) AS revenue FROM fact_orders GROUP BY ALL),
calendar AS (
  SELECT region, CAST(unnest(generate_series((SELECT min(order_date) FROM daily), (SELECT max(order_date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM (SELECT DISTINCT region FROM daily)
),
usual AS (
  SELECT c.region, c.order_date, CAST(coalesce(d.revenue, 0) AS DECIMAL(24,4)) AS revenue,
         row_number() OVER (PARTITION BY c.region ORDER BY c.order_date) AS day,
         avg(coalesce(d.revenue, 0)::DOUBLE) OVER w AS expected, coalesce(stddev_samp(coalesce(d.revenue, 0)::DOUBLE) OVER w, 0) AS spread
  FROM calendar c LEFT JOIN daily d ON d.region = c.region AND d.order_date = c.order_date
  WINDOW w AS (PARTITION BY c.region ORDER BY c.order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT region, order_date, revenue, expected, spread, CASE WHEN revenue > expected THEN 'high' ELSE 'low' END AS direction
FROM usual WHERE day > 28 AND abs(revenue - expected) > 3 * spread
"""
