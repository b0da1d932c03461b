"""Forecast monthly revenue from trend and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.selection import SALES_LINES_SQL

# Every calendar month must occur twice for trend and season to be told apart.
MIN_HISTORY_MONTHS = 24


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per category and month of sales lines, for months with lines; a NULL category is kept."""
    month = F.trunc("order_date", "month").alias("month")
    return sales.where(F.col("order_date").isNotNull()).groupBy("category", month).agg(F.sum("sales_amount").alias("revenue"))


def revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Each category's revenue in the twelve months after the last one of ``monthly``.

    The model is slope * t + the level of the calendar month, fitted by least
    squares over all months from the first to the last, those without revenue
    as 0. Taking the means of each calendar month out of t and revenue leaves a
    line through the origin, so sums per category give the slope. ``error`` is
    the root of the mean squared error over the history. Fewer than 24 months
    give no rows; lines without category only extend the range of months.
    """
    first, last = (monthly.agg(end("month")).scalar() for end in (F.min, F.max))
    categories = monthly.select("category").where(F.col("category").isNotNull()).distinct()
    months = categories.select("category", F.posexplode(F.sequence(first, last, F.expr("interval 1 month"))).alias("t", "month"))
    history = months.join(monthly, ["category", "month"], "left").select(
        "category", "month", "t", F.month("month").alias("season"), F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue")
    )
    season, category = Window.partitionBy("category", "season"), Window.partitionBy("category")
    level, middle = F.avg("revenue").over(season), F.avg("t").over(season)
    centred = history.select("*", level.alias("level"), middle.alias("middle"), (F.col("revenue") - level).alias("dy"), (F.col("t") - middle).alias("dt"))
    slope = F.sum(F.col("dt") * F.col("dy")).over(category) / F.nullif(F.sum(F.col("dt") * F.col("dt")).over(category), F.lit(0.0))
    fitted = centred.select("*", slope.alias("slope"), F.count(F.lit(1)).over(category).alias("months")).where(F.col("months") >= MIN_HISTORY_MONTHS)
    error = F.sqrt(F.avg((F.col("dy") - F.col("slope") * F.col("dt")) ** 2).over(category))
    # Each of the last twelve months stands for the same month a year later.
    return fitted.withColumn("error", error).where(F.col("t") >= F.col("months") - 12).select(
        "category",
        F.add_months("month", 12).alias("month"),
        (F.col("level") + F.col("slope") * (F.col("t") + 12 - F.col("middle"))).alias("forecast"),
        "error",
    )


# Expected-result SQL (DuckDB) over the warehouse tables.
REVENUE_FORECAST_SQL = f"""
WITH sales AS (SELECT category, date_trunc('month', order_date)::DATE AS month, sum(sales_amount)::DOUBLE AS revenue FROM ({SALES_LINES_SQL}) GROUP BY ALL),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM sales), (SELECT max(month) FROM sales), INTERVAL 1 MONTH))::DATE AS month),
history AS (
  SELECT c.category, m.month, date_diff('month', (SELECT min(month) FROM sales), m.month) AS t, month(m.month) AS season, coalesce(s.revenue, 0) AS revenue
  FROM (SELECT DISTINCT category FROM sales WHERE category IS NOT NULL) c CROSS JOIN months m
  LEFT JOIN sales s ON s.category = c.category AND s.month = m.month
),
centred AS (
  SELECT *, t - avg(t) OVER w AS dt, revenue - avg(revenue) OVER w AS dy FROM history WINDOW w AS (PARTITION BY category, season)
),
slopes AS (SELECT category, sum(dt * dy) / sum(dt * dt) AS slope FROM centred GROUP BY 1 HAVING count(*) >= 24),
levels AS (SELECT category, season, avg(revenue - slope * t) AS level FROM history JOIN slopes USING (category) GROUP BY ALL),
errors AS (
  SELECT category, sqrt(avg((revenue - slope * t - level) ** 2)) AS error
  FROM history JOIN slopes USING (category) JOIN levels USING (category, season) GROUP BY 1
)
SELECT category, CAST(month + INTERVAL 1 YEAR AS DATE) AS month, slope * (t + 12) + level AS forecast, error
FROM history JOIN slopes USING (category) JOIN levels USING (category, season) JOIN errors USING (category)
WHERE month > (SELECT max(month) FROM sales) - INTERVAL 1 YEAR
"""
