"""How customers change and come back: history of their attributes, retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.duplicates import CURRENT_FEED_LINES_SQL
from orderlake.schemas import CUSTOMER_ATTRIBUTES, TOTAL


def customer_history(lines: DataFrame) -> DataFrame:
    """Periods in which a customer's attributes stayed the same, from current feed lines.

    The line with the highest row_id speaks for a day. A period starts on the
    first order date with other attributes than the order date before, and
    lasts until the day before the next period; the last one is open. A
    customer's lines combine per day before the shuffle.
    """
    daily = lines.groupBy("customer_id", "order_date").agg(F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), "row_id").alias("_now"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    before = F.lag("_now").over(by_date)
    starts = daily.withColumn("_starts", before.isNull() | ~before.eqNullSafe(F.col("_now"))).where("_starts")
    following = F.lead("order_date").over(by_date)
    return starts.select(
        "customer_id", F.col("order_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"), "_now.*"
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how much.

    One row per cohort and month in which any of its customers ordered. Orders
    combine per customer and month before the shuffle; rows without customer
    or date belong to no cohort.
    """
    known = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = known.groupBy("customer_id", F.trunc("order_date", "month").alias("_month")).agg(F.sum("sales_total").alias("_revenue"))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.select("_month", "_revenue", first.alias("cohort_month")).groupBy(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("_revenue").cast(TOTAL).alias("revenue"))
    # All of a cohort's customers ordered in its first month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "customers", size.alias("cohort_size"), (F.col("customers") / size).alias("retention"), "revenue")


# Expected-result SQL (DuckDB) over order_feed and fact_orders.

_ATTRIBUTES = ", ".join(CUSTOMER_ATTRIBUTES)

CUSTOMER_HISTORY_SQL = f"""
WITH current_lines AS ({CURRENT_FEED_LINES_SQL}),
daily AS (
  SELECT customer_id, order_date, {_ATTRIBUTES}, row({_ATTRIBUTES}) AS attributes FROM current_lines
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY row_id DESC) = 1
),
starts AS (
  SELECT * FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
  QUALIFY row_number() OVER w = 1 OR attributes IS DISTINCT FROM lag(attributes) OVER w
)
SELECT customer_id, order_date AS valid_from, lead(order_date) OVER w - 1 AS valid_to, lead(order_date) OVER w IS NULL AS is_current, {_ATTRIBUTES}
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
"""

CUSTOMER_RETENTION_SQL = """
WITH first AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month FROM fact_orders GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort_month, o.order_date) AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS customers, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT o.customer_id) / any_value(s.cohort_size) AS retention, CAST(sum(o.sales_total) AS DECIMAL(24,4)) AS revenue
FROM fact_orders o JOIN first f ON f.customer_id = o.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""
