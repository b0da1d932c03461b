"""How reported monthly revenue changes as late and corrected feed lines arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import CLEAN_LINES_CTE
from orderlake.operators.duplicates import version_order
from orderlake.schemas import RECEIVED_AT, TOTAL


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def monthly_news(versions: DataFrame) -> DataFrame:
    """By order month and report month, the lines and revenue that come or go, from clean lines with received_at.

    A line's newest version counts from the month in which it arrived until
    another one arrives. Versions of a month combine before the shuffle. News
    from before an order month belong to its first report. ``arrival`` is the
    latest arrival month behind a row.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds(RECEIVED_AT) / 86400).cast("int"))
    months = versions.withColumn("order_month", _month_number(F.col("order_date"))).withColumn("arrival", _month_number(arrived))
    order = F.struct(*version_order())
    newest = months.groupBy("row_id", "order_month", "arrival").agg(F.min_by("sales", order).alias("sales"), F.min(order).alias("_order"))
    line = Window.partitionBy("row_id")
    counts = F.min("_order").over(Window.partitionBy("row_id", "arrival")) == F.col("_order")
    following = F.min("arrival").over(line.orderBy("arrival").rangeBetween(1, Window.unboundedFollowing))
    # Versions that never count at a month's end stay as empty news: their order month is reported too.
    own = newest.select("order_month", "arrival", "sales", counts.cast("int").alias("n"), following.alias("until"))
    comes = F.struct(F.greatest("arrival", "order_month").alias("report_month"), F.col("n"))
    goes = F.struct(F.when(F.col("until").isNotNull(), F.greatest("until", "order_month")).alias("report_month"), (-F.col("n")).alias("n"))
    news = own.select("order_month", "arrival", "sales", F.explode(F.array(comes, goes)).alias("_e")).where("_e.report_month is not null")
    return news.groupBy("order_month", "_e.report_month").agg(
        F.sum("_e.n").alias("lines"), F.sum(F.col("sales") * F.col("_e.n")).cast(TOTAL).alias("revenue"), F.max("arrival").alias("arrival")
    )


def revenue_revisions(news: DataFrame) -> DataFrame:
    """Each order month's lines and revenue as known at the end of every month up to the latest arrival.

    ``change`` is the difference to the report before. ``news`` has one row for
    each pair of months at most.
    """
    last = news.agg(F.max("arrival")).scalar()
    reported = news.select("order_month").distinct().withColumn("_last", last).where("order_month <= _last")
    calendar = reported.select("order_month", F.explode(F.sequence("order_month", "_last")).alias("report_month"))
    so_far = Window.partitionBy("order_month").orderBy("report_month")
    known = calendar.join(news, ["order_month", "report_month"], "left").select(
        "order_month", "report_month",
        F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast(TOTAL).alias("revenue"),
    )
    change = F.col("revenue") - F.lag("revenue").over(so_far)
    return known.select(_first_day(F.col("order_month")).alias("order_month"), _first_day(F.col("report_month")).alias("report_month"), "lines", "revenue", change.cast(TOTAL).alias("change"))


# Expected-result SQL (DuckDB) over order_feed: the newest version of every line at each month's end, found anew.
REVENUE_REVISIONS_SQL = f"""
WITH {CLEAN_LINES_CTE},
versions AS (SELECT *, date_trunc('month', order_date) AS order_month, date_trunc('month', timezone('UTC', received_at)) AS arrival FROM clean_arrivals),
months AS (SELECT unnest(generate_series((SELECT min(least(order_month, arrival)) FROM versions), (SELECT max(arrival) FROM versions), INTERVAL 1 MONTH)) AS report_month),
known AS (
  SELECT report_month, v.* FROM months JOIN versions v ON v.arrival <= report_month
  QUALIFY row_number() OVER (PARTITION BY report_month, row_id ORDER BY received_at DESC, sales, quantity, discount, profit, order_id, product_id, order_date) = 1
),
reports AS (
  SELECT o.order_month, m.report_month, count(k.row_id) AS lines, CAST(COALESCE(sum(k.sales), 0) AS DECIMAL(24,4)) AS revenue
  FROM (SELECT DISTINCT order_month FROM versions) o JOIN months m ON m.report_month >= o.order_month
  LEFT JOIN known k ON k.report_month = m.report_month AND k.order_month = o.order_month GROUP BY ALL
)
SELECT CAST(order_month AS DATE), CAST(report_month AS DATE), lines, revenue, revenue - lag(revenue) OVER (PARTITION BY order_month ORDER BY report_month)
FROM reports
"""
