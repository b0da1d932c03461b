"""Streaming daily sales that follow corrections and late lines.

Feed lines arrive in versions: a correction re-sends a row_id with new
amounts, and only the newest version may count. A streaming aggregate keyed
by row_id keeps each line's newest version in the state store (``min_by``
over the ordering key, all in the JVM) and, in update mode, emits the lines
whose newest version changed in a micro-batch. Each micro-batch appends those
versions to a log folder named by its batch id; a replayed batch finds its
folder committed and adds nothing. The daily result applies the same
ordering to the log, so it is exact whatever the arrival order, and it is a
plain batch aggregate that scales with the log. Late lines (any delay after
their order date) simply join their day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import _REASON, classify_lines
from orderlake.operators.incremental import NEWEST_LINES_CTE
from orderlake.schemas import RECEIVED_AT, TOTAL
from orderlake.session import new_work_dir
from orderlake.sources.feed import scan_feed
from orderlake.sources.warehouse import _fs, table_path
from orderlake.streaming.source import read_feed_stream

# What a line version contributes to its day.
VALUE_FIELDS = ["order_date", "order_id", "quantity", "sales", "profit"]


def version_order() -> Column:
    """Smaller is newer: latest arrival first, then the smallest amounts and ids."""
    return F.struct(
        (-F.unix_micros(F.col(RECEIVED_AT))).alias("arrival"),
        "sales", "quantity", "discount", "profit", "order_id", "product_id",
    )


def newest_per_line(lines: DataFrame) -> DataFrame:
    """The newest version of each row_id, as (row_id, version struct, ordering key)."""
    return lines.groupBy("row_id").agg(
        F.min_by(F.struct(*VALUE_FIELDS), F.col("_order")).alias("v"),
        F.min("_order").alias("_order"),
    )


def newest_version_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Update stream of (row_id, newest version) for lines whose newest version changed."""
    scanned = scan_feed(read_feed_stream(spark, feed_path, max_files_per_trigger))
    clean = classify_lines(scanned).where(F.col(_REASON).isNull()).select(
        "row_id", *VALUE_FIELDS, "discount", "product_id", RECEIVED_AT
    )
    return newest_per_line(clean.withColumn("_order", version_order()))


def _append_batch(log_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch id always carries the same rows; a batch whose output is
        # already committed is skipped, so a replay after a stop adds nothing.
        target = f"{log_root}/batch_id={batch_id}"
        fs, p = _fs(batch.sparkSession, f"{target}/_SUCCESS")
        if fs.exists(p):
            return
        batch.write.mode("append").parquet(target)

    return write


def run_daily_sales(spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None,
                    trigger: dict | None = None) -> str:
    """Process everything available, resuming from ``root``'s checkpoint, then stop."""
    log_root = f"{root}/line_versions"
    q = (
        newest_version_stream(spark, feed_path, max_files_per_trigger)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/daily")
        .foreachBatch(_append_batch(log_root))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()
    return log_root


def daily_from_log(spark: SparkSession, log_root: str) -> DataFrame:
    """Per order_date: lines, distinct orders, units, revenue and profit of each line's newest version."""
    log = spark.read.parquet(log_root)
    newest = log.groupBy("row_id").agg(F.min_by("v", "_order").alias("v")).select("v.*")
    return newest.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("sales").cast(TOTAL).alias("revenue"),
        F.sum("profit").cast(TOTAL).alias("profit"),
    )


def streaming_daily_sales(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Stream ``<location>/order_feed.parquet`` into daily sales of each line's newest version."""
    root = root or new_work_dir(spark, "daily_stream")
    return daily_from_log(spark, run_daily_sales(spark, table_path(location, "order_feed"), root))


# Expected-result SQL (DuckDB): the final rows, over order_feed.
STREAMING_DAILY_SALES_SQL = f"""
WITH {NEWEST_LINES_CTE}
SELECT order_date, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       sum(quantity)::BIGINT AS units, sum(sales)::DECIMAL(24,4) AS revenue, sum(profit)::DECIMAL(24,4) AS profit
FROM newest GROUP BY order_date
"""
