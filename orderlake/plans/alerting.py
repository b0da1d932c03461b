"""Scheduled alerts over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import alerts
from orderlake.session import materialize, new_work_dir
from orderlake.sources.warehouse import read_table


def sales_alerts_run(spark: SparkSession, location: str, out_path: str | None = None) -> DataFrame:
    """Write the days on which a region's revenue leaves its usual range, and read them back.

    Days without orders count as days without revenue. ``out_path`` must not exist.
    """
    daily = materialize(spark, alerts.daily_region_revenue(read_table(spark, location, "fact_orders")), "daily_region_revenue")
    path = out_path or f"{new_work_dir(spark, 'alerts')}/sales_alerts"
    alerts.sales_alerts(alerts.fill_calendar(daily)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
