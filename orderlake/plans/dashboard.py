"""One dashboard interaction over an existing warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import analytics
from orderlake.operators.selection import Selection, apply_selection, date_bounds, sales_lines
from orderlake.session import materialize
from orderlake.sources.warehouse import Warehouse, read_warehouse


def _panel(name: str, df: DataFrame, rank_col: str | None = None, order: list | None = None) -> DataFrame:
    rank = F.col(rank_col).cast("int") if rank_col else F.lit(None).cast("int")
    payload = [c for c in df.columns if c != rank_col]
    return df.select(F.lit(name).alias("panel"), rank.alias("rank"), F.to_json(F.struct(*payload), {"ignoreNullFields": "false"}).alias("data"))


def dashboard_panels(w: Warehouse, selection: Selection, reuse_lines: bool = True) -> DataFrame:
    """KPIs, eight breakdowns, leaders, leaderboards and the period comparison.

    Returns (panel, rank, data) with one row per panel entry and the entry's
    figures as JSON, so every panel stays a distributed result. The selected
    lines are written once and feed all panels, each of which reads only its
    columns; the comparison reads the unselected lines for its earlier period.
    It takes dates that the selection leaves open from the orders.
    """
    sales = sales_lines(w.orders, w.customers, w.items, w.products)
    lines = apply_selection(sales, selection)
    if reuse_lines:
        lines = materialize(lines.sparkSession, lines, "selected_lines")
    panels = [
        _panel("kpis", analytics.kpis(lines)),
        _panel("daily_trend", analytics.daily_trend(lines)),
        _panel("product_performance", analytics.product_performance(lines)),
        _panel("customer_performance", analytics.customer_performance(lines)),
        _panel("by_segment", analytics.by_segment(lines)),
        _panel("by_region", analytics.by_region(lines)),
        _panel("by_ship_mode", analytics.by_ship_mode(lines)),
        _panel("by_category", analytics.by_category(lines)),
        _panel("by_state", analytics.by_state(lines)),
        _panel("leaders", analytics.leaders(lines)),
        _panel("top_n_products", analytics.top_n_products(lines, selection.top_n), "rank"),
        _panel("top_customers", analytics.top_customers(lines), "rank"),
        _panel("state_leaderboard", analytics.state_leaderboard(lines), "rank"),
    ]
    bounds = date_bounds(w.orders)
    first, last = bounds.first()
    if first is not None:
        dated = replace(selection, start_date=selection.start_date or str(first), end_date=selection.end_date or str(last))
        panels.append(_panel("compare_periods", analytics.compare_periods_labels(analytics.compare_periods(sales, dated, bounds))))
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def dashboard_view(spark: SparkSession, location: str, selection: Selection | None = None) -> DataFrame:
    """The dashboard for a selection (default: everything) over a warehouse folder."""
    return dashboard_panels(read_warehouse(spark, location), selection or Selection())
