"""Jobs over a data location holding ``order_feed`` and the warehouse tables.

Every job takes ``(spark, location)``, where ``location`` is a folder with
``<table>.parquet`` entries, and returns a lazy DataFrame. Jobs that write
(exports, refreshes, quarantine, streams) put their output in a fresh folder
under the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import analytics, baskets, cleaning, customer_value, customers, duplicates, forecast, marts, metrics, model
from orderlake.operators import quality, revisions, selection
from orderlake.operators.selection import Selection
from orderlake.session import materialize
from orderlake.sources.feed import read_feed, scan_feed
from orderlake.sources.warehouse import Warehouse, read_table, read_warehouse, table_path

# The period the comparison jobs use when none is given: calendar year 2023.
DEFAULT_PERIOD = Selection(start_date=dt.date(2023, 1, 1), end_date=dt.date(2023, 12, 31))


def feed(spark: SparkSession, location: str) -> DataFrame:
    """The stored order feed, as delivered."""
    return read_feed(spark, table_path(location, "order_feed"))


def scanned_feed(spark: SparkSession, location: str) -> DataFrame:
    """The feed as text under normalised names, missing-value tokens as NULL."""
    return scan_feed(feed(spark, location))


def lines(spark: SparkSession, location: str) -> DataFrame:
    """Typed, cleaned order lines of the stored feed."""
    return cleaning.clean_lines(scanned_feed(spark, location))


def warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The four base tables of the location."""
    return read_warehouse(spark, location)


def sales(spark: SparkSession, location: str) -> DataFrame:
    """Every order line joined to its order, customer and product."""
    w = warehouse(spark, location)
    return selection.sales_lines(w.orders, w.customers, w.items, w.products)


def selected(spark: SparkSession, location: str, sel: Selection | None = None) -> DataFrame:
    """Sales lines passing a selection (default: everything)."""
    return selection.apply_selection(sales(spark, location), sel or Selection())


# Feed scanning, cleaning and duplicates.

def scan_feed_job(spark: SparkSession, location: str) -> DataFrame:
    """The raw feed as text, one row per delivered line."""
    return scanned_feed(spark, location)


def clean_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """The feed's clean lines: typed, trimmed, rounded, positive sales only."""
    return lines(spark, location)


def duplicate_feed_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Feed rows delivered more than once, identical in every column."""
    return duplicates.duplicate_feed_lines(feed(spark, location))


def conflicting_row_ids_job(spark: SparkSession, location: str) -> DataFrame:
    """Line numbers delivered in several versions, such as corrections."""
    return duplicates.conflicting_row_ids(feed(spark, location))


def conflicting_order_headers_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose clean lines disagree on a header value."""
    return duplicates.conflicting_order_headers(lines(spark, location))


def conflicting_customer_rows_job(spark: SparkSession, location: str) -> DataFrame:
    """Customers whose clean lines disagree on name, segment or location."""
    return duplicates.conflicting_customer_rows(lines(spark, location))


def conflicting_product_rows_job(spark: SparkSession, location: str) -> DataFrame:
    """Products whose clean lines disagree on name or category."""
    return duplicates.conflicting_product_rows(lines(spark, location))


def late_feed_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Clean lines that arrived 20 or more days after their order date."""
    return duplicates.late_feed_lines(cleaning.clean_lines(scanned_feed(spark, location), keep_received_at=True))


def current_feed_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """The newest clean version of every line under one header per order, fit to load."""
    return duplicates.current_lines(cleaning.clean_lines(scanned_feed(spark, location), keep_received_at=True))


# Modelling.

def model_customers_job(spark: SparkSession, location: str) -> DataFrame:
    """The customer dimension built from the feed."""
    return model.model_customers(lines(spark, location))


def model_products_job(spark: SparkSession, location: str) -> DataFrame:
    """The product dimension built from the feed."""
    return model.model_products(lines(spark, location))


def model_orders_job(spark: SparkSession, location: str) -> DataFrame:
    """The order facts built from the feed."""
    return model.model_orders(lines(spark, location))


def model_order_items_job(spark: SparkSession, location: str) -> DataFrame:
    """The order-line facts built from the feed."""
    return model.model_order_items(lines(spark, location))


def load_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """Sizes of the four tables a load of the feed would write."""
    return metrics.load_counts_from_lines(lines(spark, location))


# Marts and warehouse metrics over the stored warehouse.

def daily_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """The daily sales mart of the stored order facts."""
    return marts.daily_sales(read_table(spark, location, "fact_orders"))


def top_products_job(spark: SparkSession, location: str) -> DataFrame:
    """The ten products with the highest line revenue."""
    w = warehouse(spark, location)
    return marts.top_products(w.items, w.products)


def customer_summary_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders, lifetime value and profit per customer."""
    w = warehouse(spark, location)
    return marts.customer_summary(w.customers, w.orders)


def warehouse_totals_job(spark: SparkSession, location: str) -> DataFrame:
    """Order count, revenue, profit and customer count of the warehouse."""
    w = warehouse(spark, location)
    return metrics.warehouse_totals(w.orders, w.customers)


def top_category_job(spark: SparkSession, location: str) -> DataFrame:
    """The category with the highest line revenue."""
    w = warehouse(spark, location)
    return metrics.top_category(w.items, w.products)


def best_day_job(spark: SparkSession, location: str) -> DataFrame:
    """The day with the highest revenue; the earliest wins a tie."""
    return metrics.best_day(daily_sales_job(spark, location))


def top_state_job(spark: SparkSession, location: str) -> DataFrame:
    """The order state with the highest revenue."""
    return metrics.top_state(read_table(spark, location, "fact_orders"))


def best_customer_job(spark: SparkSession, location: str) -> DataFrame:
    """The customer with the highest lifetime value."""
    return metrics.best_customer(customer_summary_job(spark, location))


def report_top_products_job(spark: SparkSession, location: str) -> DataFrame:
    """The report's five best products, ranked."""
    return metrics.report_top_products(top_products_job(spark, location))


def report_first_days_job(spark: SparkSession, location: str) -> DataFrame:
    """The report's five earliest days of the daily mart."""
    return metrics.report_first_days(daily_sales_job(spark, location))


# Quality checks.

def check_customer_nulls_job(spark: SparkSession, location: str) -> DataFrame:
    """Customer rows missing their id or city."""
    return quality.check_customer_nulls(read_table(spark, location, "dim_customers"))


def check_product_nulls_job(spark: SparkSession, location: str) -> DataFrame:
    """Product rows missing their id or category."""
    return quality.check_product_nulls(read_table(spark, location, "dim_products"))


def check_order_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose sales total is zero or negative."""
    return quality.check_order_sales(read_table(spark, location, "fact_orders"))


def check_orphan_items_job(spark: SparkSession, location: str) -> DataFrame:
    """Order lines whose order does not exist."""
    w = warehouse(spark, location)
    return quality.check_orphan_items(w.items, w.orders)


def check_discount_range_job(spark: SparkSession, location: str) -> DataFrame:
    """Order lines whose discount lies outside zero to one."""
    return quality.check_discount_range(read_table(spark, location, "fact_order_items"))


def check_order_totals_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose totals disagree with their lines by more than 0.01."""
    w = warehouse(spark, location)
    return quality.check_order_totals(w.orders, w.items)


def quality_report_job(spark: SparkSession, location: str) -> DataFrame:
    """One row per failing advisory check, with its violation count."""
    w = warehouse(spark, location)
    return quality.quality_report(w.customers, w.products, w.orders, w.items)


def check_primary_keys_job(spark: SparkSession, location: str) -> DataFrame:
    """Key values held by more than one row of a base table."""
    return quality.check_primary_keys(warehouse(spark, location).tables())


def check_foreign_keys_job(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose reference finds no parent row."""
    return quality.check_foreign_keys(warehouse(spark, location).tables())


def check_not_null_job(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts of every declared column of the base tables."""
    return quality.check_not_null(warehouse(spark, location).tables())


# Dashboard selections and analytics (default selection: everything).

def date_bounds_job(spark: SparkSession, location: str) -> DataFrame:
    """Earliest and latest order date, the dashboard's date limits."""
    return selection.date_bounds(read_table(spark, location, "fact_orders"))


def filter_choices_job(spark: SparkSession, location: str) -> DataFrame:
    """The values each dashboard filter offers."""
    w = warehouse(spark, location)
    return selection.filter_choices(w.orders, w.products)


def sales_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """The dashboard's line-level view."""
    return sales(spark, location)


def selected_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Sales lines of the default selection (every dated line)."""
    return selected(spark, location)


def previous_period_lines_job(spark: SparkSession, location: str) -> DataFrame:
    """Sales lines of the year before the default comparison period."""
    return selection.previous_period(sales(spark, location), DEFAULT_PERIOD)


def kpis_job(spark: SparkSession, location: str) -> DataFrame:
    """Headline KPIs of the default selection."""
    return analytics.kpis(selected(spark, location))


def approx_kpis_job(spark: SparkSession, location: str) -> DataFrame:
    """Headline KPIs with estimated distinct orders and customers."""
    return analytics.approx_kpis(selected(spark, location))


def approx_daily_distinct_job(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct orders and customers per order date."""
    return analytics.approx_daily_distinct(read_table(spark, location, "fact_orders"))


def daily_trend_job(spark: SparkSession, location: str) -> DataFrame:
    """Per-day orders, revenue, profit and average order value."""
    return analytics.daily_trend(selected(spark, location))


def product_performance_job(spark: SparkSession, location: str) -> DataFrame:
    """Units, revenue, profit and mean discount per product name."""
    return analytics.product_performance(selected(spark, location))


def customer_performance_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders, revenue and profit per customer and order location."""
    return analytics.customer_performance(selected(spark, location))


def by_segment_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue and profit per customer segment."""
    return analytics.by_segment(selected(spark, location))


def by_region_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue and profit per order region."""
    return analytics.by_region(selected(spark, location))


def by_ship_mode_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue and distinct orders per ship mode."""
    return analytics.by_ship_mode(selected(spark, location))


def by_category_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and distinct orders per category."""
    return analytics.by_category(selected(spark, location))


def by_state_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and distinct orders per order state."""
    return analytics.by_state(selected(spark, location))


def leaders_job(spark: SparkSession, location: str) -> DataFrame:
    """Top category, day, state and segment by revenue."""
    return analytics.leaders(selected(spark, location))


def top_n_products_job(spark: SparkSession, location: str) -> DataFrame:
    """The ten best product groups by revenue."""
    return analytics.top_n_products(selected(spark, location))


def top_customers_job(spark: SparkSession, location: str) -> DataFrame:
    """The ten best customer rows with their share of revenue."""
    return analytics.top_customers(selected(spark, location))


def state_leaderboard_job(spark: SparkSession, location: str) -> DataFrame:
    """The fifteen best states by revenue."""
    return analytics.state_leaderboard(selected(spark, location))


def compare_periods_job(spark: SparkSession, location: str) -> DataFrame:
    """2023 against the 365 days before it: six metrics with percent change."""
    orders = read_table(spark, location, "fact_orders")
    return analytics.compare_periods(sales(spark, location), DEFAULT_PERIOD, selection.date_bounds(orders))


# Customers, baskets and planning.

def customer_history_job(spark: SparkSession, location: str) -> DataFrame:
    """Every period in which a customer's name, segment and location stayed the same."""
    return customers.customer_history(current_feed_lines_job(spark, location))


def customer_retention_job(spark: SparkSession, location: str) -> DataFrame:
    """Customers of each first-order month who order again in later months."""
    return customers.customer_retention(read_table(spark, location, "fact_orders"))


def products_bought_together_job(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of products that share an order, with its lift."""
    contents = materialize(spark, baskets.baskets(read_table(spark, location, "fact_order_items")), "baskets")
    return baskets.products_bought_together(contents, read_table(spark, location, "fact_order_items"))


def revenue_forecast_job(spark: SparkSession, location: str) -> DataFrame:
    """Each category's monthly revenue of the coming year, from trend and season."""
    return forecast.revenue_forecast(materialize(spark, forecast.monthly_revenue(sales(spark, location)), "monthly_revenue"))


def customer_value_scores_job(spark: SparkSession, location: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they ordered."""
    activity = materialize(spark, customer_value.customer_activity(read_table(spark, location, "fact_orders")), "customer_activity")
    counts = materialize(spark, customer_value.value_counts(activity), "value_counts")
    return customer_value.customer_value_scores(activity, customer_value.score_limits(counts))


def revenue_revisions_job(spark: SparkSession, location: str) -> DataFrame:
    """Each order month's revenue as known at every later month end."""
    versions = cleaning.clean_lines(scanned_feed(spark, location), keep_received_at=True)
    return revisions.revenue_revisions(materialize(spark, revisions.monthly_news(versions), "monthly_news"))


def product_recommendations_job(spark: SparkSession, location: str) -> DataFrame:
    """For every customer the ten products not bought yet that go best with what they bought."""
    contents = materialize(spark, baskets.baskets(read_table(spark, location, "fact_order_items")), "baskets")
    together = baskets.products_bought_together(contents, read_table(spark, location, "fact_order_items"))
    bought = materialize(spark, baskets.bought_products(contents, read_table(spark, location, "fact_orders")), "bought_products")
    similar = materialize(spark, baskets.similar_products(together, contents), "similar_products")
    return baskets.product_recommendations(bought, similar)
