"""The dashboard's line-level view and the selections applied to it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the sales-line view, by source table.
ORDER_VIEW_COLUMNS = ["order_id", "order_date", "ship_mode", "segment", "region", "city", "state", "customer_id"]
PRODUCT_VIEW_COLUMNS = ["category", "sub_category", "product_id", "product_name"]
ITEM_VIEW_COLUMNS = ["sales_amount", "quantity", "discount", "profit"]
SALES_LINE_COLUMNS = ORDER_VIEW_COLUMNS + ["customer_name"] + PRODUCT_VIEW_COLUMNS + ITEM_VIEW_COLUMNS


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Selection:
    """A dashboard selection: an inclusive date range and up to five value lists.

    A missing date means the warehouse's own bound; an empty list filters
    nothing. ``top_n`` sizes the product leaderboard and ``compare_previous``
    switches the period comparison.
    """

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    cities: tuple[str, ...] = field(default_factory=tuple)
    categories: tuple[str, ...] = field(default_factory=tuple)
    segments: tuple[str, ...] = field(default_factory=tuple)
    regions: tuple[str, ...] = field(default_factory=tuple)
    ship_modes: tuple[str, ...] = field(default_factory=tuple)
    top_n: int = 10
    compare_previous: bool = True

    def __post_init__(self):
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))
        for name in ("cities", "categories", "segments", "regions", "ship_modes"):
            object.__setattr__(self, name, tuple(getattr(self, name) or ()))
        if not 3 <= self.top_n <= 20:
            raise ValueError("top_n must lie between 3 and 20")

    def value_filters(self) -> list[tuple[str, tuple[str, ...]]]:
        """(column, values) for each non-empty list."""
        pairs = [
            ("city", self.cities),
            ("category", self.categories),
            ("segment", self.segments),
            ("region", self.regions),
            ("ship_mode", self.ship_modes),
        ]
        return [(c, v) for c, v in pairs if v]

    def predicate(self) -> Column:
        """Date range AND each non-empty list; a NULL never matches."""
        d = F.col("order_date")
        cond = d.isNotNull()
        if self.start_date is not None:
            cond = cond & (d >= F.lit(self.start_date))
        if self.end_date is not None:
            cond = cond & (d <= F.lit(self.end_date))
        for column, values in self.value_filters():
            cond = cond & F.col(column).isin(list(values))
        return cond

    def previous(self) -> Selection | None:
        """The equally long period just before this one, same lists; None when n <= 0.

        n = end - start + 1 whole days; the previous range is start - n to start - 1.
        """
        if self.start_date is None or self.end_date is None:
            raise ValueError("a previous period needs explicit start and end dates")
        n = (self.end_date - self.start_date).days + 1
        if n <= 0:
            return None
        return replace(
            self,
            start_date=self.start_date - dt.timedelta(days=n),
            end_date=self.start_date - dt.timedelta(days=1),
        )


def sales_lines(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Each order line joined to its order, customer and product (inner joins).

    A key listed twice on any side yields a row per match. No row order is
    imposed; filters on the result reach the four scans.
    """
    o = orders.select(*ORDER_VIEW_COLUMNS)
    c = customers.select("customer_id", "customer_name")
    i = items.select("order_id", "product_id", *ITEM_VIEW_COLUMNS)
    p = products.select(*PRODUCT_VIEW_COLUMNS)
    return (
        i.join(o, "order_id", "inner")
        .join(c, "customer_id", "inner")
        .join(p, "product_id", "inner")
        .select(*SALES_LINE_COLUMNS)
    )


def apply_selection(sales: DataFrame, selection: Selection) -> DataFrame:
    """Sales lines passing the selection; category filters lines, not orders."""
    if selection.start_date and selection.end_date and selection.start_date > selection.end_date:
        return sales.where(F.lit(False))
    return sales.where(selection.predicate())


def previous_period(sales: DataFrame, selection: Selection) -> DataFrame:
    """Sales lines of the equally long period before the selection, same lists."""
    prev = selection.previous()
    if prev is None:
        return sales.where(F.lit(False))
    return apply_selection(sales, prev)


def date_bounds(orders: DataFrame) -> DataFrame:
    """Earliest and latest order date; both NULL without orders."""
    return orders.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def filter_choices(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each dashboard filter as (dimension, value).

    City, segment, region and ship mode come from the orders, category from
    the products. Unpivoting then de-duplicating aggregates map-side first.
    """
    dims = ["city", "segment", "region", "ship_mode"]
    from_orders = orders.select(*dims).unpivot([], dims, "dimension", "value")
    from_products = products.select(F.lit("category").alias("dimension"), F.col("category").alias("value"))
    return from_orders.unionByName(from_products).where(F.col("value").isNotNull()).distinct()


# Expected-result SQL (DuckDB) over the warehouse tables.

SALES_LINES_SQL = """
SELECT o.order_id, o.order_date, o.ship_mode, o.segment, o.region, o.city, o.state, o.customer_id,
       c.customer_name, p.category, p.sub_category, p.product_id, p.product_name,
       i.sales_amount, i.quantity, i.discount, i.profit
FROM fact_order_items i
JOIN fact_orders o ON o.order_id = i.order_id
JOIN dim_customers c ON c.customer_id = o.customer_id
JOIN dim_products p ON p.product_id = i.product_id
"""

# The default selection: the whole date range, no lists.
SELECTED_LINES_SQL = f"SELECT * FROM ({SALES_LINES_SQL}) WHERE order_date IS NOT NULL"

# The year before the default comparison period (2023-01-01 to 2023-12-31).
PREVIOUS_PERIOD_LINES_SQL = f"SELECT * FROM ({SALES_LINES_SQL}) WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'"

DATE_BOUNDS_SQL = "SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM fact_orders"

FILTER_CHOICES_SQL = """
SELECT DISTINCT dimension, value FROM (
  SELECT 'city' AS dimension, city AS value FROM fact_orders
  UNION ALL SELECT 'segment', segment FROM fact_orders
  UNION ALL SELECT 'region', region FROM fact_orders
  UNION ALL SELECT 'ship_mode', ship_mode FROM fact_orders
  UNION ALL SELECT 'category', category FROM dim_products
) WHERE value IS NOT NULL
"""
