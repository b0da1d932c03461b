"""Aggregates over selected sales lines: KPIs, breakdowns, leaders, leaderboards.

Every function takes sales lines that have already passed a selection. Order
counts are always exact distinct counts of order_id (or estimates in the
``approx_`` variants); they never come from summing a finer breakdown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import pct_change, ratio
from orderlake.operators.selection import SALES_LINES_SQL, SELECTED_LINES_SQL, Selection, apply_selection
from orderlake.schemas import TOTAL



def _mean(col: str) -> Column:
    # Exact decimal sum over the line count; avoids avg's decimal rounding.
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def _kpi_columns(orders: Column, customers: Column) -> list[Column]:
    return [
        orders.alias("orders"),
        customers.alias("customers"),
        F.sum("quantity").alias("items"),
        F.sum("sales_amount").alias("revenue"),
        F.sum("profit").alias("profit"),
        _mean("discount").alias("avg_discount"),
    ]


def _kpi_finish(df: DataFrame) -> DataFrame:
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(TOTAL)
    profit = F.coalesce(F.col("profit"), F.lit(0)).cast(TOTAL)
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return df.select(
        orders.alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        revenue.alias("revenue"),
        profit.alias("profit"),
        (ratio(profit, revenue) * 100.0).alias("margin"),
        ratio(revenue, orders).alias("aov"),
        F.coalesce(F.col("avg_discount"), F.lit(0.0)).alias("avg_discount"),
    )


def kpis(sales: DataFrame) -> DataFrame:
    """One row: distinct orders and customers, units, revenue, profit, margin, aov, mean discount.

    All zeros without lines; a ratio whose divisor is 0 is 0.
    """
    return _kpi_finish(sales.agg(*_kpi_columns(F.count_distinct("order_id"), F.count_distinct("customer_id"))))


def _estimated_distinct(column: str, lg_buckets: int) -> Column:
    """Estimated number of different values.

    The sketches merge map-side. They list few values exactly before they start
    to estimate, so small numbers are right; 2 ** 12 buckets err by about 1.6 %.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_buckets)), F.lit(0))


def approx_kpis(sales: DataFrame, lg_buckets: int = 12) -> DataFrame:
    """As ``kpis`` with estimates of distinct orders and customers; aov uses the estimated orders."""
    return _kpi_finish(sales.agg(*_kpi_columns(_estimated_distinct("order_id", lg_buckets), _estimated_distinct("customer_id", lg_buckets))))


def approx_daily_distinct(orders: DataFrame, lg_buckets: int = 12) -> DataFrame:
    """Per order_date, estimated distinct orders and customers (repeats do not count)."""
    return orders.groupBy("order_date").agg(
        _estimated_distinct("order_id", lg_buckets).alias("orders"), _estimated_distinct("customer_id", lg_buckets).alias("customers")
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Per order_date with lines: distinct orders, revenue, profit and unrounded aov."""
    return (
        sales.groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("sales_amount").cast(TOTAL).alias("revenue"),
            F.sum("profit").cast(TOTAL).alias("profit"),
        )
        .withColumn("aov", ratio(F.col("revenue"), F.col("orders")))
    )


def _non_null(sales: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return sales.where(cond)


def product_performance(sales: DataFrame) -> DataFrame:
    """Per (product_name, category, sub_category): units, revenue, profit, mean discount."""
    keys = ["product_name", "category", "sub_category"]
    return _non_null(sales, keys).groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("sales_amount").cast(TOTAL).alias("revenue"),
        F.sum("profit").cast(TOTAL).alias("profit"),
        _mean("discount").alias("avg_discount"),
    )


def customer_performance(sales: DataFrame) -> DataFrame:
    """Per (customer_id, customer_name, order city, order state): orders, revenue, profit."""
    keys = ["customer_id", "customer_name", "city", "state"]
    return _non_null(sales, keys).groupBy(*keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount").cast(TOTAL).alias("revenue"),
        F.sum("profit").cast(TOTAL).alias("profit"),
    )


def _breakdown(sales: DataFrame, key: str, with_profit: bool, with_orders: bool) -> DataFrame:
    aggs = [F.sum("sales_amount").cast(TOTAL).alias("revenue")]
    if with_profit:
        aggs.append(F.sum("profit").cast(TOTAL).alias("profit"))
    if with_orders:
        aggs.append(F.count_distinct("order_id").alias("orders"))
    return _non_null(sales, [key]).groupBy(key).agg(*aggs)


def by_segment(sales: DataFrame) -> DataFrame:
    """Revenue and profit per order segment (exact text)."""
    return _breakdown(sales, "segment", True, False)


def by_region(sales: DataFrame) -> DataFrame:
    """Revenue and profit per order region."""
    return _breakdown(sales, "region", True, False)


def by_ship_mode(sales: DataFrame) -> DataFrame:
    """Revenue and distinct orders per ship mode."""
    return _breakdown(sales, "ship_mode", False, True)


def by_category(sales: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per category; an order counts in each category it touches."""
    return _breakdown(sales, "category", True, True)


def by_state(sales: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per order state."""
    return _breakdown(sales, "state", True, True)


# Leader dimensions: output name and the sales-line column that keys it.
LEADER_DIMENSIONS = [("category", "category"), ("day", "order_date"), ("state", "state"), ("segment", "segment")]


def leaders(sales: DataFrame) -> DataFrame:
    """Top category, day, state and segment by revenue, as (dimension, value, revenue).

    One scan feeds all four groupings through grouping sets (an Expand before
    the partial aggregate); ties go to the smaller key, so the earliest day
    wins. A dimension without groups has no row.
    """
    cols = [col for _, col in LEADER_DIMENSIONS]
    grouped = (
        sales.select(*cols, "sales_amount")
        .groupingSets([[c] for c in cols], *cols)
        .agg(F.sum("sales_amount").cast(TOTAL).alias("revenue"), F.grouping_id().alias("_gid"))
    )
    dimension = None
    value = None
    for i, (name, col) in enumerate(LEADER_DIMENSIONS):
        # grouping_id has a bit per column, set when the column is rolled up.
        gid = (1 << len(cols)) - 1 - (1 << (len(cols) - 1 - i))
        text = F.date_format(F.col(col), "yyyy-MM-dd") if col == "order_date" else F.col(col)
        is_dim = F.col("_gid") == gid
        dimension = F.when(is_dim, F.lit(name)) if dimension is None else dimension.when(is_dim, F.lit(name))
        value = F.when(is_dim, text) if value is None else value.when(is_dim, text)
    per_group = grouped.select(dimension.alias("dimension"), value.alias("value"), "revenue").where(
        F.col("value").isNotNull()
    )
    w = Window.partitionBy("dimension").orderBy(F.col("revenue").desc(), F.col("value").asc())
    return per_group.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "dimension", "value", "revenue"
    )


def _rank(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    # Top-k (TakeOrderedAndProject) before numbering the n survivors.
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n best product groups by revenue with rank and mean discount; n in 3..20."""
    if not 3 <= n <= 20:
        raise ValueError("n must lie between 3 and 20")
    order = [F.col("revenue").desc(), F.col("product_name").asc(), F.col("category").asc(), F.col("sub_category").asc()]
    return _rank(product_performance(sales), order, n).select(
        "rank", "product_name", "category", "sub_category", "units_sold", "revenue", "profit", "avg_discount"
    )


def top_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n best customer rows by revenue, with the share of all selected revenue they hold.

    Grouping sets give the selection's total in the same pass as its customers;
    customers without a name or place count in the total alone.
    """
    keys = ["customer_id", "customer_name", "city", "state"]
    grouped = sales.groupingSets([keys, []], *keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount").cast(TOTAL).alias("revenue"),
        F.sum("profit").cast(TOTAL).alias("profit"),
        (F.grouping_id() > 0).alias("_total"),
    )
    unnamed = ~F.col("_total") & F.greatest(*[F.col(c).isNull() for c in keys])
    order = [F.col("_total").desc(), unnamed.asc(), F.col("revenue").desc(), *[F.col(c).asc() for c in keys]]
    # The total and n customers are left, or fewer and some unnamed ones.
    ranked = _rank(grouped, order, n + 1).where(~unnamed)
    everything = Window.partitionBy(F.lit(0))
    held = F.sum(F.when(~F.col("_total"), F.col("revenue"))).over(everything)
    share = ratio(held, F.max(F.when(F.col("_total"), F.col("revenue"))).over(everything)) * 100.0
    return ranked.withColumn("customer_concentration", share).where(~F.col("_total")).select(
        (F.col("rank") - 1).alias("rank"), *keys, "orders", "revenue", "profit", "customer_concentration"
    )


def state_leaderboard(sales: DataFrame, n: int = 15) -> DataFrame:
    """The n best states by revenue with profit and distinct orders."""
    order = [F.col("revenue").desc(), F.col("state").asc()]
    return _rank(by_state(sales), order, n).select("rank", "state", "revenue", "profit", "orders")


COMPARED_METRICS = ["revenue", "profit", "orders", "customers", "margin", "aov"]


def compare_periods(sales: DataFrame, selection: Selection, min_date: DataFrame | dt.date | None = None) -> DataFrame:
    """Current versus previous period: six metrics with their percent change.

    Both periods come from one scan of the adjacent range, grouped by a
    period label. ``previous`` is NULL when comparison is off, the range is
    reversed, the previous start precedes ``min_date`` (a date or a one-row
    frame with a ``min_date`` column), or the previous period has no lines.
    """
    prev = selection.previous() if selection.compare_previous else None
    reversed_range = selection.start_date > selection.end_date
    if prev is not None and not reversed_range:
        span = apply_selection(sales, Selection(
            start_date=prev.start_date, end_date=selection.end_date,
            cities=selection.cities, categories=selection.categories, segments=selection.segments,
            regions=selection.regions, ship_modes=selection.ship_modes,
        ))
        period = F.when(F.col("order_date") >= F.lit(selection.start_date), "current").otherwise("previous")
    else:
        span = apply_selection(sales, selection)
        period = F.lit("current")
    per_period = (
        span.withColumn("_period", period)
        .groupBy("_period")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("sales_amount").alias("revenue"),
            F.sum("profit").alias("profit"),
            F.count(F.lit(1)).alias("lines"),
        )
    )

    def pick(period_name: str, metric: str) -> Column:
        return F.max(F.when(F.col("_period") == period_name, F.col(metric)))

    folded_cols = [pick(p, m).alias(f"{p}_{m}") for p in ("current", "previous") for m in ("orders", "customers", "revenue", "profit", "lines")]
    if isinstance(min_date, DataFrame):
        stacked = per_period.unionByName(min_date.select("min_date"), allowMissingColumns=True)
        folded = stacked.agg(*folded_cols, F.min("min_date").alias("_min_date"))
    else:
        folded = per_period.agg(*folded_cols).withColumn("_min_date", F.lit(min_date).cast("date"))

    has_previous = F.lit(prev is not None and not reversed_range)
    if prev is not None:
        has_previous = (
            has_previous
            & (F.coalesce(F.col("previous_lines"), F.lit(0)) > 0)
            & (F.col("_min_date").isNull() | (F.lit(prev.start_date) >= F.col("_min_date")))
        )

    def metrics(p: str, zero_fill: bool) -> dict[str, Column]:
        def v(m):
            c = F.col(f"{p}_{m}").cast("double")
            return F.coalesce(c, F.lit(0.0)) if zero_fill else c

        revenue, profit, orders = v("revenue"), v("profit"), v("orders")
        return {
            "revenue": revenue,
            "profit": profit,
            "orders": orders,
            "customers": v("customers"),
            "margin": ratio(profit, revenue) * 100.0,
            "aov": ratio(revenue, orders),
        }

    cur = metrics("current", True)
    prv = metrics("previous", True)
    rows = []
    for m in COMPARED_METRICS:
        previous_value = F.when(has_previous, prv[m])
        rows.append(F.struct(
            F.lit(m).alias("metric"),
            cur[m].alias("current"),
            previous_value.alias("previous"),
            pct_change(cur[m], previous_value).alias("change_pct"),
        ))
    return folded.select(F.explode(F.array(*rows)).alias("_m")).select("_m.*")


# Expected-result SQL (DuckDB) over the warehouse tables, for the default selection.

_LINES = f"({SELECTED_LINES_SQL})"

KPIS_SQL = f"""
SELECT orders, customers, items, revenue, profit,
       CASE WHEN revenue = 0 THEN 0 ELSE profit::DOUBLE / revenue::DOUBLE END * 100 AS margin,
       CASE WHEN orders = 0 THEN 0 ELSE revenue::DOUBLE / orders END AS aov,
       avg_discount
FROM (
  SELECT count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
         COALESCE(sum(quantity), 0)::BIGINT AS items, COALESCE(sum(sales_amount), 0)::DECIMAL(24,4) AS revenue,
         COALESCE(sum(profit), 0)::DECIMAL(24,4) AS profit,
         COALESCE(sum(discount)::DOUBLE / count(discount), 0) AS avg_discount
  FROM {_LINES}
)
"""

DAILY_TREND_SQL = f"""
SELECT order_date, orders, revenue, profit, revenue::DOUBLE / orders AS aov FROM (
  SELECT order_date, count(DISTINCT order_id)::BIGINT AS orders, sum(sales_amount)::DECIMAL(24,4) AS revenue,
         sum(profit)::DECIMAL(24,4) AS profit
  FROM {_LINES} GROUP BY order_date
)
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_name, category, sub_category, sum(quantity)::BIGINT AS units_sold,
       sum(sales_amount)::DECIMAL(24,4) AS revenue, sum(profit)::DECIMAL(24,4) AS profit,
       sum(discount)::DOUBLE / count(discount) AS avg_discount
FROM {_LINES}
WHERE product_name IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY product_name, category, sub_category
"""

CUSTOMER_PERFORMANCE_SQL = f"""
SELECT customer_id, customer_name, city, state, count(DISTINCT order_id)::BIGINT AS orders,
       sum(sales_amount)::DECIMAL(24,4) AS revenue, sum(profit)::DECIMAL(24,4) AS profit
FROM {_LINES}
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
GROUP BY customer_id, customer_name, city, state
"""


def _breakdown_sql(key: str, with_profit: bool, with_orders: bool) -> str:
    cols = ["sum(sales_amount)::DECIMAL(24,4) AS revenue"]
    if with_profit:
        cols.append("sum(profit)::DECIMAL(24,4) AS profit")
    if with_orders:
        cols.append("count(DISTINCT order_id)::BIGINT AS orders")
    return f"SELECT {key}, {', '.join(cols)} FROM {_LINES} WHERE {key} IS NOT NULL GROUP BY {key}"


BY_SEGMENT_SQL = _breakdown_sql("segment", True, False)
BY_REGION_SQL = _breakdown_sql("region", True, False)
BY_SHIP_MODE_SQL = _breakdown_sql("ship_mode", False, True)
BY_CATEGORY_SQL = _breakdown_sql("category", True, True)
BY_STATE_SQL = _breakdown_sql("state", True, True)

LEADERS_SQL = f"""
SELECT dimension, value, revenue FROM (
  SELECT dimension, value, revenue, row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, value ASC) AS rn
  FROM (
    SELECT 'category' AS dimension, category AS value, sum(sales_amount)::DECIMAL(24,4) AS revenue FROM {_LINES} WHERE category IS NOT NULL GROUP BY category
    UNION ALL SELECT 'day', strftime(order_date, '%Y-%m-%d'), sum(sales_amount)::DECIMAL(24,4) FROM {_LINES} WHERE order_date IS NOT NULL GROUP BY order_date
    UNION ALL SELECT 'state', state, sum(sales_amount)::DECIMAL(24,4) FROM {_LINES} WHERE state IS NOT NULL GROUP BY state
    UNION ALL SELECT 'segment', segment, sum(sales_amount)::DECIMAL(24,4) FROM {_LINES} WHERE segment IS NOT NULL GROUP BY segment
  )
) WHERE rn = 1
"""

TOP_N_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, product_name, category, sub_category)::INTEGER AS rank,
       product_name, category, sub_category, units_sold, revenue, profit, avg_discount
FROM ({PRODUCT_PERFORMANCE_SQL}) QUALIFY rank <= 10
"""

TOP_CUSTOMERS_SQL = f"""
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY revenue DESC, customer_id, customer_name, city, state)::INTEGER AS rank, *
  FROM ({CUSTOMER_PERFORMANCE_SQL}) QUALIFY rank <= 10
),
total AS (SELECT sum(sales_amount) AS t FROM {_LINES})
SELECT rank, customer_id, customer_name, city, state, orders, revenue, profit,
       CASE WHEN COALESCE(total.t, 0) = 0 THEN 0
            ELSE (sum(revenue) OVER ())::DOUBLE / total.t::DOUBLE * 100 END AS customer_concentration
FROM ranked, total
"""

STATE_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, state)::INTEGER AS rank, state, revenue, profit, orders
FROM ({BY_STATE_SQL}) QUALIFY rank <= 15
"""


def _period_sql(start: str, end: str) -> str:
    return f"""SELECT count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
         COALESCE(sum(sales_amount), 0) AS revenue, COALESCE(sum(profit), 0) AS profit, count(*) AS lines
  FROM ({SALES_LINES_SQL}) WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}'"""


def _metric_rows(p: str) -> dict[str, str]:
    return {
        "revenue": f"{p}.revenue::DOUBLE",
        "profit": f"{p}.profit::DOUBLE",
        "orders": f"{p}.orders::DOUBLE",
        "customers": f"{p}.customers::DOUBLE",
        "margin": f"CASE WHEN {p}.revenue = 0 THEN 0 ELSE {p}.profit::DOUBLE / {p}.revenue::DOUBLE * 100 END",
        "aov": f"CASE WHEN {p}.orders = 0 THEN 0 ELSE {p}.revenue::DOUBLE / {p}.orders END",
    }


# The default comparison: 2023 against the 365 days before it.
COMPARE_PERIODS_SQL = f"""
WITH cur AS ({_period_sql('2023-01-01', '2023-12-31')}),
prv AS ({_period_sql('2022-01-01', '2022-12-31')}),
bounds AS (SELECT min(order_date) AS min_date FROM fact_orders),
flags AS (SELECT prv.lines > 0 AND (bounds.min_date IS NULL OR DATE '2022-01-01' >= bounds.min_date) AS has_prev FROM prv, bounds),
rows AS (
{chr(10).join(
    ("  " if i == 0 else "  UNION ALL ")
    + f"SELECT '{m}' AS metric, {c} AS current, CASE WHEN flags.has_prev THEN {p} END AS previous FROM cur, prv, flags"
    for i, (m, c, p) in enumerate(
        (m, _metric_rows('cur')[m], _metric_rows('prv')[m]) for m in COMPARED_METRICS
    )
)}
)
SELECT metric, current, previous,
       CASE WHEN previous IS NULL OR previous = 0 THEN NULL ELSE (current - previous) / previous * 100 END AS change_pct
FROM rows
"""


# Money metrics are shown as amounts, counts as whole numbers, ratios as percents.
_LABEL_KIND = {"revenue": "money", "profit": "money", "aov": "money", "orders": "count", "customers": "count", "margin": "percent"}


def compare_periods_labels(comparison: DataFrame) -> DataFrame:
    """The period comparison with display labels for current, previous and change.

    Amounts print as '$1,234.50' (a negative one as '$-1.00'), counts as
    '1,234', margins and changes as '12.3%'; a missing value has no label.
    """
    from orderlake.functions.formatting import count_label, money_label, percent_label

    def label(col: str) -> Column:
        value = F.col(col)
        kind = F.col("metric")
        return (
            F.when(value.isNull(), F.lit(None).cast("string"))
            .when(kind.isin([m for m, k in _LABEL_KIND.items() if k == "money"]), money_label(value))
            .when(kind.isin([m for m, k in _LABEL_KIND.items() if k == "count"]), count_label(value))
            .otherwise(percent_label(value))
        )

    return comparison.select(
        "*",
        label("current").alias("current_label"),
        label("previous").alias("previous_label"),
        percent_label(F.col("change_pct")).alias("change_label"),
    )
