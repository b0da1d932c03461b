"""Incremental maintenance: upserting feed lines into the order-line facts and
rebuilding the orders they touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import CLEAN_LINES_CTE
from orderlake.operators.duplicates import latest_versions
from orderlake.operators.model import model_order_items
from orderlake.schemas import MONEY, ORDER_HEADER, RECEIVED_AT


def newest_feed_lines(lines_with_arrival: DataFrame) -> DataFrame:
    """The newest clean version of each row_id (clean lines carrying received_at)."""
    return latest_versions(lines_with_arrival)


def upsert_items(items: DataFrame, newest_lines: DataFrame) -> DataFrame:
    """Order-line facts with the feed's newest lines merged in by item_id.

    Existing rows whose item_id the feed does not carry stay unchanged, with
    their repeats; every feed line appears once. Re-running on the output with
    the same feed gives the same rows. Plans as one anti join and a union.
    """
    incoming = model_order_items(newest_lines)
    kept = items.join(incoming.select("item_id"), "item_id", "left_anti").select(*incoming.columns)
    return kept.unionByName(incoming)


def touched_orders(items: DataFrame, newest_lines: DataFrame) -> DataFrame:
    """Order ids the feed touches: those of its lines and of the item rows they replace."""
    ids = newest_lines.select("row_id", "order_id")
    replaced = items.join(ids.select(F.col("row_id").alias("item_id")), "item_id", "left_semi").select("order_id")
    return ids.select("order_id").unionByName(replaced).where(F.col("order_id").isNotNull()).distinct()


def refresh_orders(orders: DataFrame, upserted_items: DataFrame, newest_lines: DataFrame, items_before: DataFrame) -> DataFrame:
    """Order facts after an upsert: touched orders rebuilt, all others kept as they are.

    A touched order becomes one row. Its count and totals cover all of its
    lines in the upserted facts, resent or not. Its header is that of its
    newest feed line, or what the order had if the feed has no line of it any
    more. An order that lost its last line goes.
    """
    return rebuild_orders(orders, upserted_items, newest_lines, touched_orders(items_before, newest_lines))


def rebuild_orders(orders: DataFrame, upserted_items: DataFrame, newest_lines: DataFrame, touched: DataFrame) -> DataFrame:
    """``refresh_orders`` for known ``touched_orders``, which it reads several times."""
    untouched = orders.join(touched, "order_id", "left_anti")
    header = [c for c in ORDER_HEADER if c in orders.columns]
    known = orders.join(touched, "order_id", "left_semi").select("order_id", F.struct(*header).alias("_h"), F.lit(None).cast("timestamp").alias("_at"), F.lit(0).cast("bigint").alias("_row"))
    sent = newest_lines.select("order_id", F.struct(*header), F.col(RECEIVED_AT), -F.col("row_id"))
    # Feed lines rank by arrival, then by lowest row_id, and before any known header.
    rank = F.struct(F.col("_at").isNotNull(), "_at", "_row", "_h")
    headers = known.union(sent).groupBy("order_id").agg(F.max_by("_h", rank).alias("_h")).select("order_id", "_h.*")
    totals = upserted_items.join(touched, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.bround(F.sum("sales_amount"), 4).cast(MONEY).alias("sales_total"),
        F.bround(F.sum("profit"), 4).cast(MONEY).alias("profit_total"),
    )
    rebuilt = headers.join(totals, "order_id").select(*orders.columns)
    return untouched.select(*orders.columns).unionByName(rebuilt)


def upsert_dimension(dimension: DataFrame, modelled: DataFrame) -> DataFrame:
    """A dimension in which every id of ``modelled`` has the one row it has there; rows of other ids stay."""
    key = dimension.columns[0]
    return dimension.join(modelled.select(key), key, "left_anti").select(*dimension.columns).unionByName(modelled.select(*dimension.columns))


def _row_hash(df: DataFrame) -> Column:
    """A hash of a whole row that tells NULL from every value."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")


def differing_parts(before: DataFrame, after: DataFrame, part: Column) -> DataFrame:
    """(part) whose rows are not the same in both tables, repeats included."""
    both = before.select(part.alias("part"), _row_hash(before).alias("h"), F.lit(1).alias("n")).union(after.select(part, -_row_hash(after), F.lit(-1)))
    return both.groupBy("part").agg(F.sum("h").alias("h"), F.sum("n").alias("n")).where("h != 0 or n != 0").select("part")


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: the table's sizes, and how many different keys (its first column) are new, gone or have other rows."""
    key = before.columns[0]
    rows = lambda df, old: df.select(F.col(key).alias("key"), _row_hash(df).alias("h"), F.lit(old).alias("old"))
    sums = rows(before, True).union(rows(after.select(*before.columns), False)).groupBy("key").agg(
        F.count_if("old").alias("o"), F.count_if(~F.col("old")).alias("n"), F.sum(F.when(F.col("old"), F.col("h")).otherwise(-F.col("h"))).alias("h")
    )
    zero = F.lit(0).cast("bigint")
    return sums.agg(
        F.coalesce(F.sum("o"), zero).alias("rows_before"),
        F.coalesce(F.sum("n"), zero).alias("rows_after"),
        F.count_if(F.expr("o = 0")).alias("added"),
        F.count_if(F.expr("n = 0")).alias("removed"),
        F.count_if(F.expr("o > 0 and n > 0 and (o != n or h != 0)")).alias("changed"),
    ).select(F.lit(name).alias("table_name"), "*")


# Expected-result SQL (DuckDB) over order_feed and fact_order_items.

NEWEST_LINES_CTE = f"""{CLEAN_LINES_CTE},
newest AS (
  SELECT * FROM clean_arrivals
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, sales, quantity, discount, profit, order_id, product_id) = 1
)"""

INCREMENTAL_FEED_LOAD_SQL = f"""
WITH {NEWEST_LINES_CTE},
incoming AS (SELECT row_id AS item_id, order_id, product_id, sales AS sales_amount, quantity, discount, profit FROM newest)
SELECT i.item_id, i.order_id, i.product_id, i.sales_amount, i.quantity, i.discount, i.profit
FROM fact_order_items i WHERE NOT EXISTS (SELECT 1 FROM incoming n WHERE n.item_id = i.item_id)
UNION ALL
SELECT * FROM incoming
"""
