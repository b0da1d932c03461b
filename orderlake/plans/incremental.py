"""Incremental jobs: bring line facts, order facts, dimensions and marts up to date with the feed.

The fact tables are stored in parts: lines by ranges of their ids, orders by
month. A run reads the feed once and writes only parts whose rows change.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.operators.incremental import differing_parts, newest_feed_lines, rebuild_orders, table_changes, touched_orders, upsert_dimension, upsert_items
from orderlake.operators.model import current_customers, model_products, order_headers
from orderlake.plans.refresh import build_marts
from orderlake.schemas import BASE_TABLES, CUSTOMER_ATTRIBUTES
from orderlake.session import materialize, new_work_dir
from orderlake.sources.feed import read_feed, scan_feed
from orderlake.sources.warehouse import VersionedStore, Warehouse, read_table, table_path

ITEMS_PER_PART = 1_000_000


def item_part(item_id: Column) -> Column:
    """The part of the line facts that holds an id."""
    return F.coalesce(F.floor(item_id / ITEMS_PER_PART).cast("string"), F.lit("none"))


def order_part(order_date: Column) -> Column:
    """The part of the order facts that holds a date."""
    return F.coalesce(F.date_format(order_date, "yyyy-MM"), F.lit("none"))


class _Update:
    """One run over a store: its base version, the feed's newest lines, and the parts it replaces."""

    def __init__(self, spark: SparkSession, location: str, root: str):
        self.spark, self.location = spark, location
        self.store = VersionedStore(spark, root)
        self.base, self.version = self.store.current(), self.store.new_version()
        scanned = scan_feed(read_feed(spark, table_path(location, "order_feed")))
        self.newest = materialize(spark, newest_feed_lines(cleaning.clean_lines(scanned, keep_received_at=True)), "newest_feed_lines")
        self.replaced: dict[str, list[str]] = {}

    def before(self, name: str, only: Iterable[str] | None = None) -> DataFrame:
        """A table as it was; on the first run that of the location."""
        return self.store.read(name, self.base, only) if self.base else read_table(self.spark, self.location, name)

    def after(self, name: str) -> DataFrame:
        """A fact table as it will be once this run is committed."""
        gone = self.replaced[name]
        part = item_part(F.col("item_id")) if name == "fact_order_items" else order_part(F.col("order_date"))
        kept = self.before(name).where(~part.isin(gone)) if self.base else None
        new = self.store.written(name, self.version)
        if new is None:
            return kept
        return new if kept is None else kept.unionByName(new.select(*kept.columns))

    def write(self, name: str, after: DataFrame, part: Column, touched: list[str]) -> None:
        """Write the parts among ``touched`` whose rows differ in ``after``; on the first run all parts."""
        self.replaced[name] = []
        if self.base is None:
            self.store.write_parts(self.version, name, after, part)
            return
        staged = materialize(self.spark, after.where(part.isin(touched)), name)
        # Parts are few, whatever the number of rows.
        self.replaced[name] = [row.part for row in differing_parts(self.before(name, touched).select(*staged.columns), staged, part).collect()]
        if self.replaced[name]:
            self.store.write_parts(self.version, name, staged.where(part.isin(self.replaced[name])), part)

    def merge_items(self) -> None:
        part = item_part(F.col("item_id"))
        self.touched_items = [r.part for r in self.newest.select(item_part(F.col("row_id")).alias("part")).distinct().collect()]
        self.write("fact_order_items", upsert_items(self.before("fact_order_items", self.touched_items), self.newest), part, self.touched_items)

    def refresh_orders(self) -> None:
        orders, items = self.before("fact_orders"), self.before("fact_order_items", self.touched_items)
        touched = materialize(self.spark, touched_orders(items, self.newest), "touched_orders")
        known = orders.join(touched, "order_id", "left_semi").select("order_date")
        months = known.union(self.newest.select("order_date")).select(order_part(F.col("order_date")).alias("part")).distinct().collect()
        refreshed = rebuild_orders(orders, self.after("fact_order_items"), self.newest, touched)
        self.write("fact_orders", refreshed, order_part(F.col("order_date")), [r.part for r in months])

    def commit(self) -> None:
        self.store.commit(self.version, self.base, self.replaced)


def incremental_feed_load(spark: SparkSession, location: str, target_root: str | None = None) -> DataFrame:
    """Merge the feed's newest clean lines into ``fact_order_items`` and replace it atomically.

    The target is a versioned store; its current version (or the location's
    table on the first load) is the input. Only parts with other rows are
    written, and they count once the new version is committed. A stop before
    that leaves the old table current, and re-running gives the same rows.
    """
    update = _Update(spark, location, target_root or new_work_dir(spark, "items"))
    update.merge_items()
    update.commit()
    return update.store.read("fact_order_items", update.version)


def incremental_order_refresh(spark: SparkSession, location: str, target_root: str | None = None) -> DataFrame:
    """Upsert the feed's lines, then rebuild every order the feed touched.

    Both fact tables are committed together; returns the refreshed order facts.
    """
    update = _Update(spark, location, target_root or new_work_dir(spark, "orders"))
    update.merge_items()
    update.refresh_orders()
    update.commit()
    return update.store.read("fact_orders", update.version)


def incremental_warehouse_run(spark: SparkSession, location: str, target_root: str | None = None) -> DataFrame:
    """Bring a whole warehouse up to date with the feed, and report what changed.

    Facts follow the feed's newest lines; customers and products that the feed
    knows get their row from its current lines. All tables and marts become
    current together. Returns a row per base table: its size before and after,
    and how many keys are new, gone or have other rows.
    """
    update = _Update(spark, location, target_root or new_work_dir(spark, "warehouse"))
    update.merge_items()
    update.refresh_orders()
    customers = current_customers(order_headers(update.newest, ["customer_id", *CUSTOMER_ATTRIBUTES]))
    dimensions = {"dim_customers": customers, "dim_products": model_products(update.newest)}
    dimensions = {name: materialize(spark, rows, name) for name, rows in dimensions.items()}
    update.store.write(update.version, {name: upsert_dimension(update.before(name), rows) for name, rows in dimensions.items()})
    customers, products = (update.store.read(name, update.version) for name in dimensions)
    new = Warehouse(customers, products, update.after("fact_orders"), update.after("fact_order_items"))
    update.store.write(update.version, build_marts(new))
    report = None
    for name in BASE_TABLES:
        row = table_changes(name, update.before(name), new.tables()[name])
        report = row if report is None else report.union(row)
    report = materialize(spark, report, "changes")
    update.commit()
    return report
