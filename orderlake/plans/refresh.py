"""Batch jobs that write: full refresh, mart refresh, exports, report, JDBC load.

Each writing job validates before it writes, writes into a new version of a
versioned store, and commits that version last, so a failure leaves what
readers see unchanged.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, duplicates, marts, metrics, quality
from orderlake.operators.model import MODEL_ORDERS_CTE, Model, build_current_model, build_model, order_headers
from orderlake.schemas import BASE_TABLES, CLEAN_LINE, TOTAL
from orderlake.session import materialize, new_work_dir
from orderlake.sources import files
from orderlake.sources.feed import MALFORMED, read_feed, read_tsv_rows, scan_feed
from orderlake.sources.jdbc import count_rows_jdbc, replace_tables_jdbc
from orderlake.sources.warehouse import VersionedStore, Warehouse, read_warehouse, table_path

# Names of the exported clean tables, by warehouse table.
EXPORT_NAMES = {
    "dim_customers": "customers_clean",
    "dim_products": "products_clean",
    "fact_orders": "orders_clean",
    "fact_order_items": "order_items_clean",
}

EXPORT_ORDER = {"dim_customers": ["customer_name", "customer_id"], "dim_products": ["category", "product_name", "product_id"]}

# Keys that must be unique before a load: the order and order-line facts.
LOAD_KEYS = {"fact_orders": "order_id", "fact_order_items": "item_id"}

# Duplicate keys quoted in a validation error; the check itself counts all.
QUOTED_KEYS = 20


class KeyValidationError(ValueError):
    """Modelled tables hold repeated primary keys; nothing was written.

    The message quotes some keys; ``repeated`` is a DataFrame of all of them.
    """

    def __init__(self, problems: dict[str, tuple[int, list[str]]], repeated: DataFrame):
        self.problems, self.repeated = problems, repeated
        parts = [
            f"{table}: {count} repeated {LOAD_KEYS.get(table, 'key')} values, e.g. {', '.join(keys)}"
            for table, (count, keys) in problems.items()
        ]
        super().__init__("primary keys repeat; warehouse left unchanged. " + "; ".join(parts))


def validate_keys(tables: dict[str, DataFrame], keys: dict[str, str] = LOAD_KEYS) -> None:
    """Raise ``KeyValidationError`` if any key column holds a value twice."""
    dupes = quality.check_primary_keys(tables, keys)
    # One row per table with its number of repeated keys; the quoted examples
    # come from a bounded top-k per table, never from collecting every key.
    summary = dupes.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    problems = {}
    for row in summary.collect():
        examples = [
            r.key_value
            for r in dupes.where(F.col("table_name") == row.table_name).orderBy("key_value").limit(QUOTED_KEYS).collect()
        ]
        problems[row.table_name] = (row.n, examples)
    if problems:
        raise KeyValidationError(problems, dupes)


def _written(store: VersionedStore, version: str, names) -> dict[str, DataFrame]:
    return {name: store.read(name, version) for name in names}


def build_marts(w: Warehouse) -> dict[str, DataFrame]:
    """The three stored marts of a warehouse."""
    return {
        "daily_sales": marts.daily_sales(w.orders),
        "top_products": marts.top_products(w.items, w.products),
        "customer_summary": marts.customer_summary(w.customers, w.orders),
    }


def _warehouse_of(tables: dict[str, DataFrame]) -> Warehouse:
    return Warehouse(tables["dim_customers"], tables["dim_products"], tables["fact_orders"], tables["fact_order_items"])


def _row_counts(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    parts = None
    for name, df in counts.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        parts = part if parts is None else parts.unionByName(part)
    return parts


@dataclass(frozen=True)
class RefreshResult:
    """Where a full refresh wrote, and its one-row summary."""

    version: str
    warehouse_root: str
    export_root: str
    summary_path: str
    summary: DataFrame


def run_summary(store: VersionedStore, version: str) -> DataFrame:
    """The refresh summary: table sizes, totals, leaders and failing checks.

    Built from the written tables as one-row parts stacked with unionByName
    and folded by one aggregate.
    """
    t = _written(store, version, BASE_TABLES)
    w = _warehouse_of(t)
    daily = store.read("daily_sales", version)
    counts = {name: df.agg(F.count(F.lit(1)).alias(key)) for name, df, key in (
        ("c", w.customers, "customers"), ("p", w.products, "products"),
        ("o", w.orders, "orders"), ("i", w.items, "order_items"))}
    totals = metrics.warehouse_totals(w.orders, w.customers).select("revenue", "profit")
    cat = metrics.top_category(w.items, w.products).select(
        F.col("category").alias("top_category"), F.col("revenue").alias("top_category_revenue"), F.lit(True).alias("_c"))
    day = metrics.best_day(daily).select(
        F.col("order_date").alias("best_day"), F.col("revenue").alias("best_day_revenue"))
    state = metrics.top_state(w.orders).select(
        F.col("state").alias("top_state"), F.col("revenue").alias("top_state_revenue"))
    issues = quality.quality_report(w.customers, w.products, w.orders, w.items).select(
        F.struct("position", "check_name").alias("_issue"))
    stacked = None
    for part in [*counts.values(), totals, cat, day, state, issues]:
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("customers", "products", "orders", "order_items")],
        F.max("revenue").cast(TOTAL).alias("revenue"),
        F.max("profit").cast(TOTAL).alias("profit"),
        F.max_by("top_category", "_c").alias("top_category"),
        F.max("top_category_revenue").cast(TOTAL).alias("top_category_revenue"),
        F.max("best_day").alias("best_day"),
        F.max("best_day_revenue").cast(TOTAL).alias("best_day_revenue"),
        F.max("top_state").alias("top_state"),
        F.max("top_state_revenue").cast(TOTAL).alias("top_state_revenue"),
        F.transform(F.sort_array(F.collect_list("_issue")), lambda s: s["check_name"]).alias("quality_issues"),
    )


def refresh_warehouse(spark: SparkSession, model: Model, store: VersionedStore) -> str:
    """Validate keys, write the four base tables and the three marts, then commit.

    The marts are computed from the written facts. Returns the new version;
    on a validation error nothing is written.
    """
    tables = model.tables()
    validate_keys(tables)
    version = store.new_version()
    store.write(version, tables)
    written = _written(store, version, BASE_TABLES)
    store.write(version, build_marts(_warehouse_of(written)))
    store.commit(version)
    return version


def export_clean_csv(store: VersionedStore, tables: dict[str, DataFrame]) -> str:
    """Write the four modelled tables as CSV folders into a new committed export version.

    Customers are in order of name and id, products of category and name.
    """
    version = store.new_version()
    for name, df in tables.items():
        if name in EXPORT_ORDER:
            df = df.orderBy(*EXPORT_ORDER[name])
        files.write_csv(df, store.path(version, EXPORT_NAMES.get(name, name)))
    store.commit(version)
    return version


def full_refresh(
    spark: SparkSession,
    raw_feed: DataFrame,
    warehouse_root: str,
    export_root: str,
    summary_root: str,
    consolidate: bool = True,
) -> RefreshResult:
    """The whole batch job over a raw feed.

    Scan (requiring the 21 columns), clean, consolidate to the current lines,
    model, validate keys, replace the warehouse and marts as one committed
    version, summarise, write the summary as JSON and export the clean tables
    as CSV. Without ``consolidate`` a feed that repeats a line is refused. A
    refused or stopped run leaves these folders as they were and can be run
    again into the same ones.
    """
    model = feed_model(spark, raw_feed, consolidate)
    store = VersionedStore(spark, warehouse_root)
    version = refresh_warehouse(spark, model, store)
    summary = run_summary(store, version)
    summary_path = f"{summary_root}/{version}/summary_json"
    files.write_json(summary, summary_path)
    export_store = VersionedStore(spark, export_root)
    export_clean_csv(export_store, _written(store, version, BASE_TABLES))
    return RefreshResult(version, warehouse_root, export_root, summary_path, spark.read.json(summary_path, schema=summary.schema))


def feed_model(spark: SparkSession, raw_feed: DataFrame, consolidate: bool = True) -> Model:
    """The modelled tables of the feed's current lines, or of all its clean lines unless these are to be consolidated."""
    lines = cleaning.clean_lines(scan_feed(raw_feed), keep_received_at=consolidate)
    if not consolidate:
        return build_model(materialize(spark, lines, "feed_lines"))
    newest = materialize(spark, duplicates.latest_versions(lines).select(*CLEAN_LINE.names), "newest_feed_lines")
    return build_current_model(newest, materialize(spark, order_headers(newest, duplicates.ORDER_LEVEL), "order_headers"))


def full_refresh_run(spark: SparkSession, location: str) -> DataFrame:
    """Full refresh of a warehouse from ``<location>/order_feed.parquet``; returns the summary row.

    Output goes to a fresh folder under the checkpoint root.
    """
    root = new_work_dir(spark, "full_refresh")
    raw = read_feed(spark, table_path(location, "order_feed"))
    return full_refresh(spark, raw, f"{root}/warehouse", f"{root}/export", f"{root}/run").summary


def refresh_marts(spark: SparkSession, location: str, mart_root: str | None = None) -> DataFrame:
    """Rebuild the three marts from a warehouse folder as one committed version.

    Returns (table_name, rows) counted from the written tables.
    """
    store = VersionedStore(spark, mart_root or new_work_dir(spark, "marts"))
    version = store.new_version()
    store.write(version, build_marts(read_warehouse(spark, location)))
    store.commit(version)
    return _row_counts(spark, {name: store.read(name, version) for name in ("daily_sales", "top_products", "customer_summary")})


def clean_feed_export(spark: SparkSession, location: str, export_root: str | None = None) -> DataFrame:
    """Clean and model the feed, then export the four tables as CSV.

    A new export becomes the current one once all four folders are written.
    Returns (table_name, rows) counted by reading the folders back.
    """
    root = export_root or new_work_dir(spark, "export")
    store = VersionedStore(spark, root)
    lines = materialize(spark, cleaning.clean_lines(scan_feed(read_feed(spark, table_path(location, "order_feed")))), "clean_lines")
    tables = build_model(lines).tables()
    version = export_clean_csv(store, tables)
    counts = {
        EXPORT_NAMES[name]: files.read_csv(spark, store.path(version, EXPORT_NAMES[name]), BASE_TABLES[name][0])
        for name in tables
    }
    return _row_counts(spark, counts)


def report_document(w: Warehouse, top_n: int = 5, first_days: int = 5) -> DataFrame:
    """The summary document as one row: totals, best customer, top products, first days.

    Lists hold at most ``top_n`` and ``first_days`` entries; parts are stacked
    with unionByName and folded by one aggregate.
    """
    m = build_marts(w)
    totals = metrics.warehouse_totals(w.orders, w.customers).select("orders", "revenue", "profit")
    best = metrics.best_customer(m["customer_summary"]).select(F.struct("*").alias("_best"))
    top = metrics.report_top_products(m["top_products"], top_n).select(F.struct("*").alias("_top"))
    first = metrics.report_first_days(m["daily_sales"], first_days).select(F.struct("*").alias("_day"))
    stacked = totals
    for part in (best, top, first):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(
        F.max("orders").alias("orders"),
        F.max("revenue").alias("revenue"),
        F.max("profit").alias("profit"),
        F.first("_best", ignorenulls=True).alias("best_customer"),
        F.transform(F.sort_array(F.collect_list("_top")), lambda s: s.dropFields("rank")).alias("top_products"),
        F.sort_array(F.collect_list("_day")).alias("sample_daily_sales"),
    )


def report_from_warehouse(spark: SparkSession, location: str, out_path: str | None = None) -> DataFrame:
    """Build the summary document from a warehouse folder and write it as JSON."""
    doc = report_document(read_warehouse(spark, location))
    path = out_path or f"{new_work_dir(spark, 'report')}/report_json"
    files.write_json(doc, path)
    return spark.read.schema(doc.schema).json(path)


# Columns of the flat report after section and position.
REPORT_COLUMNS = {
    "name": "string", "city": "string", "state": "string", "category": "string", "sub_category": "string", "order_date": "date",
    "orders": "bigint", "units": "bigint", "revenue": "decimal(24,4)", "profit": "decimal(24,4)", "avg_order_value": "decimal(24,4)",
}


def report_rows(document: DataFrame) -> DataFrame:
    """The summary document as a flat table: one row per entry, with its section and its place there."""

    def entry(section: str, position: Column, source: Column | None, **named: str) -> Column:
        value = lambda field: F.col(field) if source is None else source[field]
        columns = [(value(named[c]) if c in named else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()]
        return F.struct(F.lit(section).alias("section"), position.cast("int").alias("position"), *columns)

    sums = {"revenue": "revenue", "profit": "profit"}
    best = entry("best_customer", F.lit(1), F.col("best_customer"), name="customer_name", city="city", state="state", revenue="lifetime_value", profit="profit")
    product = lambda p, i: entry("top_product", i + 1, p, name="product_name", category="category", sub_category="sub_category", units="units_sold", **sums)
    day = lambda d, i: entry("sample_day", i + 1, d, order_date="order_date", orders="orders_count", avg_order_value="avg_order_value", **sums)
    entries = F.concat(
        F.array(entry("totals", F.lit(1), None, orders="orders", **sums)),
        F.filter(F.array(best), lambda _: F.col("best_customer").isNotNull()),
        F.transform("top_products", product),
        F.transform("sample_daily_sales", day),
    )
    return document.select(F.inline(entries))


def report_table(spark: SparkSession, location: str) -> DataFrame:
    """The summary report of a warehouse folder as a flat table, for tools that read no nested columns."""
    return report_rows(materialize(spark, report_document(read_warehouse(spark, location)), "report"))


def warehouse_database_load(
    spark: SparkSession,
    location: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    consolidate: bool = True,
) -> DataFrame:
    """Model the feed's current lines and replace the four tables in a SQL database over JDBC.

    Keys are validated first; on failure the database is not touched. Without
    ``url`` an in-memory embedded Derby database private to this process is
    used. Returns (table_name, rows) counted in the target afterwards.
    """
    url = url or f"jdbc:derby:memory:orderlake_{uuid.uuid4().hex};create=true"
    tables = feed_model(spark, read_feed(spark, table_path(location, "order_feed")), consolidate).tables()
    validate_keys(tables)
    replace_tables_jdbc(spark, tables, url, properties)
    parts = None
    for name in tables:
        part = count_rows_jdbc(spark, url, name, properties).select(
            F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("rows")
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def quarantine_rejects(spark: SparkSession, location: str, out_path: str | None = None) -> DataFrame:
    """Write every feed row that cleaning drops, with its reason, to a quarantine table."""
    rejects = cleaning.feed_rejects(scan_feed(read_feed(spark, table_path(location, "order_feed")), keep_row_id_text=True))
    path = out_path or f"{new_work_dir(spark, 'quarantine')}/feed_rejects"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def text_feed_load(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Clean lines of a feed that comes as tab-separated text files.

    Rows with a wrong number of fields go to a quarantine table as their
    original text; all others load.
    """
    rows = materialize(spark, read_tsv_rows(spark, path), "text_rows")
    bad = quarantine_path or f"{new_work_dir(spark, 'quarantine')}/malformed_rows"
    rows.where(F.col(MALFORMED).isNotNull()).select(F.col(MALFORMED).alias("row")).write.mode("errorifexists").parquet(bad)
    return cleaning.clean_lines(scan_feed(rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED)))


# Expected-result SQL (DuckDB) for the row counts the export and mart refresh return.
CLEAN_FEED_EXPORT_SQL = f"""
WITH {MODEL_ORDERS_CTE}
SELECT 'customers_clean' AS table_name, count(*)::BIGINT AS rows FROM model_customers
UNION ALL SELECT 'products_clean', count(*) FROM model_products
UNION ALL SELECT 'orders_clean', count(*) FROM model_orders
UNION ALL SELECT 'order_items_clean', count(*) FROM model_order_items
"""


__all__ = [
    "CLEAN_LINE",
    "KeyValidationError",
    "clean_feed_export",
    "full_refresh",
    "full_refresh_run",
    "quarantine_rejects",
    "refresh_marts",
    "report_from_warehouse",
    "validate_keys",
    "warehouse_database_load",
]
