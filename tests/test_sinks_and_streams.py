"""Round trips through the sinks, atomic refresh, JDBC replace, and stream restarts.

Names, products and feed lines here are made up for the test.
"""

import glob
import gzip
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.plans import refresh
from orderlake.schemas import BASE_TABLES, FEED_COLUMNS
from orderlake.sources import files
from orderlake.sources.feed import MissingColumnsError, scan_feed
from orderlake.sources.warehouse import OutdatedVersionError, VersionedStore
from orderlake.streaming import daily, ingest
from tests.feed_rows import feed, small_feed
from tests.sql_support import assert_same, duck


def test_text_files_may_order_their_columns_differently(spark, scratch):
    columns = FEED_COLUMNS
    row = {c: f"{c} value" for c in columns} | {"row_id": "1", "order_date": "1/2/2017", "ship_date": "1/3/2017", "sales": "5", "quantity": "1", "discount": "0", "profit": "1"}
    os.makedirs(f"{scratch}/feed")
    other = [*columns[::-1], "note"]
    with open(f"{scratch}/feed/a.tsv", "w") as out:
        out.write("\t".join(columns) + "\n" + "\t".join(row[c] for c in columns) + "\nshort\trow\n")
    with gzip.open(f"{scratch}/feed/b.tsv.gz", "wt") as out:
        out.write("\t".join(c.replace("_", " ").title() for c in other) + "\n" + "\t".join((row | {"row_id": "2", "note": "n"})[c] for c in other) + "\n")
    open(f"{scratch}/feed/empty.tsv", "w").close()
    a, b = refresh.text_feed_load(spark, f"{scratch}/feed", f"{scratch}/bad").orderBy("row_id").collect()
    assert (a.row_id, b.row_id) == (1, 2) and a[1:] == b[1:] and a.city == "city value"
    assert [r.row for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["short\trow"]
    with open(f"{scratch}/feed/c.tsv", "w") as out:
        out.write("\t".join(c for c in columns if c != "city") + "\n")
    with pytest.raises(MissingColumnsError, match="city"):
        refresh.text_feed_load(spark, f"{scratch}/feed")


def test_json_keeps_nulls_and_unicode(spark, scratch):
    df = spark.createDataFrame([("Łódź", None)], "city string, state string")
    files.write_json(df, f"{scratch}/doc")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/doc/part-*"))
    assert json.loads(text) == {"city": "Łódź", "state": None}


def test_failed_refresh_leaves_previous_warehouse(spark, scratch):
    first = refresh.full_refresh(spark, feed(spark, small_feed()), f"{scratch}/wh", f"{scratch}/ex", f"{scratch}/run1")
    store = VersionedStore(spark, f"{scratch}/wh")
    assert store.current() == first.version
    assert first.summary.first().orders == 4
    repeated = small_feed() + [small_feed()[0]]
    with pytest.raises(refresh.KeyValidationError, match="fact_order_items"):
        refresh.full_refresh(spark, feed(spark, repeated), f"{scratch}/wh", f"{scratch}/ex", f"{scratch}/run2", consolidate=False)
    assert store.current() == first.version
    assert store.read("fact_orders").count() == 4


def test_refresh_summary(spark, scratch):
    result = refresh.full_refresh(spark, feed(spark, small_feed()), f"{scratch}/wh", f"{scratch}/ex", f"{scratch}/run")
    s = result.summary.first()
    assert (s.customers, s.products, s.orders, s.order_items) == (3, 4, 4, 6)
    assert (s.top_category, s.top_state, str(s.best_day)) == ("Paper", "Norvale", "2022-03-04")
    assert s.quality_issues == []
    assert sorted(VersionedStore(spark, f"{scratch}/wh").tables()) == sorted(
        [*BASE_TABLES, "daily_sales", "top_products", "customer_summary"])


def _split_feed(spark, location, scratch, parts=4):
    """Write the feed as ``parts`` files in arrival order, staged outside the stream folder."""
    src = spark.read.parquet(f"{location}/order_feed.parquet")
    w = Window.orderBy("received_at", "row_id")
    staged = []
    tagged = src.withColumn("_part", F.ntile(parts).over(w))
    for k in range(1, parts + 1):
        out = f"{scratch}/staging/{k}"
        tagged.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(out)
        staged.append(glob.glob(f"{out}/part-*.parquet")[0])
    return staged


def _arrive(files_, inbox, names):
    os.makedirs(inbox, exist_ok=True)
    for i, path in names:
        os.rename(path, f"{inbox}/feed-{i:03d}.parquet")


def test_ingest_restart_gives_the_same_result(spark, sf0001, scratch):
    staged = _split_feed(spark, sf0001, scratch)
    inbox = f"{scratch}/inbox"
    _arrive(staged, inbox, list(enumerate(staged[:2])))
    root = f"{scratch}/ingest"
    ingest.run_ingest(spark, inbox, root, max_files_per_trigger=1)
    _arrive(staged, inbox, list(enumerate(staged[2:], start=2)))
    ingest.run_ingest(spark, inbox, root, max_files_per_trigger=1)
    paths = ingest.IngestPaths(root)
    got = ingest.read_clean(spark, paths)
    assert_same(got, duck(sf0001), ingest.FEED_STREAM_INGEST_SQL)
    rejects = ingest.read_rejects(spark, paths)
    sql = f"SELECT DISTINCT * FROM ({cleaning.FEED_REJECTS_SQL.replace('FROM order_feed', 'FROM (SELECT DISTINCT * FROM order_feed)')})"
    assert rejects.count() == duck(sf0001).sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def test_daily_sales_restart_gives_the_same_result(spark, sf0001, scratch):
    staged = _split_feed(spark, sf0001, scratch)
    inbox = f"{scratch}/inbox"
    root = f"{scratch}/daily"
    _arrive(staged, inbox, list(enumerate(staged[:3])))
    daily.run_daily_sales(spark, inbox, root, max_files_per_trigger=1)
    _arrive(staged, inbox, list(enumerate(staged[3:], start=3)))
    log = daily.run_daily_sales(spark, inbox, root, max_files_per_trigger=1)
    assert_same(daily.daily_from_log(spark, log), duck(sf0001), daily.STREAMING_DAILY_SALES_SQL)


def test_tab_separated_feed(spark, scratch):
    from orderlake.sources.feed import read_feed

    header = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name",
              "Segment", "Country", "City", "State", "Postal Code", "Region", "Product ID", "Category",
              "Sub-Category", "Product Name", "Sales", "Quantity", "Discount", "Profit"]
    # A made-up line: quoted name with doubled quotes and a comma, a region token and a padded city.
    values = ["7", "O7", "5/2/2023", "5/6/2023", "Second Tier", "C7", "Ann O'Hara", "Consumer", "Testland",
              "  Lakeside ", "Isleby", "00917", "NA", "P7", "Furniture", "Chairs", '"Desk, ""Oak"""', "88.4",
              "5", "0", "17.25"]
    path = f"{scratch}/feed.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n" + "\t".join(values) + "\n")
    row = scan_feed(read_feed(spark, path, "tsv")).first()
    assert (row.row_id, row.sub_category, row.product_name) == ("7", "Chairs", 'Desk, "Oak"')
    assert (row.region, row.city, row.postal_code) == (None, "  Lakeside ", "00917")
    assert cleaning.feed_rejects(scan_feed(read_feed(spark, path, "tsv"))).first().reason == "missing_value"


def test_incremental_load_is_idempotent(spark, odd, scratch):
    from orderlake.plans import incremental

    first = incremental.incremental_feed_load(spark, odd, f"{scratch}/items")
    first_rows = sorted(first.collect())
    second = incremental.incremental_feed_load(spark, odd, f"{scratch}/items")
    assert sorted(second.collect()) == first_rows
    store = VersionedStore(spark, f"{scratch}/items")
    assert sorted(store.read("fact_order_items").collect()) == first_rows


def test_order_refresh_keeps_untouched_orders(spark, odd, scratch):
    from orderlake.plans import incremental

    refreshed = incremental.incremental_order_refresh(spark, odd, f"{scratch}/orders")
    before = spark.read.parquet(f"{odd}/fact_orders.parquet")
    items = spark.read.parquet(f"{odd}/fact_order_items.parquet")
    feed_rows = spark.read.parquet(f"{odd}/order_feed.parquet")
    # An order is touched when the feed carries its id or replaces one of its lines by item id.
    replaced = items.join(feed_rows.select(F.col("row_id").cast("bigint").alias("item_id")), "item_id", "left_semi")
    touched = feed_rows.select("order_id").unionByName(replaced.select("order_id"))
    untouched_before = before.join(touched, "order_id", "left_anti")
    untouched_after = refreshed.join(untouched_before.select("order_id").distinct(), "order_id", "left_semi")
    assert untouched_before.count() > 0
    assert sorted(untouched_after.collect()) == sorted(untouched_before.collect())


def _files(root):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/**/part-*.parquet", recursive=True)}


def test_updates_write_only_parts_that_change(spark, odd, scratch, monkeypatch):
    from orderlake.plans import incremental

    monkeypatch.setattr(incremental, "ITEMS_PER_PART", 100)
    root = f"{scratch}/warehouse"
    first = {r.table_name: r for r in incremental.incremental_warehouse_run(spark, odd, root).collect()}
    assert set(first) == set(BASE_TABLES) and first["fact_order_items"].changed > 0
    store = VersionedStore(spark, root)
    expected = incremental.incremental_feed_load(spark, odd)
    assert sorted(store.read("fact_order_items").collect()) == sorted(expected.select(*store.read("fact_order_items").columns).collect())
    assert store.read("fact_orders").exceptAll(incremental.incremental_order_refresh(spark, odd)).count() == 0

    # The same feed again changes nothing and writes no part.
    before = _files(f"{root}/versions/*/fact_*")
    again = incremental.incremental_warehouse_run(spark, odd, root).collect()
    assert all((r.added, r.removed, r.changed) == (0, 0, 0) and r.rows_before == r.rows_after for r in again)
    assert _files(f"{root}/versions/*/fact_*") == before

    # A correction of one line touches its part and its order's month.
    os.makedirs(f"{scratch}/next")
    raw = spark.read.parquet(f"{odd}/order_feed.parquet")
    newest = cleaning.clean_lines(scan_feed(raw)).orderBy("row_id").first()
    raw.where(F.col("row_id") == str(newest.row_id)).limit(1).withColumns({
        "received_at": F.lit("2030-01-01").cast("timestamp"), "sales": F.lit("77.5"), "quantity": F.lit("2"), "discount": F.lit("0"), "profit": F.lit("1"),
    }).write.parquet(f"{scratch}/next/order_feed.parquet")
    report = {r.table_name: r for r in incremental.incremental_warehouse_run(spark, f"{scratch}/next", root).collect()}
    after = _files(f"{root}/versions/*/fact_*")
    added = {os.path.basename(os.path.dirname(p)) for p in after.keys() - before.keys()}
    assert before.items() <= after.items() and added == {f"_part={newest.row_id // 100}", f"_part={newest.order_date:%Y-%m}"}
    assert (report["fact_order_items"].changed, report["fact_order_items"].added) == (1, 0) and report["fact_orders"].changed == 1
    assert [float(r.sales_amount) for r in store.read("fact_order_items").where(F.col("item_id") == newest.row_id).collect()] == [77.5]


def test_a_commit_on_an_outdated_base_is_refused(spark, scratch):
    store = VersionedStore(spark, scratch)
    versions = [store.new_version() for _ in range(3)]
    for version in versions:
        store.write(version, {"numbers": spark.range(2)})
    store.commit(versions[0])
    store.commit(versions[1], base=versions[0])
    with pytest.raises(OutdatedVersionError):
        store.commit(versions[2], base=versions[0])
    assert store.current() == versions[1] and store.read("numbers").count() == 2
