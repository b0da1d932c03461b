"""The flat report holds exactly the entries of the summary document."""

from orderlake.plans import refresh
from orderlake.sources.warehouse import read_warehouse


def test_every_entry_of_the_document_is_a_row(spark, odd):
    document = refresh.report_document(read_warehouse(spark, odd)).first()
    found = {(r.section, r.position): r.asDict() for r in refresh.report_table(spark, odd).collect()}
    names = {"customer_name": "name", "product_name": "name", "lifetime_value": "revenue", "units_sold": "units", "orders_count": "orders"}
    entries = {("totals", 1): {c: document[c] for c in ("orders", "revenue", "profit")}, ("best_customer", 1): document.best_customer.asDict()}
    entries |= {("top_product", i + 1): p.asDict() for i, p in enumerate(document.top_products)}
    entries |= {("sample_day", i + 1): d.asDict() for i, d in enumerate(document.sample_daily_sales)}
    assert len(entries) == 12 and set(found) == set(entries)
    for place, entry in entries.items():
        known = {names.get(c, c): v for c, v in entry.items()}
        assert {c: v for c, v in found[place].items() if c not in ("section", "position")} == dict.fromkeys(refresh.REPORT_COLUMNS) | known


def test_an_empty_warehouse_has_totals_only(spark, odd):
    w = read_warehouse(spark, odd)
    empty = type(w)(*[table.limit(0) for table in (w.customers, w.products, w.orders, w.items)])
    assert [(r.section, r.position, r.orders) for r in refresh.report_rows(refresh.report_document(empty)).collect()] == [("totals", 1, 0)]
