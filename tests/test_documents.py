"""The report document and the dashboard panels agree with the queries they gather."""

import glob
import json

from orderlake.operators import analytics
from orderlake.plans import dashboard, jobs, refresh


def test_report_document_matches_its_parts(spark, odd, scratch):
    doc = refresh.report_from_warehouse(spark, odd, f"{scratch}/report").first()
    totals = jobs.warehouse_totals_job(spark, odd).first()
    assert (doc.orders, doc.revenue, doc.profit) == (totals.orders, totals.revenue, totals.profit)
    assert tuple(doc.best_customer) == tuple(jobs.best_customer_job(spark, odd).first())
    top = [tuple(r)[1:] for r in jobs.report_top_products_job(spark, odd).orderBy("rank").collect()]
    assert [tuple(p) for p in doc.top_products] == top
    days = [tuple(r) for r in jobs.report_first_days_job(spark, odd).orderBy("order_date").collect()]
    assert [tuple(d) for d in doc.sample_daily_sales] == days
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/report/part-*"))
    assert json.loads(text)["orders"] == totals.orders


def test_empty_warehouse_report_keeps_null_best_customer(spark, odd, scratch):
    from orderlake.sources.warehouse import read_warehouse

    w = read_warehouse(spark, odd)
    empty = type(w)(*(df.limit(0) for df in (w.customers, w.products, w.orders, w.items)))
    doc = refresh.report_document(empty)
    path = f"{scratch}/empty"
    from orderlake.sources import files

    files.write_json(doc, path)
    row = json.loads("".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/part-*")))
    assert row["best_customer"] is None and row["top_products"] == [] and "best_customer" in row


def test_dashboard_panels_match_the_queries(spark, odd):
    panels = dashboard.dashboard_view(spark, odd)
    by_panel = {}
    for r in panels.collect():
        by_panel.setdefault(r.panel, []).append(json.loads(r.data))
    k = jobs.kpis_job(spark, odd).first()
    assert by_panel["kpis"][0]["orders"] == k.orders and by_panel["kpis"][0]["customers"] == k.customers
    assert len(by_panel["daily_trend"]) == jobs.daily_trend_job(spark, odd).count()
    assert len(by_panel["product_performance"]) == jobs.product_performance_job(spark, odd).count()
    assert {p["value"] for p in by_panel["leaders"]} == {r.value for r in jobs.leaders_job(spark, odd).collect()}
    assert len(by_panel["top_n_products"]) == 10 and len(by_panel["state_leaderboard"]) == 15
    compared = by_panel["compare_periods"]
    assert [c["metric"] for c in compared] == ["revenue", "profit", "orders", "customers", "margin", "aov"]
    assert all(c["current"] is not None and c["previous"] is None for c in compared)


def test_dashboard_with_dates_compares_periods(spark, odd):
    from orderlake.operators.selection import Selection

    sel = Selection(start_date="2023-01-01", end_date="2023-12-31", regions=("North", "South"), top_n=5)
    panels = dashboard.dashboard_view(spark, odd, sel).collect()
    compare = [json.loads(r.data) for r in panels if r.panel == "compare_periods"]
    assert [c["metric"] for c in compare] == ["revenue", "profit", "orders", "customers", "margin", "aov"]
    assert all(c["current_label"] is not None and "previous" in c for c in compare)
    assert len([r for r in panels if r.panel == "top_n_products"]) == 5
    kpis = next(json.loads(r.data) for r in panels if r.panel == "kpis")
    direct = analytics.kpis(jobs.selected(spark, odd, sel)).first()
    assert kpis["orders"] == direct.orders
