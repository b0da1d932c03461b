"""Selections, the period comparison and quality checks on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import analytics
from orderlake.operators.selection import Selection, apply_selection, previous_period, sales_lines
from orderlake.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDER_ITEMS, FACT_ORDERS

D = Decimal


def order(oid, day, cust, city="Lakeside", segment="Consumer", region="South", ship="Second Tier",
          state="Isleby", total="10", profit="1"):
    return (oid, day, day, ship, cust, segment, "Testland", city, state, region, 1, D(total), D(profit))


def item(iid, oid, pid, amount="10", qty=1, disc="0", profit="1"):
    return (iid, oid, pid, D(amount), qty, D(disc), D(profit))


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame([
        order("O1", dt.date(2020, 1, 10), "C1"),
        order("O2", dt.date(2020, 1, 20), "C2", city="Hill"),
        order("O3", dt.date(2019, 12, 25), "C1", city=None),
        order("O4", dt.date(2019, 12, 30), "C2"),
        order("O0", dt.date(2019, 11, 1), "C2", city="Hill"),
    ], FACT_ORDERS)
    customers = spark.createDataFrame([
        ("C1", "Ann", "Consumer", "Testland", "Lakeside", "Isleby", "1", "South"),
        ("C2", "Bob", "Consumer", "Testland", "Hill", "Isleby", "2", "South"),
    ], DIM_CUSTOMERS)
    products = spark.createDataFrame([
        ("P1", "Chair", "Furniture", "Chairs"),
        ("P2", "Pen", "Office", "Pens"),
    ], DIM_PRODUCTS)
    items = spark.createDataFrame([
        item(1, "O1", "P1", "100", profit="-100"),
        item(2, "O1", "P2", "5", profit="-50"),
        item(3, "O2", "P2", "20", profit="0"),
        item(4, "O3", "P1", "50", profit="-200"),
        item(5, "O4", "P2", "30", profit="-100"),
        item(6, "O0", "P2", "1", profit="0"),
    ], FACT_ORDER_ITEMS)
    return orders, customers, items, products


@pytest.fixture(scope="module")
def sales(tables):
    orders, customers, items, products = tables
    return sales_lines(orders, customers, items, products)


def test_empty_lists_filter_nothing(sales):
    assert apply_selection(sales, Selection()).count() == 6


def test_category_filters_lines_not_orders(sales):
    sel = Selection(categories=("Office",))
    got = analytics.kpis(apply_selection(sales, sel)).first()
    assert (got.orders, got.revenue) == (4, D("56.0000"))


def test_null_city_never_matches(sales):
    assert apply_selection(sales, Selection(cities=("Lakeside",))).count() == 3


def test_reversed_range_selects_nothing(sales):
    sel = Selection(start_date="2020-02-01", end_date="2020-01-01")
    assert apply_selection(sales, sel).count() == 0


def test_previous_period_is_a_whole_day_shift(sales):
    sel = Selection(start_date="2020-01-01", end_date="2020-01-31")
    prev = sel.previous()
    assert (prev.start_date, prev.end_date) == (dt.date(2019, 12, 1), dt.date(2019, 12, 31))
    assert previous_period(sales, sel).count() == 2


def test_compare_periods_keeps_the_divisor_sign(sales, tables):
    orders = tables[0]
    from orderlake.operators.selection import date_bounds

    sel = Selection(start_date="2020-01-01", end_date="2020-01-31")
    got = {r.metric: r for r in analytics.compare_periods(sales, sel, date_bounds(orders)).collect()}
    # profit went from -300 to -150: the change divides by -300
    assert got["profit"].previous == -300.0 and got["profit"].current == -150.0
    assert got["profit"].change_pct == pytest.approx(-50.0)
    assert got["orders"].change_pct == pytest.approx(0.0)


def test_compare_periods_without_room_before_the_data(sales, tables):
    from orderlake.operators.selection import date_bounds

    sel = Selection(start_date="2019-11-05", end_date="2020-01-31")
    got = analytics.compare_periods(sales, sel, date_bounds(tables[0])).collect()
    assert all(r.previous is None and r.change_pct is None for r in got)


def test_compare_switched_off(sales, tables):
    from orderlake.operators.selection import date_bounds

    sel = Selection(start_date="2020-01-01", end_date="2020-01-31", compare_previous=False)
    got = analytics.compare_periods(sales, sel, date_bounds(tables[0])).collect()
    assert all(r.previous is None for r in got) and len(got) == 6


def test_leaders_and_earliest_day_wins_ties(sales):
    got = {r.dimension: (r.value, r.revenue) for r in analytics.leaders(sales).collect()}
    assert got["category"] == ("Furniture", D("150.0000"))
    assert got["day"] == ("2020-01-10", D("105.0000"))
    assert set(got) == {"category", "day", "state", "segment"}


def test_top_customers_concentration(sales):
    rows = analytics.top_customers(sales, n=1).collect()
    assert len(rows) == 1
    assert rows[0].customer_concentration == pytest.approx(105 / 206 * 100)


def test_top_n_bounds():
    with pytest.raises(ValueError):
        Selection(top_n=2)


def test_comparison_labels(spark):
    rows = [("revenue", 1234.5, -1.0, None), ("orders", 1234.0, 1000.0, 23.4), ("margin", 12.34, None, None)]
    df = spark.createDataFrame(rows, "metric string, current double, previous double, change_pct double")
    got = {r.metric: (r.current_label, r.previous_label, r.change_label) for r in analytics.compare_periods_labels(df).collect()}
    assert got == {
        "revenue": ("$1,234.50", "$-1.00", None),
        "orders": ("1,234", "1,000", "23.4%"),
        "margin": ("12.3%", None, None),
    }


def test_bound_parameters_over_views(spark, tables):
    from orderlake.sources.warehouse import register_views

    orders, customers, items, products = tables
    register_views(spark, {"fact_orders": orders})
    n = spark.sql("SELECT count(*) FROM fact_orders WHERE order_date >= :start", args={"start": dt.date(2020, 1, 1)}).first()[0]
    assert n == 2
