"""Cleaning rules on deliberately damaged feed lines (all values made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import cleaning
from orderlake.sources.feed import MissingColumnsError, normalize_name, scan_feed
from tests.feed_rows import feed, line


def ok(row_id, **over):
    values = dict(order_id="O1", order_date="1/3/2019", customer_id="C1", state="Isleby", product_id="P1",
                  category="Seating", sales="10", quantity="1", discount="0", profit="1")
    values.update(over)
    positional = [values.pop(k) for k in ("order_id", "order_date", "customer_id", "state", "product_id",
                                          "category", "sales", "quantity", "discount", "profit")]
    return line(row_id, *positional, **values)


def classify(spark, rows):
    df = cleaning.classify_lines(scan_feed(feed(spark, rows)))
    return {r._raw_row_id: r for r in df.collect()}


def test_reject_reasons_in_rule_order(spark):
    rows = [
        ok(1),
        ok(2, region="NA"),
        ok(3, order_date="not-a-date"),
        ok(4, ship_date="2/30/2021"),
        ok(5, order_date="1/3/2019 00:00:00"),
        ok(6, sales="abc"),
        ok(7, sales="1,204.5"),
        ok(8, profit="x"),
        ok(9, sales="0.00004"),
        ok(10, sales="0"),
        ok(11, sales="-5"),
        ok(12, discount=None, sales="abc"),
        ok(13, order_date="bad", sales="abc"),
    ]
    got = {k: r._reject_reason for k, r in classify(spark, rows).items()}
    assert got == {
        "1": None, "2": "missing_value", "3": "bad_date", "4": "bad_date", "5": "bad_date",
        "6": "bad_number", "7": "bad_number", "8": "bad_number", "9": "non_positive_sales",
        "10": "non_positive_sales", "11": "non_positive_sales", "12": "missing_value", "13": "bad_date",
    }


def test_kept_values(spark):
    rows = [
        ok(1, order_date=" 1/3/2019 ", ship_date="2019-01-07", quantity="3.7", discount="ten",
           city="\t Lakeside 　", customer_name="   ", segment=" NA ", order_id=" O1 ",
           sales="0.00015", profit="-0.00005"),
        ok(2, discount="1.5", quantity="-2.5", sales="1e1"),
    ]
    got = {r.row_id: r for r in cleaning.clean_lines(scan_feed(feed(spark, rows))).collect()}
    a, b = got[1], got[2]
    assert (a.order_date, a.ship_date) == (dt.date(2019, 1, 3), dt.date(2019, 1, 7))
    assert (a.quantity, a.discount) == (3, Decimal("0.0000"))
    assert (a.city, a.customer_name, a.segment, a.order_id) == ("Lakeside", "", "NA", " O1 ")
    assert (a.sales, a.profit) == (Decimal("0.0002"), Decimal("0.0000"))
    assert (b.discount, b.quantity, b.sales) == (Decimal("1.5000"), -2, Decimal("10.0000"))


def test_rejects_and_clean_lines_cover_the_feed(spark):
    rows = [ok(1), ok(1), ok(2, sales="abc"), ok(3, region=None)]
    scanned = scan_feed(feed(spark, rows))
    assert cleaning.clean_lines(scanned).count() + cleaning.feed_rejects(scanned).count() == 4


def test_bad_row_id_on_kept_row_fails(spark):
    with pytest.raises(Exception, match="row_id is not an integer"):
        cleaning.clean_lines(scan_feed(feed(spark, [ok("12x")]))).collect()


def test_bad_row_id_on_rejected_row_is_quarantined(spark):
    rejects = cleaning.feed_rejects(scan_feed(feed(spark, [ok("12x", sales="abc")]))).collect()
    assert [(r.row_id, r.reason) for r in rejects] == [("12x", "bad_number")]


def test_missing_columns_are_all_named(spark):
    df = feed(spark, [ok(1)]).drop("sales", "profit")
    with pytest.raises(MissingColumnsError) as err:
        scan_feed(df)
    assert err.value.missing == ["sales", "profit"]


def test_header_names_normalise():
    assert normalize_name(" Order ID ") == "order_id"
    assert normalize_name("Sub-Category") == "sub_category"
    assert normalize_name("OrderDate") == "order_date"
    assert normalize_name("Product Name") == "product_name"
