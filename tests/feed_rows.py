"""Building small raw feeds inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from orderlake.schemas import FEED_COLUMNS

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

BASE = dict(
    ship_date="8/1/2022", ship_mode="Second Tier", segment="Consumer", country="Testland",
    city="Millbrook", postal_code="00917", region="North", sub_category="Sundry",
)


def line(row_id, order_id, order_date, customer_id, state, product_id, category, sales, quantity, discount, profit, **over):
    """One raw feed line as text; unspecified columns take plain test values."""
    values = dict(BASE)
    values.update(
        row_id=str(row_id), order_id=order_id, order_date=order_date, customer_id=customer_id,
        customer_name=f"Name {customer_id}", state=state, product_id=product_id, category=category,
        product_name=f"Product {product_id}", sales=sales, quantity=quantity, discount=discount, profit=profit,
    )
    values.update(over)
    minutes = int(row_id) if str(row_id).isdigit() else 0
    received = values.pop("received_at", dt.datetime(2017, 1, 1) + dt.timedelta(minutes=minutes))
    return tuple(values[c] for c in FEED_COLUMNS) + (received,)


def small_feed():
    """Six lines made up for the tests: four orders of three customers for four products."""
    return [
        line(1, "K-10", "3/4/2022", "U1", "Norvale", "W1", "Lighting", "40.5", "3", "0", "10.25"),
        line(2, "K-10", "3/4/2022", "U1", "Norvale", "W2", "Paper", "19.5", "10", "0.1", "4"),
        line(3, "K-11", "3/5/2022", "U1", "Norvale", "W1", "Lighting", "27", "2", "0", "6.8", ship_mode="Same Day"),
        line(4, "K-12", "3/4/2022", "U2", "Eastmoor", "W3", "Paper", "80.125", "1", "0.3", "-12.5", region="East"),
        line(5, "K-12", "3/4/2022", "U2", "Eastmoor", "W2", "Paper", "5.875", "3", "0", "1.2", region="East"),
        line(6, "K-13", "7/19/2022", "U3", "Westfold", "W4", "Storage", "62", "4", "0.2", "9", segment="Corporate"),
    ]


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)
