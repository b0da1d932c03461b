"""Column lists, types and keys of the feed, the warehouse and its marts."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 business columns every order-line feed must carry, in feed order.
FEED_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

# Arrival time of a feed line; carried by feeds that record it.
RECEIVED_AT = "received_at"
# The row_id as delivered, before the missing-value rule.
ROW_ID_TEXT = "_row_id_text"

# Run-together header spellings accepted for feed columns, after lower-casing.
HEADER_ALIASES = {
    "rowid": "row_id",
    "orderid": "order_id",
    "orderdate": "order_date",
    "shipdate": "ship_date",
    "shipmode": "ship_mode",
    "customerid": "customer_id",
    "customername": "customer_name",
    "postalcode": "postal_code",
    "productid": "product_id",
    "subcategory": "sub_category",
    "productname": "product_name",
}

# Text values read as missing: the default missing-value tokens of common
# tabular readers, matched exactly and case-sensitively.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Text columns trimmed by cleaning; order_id keeps its text as delivered.
TRIMMED_COLUMNS = [
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
]

CUSTOMER_ATTRIBUTES = ["customer_name", "segment", "country", "city", "state", "postal_code", "region"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category"]
ORDER_HEADER = [
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "segment",
    "country",
    "city",
    "state",
    "region",
]

MONEY = T.DecimalType(14, 4)
RATE = T.DecimalType(6, 4)
TOTAL = T.DecimalType(24, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

CLEAN_LINE = _struct(
    ("row_id", T.LongType()),
    ("order_id", S),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("ship_mode", S),
    ("customer_id", S),
    ("customer_name", S),
    ("segment", S),
    ("country", S),
    ("city", S),
    ("state", S),
    ("postal_code", S),
    ("region", S),
    ("product_id", S),
    ("category", S),
    ("sub_category", S),
    ("product_name", S),
    ("sales", MONEY),
    ("quantity", T.IntegerType()),
    ("discount", RATE),
    ("profit", MONEY),
)

DIM_CUSTOMERS = _struct(("customer_id", S), *[(c, S) for c in CUSTOMER_ATTRIBUTES])
DIM_PRODUCTS = _struct(("product_id", S), *[(c, S) for c in PRODUCT_ATTRIBUTES])
FACT_ORDERS = _struct(
    ("order_id", S),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("ship_mode", S),
    ("customer_id", S),
    ("segment", S),
    ("country", S),
    ("city", S),
    ("state", S),
    ("region", S),
    ("item_count", T.LongType()),
    ("sales_total", MONEY),
    ("profit_total", MONEY),
)
FACT_ORDER_ITEMS = _struct(
    ("item_id", T.LongType()),
    ("order_id", S),
    ("product_id", S),
    ("sales_amount", MONEY),
    ("quantity", T.IntegerType()),
    ("discount", RATE),
    ("profit", MONEY),
)

# Base tables of the warehouse with their primary keys, parents first.
BASE_TABLES = {
    "dim_customers": (DIM_CUSTOMERS, "customer_id"),
    "dim_products": (DIM_PRODUCTS, "product_id"),
    "fact_orders": (FACT_ORDERS, "order_id"),
    "fact_order_items": (FACT_ORDER_ITEMS, "item_id"),
}
