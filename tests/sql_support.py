"""Running a query in Spark and its expected-result SQL in DuckDB, compared as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["order_feed", "dim_customers", "dim_products", "fact_orders", "fact_order_items"]


def duck(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{location}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def rows(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_same(spark_df, con, sql: str):
    got = rows(spark_df.collect())
    want = rows(con.sql(sql).fetchall())
    only_spark = got - want
    only_sql = want - got
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}"
    )
