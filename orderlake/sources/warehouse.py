"""Warehouse tables: plain Parquet folders and a versioned store.

A versioned store keeps each refresh in its own folder under ``versions/``
and makes it current by writing a commit marker last. Readers take the newest
committed version, so a refresh that fails halfway leaves the previous
warehouse readable, and the tables of one refresh are replaced together.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import BASE_TABLES

_COMMIT = "_committed"
_PART = "_part"
# How reads of a database's fact tables are split, and over how many connections.
SPLIT_BY = {"fact_orders": "order_date", "fact_order_items": "item_id"}
READ_CONNECTIONS = 8


@dataclass(frozen=True)
class Warehouse:
    """The four base tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.customers,
            "dim_products": self.products,
            "fact_orders": self.orders,
            "fact_order_items": self.items,
        }


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One Parquet table of a warehouse folder."""
    return spark.read.parquet(table_path(location, name))


def read_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The four base tables of a warehouse folder."""
    t = {name: read_table(spark, location, name) for name in BASE_TABLES}
    return Warehouse(t["dim_customers"], t["dim_products"], t["fact_orders"], t["fact_order_items"])


def read_warehouse_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> Warehouse:
    """The four base tables from a SQL database reachable over JDBC.

    The facts are read over several connections, orders by date and lines by id.
    """
    props = properties or {}

    def read(name: str) -> DataFrame:
        table = spark.read.jdbc(url, name, properties=props)
        column = next((c for c in table.columns if c.lower() == SPLIT_BY.get(name)), None)
        if column is None:
            return table
        low, high = spark.read.jdbc(url, f'(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {name}) t', properties=props).first()
        if low is None or low == high:
            return table
        split = {"partitionColumn": column, "lowerBound": str(low), "upperBound": str(high), "numPartitions": str(READ_CONNECTIONS)}
        return spark.read.format("jdbc").options(**props, **split, url=url, dbtable=name).load()

    t = {name: read(name) for name in BASE_TABLES}
    return Warehouse(t["dim_customers"], t["dim_products"], t["fact_orders"], t["fact_order_items"])


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables as temporary views, so callers can query them with
    ``spark.sql(text, args={...})`` and bound parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class OutdatedVersionError(RuntimeError):
    """Another run committed after this one read its input; nothing was changed."""


class VersionedStore:
    """A folder of table versions with commit markers; readers see the newest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions_dir(self) -> str:
        return f"{self.root}/versions"

    def new_version(self) -> str:
        """A fresh, sortable version id; nothing is visible until ``commit``."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, table: str) -> str:
        return f"{self._versions_dir()}/{version}/{table}"

    def write(self, version: str, tables: dict[str, DataFrame]) -> None:
        """Write each table of an uncommitted version as Parquet."""
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self.path(version, name))

    def write_parts(self, version: str, name: str, df: DataFrame, part: Column) -> None:
        """Write a table, or those parts of it that changed, with one folder for each value of ``part``."""
        df.withColumn(_PART, part).write.mode("errorifexists").partitionBy(_PART).parquet(self.path(version, name))

    def _manifest(self, version: str) -> dict[str, dict[str, str]]:
        """Tables in parts of a committed version: for each part the version that holds it."""
        fs, p = _fs(self.spark, f"{self._versions_dir()}/{version}/{_COMMIT}")
        if not fs.exists(p):
            return {}
        java = self.spark.sparkContext._jvm.java.io
        reader = java.BufferedReader(java.InputStreamReader(fs.open(p), "UTF-8"))
        text = reader.readLine()
        reader.close()
        return json.loads(text or "{}")

    def _written_parts(self, version: str, name: str) -> list[str]:
        fs, p = _fs(self.spark, self.path(version, name))
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
        return [n.removeprefix(f"{_PART}=") for n in names if n.startswith(f"{_PART}=")]

    def commit(self, version: str, base: str | None = None, replaced: dict[str, Iterable[str]] | None = None) -> None:
        """Make ``version`` current by creating its commit marker.

        ``base`` is the version that its tables were made from, if any; it must
        still be current. ``replaced`` names tables in parts, and the parts that
        this version replaces; it takes all others over from ``base``.
        """
        if base is not None and self.current() != base:
            raise OutdatedVersionError(f"version {base} is not current any more under {self.root}")
        parts, before = {}, self._manifest(base) if base else {}
        for name, gone in (replaced or {}).items():
            earlier = before.get(name, {})
            kept = {part: holder for part, holder in earlier.items() if part not in set(gone)}
            parts[name] = kept | dict.fromkeys(self._written_parts(version, name), version)
        fs, p = _fs(self.spark, f"{self._versions_dir()}/{version}/{_COMMIT}")
        _, draft = _fs(self.spark, f"{self._versions_dir()}/{version}/{_COMMIT}_draft")
        out = fs.create(draft, False)
        out.write((json.dumps(parts) + "\n").encode())
        out.close()
        # The marker appears with its content.
        fs.rename(draft, p)

    def current(self) -> str | None:
        """The newest committed version id, or None."""
        fs, p = _fs(self.spark, self._versions_dir())
        if not fs.exists(p):
            return None
        committed = []
        for status in fs.listStatus(p):
            if status.isDirectory():
                name = status.getPath().getName()
                marker = status.getPath().suffix(f"/{_COMMIT}")
                if fs.exists(marker):
                    committed.append(name)
        return max(committed) if committed else None

    def read(self, table: str, version: str | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """A table of the given or the current version, or ``only`` some parts of it."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        parts = self._manifest(version).get(table)
        if not parts:
            return self.spark.read.parquet(self.path(version, table))
        wanted = parts if only is None else [part for part in only if part in parts]
        if not wanted:
            return self.read(table, version, list(parts)[:1]).where(F.lit(False))
        return self.spark.read.parquet(*[f"{self.path(parts[part], table)}/{_PART}={part}" for part in wanted]).drop(_PART)

    def written(self, table: str, version: str) -> DataFrame | None:
        """What an uncommitted version holds of a table in parts; None if it wrote none of them."""
        return self.spark.read.parquet(self.path(version, table)).drop(_PART) if self._written_parts(version, table) else None

    def tables(self, version: str | None = None) -> list[str]:
        """Table names stored in a version."""
        version = version or self.current()
        if version is None:
            return []
        fs, p = _fs(self.spark, f"{self._versions_dir()}/{version}")
        return sorted({s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()} | set(self._manifest(version)))
