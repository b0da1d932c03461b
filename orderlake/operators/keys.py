"""Which rows of a table its declared keys allow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON, ROW = "_reason", "_row"


def numbered(table: DataFrame) -> DataFrame:
    """``table`` with a number for each row; write the result before use, since another run may number anew."""
    return table.withColumn(ROW, F.monotonically_increasing_id())


def judge_references(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Numbered ``rows`` with the reason why they cannot stay: a NULL in any column, or a missing parent.

    ``parents`` gives for each referring column the parents' keys, which are
    unique and not NULL.
    """
    columns = [c for c in rows.columns if c != ROW]
    found: Column = F.lit(True)
    for i, (column, keys) in enumerate(parents.items()):
        rows = rows.join(keys.toDF(f"_parent{i}"), F.col(column) == F.col(f"_parent{i}"), "left")
        found &= F.col(f"_parent{i}").isNotNull()
    null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return rows.select(*columns, ROW, F.when(null, "null_value").when(~found, "missing_parent").alias(REASON))


def judge_repeats(judged: DataFrame, key: str) -> DataFrame:
    """Judged rows, where of those with one key only the smallest stays.

    The smallest rows combine before the shuffle and are found again by their
    number, so a key that very many rows share burdens no task.
    """
    columns = [c for c in judged.columns if c not in (ROW, REASON)]
    smallest = judged.where(F.col(REASON).isNull()).groupBy(key).agg(F.min(F.struct(*columns, ROW)).alias("_first"))
    joined = judged.join(smallest.select(F.col(f"_first.{ROW}").alias("_kept")), F.col(ROW) == F.col("_kept"), "left")
    reason = F.coalesce(REASON, F.when(F.col("_kept").isNull(), "repeated_key"))
    return joined.select(*columns, reason.alias(REASON))


# Expected-result SQL (DuckDB) over the four warehouse tables.


def _kept_ctes(table: str, key: str, columns: list[str], parents: dict[str, tuple[str, str]]) -> str:
    null = " OR ".join(f"{c} IS NULL" for c in columns)
    missing = " OR ".join(f"{c} NOT IN (SELECT {k} FROM {parent}_judged WHERE reason IS NULL)" for c, (parent, k) in parents.items()) or "FALSE"
    return f"""{table}_first AS (SELECT *, CASE WHEN {null} THEN 'null_value' WHEN {missing} THEN 'missing_parent' END AS fault FROM {table}),
{table}_judged AS (
  SELECT *, COALESCE(fault, CASE WHEN row_number() OVER (PARTITION BY fault, {key} ORDER BY {", ".join(columns)}) > 1 THEN 'repeated_key' END) AS reason FROM {table}_first
)"""


def enforce_keys_sql(tables: dict[str, tuple[str, list[str]]], parents: dict[str, dict[str, tuple[str, str]]]) -> str:
    """SQL for the rows that keys reject, from each table's key, columns and references, parents first."""
    ctes = ",\n".join(_kept_ctes(name, key, columns, parents.get(name, {})) for name, (key, columns) in tables.items())
    parts = [f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, reason FROM {name}_judged WHERE reason IS NOT NULL" for name, (key, _) in tables.items()]
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)
