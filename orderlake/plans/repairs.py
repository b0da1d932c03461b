"""Repair of a stored warehouse that breaks its declared keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import keys
from orderlake.operators.quality import FOREIGN_KEYS
from orderlake.schemas import BASE_TABLES
from orderlake.session import materialize, new_work_dir
from orderlake.sources.warehouse import VersionedStore, read_table

# Where the rows of a table go that cannot stay.
REJECTED = "{}_rejected"
# For each table the columns that refer to a parent table and its key.
REFERENCES: dict[str, dict[str, tuple[str, str]]] = {}
for _, child, _, column, parent, parent_key in FOREIGN_KEYS:
    REFERENCES.setdefault(child, {})[column] = (parent, parent_key)


def enforce_warehouse_keys(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Write a warehouse's rows that its keys allow as one new version, and all others beside them with the reason.

    Parents are judged first, since a row that refers to a rejected parent
    cannot stay either. The version becomes current once all tables are
    written. Returns (table_name, key_value, reason) for every rejected row.
    """
    store = VersionedStore(spark, root or new_work_dir(spark, "repaired_warehouse"))
    version = store.new_version()
    for name, (_, key) in BASE_TABLES.items():
        rows = materialize(spark, keys.numbered(read_table(spark, location, name)), name)
        parents = {column: store.read(parent, version).select(parent_key) for column, (parent, parent_key) in REFERENCES.get(name, {}).items()}
        references = materialize(spark, keys.judge_references(rows, parents), name)
        judged = materialize(spark, keys.judge_repeats(references, key), name)
        stays = F.col(keys.REASON).isNull()
        store.write(version, {name: judged.where(stays).drop(keys.REASON), REJECTED.format(name): judged.where(~stays).withColumnRenamed(keys.REASON, "reason")})
    store.commit(version)
    rejected = [
        store.read(REJECTED.format(name), version).select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "reason")
        for name, (_, key) in BASE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, rejected)


# Expected-result SQL (DuckDB) over the four warehouse tables.
ENFORCE_WAREHOUSE_KEYS_SQL = keys.enforce_keys_sql({name: (key, [f.name for f in schema.fields]) for name, (schema, key) in BASE_TABLES.items()}, REFERENCES)
