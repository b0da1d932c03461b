"""Global shuffle of a corpus into equally long shards, in two passes.

Pass one scatters whole records into buckets by a seeded hash, so that each
bucket fits in a task's memory. Pass two runs a Fisher-Yates shuffle over each
bucket. Buckets laid end to end are one random order of the corpus, which is
cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.columns import read_table
from orderlake.session import new_work_dir

BUCKET_BYTES = 16 << 20
# The table of bucket offsets is broadcast; this bounds it to 16 MB.
MAX_BUCKETS = 1 << 20


def _bucket(key: str, n_buckets: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(n_buckets)).cast("int")


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, n_buckets: int, seed: int = 17, key: str = "doc_id"
) -> DataFrame:
    """Every record with its ``shard`` (from 0) and its ``slot`` there (from 0, without gaps).

    ``key`` should be unique: records that share a key, NULL included, land in
    one bucket. Repeated rows stay repeated. Columns of ``docs`` named shard or
    slot are replaced. An empty table gives an empty result. The order depends
    on the keys, ``seed`` and ``n_buckets`` alone.
    """
    bucket = _bucket(key, n_buckets, seed)
    counts = docs.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: at most MAX_BUCKETS short rows, whatever the corpus.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    record = F.struct(F.xxhash64(key).alias("_key"), F.struct(*[F.col(c) for c in docs.columns]).alias("_row"))
    filled = (
        docs.select(bucket.alias("_bucket"), record.alias("_record"))
        .repartitionById(n_buckets, F.col("_bucket"))
        .groupBy("_bucket")
        .agg(F.collect_list("_record").alias("_records"))
    )
    # Sorted first, so that a task that runs again starts from the same order.
    in_order = F.array_sort("_records", lambda a, b: F.when(a["_key"] < b["_key"], -1).when(a["_key"] > b["_key"], 1).otherwise(0))
    shuffled = filled.select("_bucket", F.posexplode(F.shuffle(in_order, seed)).alias("_pos", "_record"))
    placed = shuffled.join(F.broadcast(offsets), "_bucket").withColumn("_place", F.col("_before") + F.col("_pos"))
    placed = placed.withColumn("shard", F.expr(f"cast(({n_shards} * _place) div _total as int)"))
    # The first place that falls into the shard.
    first = F.expr(f"(shard * _total + {n_shards - 1}) div {n_shards}")
    kept = [F.col("_record._row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("_place") - first).alias("slot"))


def bucket_count(docs: DataFrame, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets of about ``bucket_bytes`` of text each for a corpus."""
    total = docs.agg(F.sum(F.octet_length(text) + F.lit(64))).first()[0] or 0
    return min(MAX_BUCKETS, 1 + int(total) // bucket_bytes)


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 17) -> None:
    """Shuffle ``docs`` and write one folder ``shard=<n>`` per shard, its files in slot order."""
    shuffled = shuffle_into_shards(docs, n_shards, bucket_count(docs), seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, location: str, n_shards: int = 8) -> DataFrame:
    """Write all documents as shuffled shards and describe each record as it was written.

    The law is ``rows``: row counts of shards differ by one at most.
    """
    docs = read_table(spark, location, "documents")
    path = f"{new_work_dir(spark, 'shards')}/documents"
    write_shards(docs, path, n_shards)
    schema = docs.drop("shard", "slot").schema.add("slot", "long").add("shard", "integer")
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
