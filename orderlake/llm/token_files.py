"""Store a corpus as token ids in Simple-8b segments and read it back.

A store is a Parquet folder, so that Spark commits it whole and any file system
will do. Each row is a segment: the ids of some documents in a row, end to end
and coded with Simple-8b, with the documents' ids and lengths. Segments follow
each other by (part, segment) in ascending order of document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import simple8b, tokens
from orderlake.llm.batches import text_slices
from orderlake.llm.columns import read_table
from orderlake.session import new_work_dir

END_ID = 2
SEGMENT_IDS = 1 << 18
PART_BYTES = 16 << 20
# The table of parts is broadcast; this bounds it to a few MB.
MAX_PARTS = 100_000
SEGMENTS = "part int, segment long, ids_before long, n_ids long, doc_ids array<long>, doc_lengths array<long>, ids binary"


def text_parts(docs: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """Partitions of about ``part_bytes`` of text each for a corpus."""
    total = docs.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    return min(MAX_PARTS, 1 + int(total) // part_bytes)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the ids in order of doc_id.

    A NULL text is empty and has the end id alone. NULL ids come first; rows
    with equal ids stay apart, ordered by text. Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number, before = tokens.encoder(tokenizer).encode, TaskContext.get().partitionId(), 0, 0
        for batch in text_slices(batches, 1, 2 << 20):
            ids, lengths = encode(batch.column(1).to_pylist())
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths += 1
            ends = np.cumsum(lengths)
            first = 0
            while first < len(lengths):
                start = int(ends[first] - lengths[first])
                last = max(first + 1, int(np.searchsorted(ends, start + SEGMENT_IDS, "right")))
                own = slice(first, last)
                n = int(ends[last - 1]) - start
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()), pa.array([number]), pa.array([before]), pa.array([n]),
                        pa.ListArray.from_arrays([0, last - first], batch.column(0)[own]),
                        pa.array([lengths[own]]),
                        pa.array([simple8b.encode(ids[start : start + n])], pa.binary()),
                    ],
                    ["part", "segment", "ids_before", "n_ids", "doc_ids", "doc_lengths", "ids"],
                )
                first, number, before = last, number + 1, before + n

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(text_parts(ordered), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store, with the number of ids before each in the whole store."""
    stored = spark.read.schema(SEGMENTS).parquet(path)
    # One row per part: at most MAX_PARTS, whatever the corpus.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    earlier = "sum(_n) over (order by part rows between unbounded preceding and 1 preceding)"
    before = parts.select("part", F.expr(f"coalesce({earlier}, 0)").alias("_part_before"))
    return stored.join(F.broadcast(before), "part").withColumn("ids_before", F.col("ids_before") + F.col("_part_before")).drop("_part_before")


def describe_documents(segments: DataFrame) -> DataFrame:
    """Per stored document: its place in the store, length and a checksum of its ids."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(row["ids"]).astype("<u4")
                lengths = np.array(row["doc_lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["ids_before"]), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = segments.select("ids_before", "doc_ids", "doc_lengths", "ids")
    return columns.mapInArrow(describe, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_ids(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and describe each document."""
    path = f"{new_work_dir(spark, 'tokens')}/documents"
    write_token_files(read_table(spark, location, "documents"), path, tokenizer or tokens.tokenizer_file())
    return describe_documents(read_token_files(spark, path))
