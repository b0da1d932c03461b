"""Streaming ingest: clean arriving feed lines, drop exact repeats, append clean
lines and quarantine rejects, resuming from checkpoints after a stop.

Each micro-batch writes its clean lines, its rejects and fingerprints of the
rows it took into a folder of its own, and a marker that is created last makes
that folder count. A batch that was stopped half-way is run again into a new
folder, so nothing is lost and nothing counts twice. A repeat is equal in every
column, its arrival time included, so a batch is compared only with what
earlier ones took of the arrival days it holds, however late it comes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.cleaning import clean_lines, clean_lines_cte, feed_rejects
from orderlake.operators.duplicates import fingerprint
from orderlake.schemas import CLEAN_LINE, FEED_COLUMNS, RECEIVED_AT
from orderlake.session import new_work_dir
from orderlake.sources.feed import normalize_headers, scan_feed
from orderlake.sources.warehouse import _fs, table_path
from orderlake.streaming.source import read_feed_stream

ARRIVAL_DAY = "_arrival_day"
FINGERPRINT = ["_print_a", "_print_b"]
# Feed rows that a task compares with each other, on average at most.
TASK_ROWS = 250_000


@dataclass(frozen=True)
class IngestPaths:
    """Output and checkpoint folders of one ingest."""

    root: str

    def part(self, attempt: str, name: str) -> str:
        return f"{self.root}/batches/{attempt}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def finished(self, spark: SparkSession) -> dict[int, str]:
        """Folder name of every finished batch, by batch number."""
        fs, p = _fs(spark, f"{self.root}/finished")
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return {int(number): self._attempt(fs, spark, number) for number in names}

    def _attempt(self, fs, spark: SparkSession, number: str) -> str:
        _, p = _fs(spark, f"{self.root}/finished/{number}")
        return fs.listStatus(p)[0].getPath().getName()

    def finish(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        """Let a batch count, with what this attempt wrote."""
        fs, p = _fs(spark, f"{self.root}/finished/{batch_id}/{attempt}")
        fs.mkdirs(p)


def _with_fingerprint(raw: DataFrame) -> DataFrame:
    columns = [*FEED_COLUMNS, RECEIVED_AT]
    return raw.select(
        *columns,
        F.coalesce(F.to_date(RECEIVED_AT), F.lit("1970-01-01").cast("date")).alias(ARRIVAL_DAY),
        *fingerprint(columns),
    )


def _write_batch(paths: IngestPaths):
    clean_cols = [f.name for f in CLEAN_LINE.fields] + [RECEIVED_AT]
    prints = [ARRIVAL_DAY, *FINGERPRINT]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = paths.finished(spark)
        if batch_id in done:
            return
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        # Copies meet in one task before they are compared, so that no task holds more rows as batches grow.
        rows = _with_fingerprint(batch).repartition(1 + batch.count() // TASK_ROWS, *FINGERPRINT).distinct()
        taken = [paths.part(name, "taken") for name in done.values()]
        if taken:
            rows = rows.join(spark.read.schema(rows.select(*prints).schema).parquet(*taken), prints, "left_anti")
        staged = paths.part(attempt, "rows")
        rows.write.parquet(staged)
        rows = spark.read.parquet(staged)
        rows.select(*prints).write.parquet(paths.part(attempt, "taken"))
        lines = scan_feed(rows, keep_row_id_text=True)
        clean_lines(lines, keep_received_at=True).select(*clean_cols).write.parquet(paths.part(attempt, "clean_lines"))
        feed_rejects(lines).write.parquet(paths.part(attempt, "rejects"))
        paths.finish(spark, batch_id, attempt)

    return write


def start_ingest(spark: SparkSession, feed_path: str, paths: IngestPaths, max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Start the ingest query; returns its StreamingQuery handle."""
    return (
        normalize_headers(read_feed_stream(spark, feed_path, max_files_per_trigger))
        .writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint("ingest"))
        .foreachBatch(_write_batch(paths))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_ingest(spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None) -> IngestPaths:
    """Process everything available, resuming from ``root``'s checkpoints, then stop."""
    paths = IngestPaths(root)
    start_ingest(spark, feed_path, paths, max_files_per_trigger).awaitTermination()
    return paths


def feed_stream_ingest(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Stream ``<location>/order_feed.parquet`` through cleaning; returns the clean lines written."""
    paths = run_ingest(spark, table_path(location, "order_feed"), root or new_work_dir(spark, "ingest"))
    return read_clean(spark, paths)


CLEAN_SCHEMA = T.StructType([*CLEAN_LINE.fields, T.StructField(RECEIVED_AT, T.TimestampType(), True)])
REJECT_SCHEMA = T.StructType([
    T.StructField("row_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField(RECEIVED_AT, T.TimestampType()), T.StructField("reason", T.StringType()),
])


def _read_batches(spark: SparkSession, paths: IngestPaths, name: str, schema: T.StructType) -> DataFrame:
    folders = [paths.part(attempt, name) for attempt in paths.finished(spark).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_clean(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The clean lines an ingest has appended, with their arrival time."""
    return _read_batches(spark, paths, "clean_lines", CLEAN_SCHEMA)


def read_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The quarantined rows of an ingest."""
    return _read_batches(spark, paths, "rejects", REJECT_SCHEMA)


# Expected-result SQL (DuckDB) over order_feed: clean lines of the distinct feed rows.
FEED_STREAM_INGEST_SQL = f"WITH {clean_lines_cte('(SELECT DISTINCT * FROM order_feed)')} SELECT * FROM clean_arrivals"
