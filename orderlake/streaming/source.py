"""Opening the order feed as a stream of Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.warehouse import _fs


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: a folder as is, a single file as a one-name glob."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        parent, name = posixpath.split(path.rstrip("/"))
        return f"{parent}/{{{name}}}"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder (or file) as a stream; the schema is taken from the files present."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
