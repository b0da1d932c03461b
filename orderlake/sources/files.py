"""File sinks: comma-separated exports and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated UTF-8 with one header line per part file.

    Fields holding commas, quotes or line breaks are quoted with inner quotes
    doubled; values are written untrimmed, dates as yyyy-MM-dd and decimals
    with their full scale.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder written by ``write_csv`` with the table's schema.

    An empty field is NULL and a quoted empty one is empty text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        # The reader puts this value where a field is empty, so no text may equal it.
        .option("nullValue", "\x00")
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines in UTF-8, NULL fields kept, non-ASCII text written as is."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)
