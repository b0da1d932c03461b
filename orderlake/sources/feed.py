"""Reading the raw order-line feed as text under normalised column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.text import null_if_token
from orderlake.schemas import FEED_COLUMNS, HEADER_ALIASES, NULL_TOKENS, RECEIVED_AT, ROW_ID_TEXT
from orderlake.sources import large_text


class MissingColumnsError(KeyError):
    """The feed lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"feed is missing required columns: {', '.join(self.missing)}")


def normalize_name(name: str) -> str:
    """Trim, lower-case, turn spaces, '-' and '/' into '_', then map run-together aliases."""
    n = re.sub(r"[ \-/]", "_", name.strip().lower())
    return HEADER_ALIASES.get(n, n)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def require_columns(df: DataFrame, required: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Fail naming every required column that is absent; otherwise return ``df``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def scan_feed(raw: DataFrame, tokens: Iterable[str] = NULL_TOKENS, keep_row_id_text: bool = False) -> DataFrame:
    """The feed as text: normalised names, the 21 business columns plus received_at.

    A text value that equals a missing-value token, exactly and whole, becomes
    NULL before any trimming. Other values are unchanged; extra columns are dropped.
    ``keep_row_id_text`` adds the row_id as delivered, for the quarantine.
    """
    df = require_columns(normalize_headers(raw))
    tokens = list(tokens)
    cols = [null_if_token(F.col(c).cast("string"), tokens).alias(c) for c in FEED_COLUMNS]
    if RECEIVED_AT in df.columns:
        cols.append(F.col(RECEIVED_AT))
    if keep_row_id_text:
        cols.append(F.col("row_id").cast("string").alias(ROW_ID_TEXT))
    return df.select(*cols)


MALFORMED = "_malformed_row"

TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "PERMISSIVE",
    # A row's fields are only counted if all of them are read.
    "columnPruning": False,
    "columnNameOfCorruptRecord": MALFORMED,
}


def _first_line(spark: SparkSession, file: str) -> tuple[str, str | None]:
    """The first line of a text file, which may be compressed, and the line's end if the file is to be read in blocks."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    line = reader.readLine() or ""
    reader.close()
    if codec or path.getFileSystem(conf).getFileStatus(path).getLen() <= large_text.BLOCK_BYTES:
        return line, None
    stream = path.getFileSystem(conf).open(path)
    stream.seek(len(line.encode()))
    end = bytes([stream.read(), stream.read()])
    stream.close()
    # Spark finds no blocks of lines that end in a carriage return alone.
    return line, "\n" if end[:1] == b"\n" else "\r\n" if end == b"\r\n" else None


def _parsed(rows: DataFrame, n_fields: int, line_end: str) -> DataFrame:
    """The fields of rows that are given as text, as Spark's reader of whole files parses them."""
    names = [f"_{i}" for i in range(n_fields)]
    schema = ", ".join(f"{name} string" for name in [*names, MALFORMED])
    # Taken out of an array, a row is parsed once and not once for each field.
    parsed = rows.select(F.inline(F.array(F.from_csv("row", schema, {k: str(v) for k, v in TSV_OPTIONS.items()}))))
    # That reader turns the file's line ends into plain ones inside fields too.
    return parsed.select(*[F.replace(name, F.lit(line_end), F.lit("\n")) for name in names], MALFORMED)


def read_tsv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of tab-separated files with a header line each, every column read as text.

    Fields belong to the names in their own file's header, so files may order
    their columns differently; names are normalised. A file that lacks a feed column
    fails the job, a further column that it lacks is NULL. Quoted fields may hold tabs, line breaks and doubled
    quotes; no value is trimmed. A row with too many or too few fields has its
    original text in ``_malformed_row``, which is NULL for all others.
    """
    # A file whose header is not the expected one fails the job.
    reader = spark.read.options(**TSV_OPTIONS, header=True, multiLine=True, enforceSchema=False)
    by_header: dict[tuple[str, str | None], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        by_header.setdefault(_first_line(spark, file), []).append(file)
    # Empty files have no header, and no rows either.
    by_header.pop(("", None), None)
    if not by_header:
        raise MissingColumnsError(FEED_COLUMNS)
    # Readers keep the schema that they are given, so all names are read first.
    names = {header: reader.csv(files[0]).columns for header, files in by_header.items()}
    rows = None
    for header, files in by_header.items():
        columns = [*names[header], MALFORMED]
        if header[1]:
            part = _parsed(large_text.large_file_rows(spark, files, header[1]), len(names[header]), header[1]).toDF(*columns)
        else:
            part = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(files)
        part = require_columns(normalize_headers(part))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows


def read_feed_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed rows of a tab-separated feed, as ``read_tsv_rows`` reads them."""
    return read_tsv_rows(spark, path).where(F.col(MALFORMED).isNull()).drop(MALFORMED)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Open a feed stored as Parquet (default) or as tab-separated text."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt in ("tsv", "csv"):
        return read_feed_tsv(spark, path)
    raise ValueError(f"unsupported feed format: {fmt}")


def feed_schema(raw: DataFrame) -> T.StructType:
    """Schema of the scanned feed, for streaming readers that need one up front."""
    return scan_feed(raw.limit(0)).schema
