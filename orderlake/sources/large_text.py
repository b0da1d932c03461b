"""Rows of text files that are too large for one task, where quoted fields may hold line breaks.

Spark cuts such files into blocks of whole lines, but a line may lie inside a
quoted field that began in an earlier block. So a first pass finds out for each
block how it ends if it begins inside a quoted field, and if it does not. That
settles how every block begins, and a second pass joins lines to rows. Rows that
cross blocks are put together from their parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_work_dir

# Larger files are read in blocks of this size.
BLOCK_BYTES = 128 << 20

# A line that ends inside a quoted field: closed fields, then one whose quote stays open.
ENDS_OPEN = re.compile(r'(?:(?:"(?:[^"]+|"")*+"[^\t]*+|[^"\t][^\t]*+|)\t)*+"(?:[^"]+|"")*+').fullmatch


def ends_open(line: str, begins_open: bool) -> bool:
    """Whether a line of tab-separated fields ends inside a quoted one."""
    if '"' not in line:
        return begins_open
    return ENDS_OPEN('"' + line if begins_open else line) is not None


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block: whether it ends open if it begins closed or open, and whether it closes at all if it begins open."""
    ends: dict[tuple[str, int], tuple[bool, bool, bool]] = {}
    for batch in batches:
        for line, *block in zip(*(column.to_pylist() for column in batch.columns)):
            if_closed, if_open, closes = ends.get(tuple(block), (False, True, False))
            if_open = ends_open(line, if_open)
            ends[tuple(block)] = ends_open(line, if_closed), if_open, closes or not if_open
    rows = [(*block, *end) for block, end in ends.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "block", "if_closed", "if_open", "closes"])


def open_rows(ends: list[tuple[str, int, bool, bool, bool]]) -> dict[str, list[tuple[int, int | None]]]:
    """For each file its blocks with quotes, and the block where the row began that is open at their end."""
    found: dict[str, list[tuple[int, int | None]]] = {}
    for file, block, if_closed, if_open, closes in sorted(ends):
        own = found.setdefault(file, [])
        began = own[-1][1] if own else None
        if began is None:
            began = block if if_closed else None
        elif not if_open:
            began = None
        elif closes:
            began = block
        own.append((block, began))
    return found


def _join_lines(found: dict[str, list[tuple[int, int | None]]]):
    """Rows from lines; parts of rows that cross blocks carry their file, the block where the row began, and their own."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, began, held, header = None, None, [], False
        out: list[tuple[str | None, int | None, int | None, str]] = []

        def rows() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "began", "block", "row"])

        for batch in batches:
            for line, file, block in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, block) != place:
                    if held:
                        out.append((place[0], began, place[1], "\n".join(held)))
                    own = found.get(file, [])
                    before = bisect_left(own, block, key=lambda entry: entry[0])
                    place, began, held, header = (file, block), own[before - 1][1] if before else None, [], block == 0
                held.append(line)
                if ends_open(line, began is not None):
                    began = block if began is None else began
                    continue
                if began is not None and began != block:
                    out.append((file, began, block, "\n".join(held)))
                elif header:
                    # Empty lines before the header do not count.
                    header = not line.strip("\r")
                else:
                    out.append((None, None, None, "\n".join(held)))
                began, held = None, []
            yield rows()
        if held:
            out.append((place[0], began, place[1], "\n".join(held)))
            yield rows()

    return join


def large_file_rows(spark: SparkSession, files: list[str], line_end: str) -> DataFrame:
    """The rows of tab-separated files as text in column ``row``, without headers and empty lines."""
    # Both passes must cut the files alike, whatever the number of executors is by then.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", BLOCK_BYTES)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    lines = session.read.text(files, lineSep="\n").select("value", "_metadata.file_path", "_metadata.file_block_start")
    ends = lines.where(F.col("value").contains('"')).mapInArrow(_block_ends, "file string, block long, if_closed boolean, if_open boolean, closes boolean")
    found = open_rows([tuple(end) for end in ends.collect()])
    path = f"{new_work_dir(spark, 'stage')}/text_lines"
    lines.mapInArrow(_join_lines(found), "file string, began long, block long, row string").write.mode("errorifexists").parquet(path)
    joined = spark.read.parquet(path)
    parts = F.array_sort(F.collect_list(F.struct("block", "row")))
    crossing = joined.where("began is not null").groupBy("file", "began").agg(F.array_join(F.transform(parts, lambda p: p["row"]), "\n").alias("row"))
    rows = joined.where("began is null").select("row").union(crossing.select("row"))
    if line_end == "\r\n":
        rows = rows.select(F.regexp_replace("row", r"\r\z", "").alias("row"))
    return rows.where("row != ''")
