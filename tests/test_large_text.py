"""Text files that are read in blocks give the rows that a reader of whole files gives."""

import random
import tempfile

import pytest

from orderlake.schemas import FEED_COLUMNS
from orderlake.sources import feed, large_text
from tests.conftest import spark


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_rows_of_a_file_in_blocks_equal_those_of_the_whole_file(spark, monkeypatch, line_end):
    folder, rng = tempfile.mkdtemp(), random.Random(5)
    # Made up for the test: fields with line breaks, stray quotes and tabs, and rows that lack fields.
    values = ["", "a", " b ", 'x"y', '""', '"tab\tin"', '"two\nlines"', '"\n\n"', '"say ""so"""', '"a"b', '"c\r\nd"', "é", "\\", '"' + "long\n" * 60 + '"']
    rows = [[str(i), *(rng.choice(values) for _ in range(20 - (i % 17 == 3)))] for i in range(100)]
    with open(f"{folder}/feed.tsv", "w", encoding="utf-8", newline="") as out:
        out.write(line_end.join(["\t".join(r) for r in [FEED_COLUMNS, *rows]] + ["", "", "last\t\"open"]))
    want = feed.read_tsv_rows(spark, f"{folder}/feed.tsv").collect()
    monkeypatch.setattr(large_text, "BLOCK_BYTES", 700)
    got = feed.read_tsv_rows(spark, f"{folder}/feed.tsv")
    assert len(want) == 101 and sorted(map(repr, got.collect())) == sorted(map(repr, want))


def test_no_task_reads_much_more_than_a_block(spark, monkeypatch):
    path = f"{tempfile.mkdtemp()}/feed.tsv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join("\t".join(r) for r in [FEED_COLUMNS, *([str(i), *["x"] * 20] for i in range(2000))]))
    monkeypatch.setattr(large_text, "BLOCK_BYTES", 10_000)
    rows = feed.read_tsv_rows(spark, path)
    assert rows.count() == 2000 and len(rows.inputFiles()) > 5
