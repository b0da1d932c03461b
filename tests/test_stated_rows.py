"""Marts, breakdowns and checks of a small feed against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import cleaning
from orderlake.sources import files
from orderlake.sources.feed import scan_feed
from orderlake.streaming import ingest
from tests.feed_rows import feed, line, small_feed

D = Decimal
MARCH_4, MARCH_5, JULY_19 = dt.date(2022, 3, 4), dt.date(2022, 3, 5), dt.date(2022, 7, 19)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_values_that_do_not_fit_fail_the_job(spark):
    def cleaned(*amounts, row_id=8):
        return cleaning.clean_lines(scan_feed(feed(spark, [line(row_id, "K-20", "1/2/2023", "U1", "Norvale", "W1", "Paper", *amounts)])))

    assert cleaned("1", "1", "99.5", "0").first().discount == D("99.5")
    for amounts in (("1", "1", "150", "0"), ("10000000000", "1", "0", "0"), ("1", "3000000000", "0", "0")):
        with pytest.raises(Exception, match="does not fit"):
            cleaned(*amounts).select("order_id").collect()
    with pytest.raises(Exception, match="row_id is not an integer"):
        cleaned("1", "1", "0", "0", row_id="12x").select("order_id").collect()


def test_rejects_keep_the_row_id_as_delivered(spark):
    scanned = scan_feed(feed(spark, [line("NA", "K-20", "1/2/2023", "U1", "Norvale", "W1", "Paper", "1", "1", "0", "0")]), keep_row_id_text=True)
    assert [(r.row_id, r.reason) for r in cleaning.feed_rejects(scanned).collect()] == [("NA", "missing_value")]


def test_empty_text_survives_an_export(spark, scratch):
    df = spark.createDataFrame([("", None), (None, "x"), ("a,b", "")], "a string, b string")
    files.write_csv(df, f"{scratch}/csv")
    assert set(files.read_csv(spark, f"{scratch}/csv", df.schema).collect()) == set(df.collect())


def test_ingest_takes_late_files_and_replays_a_stopped_batch(spark, scratch, monkeypatch):
    raw = small_feed()
    # The newest line comes first, then one a year older, each with a repeat.
    for i, row in enumerate([raw[5], raw[0][:-1] + (dt.datetime(2015, 1, 1),), raw[5]]):
        feed(spark, [row, row]).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        if i == 1:
            finish = ingest.IngestPaths.finish
            monkeypatch.setattr(ingest.IngestPaths, "finish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(Exception, match="stopped"):
                ingest.run_ingest(spark, f"{scratch}/inbox", f"{scratch}/out")
            monkeypatch.setattr(ingest.IngestPaths, "finish", finish)
        paths = ingest.run_ingest(spark, f"{scratch}/inbox", f"{scratch}/out")
    assert sorted(r.row_id for r in ingest.read_clean(spark, paths).collect()) == [1, 6]


def test_text_rows_survive_or_are_quarantined_whole(spark, scratch):
    from orderlake.plans import refresh
    from orderlake.schemas import FEED_COLUMNS

    good = list(small_feed()[0][:-1])
    good[FEED_COLUMNS.index("product_name")] = '"Lamp ""Ö""\twith\nback\\slash"'
    rows = [FEED_COLUMNS, good, good + ["one too many"], good[:-1]]
    with open(f"{scratch}/feed.tsv", "w", encoding="utf-8") as f:
        f.write("\n".join("\t".join(r) for r in rows) + "\n")
    got = refresh.text_feed_load(spark, f"{scratch}/feed.tsv", f"{scratch}/bad").collect()
    assert [r.product_name for r in got] == ['Lamp "Ö"\twith\nback\\slash']
    bad = sorted((r.row.rstrip("\n") for r in spark.read.parquet(f"{scratch}/bad").collect()), key=len)
    assert bad == ["\t".join(r) for r in (good[:-1], good + ["one too many"])]


def _resent_feed(spark):
    """Clean lines in which an order's lines disagree on its header and one of them is sent again."""
    later = dt.datetime(2023, 1, 1)
    raw = small_feed() + [line(6, "K-13", "7/19/2022", "U3", "Westfold", "W4", "Storage", "65", "4", "0.2", "9", segment="Corporate", received_at=later)]
    raw += [line(7, "K-13", "7/19/2022", "U9", "Farhaven", "W4", "Shelving", "1", "1", "0", "0", segment="Corporate")]
    return cleaning.clean_lines(scan_feed(feed(spark, raw)), keep_received_at=True)


def test_large_batches_are_compared_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 1)
    feed(spark, small_feed() * 2).coalesce(1).write.parquet(f"{scratch}/feed")
    paths = ingest.run_ingest(spark, f"{scratch}/feed", f"{scratch}/ingest")
    (attempt,) = paths.finished(spark).values()
    assert len(spark.read.parquet(paths.part(attempt, "rows")).inputFiles()) > 1
    assert ingest.read_clean(spark, paths).count() == cleaning.clean_lines(scan_feed(feed(spark, small_feed()))).count()
