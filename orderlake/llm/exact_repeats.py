"""Remove every passage of 200 bytes or more that occurs elsewhere in a corpus.

Strings that repeat are found by sorting suffixes, but only where repeats can
be. The least hash of the short grams in a 200-byte window depends on the
window alone, so equal windows have equal least hashes. Text is cut where the
least gram changes; segments whose least hash occurs once hold no repeats.
Equal segments are repeats as a whole; copies combine before they are shuffled.
The different segments of one least hash go to one sort, which finds what they
have in common to the byte. Where a passage such as a footer gathers very many
of them, each 200-byte string is shuffled by its own hash instead, so no sort
grows with the number of documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import freeing_memory, mixed, packed_by_group, ranges, slice_hashes, text_slices, unpacked
from orderlake.llm.columns import let, read_table
from orderlake.llm.suffix_sorting import repeated_places
from orderlake.llm.tokens import forget_encoder
from orderlake.session import materialize

LENGTH = 200
GRAM = 32
PLACES = 1 << 24
SORT_BYTES = 2 << 20
# Segments of one least hash that are still sorted together.
SORT_SEGMENTS = 8192
# Texts are cut into segments in slices of so many bytes, a longer text piece by piece.
SLICE_BYTES, PIECE_BYTES = 1 << 19, 1 << 20
# Marks on the number of windows: a repeat for sure; one that stands for several in its batch.
SETTLED, AGAIN = np.uint32(1 << 31), np.uint32(1 << 30)
SEGMENT = np.dtype([("least", "<u8"), ("content", "<u8"), ("key", "<i8"), ("start", "<u4"), ("windows", "<u4")])
FOUND = "key long, start long, windows long, least long"


def segments(texts: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Cut texts into SEGMENT records: runs of windows with one least hash."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    long = np.flatnonzero(sizes >= LENGTH)
    if not len(long):
        return np.zeros(0, SEGMENT)
    grams = mixed(data)
    for k in range(GRAM.bit_length() - 1):
        grams = grams[: -(1 << k)] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + grams[1 << k :]
    grams = mixed(grams)
    # Of equal grams the last counts, so a window's least gram has one place.
    low = np.uint64(PLACES - 1)
    least = grams & ~low | low - (np.arange(len(grams)).astype(np.uint64) & low)
    reach, most = 1, LENGTH - GRAM + 1
    while reach < most:
        step = min(reach, most - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    owner = np.repeat(long, sizes[long] - LENGTH + 1)
    windows = ranges(begins[long], sizes[long] - LENGTH + 1)
    own = least[windows]
    first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])))
    out = np.empty(len(first), SEGMENT)
    starts = windows[first]
    place = (low - (own[first] & low)).astype(np.int64)
    out["least"], out["key"] = grams[starts + (place - starts) % PLACES], keys[owner[first]]
    out["windows"] = np.diff(np.append(first, len(own)))
    out["start"] = starts - begins[owner[first]]
    out["content"] = mixed(slice_hashes(data, starts, starts + out["windows"] + (LENGTH - 1))) + out["windows"]
    return out


def text_segments(texts: list[bytes], keys: np.ndarray, piece: int) -> np.ndarray:
    """As ``segments``; a text that comes alone is cut piece by piece, and a segment between two pieces in two."""
    if len(texts) > 1 or len(texts[0]) < piece + LENGTH:
        return segments(texts, keys)
    out = []
    for start in range(0, len(texts[0]) - LENGTH + 1, piece):
        out.append(segments([texts[0][start : start + piece + LENGTH - 1]], keys))
        out[-1]["start"] += np.uint32(start)
    return np.concatenate(out)


def _by_content(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments in order of least hash, content, key and start, and where a new content begins."""
    rows = rows[np.lexsort((rows["start"], rows["key"], rows["content"], rows["least"]))]
    return rows, np.append(True, (rows["content"][1:] != rows["content"][:-1]) | (rows["least"][1:] != rows["least"][:-1]))[: len(rows)]


def _elsewhere(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    return (rows["key"] != first["key"]) | (rows["start"] != first["start"])


def combined(rows: np.ndarray, keep_first: bool) -> np.ndarray:
    """Segments of a batch, where one of each content stands for its copies.

    The copies are marked as settled and get a least hash of their own, which
    spreads them over all groups.
    """
    rows, new = _by_content(rows)
    if new.all():
        return rows
    number = np.cumsum(new) - 1
    copies = ~new
    if keep_first:
        other = _elsewhere(rows, rows[new][number])
        rows, copies = rows[new | other], copies[new | other]
    else:
        rows["windows"][new & (np.bincount(number) > 1)[number]] |= AGAIN
    rows["windows"][copies] = rows["windows"][copies] & ~AGAIN | SETTLED
    rows["least"][copies] = mixed(rows["key"][copies].view(np.uint64) + rows["start"][copies])
    return rows


def repeated_segments(rows: np.ndarray, keep_first: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Segments that occur as a whole elsewhere, and one of each content that has to be compared with others.

    With ``keep_first`` only segments that occur earlier too, in order of key and start.
    """
    settled = rows["windows"] & SETTLED > 0
    known, (rows, new) = rows[settled], _by_content(rows[~settled])
    new_least = np.append(True, rows["least"][1:] != rows["least"][:-1])[: len(rows)]
    content, least = np.cumsum(new) - 1, np.cumsum(new_least) - 1
    if keep_first:
        whole = _elsewhere(rows, rows[new][content])
    else:
        whole = (np.bincount(content)[content] > 1) | (rows["windows"] & AGAIN > 0)
    compared = new & (np.bincount(least[new], minlength=1)[least] > 1)
    found = np.concatenate([known, rows[whole]]), rows[compared]
    for part in found:
        part["windows"] &= ~(SETTLED | AGAIN)
    return found


def _cut(n_groups: int, keep_first: bool):
    @freeing_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        for batch in text_slices(batches, 1, 4 << 20):
            parts = [text_segments(own.column(1).cast(pa.binary()).to_pylist(), own.column(0).to_numpy(), PIECE_BYTES) for own in text_slices(iter([batch]), 1, SLICE_BYTES)]
            yield packed_by_group(combined(np.concatenate(parts), keep_first), "least", n_groups)

    return cut


def _cut_strings(n_groups: int, keep_first: bool):
    """Every string of 200 bytes in segments (key, start, part) as a segment of its own."""
    @freeing_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2, SLICE_BYTES):
            parts = batch.column(2).to_pylist()
            sizes = np.array([len(part) for part in parts], np.int64)
            starts = ranges(np.cumsum(sizes) - sizes, sizes - LENGTH + 1)
            owner = np.repeat(np.arange(len(parts)), sizes - LENGTH + 1)
            rows = np.zeros(len(starts), SEGMENT)
            rows["least"] = rows["content"] = mixed(slice_hashes(np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64), starts, starts + LENGTH))
            rows["key"], rows["windows"] = batch.column(0).to_numpy()[owner], 1
            rows["start"] = batch.column(1).to_numpy()[owner] + starts - (np.cumsum(sizes) - sizes)[owner]
            yield packed_by_group(combined(rows, keep_first), "least", n_groups)

    return cut


def _match(keep_first: bool):
    @freeing_memory
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = unpacked(batches, SEGMENT)
        if len(rows):
            for part, compared in zip(repeated_segments(rows, keep_first), (False, True)):
                least = pa.array(part["least"].view(np.int64), mask=np.full(len(part), not compared))
                yield pa.RecordBatch.from_arrays([pa.array(part["key"]), *[pa.array(part[c].astype(np.int64)) for c in ("start", "windows")], least], ["key", "start", "windows", "least"])

    return match


def _sort(keep_first: bool):
    return freeing_memory(lambda batches: _sorted_spans(batches, keep_first))


def _sorted_spans(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Repeats among segments (least, key, start, bytes), which arrive in this order."""
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        out = [(np.zeros(0, np.int64),) * 3]
        for (_, key, start, _), places in zip(rows, repeated_places([r[3] for r in rows], LENGTH, keep_first)):
            if len(places):
                apart = np.flatnonzero(np.diff(places) > LENGTH)
                begin, end = places[np.append(0, apart + 1)], places[np.append(apart, len(places) - 1)]
                out.append((np.full(len(begin), key), start + begin, start + end + LENGTH))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["key", "begin", "end"])

    waiting, size = [], 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            # Texts with one key bring the same segments; they were compared as wholes.
            if waiting and row[:3] == waiting[-1][:3]:
                continue
            if size > SORT_BYTES and row[0] != waiting[-1][0]:
                yield spans(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[3])
    if waiting:
        yield spans(waiting)


def repeated_spans(spark: SparkSession, texts: DataFrame, group_bytes: int = 16 << 20, keep_first: bool = False) -> DataFrame:
    """(key, spans) for each text (key, text) with repeats: byte ranges [begin, end) that may overlap.

    With ``keep_first`` the first copy of each string, by key and place, is not among them.
    Texts with one key count as one text.
    """
    texts = texts.where(F.octet_length("text") >= LENGTH)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = min(50_000, 4 + int(total) // group_bytes)
    found = materialize(
        spark,
        texts.select("key", "text").mapInArrow(_cut(n_groups, keep_first), "group int, rows binary")
        .repartitionById(n_groups, F.col("group")).select("rows").mapInArrow(_match(keep_first), FOUND),
        "repeated_segments",
    )
    compared = found.where("least is not null")
    # Hashes with very many segments are few, whatever the size of the corpus.
    crowded = compared.groupBy(F.col("least").alias("_least")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SORT_SEGMENTS)
    compared = compared.join(crowded.select("_least"), F.col("least") == F.col("_least"), "left").withColumn("crowded", F.col("_least").isNotNull())
    weighed = compared.groupBy("crowded").agg(F.sum("windows").alias("windows"), F.sum(F.col("windows") + LENGTH).alias("bytes")).collect()
    sizes = {row.crowded: row for row in weighed}
    by_text = compared.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("least", "start", "windows", "crowded")).alias("segments"))
    cut = texts.join(by_text, F.col("key") == F.col("_key")).select("key", F.col("text").cast("binary").alias("text"), F.explode("segments").alias("s")).select(
        F.col("s.least").alias("least"), "key", F.col("s.start").alias("start"),
        F.substring(F.col("text"), (F.col("s.start") + 1).cast("int"), (F.col("s.windows") + LENGTH - 1).cast("int")).alias("part"), F.col("s.crowded").alias("crowded"),
    )
    whole = found.where("least is null").select("key", "start", "windows")
    spans = lambda segments: segments.select("key", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    all_spans = spans(whole)
    if False in sizes:
        n_sorts = min(50_000, 4 + sizes[False].bytes // (4 * SORT_BYTES))
        all_spans = all_spans.union(
            cut.where("not crowded").select("least", "key", "start", "part")
            .repartitionById(n_sorts, F.pmod("least", F.lit(n_sorts)).cast("int")).sortWithinPartitions("least", "key", "start")
            .mapInArrow(_sort(keep_first), "key long, begin long, end long")
        )
    if True in sizes:
        n_strings = min(50_000, 4 + sizes[True].windows * SEGMENT.itemsize // group_bytes)
        strings = cut.where("crowded").select("key", "start", "part").mapInArrow(_cut_strings(n_strings, keep_first), "group int, rows binary")
        matched = strings.repartitionById(n_strings, F.col("group")).select("rows").mapInArrow(_match(keep_first), FOUND)
        all_spans = all_spans.union(spans(matched))
    return all_spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def _gaps(spans: Column, size: Column) -> Column:
    """What sorted spans leave of a text of ``size`` bytes, and how many runs they make."""
    def add(state: Column, span: Column) -> Column:
        apart = span["begin"] > state["end"]
        gap = F.array(F.struct(state["end"].alias("begin"), span["begin"].alias("end")))
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(apart, F.concat(state["kept"], gap)).otherwise(state["kept"]).alias("kept"),
            (state["runs"] + F.when(apart | (state["runs"] == 0), 1).otherwise(0)).alias("runs"),
        )

    start = F.expr("named_struct('end', 0L, 'kept', cast(array() as array<struct<begin: bigint, end: bigint>>), 'runs', 0)")
    return F.aggregate(spans, start, add, lambda s: F.struct(
        F.concat(s["kept"], F.array(F.struct(s["end"].alias("begin"), size.cast("long").alias("end")))).alias("kept"), s["runs"].alias("runs")
    ))


def _whole_characters(span: Column, data: Column) -> Column:
    """A span that takes along the UTF-8 characters that it would cut in two."""
    inside = lambda at: F.substring(data, (at + 1).cast("int"), F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))
    moved = lambda at, step: F.when(~inside(at), at).when(~inside(at + step), at + step).when(~inside(at + 2 * step), at + 2 * step).otherwise(at + 3 * step)
    return F.struct(moved(span["begin"], -1).alias("begin"), moved(span["end"], 1).alias("end"))


def _cut_texts(spark: SparkSession, docs: DataFrame, whole_characters: bool, keep_first: bool) -> DataFrame:
    """(_row, kept_bytes, n_spans): the rows of ``docs``, their texts without repeats, and how many runs went."""
    own = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_row"))
    text = F.coalesce("_row.text", F.lit(""))
    keyed = own.select("_row", F.xxhash64("_row.doc_id", "_row.text").alias("key"), text.alias("text"))
    spans = repeated_spans(spark, keyed.select("key", "text"), keep_first=keep_first).withColumnRenamed("key", "_key")
    data = F.col("text").cast("binary")
    removed = F.transform("spans", lambda span: _whole_characters(span, data)) if whole_characters else F.col("spans")
    left = let(_gaps(removed, F.octet_length("text")), lambda g: F.struct(
        F.aggregate(g["kept"], F.lit(b""), lambda all_, r: F.concat(all_, F.substring(data, (r["begin"] + 1).cast("int"), (r["end"] - r["begin"]).cast("int")))).alias("bytes"),
        g["runs"].alias("runs"),
    ))
    cut = keyed.join(spans, F.col("key") == F.col("_key"), "left").select("_row", data.alias("data"), F.when(F.col("spans").isNotNull(), left).alias("left"))
    return cut.select("_row", F.coalesce("left.bytes", "data").alias("kept_bytes"), F.coalesce("left.runs", F.lit(0)).cast("long").alias("n_spans"))


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with two more columns: ``kept_bytes``, the text without its repeats, and ``n_spans``, the runs removed.

    A byte goes if a string of 200 bytes that covers it also starts anywhere
    else, in the same text or another. So no copy of a passage stays. NULL
    texts are empty; rows that are equal repeat each other. Columns of ``docs``
    that have the new names are replaced.
    """
    cut = _cut_texts(spark, docs, whole_characters=False, keep_first=False)
    return cut.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in ("kept_bytes", "n_spans")], "kept_bytes", "n_spans")


def remove_repeats(spark: SparkSession, docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and characters that would be cut in two with them.

    All other columns stay as they are. With ``keep_first`` one copy of each
    passage stays, so that nothing is lost from the corpus altogether; rows with
    the same id and text then count as one text, which all of them keep.
    """
    cut = _cut_texts(spark, docs, whole_characters=True, keep_first=keep_first)
    text = F.when(F.col("n_spans") > 0, F.col("kept_bytes").cast("string")).otherwise(F.col("_row.text"))
    return cut.select(*[(text if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document of a corpus."""
    cut = without_repeats(spark, read_table(spark, location, "documents"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"), "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
