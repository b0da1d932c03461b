"""Rank all documents of a corpus by the terms they share with given items.

Within a block of documents, an item's documents are grouped by which of its
terms they hold: the terms' bitmaps, packed side by side, give one mask per
document. All documents of a mask score at most what its terms can give in this
block. Masks are scored from the highest such bound down, until no mask left
can reach the item's k-th best score. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import slice_hashes, text_slices
from orderlake.llm.columns import read_table
from orderlake.session import materialize

TOP = 10
# Letters and digits of ASCII, and all other characters beyond it.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Items are worked through in blocks of so many terms (or one longer item), each over the whole corpus;
# documents in blocks of so many rows and 4 MB of text, or one longer text.
ITEM_TERMS = 1 << 14
BLOCK_ROWS = 1 << 12

_BYTES = np.arange(256)
_IN_TERM = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

BLOCK = "doc_ids array<long>, sizes array<long>, held array<int>, postings binary"
POSTING = np.dtype([("term", "<u4"), ("doc", "<u4"), ("tf", "<u4")])
# Stands for a NULL id, which sorts before all others.
NO_ID = np.iinfo(np.int64).min


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): each item's different terms; rows with the same id make up one item."""
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))
    return items.select("item_id", terms.alias("terms")).groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))


def _term_hashes(terms: list[str]) -> np.ndarray:
    encoded = [t.encode() for t in terms]
    ends = np.cumsum([len(t) for t in encoded])
    return slice_hashes(np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint64), ends - [len(t) for t in encoded], ends)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a slice of texts, and the text that each is in."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_TERM[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    # A text ends the term at its end, whatever the next text starts with.
    cuts = edges[(edges > 0) & (edges < len(data))]
    starts[cuts] = inside[cuts]
    ends = ~inside
    ends[0] = False
    ends[1:] &= inside[:-1]
    ends[cuts] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return slice_hashes(_LOWER[data].astype(np.uint64), starts, ends), np.searchsorted(edges, starts, "right") - 1


def index_blocks(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Blocks of documents (doc_id, text): ids, numbers of terms, and the postings of ``terms``.

    ``held`` counts the block's documents for each of ``terms``. Terms are told
    apart by 64-bit hashes.
    """
    hashes = _term_hashes(terms)
    place = np.argsort(hashes).astype(np.uint32)
    known = hashes[place]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, max_rows=BLOCK_ROWS):
            found, doc = _terms(part.column(1))
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[at] == found
            pairs, tf = np.unique(place[at[hit]].astype(np.uint64) << np.uint64(32) | doc[hit].astype(np.uint64), return_counts=True)
            postings = np.empty(len(pairs), POSTING)
            postings["term"], postings["doc"], postings["tf"] = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF), tf
            row = [
                pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([np.bincount(doc, minlength=part.num_rows)], pa.list_(pa.int64())),
                pa.array([np.bincount(postings["term"], minlength=len(known))], pa.list_(pa.int32())),
                pa.array([postings.tobytes()], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(row, ["doc_ids", "sizes", "held", "postings"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, BLOCK)


class Masks:
    """The documents of a block, searched by masks of the terms they hold."""

    def __init__(self, postings: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, n_terms: int):
        """``lengths`` are the documents' normalised lengths."""
        self.doc_ids = doc_ids
        self.keys = postings["term"].astype(np.int64) << 32 | postings["doc"]
        tf = postings["tf"].astype(np.int64)
        self.parts = 1_000_000_000 * tf // (1000 * tf + 8 * lengths[postings["doc"]])
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, postings["term"], self.parts)
        present = np.zeros((n_terms, len(doc_ids)), bool)
        present[postings["term"], postings["doc"]] = True
        self.bitmaps = np.packbits(present, axis=1)

    def grouped(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different masks over ``terms`` as rows of 0 and 1, and each document's mask."""
        bits = np.unpackbits(self.bitmaps[terms], axis=1, count=len(self.doc_ids))
        packed = np.zeros((len(self.doc_ids), -(-len(terms) // 64) * 8), np.uint8)
        packed[:, : -(-len(terms) // 8)] = np.packbits(bits, axis=0).T
        words = packed.view(np.uint64)
        _, first, mask = np.unique(words[:, 0] if words.shape[1] == 1 else words, axis=0, return_index=True, return_inverse=True)
        return bits[:, first].T, mask.reshape(-1)

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        wanted = terms[:, None] << 32 | docs[None, :]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return weights @ np.where(self.keys[at] == wanted, self.parts[at], 0)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
        """The ``k`` best (score, doc_id) rows of this block and of ``known``, best first."""
        masks, mask = self.grouped(terms)
        bounds = masks.astype(np.int64) @ (weights * self.most[terms])
        order = np.argsort(-bounds, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        docs = np.argsort(rank[mask], kind="stable")
        ends = np.cumsum(np.bincount(rank[mask], minlength=len(order)))
        bounds, done, scored = bounds[order], 0, 0
        # Equal scores are settled by id, so a mask that can only just reach the k-th best still counts.
        while done < len(bounds) and bounds[done] > 0 and (len(known) < k or bounds[done] >= known[-1, 0]):
            upto = min(len(bounds), int(np.searchsorted(ends, 2 * scored + k)) + 1)
            some = docs[scored : ends[upto - 1]]
            rows = np.stack([self.scores(some, terms, weights), self.doc_ids[some]], axis=1)
            known = np.concatenate([known, rows[rows[:, 0] > 0]])
            known = known[np.lexsort((known[:, 1], -known[:, 0]))[:k]]
            done, scored = upto, ends[upto - 1]
        return known


def _rank_block_of_items(spark: SparkSession, docs: DataFrame, items: list[tuple[int, list[str]]], k: int) -> DataFrame:
    """The ``k`` best documents of each item (number, terms)."""
    vocabulary = sorted({t for _, terms in items for t in terms})
    place = {t: i for i, t in enumerate(vocabulary)}
    blocks = materialize(spark, index_blocks(docs, vocabulary), "postings")
    total = blocks.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    # One number for each of the items' terms, which are bounded.
    held = dict(blocks.select(F.posexplode("held")).groupBy("pos").agg(F.sum("col").alias("df")).collect())
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    wanted = [(number, np.array([place[t] for t in terms], np.int64)) for number, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: np.empty((0, 2), np.int64) for number, _ in wanted}
        for batch in batches:
            for ids, sizes, postings in zip(*(batch.column(c) for c in range(3))):
                rows = np.frombuffer(postings.as_buffer(), POSTING)
                if not len(rows):
                    continue
                lengths = 10 + 90 * sizes.values.to_numpy() * total.docs // total.terms
                block = Masks(rows, lengths, ids.values.fill_null(NO_ID).to_numpy(), len(vocabulary))
                for number, terms in wanted:
                    best[number] = block.best(terms, weight[terms], k, best[number])
        numbers = np.repeat(list(best), [len(rows) for rows in best.values()])
        found = np.concatenate(list(best.values()))
        ids = pa.array(found[:, 1], mask=found[:, 1] == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), ids, pa.array(found[:, 0])], ["item", "doc_id", "score"])

    return blocks.select("doc_ids", "sizes", "postings").mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each item (item_id, text).

    Equal scores are in ascending order of doc_id, NULL first; repeated rows
    rank as often as they occur. Items and documents without terms have no
    rows. The items pass through the driver block by block, so their number is
    not bounded; the documents never do.
    """
    terms = materialize(spark, item_terms(items).where(F.size("terms") > 0), "item_terms")
    id_type = terms.schema["item_id"].dataType.simpleString()
    ranked, block, size = [], [], 0

    def flush() -> None:
        found = _rank_block_of_items(spark, docs, [(n, t) for n, (_, t) in enumerate(block)], k)
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], f"item long, item_id {id_type}")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
        best = found.withColumn("rank", place).where(F.col("rank") <= k)
        ranked.append(materialize(spark, best.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked"))
        block.clear()

    for row in terms.toLocalIterator():
        if block and size + len(row.terms) > ITEM_TERMS:
            flush()
            size = 0
        block.append((row.item_id, row.terms))
        size += len(row.terms)
    if block:
        flush()
    out = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for part in ranked:
        out = out.union(part)
    return out


def benchmark_matches(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents of a corpus that come closest to each benchmark item."""
    return rank_documents(spark, read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
