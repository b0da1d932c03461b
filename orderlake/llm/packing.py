"""Pack documents into fixed windows of tokens, similar documents together.

Documents longer than a window fill windows of their own first. What remains of
each document is a rest. Document frequencies of all rests weigh the terms, and
rests are dealt to index shards in the order of their lexical keys, so that
documents with the same telling terms meet wherever in the corpus they came
from. Each shard is an inverted BM25 index. A seed takes its best unused
neighbours from it until its window is full; the last neighbour is cut to fit,
and its rest is packed later. So only the last window of a task can have
padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import tokens
from orderlake.llm.batches import freeing_memory, text_slices
from orderlake.llm.columns import read_table
from orderlake.session import materialize

WINDOW = 1024
END_ID = 0
# BM25's usual constants: saturation of repeated terms, and length correction.
K1, B = 1.2, 0.75
# Tokens that one index holds, and bytes of rests that one task packs, both at most about so many.
SHARD_TOKENS, TASK_BYTES = 1_500_000, 32 << 20
# Neighbours that are ranked at first, and the share of unused lists in an index below which it drops the used ones.
FIRST_RANKED, SPARSE = 16, 0.8
# Parts of a lexical key and the bits of each.
KEY_PARTS, KEY_BITS = 3, 21
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PIECE_NAMES = [field.split()[0] for field in PIECE.split(", ")]


class ShardIndex:
    """An inverted BM25 index over token lists that are laid end to end, with a weight ``idf`` for each token."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, idf: np.ndarray):
        self.n = len(sizes)
        entry, counts = np.unique(np.repeat(np.arange(self.n), sizes) * len(idf) + ids, return_counts=True)
        owner, term = np.divmod(entry, len(idf))
        telling = idf[term] > 0
        owner, term, counts = owner[telling], term[telling], counts[telling]
        length = sizes[owner] / max(1.0, sizes.mean())
        weight = idf[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length))
        self.terms, self.term_ends = term, np.searchsorted(owner, np.arange(self.n + 1))
        # Numbers of 16 bits sort several times faster.
        by_term = np.argsort(term.astype(np.min_scalar_type(len(idf))), kind="stable")
        self.owners, self.weights = owner[by_term], weight[by_term]
        self.postings = np.append(0, np.cumsum(np.bincount(term, minlength=len(idf))))

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every list for the distinct terms of one of them; 0 for lists left out by ``keep``."""
        terms = self.terms[self.term_ends[seed] : self.term_ends[seed + 1]]
        if not len(terms):
            return np.zeros(self.n)
        spans = [slice(a, b) for a, b in zip(self.postings[terms].tolist(), self.postings[terms + 1].tolist())]
        return np.bincount(np.concatenate([self.owners[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.n)

    def keep(self, wanted: np.ndarray) -> None:
        """Score only the wanted lists from now on."""
        kept = wanted[self.owners]
        self.owners, self.weights = self.owners[kept], self.weights[kept]
        self.postings = np.append(0, np.cumsum(kept))[self.postings]


def best_lists(scores: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The lists of highest score, equal ones in their order, until they fill the room or none is left."""
    n = FIRST_RANKED
    while n < len(scores):
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        if sizes[near].sum() >= room:
            break
        n *= 8
    else:
        near = np.arange(len(scores))
    ranked = near[np.argsort(-scores[near], kind="stable")]
    return ranked[: int(np.searchsorted(np.cumsum(sizes[ranked]), room)) + 1]


def fill_windows(ids: np.ndarray, sizes: np.ndarray, idf: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (list number, first id in it, number of ids).

    Every id lies in one window; all windows but the last are full.
    """
    index, taken, unused = ShardIndex(ids, sizes, idf), np.zeros(len(sizes), np.int64), sizes > 0
    indexed = len(sizes)
    for seed in range(len(sizes)):
        while unused[seed]:
            n = min(window, int(sizes[seed] - taken[seed]))
            pieces, room = [(seed, int(taken[seed]), n)], window - n
            taken[seed] += n
            unused[seed] = taken[seed] < sizes[seed]
            if room:
                free = np.flatnonzero(unused)
                if len(free) < SPARSE * indexed:
                    index.keep(unused)
                    indexed = len(free)
                for other in free[best_lists(index.scores(seed)[free], (sizes - taken)[free], room)].tolist():
                    n = min(room, int(sizes[other] - taken[other]))
                    pieces.append((other, int(taken[other]), n))
                    taken[other] += n
                    room -= n
                    unused[other] = taken[other] < sizes[other]
            yield pieces


def _cut(tokenizer: str, kind: np.dtype, window: int, end_id: int, with_ids: bool):
    """Encode texts; full windows are placed at once, the ids of rests wait for their neighbours."""

    @freeing_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, 1):
            ids, lengths = encode([text or "" for text in batch.column(1).to_pylist()])
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
            lengths += 1
            out = []
            for doc_id, end, n in zip(batch.column(0).to_pylist(), np.cumsum(lengths).tolist(), lengths.tolist()):
                own = ids[end - n : end]
                for start in range(0, n - n % window, window):
                    part = own[start : start + window]
                    out.append((doc_id, start, window, zlib.crc32(part), n, sequence, 0, part.astype(kind).tobytes() if with_ids else None))
                    sequence += 1
                if n % window:
                    out.append((doc_id, n - n % window, n % window, None, n, None, None, own[n - n % window :].astype(kind).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), [pa.int64()] * 7 + [pa.binary()])], [*PIECE_NAMES, "ids"])

    return cut


def _document_frequencies(rests: DataFrame, kind: np.dtype, vocabulary: int) -> np.ndarray:
    """How many rests hold each token; one number for each token of the vocabulary."""

    @freeing_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens.forget_encoder()
        holders = np.zeros(vocabulary, np.int64)
        for batch in text_slices(batches, 0):
            ids, sizes = _joined(batch.column(0), kind)
            pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes) * vocabulary + ids)
            holders += np.bincount(pairs % vocabulary, minlength=vocabulary)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holders[held])], ["token", "holders"])

    found = rests.select("ids").mapInArrow(count, "token long, holders long").groupBy("token").agg(F.sum("holders").alias("holders")).toPandas()
    return np.bincount(found["token"], found["holders"], vocabulary)


def _joined(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Packed ids of several lists end to end, and the length of each."""
    values = [np.frombuffer(value.as_buffer(), kind) for value in column]
    return np.concatenate(values).astype(np.int64), np.array([len(v) for v in values], np.int64)


def lexical_orders(idf: np.ndarray, seed: int = 17) -> np.ndarray:
    """Orders of all tokens in which those that weigh more tend to come first.

    The first of a document's tokens in an order is part of its key. Two
    documents agree on it with a chance equal to their weighted similarity.
    """
    draws = np.random.default_rng(seed).exponential(size=(KEY_PARTS, len(idf)))
    with np.errstate(divide="ignore"):
        return np.argsort(np.argsort(draws / np.maximum(idf, 0), axis=1, kind="stable"), axis=1)


def _with_keys(kind: np.dtype, idf: np.ndarray):
    @freeing_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = lexical_orders(idf)
        for batch in text_slices(batches, 3):
            ids, sizes = _joined(batch.column(3), kind)
            key = np.zeros(len(sizes), np.int64)
            for order in orders:
                key = key << KEY_BITS | np.minimum.reduceat(order[ids], np.cumsum(sizes) - sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], [*batch.schema.names, "key"])

    return add


def _pack(kind: np.dtype, idf: np.ndarray, window: int, with_ids: bool):
    """Fill windows with rests (doc_id, start, doc_tokens, ids), which arrive in the order of their keys."""

    @freeing_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Full windows of long documents have the numbers below.
        sequence = 1 << 62 | TaskContext.get().partitionId() << 32
        # The pieces of a window that is not full wait for the next shard.
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []

        def placed(pieces: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence
            offset = 0
            for doc_id, start, total, ids in pieces:
                yield (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")), total, sequence, offset, ids.astype(np.int32) if with_ids else None)
                offset += len(ids)
            sequence += 1

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 8
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 7 + [pa.list_(pa.int32())])], [*PIECE_NAMES, "ids"])

        for batch in text_slices(batches, 3, SHARD_TOKENS * kind.itemsize):
            lists = [np.frombuffer(value.as_buffer(), kind) for value in batch.column(3)]
            rests = waiting + list(zip(*(batch.column(c).to_pylist() for c in range(3)), lists))
            out, waiting = [], []
            sizes = np.array([len(r[3]) for r in rests], np.int64)
            for pieces in fill_windows(np.concatenate([r[3] for r in rests]), sizes, idf, window):
                cut = [(rests[i][0], rests[i][1] + a, rests[i][2], rests[i][3][a : a + n]) for i, a, n in pieces]
                if sum(n for _, _, n in pieces) == window:
                    out += placed(cut)
                else:
                    waiting = cut
            yield rows(out)
        if waiting:
            yield rows(list(placed(waiting)))

    return pack


def _unpacked_ids(kind: np.dtype):
    @freeing_memory
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 7):
            ids = pa.array([np.frombuffer(value.as_buffer(), kind).astype(np.int32) for value in batch.column(7)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], ids], batch.schema.names)

    return unpack


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in which window.

    A NULL text is empty and has the end id alone. Every row of ``docs`` is
    packed, repeated rows each for themselves; columns but doc_id and text are
    ignored. With ``with_ids`` each piece carries its token ids.
    """
    vocabulary = max(end_id + 1, tokens.vocabulary_size(tokenizer))
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    cut = materialize(spark, docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, kind, window, end_id, with_ids), f"{PIECE}, ids binary"), "cut_documents")
    rests = cut.where("sequence_id is null").select("doc_id", "start", "doc_tokens", "ids")
    holders = _document_frequencies(rests, kind, vocabulary)
    n, n_bytes = rests.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()
    # Terms that half of the rests hold tell nothing apart and weigh nothing.
    idf = np.log((n - holders + 0.5) / (holders + 0.5))
    keyed = rests.mapInArrow(_with_keys(kind, idf), "doc_id long, start long, doc_tokens long, ids binary, key long")
    # Copies have one key; their ids and places tell them apart, so that no task gets all of them.
    order = ["key", F.xxhash64("doc_id", "start"), "doc_id"]
    dealt = keyed.repartitionByRange(1 + n_bytes // TASK_BYTES, *order).sortWithinPartitions(*order)
    windows = dealt.select("doc_id", "start", "doc_tokens", "ids").mapInArrow(_pack(kind, idf, window, with_ids), f"{PIECE}, ids array<int>")
    full = cut.where("sequence_id is not null")
    if with_ids:
        return full.mapInArrow(_unpacked_ids(kind), f"{PIECE}, ids array<int>").union(windows)
    return full.drop("ids").union(windows.drop("ids"))


def packed_documents(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into windows of 1024 tokens, lexical neighbours together."""
    return pack_documents(spark, read_table(spark, location, "documents"), tokenizer or tokens.tokenizer_file())
