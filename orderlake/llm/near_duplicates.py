"""Documents whose sets of five-word shingles are at least 0.8 alike (Jaccard).

The join follows PartEnum. Sets are compared within bands of like size. In a
band, similar sets differ in at most k shingles, so if the domain of shingles
is cut into k + 1 parts, some part holds the same shingles in both. The content
of a part is a signature, and only sets that share one are looked at further.
A sketch of 256 bits tells most chance meetings apart from likely links, likely
links are gathered into blocks, and within a block the sets themselves decide.

Of many parts, 48 are signed: since shingles fall into parts by their hash,
each is untouched with a chance of over one in three, and the chance that all
48 miss a link is below 1e-9, like that of a clash of hashes. Few parts are
cut anew with other hashes until there are 48. The sketch loses a link with a
chance below 1e-7.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import BASE, freeing_memory, mixed, packed_by_group, ranges, span_hashes, text_slices, unpacked
from orderlake.llm.columns import read_table
from orderlake.llm.components import components
from orderlake.llm.tokens import forget_encoder
from orderlake.session import materialize

SHINGLE = 5
ALIKE_PERCENT = 80
PARTS, MAX_CUTS = 48, 16
SKETCH_BITS = 256
# Shingle hashes have 52 bits, so that a document's place in its slice fits above them.
HASH_BITS = 52
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1 << 64 - HASH_BITS
# Blocks are compared in tiles of about so many documents and bytes at most, two tiles to a task.
TILE, TILE_BYTES = 160, 4 << 20
SIGNED = np.dtype([("signature", "<u8"), ("doc_id", "<i8"), ("sketch", "<u8", SKETCH_BITS // 64), ("slack", "<u2")])


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, end to end, and the size of each set.

    Takes SLICE_ROWS texts at most, since keys have no room for more places.
    A text with fewer words than a shingle has its whole sequence of words as
    its only element; without words the set is empty.
    """
    if len(texts) > SLICE_ROWS:
        raise ValueError(f"{len(texts)} texts at once, {SLICE_ROWS} at most")
    data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.cumsum([len(text.encode()) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, np.append(0, ends)))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # White space counts as nothing, so a word's hash does not depend on what follows it.
    words = np.append(mixed(_word_hashes(data, inside, starts)), np.zeros(SHINGLE, np.uint64))
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(starts))
    length = np.minimum(counts[owner], SHINGLE)
    whole = left >= length
    at, length = np.flatnonzero(whole), length[whole]
    total = length.astype(np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(k < length, words[at + k], np.uint64(0))
    keys = owner[at].astype(np.uint64) << np.uint64(HASH_BITS) | mixed(total) >> np.uint64(64 - HASH_BITS)
    keys = np.unique(keys)
    return keys & np.uint64((1 << HASH_BITS) - 1), np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(texts))


def _word_hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    letters = np.flatnonzero(inside)
    return span_hashes(data[letters].astype(np.uint64), np.searchsorted(letters, starts))


def _sketches(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two sketches per set: parities of its shingles by hash, and one bit of the least hash in each range of hashes."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    low = (mixed(hashes) & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    parity = np.bincount(owner * SKETCH_BITS + low, minlength=SKETCH_BITS * len(sizes)).reshape(-1, SKETCH_BITS) & 1
    spot = owner * SKETCH_BITS + (hashes >> np.uint64(HASH_BITS - 8)).astype(np.int64)
    first = np.flatnonzero(np.append(True, spot[1:] != spot[:-1])) if len(spot) else np.zeros(0, np.int64)
    at = np.full(SKETCH_BITS * len(sizes), len(hashes))
    at[spot[first]] = first
    # An empty range takes the next one's hash, around the end if need be.
    at = _next_filled(at.reshape(-1, SKETCH_BITS), len(hashes))
    bits = np.append(mixed(hashes ^ np.uint64(0x5BD1E995)) & np.uint64(1), np.uint64(0))[at]
    pack = lambda b: np.packbits(b.astype(np.uint8), axis=1).view("<u8")
    return pack(parity), pack(bits)


def _next_filled(at: np.ndarray, empty: int) -> np.ndarray:
    twice = np.concatenate([at, at], axis=1)
    places = np.where(twice < empty, np.arange(2 * SKETCH_BITS), 2 * SKETCH_BITS - 1)
    following = np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1][:, :SKETCH_BITS]
    return np.take_along_axis(twice, following, axis=1)


def signatures(hashes: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Records of SIGNED for every signature of the given sets."""
    parity, least = _sketches(hashes, sizes)
    band = np.frexp(sizes)[1].astype(np.int64)
    out = []
    for further in (0, 1):
        # Sizes of a band are below 2 ** top; a set also joins the next band if a partner may be there.
        top = band + further
        joins = (sizes > 0) & ((further == 0) | (5 * sizes >= 4 << band))
        differ = 2 * ((1 << top) - 1) * (100 - ALIKE_PERCENT) // (100 + ALIKE_PERCENT)
        # Parities differ in no more bits than the sets do in shingles; of large
        # sets 0.8 alike, one bit in ten differs, give or take.
        small = top <= 8
        slack = np.where(small, differ, np.where(top == 9, 66, 59))
        for cut in range(MAX_CUTS):
            sets = np.flatnonzero(joins & (cut * (differ + 1) < PARTS))
            if not len(sets):
                break
            owner = np.repeat(sets, sizes[sets])
            own = hashes[ranges((np.cumsum(sizes) - sizes)[sets], sizes[sets])]
            if cut:
                own = mixed(own + np.uint64(cut << 54)) >> np.uint64(64 - HASH_BITS)
            part = ((own >> np.uint64(HASH_BITS - 32)) * (differ[owner] + 1).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            kept = part < PARTS
            own, where = own[kept], owner[kept] * PARTS + part[kept]
            if cut:
                order = np.argsort(where, kind="stable")
                own, where = own[order], where[order]
            if not len(where):
                continue
            first = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
            of, part = np.divmod(where[first], PARTS)
            rows = np.empty(len(first), SIGNED)
            rows["signature"] = mixed(np.add.reduceat(mixed(own), first) + mixed((top[of] << 20 | cut << 10 | part).astype(np.uint64)))
            rows["doc_id"], rows["slack"] = doc_ids[of], slack[of]
            rows["sketch"] = np.where(small[of, None], parity[of], least[of])
            out.append(rows)
    return np.concatenate(out) if out else np.zeros(0, SIGNED)


def _roots(n: int, alike: Callable[[slice], np.ndarray]) -> np.ndarray:
    """The first member of each one's component, where ``alike`` compares some rows with all ``n``."""
    labels, step = np.arange(n), max(1, (1 << 21) // n)
    while True:
        nearest = np.concatenate([np.where(alike(slice(i, i + step)), labels, n).min(axis=1) for i in range(0, n, step)])
        nearest = np.minimum(nearest[nearest], labels)
        if np.array_equal(nearest, labels):
            return labels
        labels = nearest


def likely_links(rows: np.ndarray) -> np.ndarray:
    """Pairs of document ids that tie together what looks alike among sets with a common signature."""
    rows = rows[np.lexsort((rows["doc_id"], rows["signature"]))]
    first = np.flatnonzero(np.append(True, rows["signature"][1:] != rows["signature"][:-1])) if len(rows) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(rows)))
    first, sizes = first[sizes > 1], sizes[sizes > 1]
    if not len(first):
        return np.zeros((0, 2), np.int64)
    # The same documents often meet at many signatures; once is enough.
    members = ranges(first, sizes)
    starts = np.cumsum(sizes) - sizes
    same = np.add.reduceat(mixed(rows["doc_id"][members].astype(np.uint64) + rows["slack"][members].astype(np.uint64) * np.uint64(BASE)), starts)
    once = np.unique(same, return_index=True)[1]
    first, sizes = first[once], sizes[once]
    pairs = sizes == 2
    a, b = rows[first[pairs]], rows[first[pairs] + 1]
    near = np.bitwise_count(a["sketch"] ^ b["sketch"]).sum(axis=1) <= a["slack"]
    links = [np.stack([a["doc_id"][near], b["doc_id"][near]], axis=1)]
    for start, size in zip(first[~pairs].tolist(), sizes[~pairs].tolist()):
        own = rows[start : start + size]
        sketches, pick, back = np.unique(own["sketch"], axis=0, return_index=True, return_inverse=True)
        alike = lambda some: sum(np.bitwise_count(bits[some, None] ^ bits).astype(np.int16) for bits in sketches.T) <= own["slack"][0]
        root = own["doc_id"][pick][_roots(len(pick), alike)][back.ravel()]
        links.append(np.stack([own["doc_id"], root], axis=1))
    found = np.concatenate(links)
    return np.unique(found[found[:, 0] != found[:, 1]], axis=0)


def exact_links(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(hashes, kind="stable")
    ranked, holders = hashes[order], owner[order]
    begins, ends = np.searchsorted(ranked, hashes), np.searchsorted(ranked, hashes, "right")
    linked = np.zeros((len(sizes), len(sizes)), bool)
    edges = np.append(0, np.cumsum(sizes))
    for i in range(len(sizes)):
        own = slice(edges[i], edges[i + 1])
        shared = np.bincount(holders[ranges(begins[own], ends[own] - begins[own])], minlength=len(sizes))
        linked[i] = 100 * shared >= ALIKE_PERCENT * (sizes[i] + sizes - shared)
    np.fill_diagonal(linked, True)
    return _roots(len(sizes), lambda some: linked[some])


@freeing_memory
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_encoder()
    for batch in text_slices(batches, 1, SLICE_BYTES, SLICE_ROWS):
        hashes, sizes = shingle_sets([text or "" for text in batch.column(1).to_pylist()])
        sums = [np.diff(np.append(np.uint64(0), np.cumsum(mixed(hashes ^ np.uint64(salt))))[np.append(0, np.cumsum(sizes))] if len(hashes) else np.zeros(len(sizes) + 1, np.uint64)) for salt in (1, 2)]
        n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *[pa.array(s.view(np.int64)) for s in sums], n_bytes], ["doc_id", "n_shingles", "set_a", "set_b", "n_bytes"])


def _sign(n_groups: int):
    @freeing_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, 4 * SLICE_BYTES, SLICE_ROWS):
            parts = []
            for own in text_slices(iter([batch]), 1, SLICE_BYTES):
                parts.append(signatures(*shingle_sets([text or "" for text in own.column(1).to_pylist()]), own.column(0).to_numpy()))
            yield packed_by_group(np.concatenate(parts), "signature", n_groups)

    return sign


@freeing_memory
def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = likely_links(unpacked(batches, SIGNED))
    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


@freeing_memory
def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links of rows (block, doc_id, text) that arrive sorted by block."""
    def links(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, hashes, sizes = map(np.concatenate, zip(*held))
        root = exact_links(hashes, sizes)
        far = root != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[root[far]])], ["a", "b"])

    # Texts become sets slice by slice; only the sets of a block are held together.
    block, held = None, []
    for batch in text_slices(batches, 2, SLICE_BYTES, SLICE_ROWS):
        blocks, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        hashes, sizes = shingle_sets([text or "" for text in batch.column(2).to_pylist()])
        edges = np.append(0, np.cumsum(sizes))
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])).tolist()
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            if held and blocks[start] != block:
                yield links(held)
                held = []
            block = blocks[start]
            held.append((ids[start:end], hashes[edges[start] : edges[end]], sizes[start:end]))
    if held:
        yield links(held)


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, group_bytes: int = 16 << 20) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked if their shingle sets are at least 0.8 alike;
    component_id is the smallest doc_id that links lead to. Documents without
    words, and rows without an id, are linked with nothing. Rows with equal ids
    count as one document. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    sets = materialize(spark, texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, n_bytes long"), "sets")
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    equal = materialize(spark, usable.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first"), F.max("n_bytes").alias("n_bytes")), "equal_sets")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = min(50_000, 4 + int(total) // group_bytes)
    usable_texts = texts.where("doc_id is not null")
    # One document stands for all with an equal set, so that no signature gathers copies.
    standing = usable_texts.join(equal.select("first").hint("merge"), F.col("doc_id") == F.col("first"), "left_semi")
    likely = (
        standing.mapInArrow(_sign(n_groups), "group int, rows binary")
        .repartitionById(n_groups, F.col("group")).select("rows")
        .mapInArrow(_tie, "a long, b long")
    )
    blocks = components(spark, likely)
    weighed = blocks.join(equal.select("first", "n_bytes"), F.col("node") == F.col("first"))
    # More tiles than documents would only repeat texts.
    tiles = F.least("n", F.greatest(F.ceil(F.col("n") / TILE), F.ceil(F.col("n_bytes") / TILE_BYTES))).cast("int")
    sized = weighed.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("n_bytes")).select(F.col("component").alias("c"), tiles.alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    tiled = blocks.join(sized, F.col("component") == F.col("c")).withColumn("tile", tile)
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    placed = tiled.select("node", "component", "tiles", "tile", other.alias("other")).where("tile != other or tiles = 1")
    pairs = placed.select("node", F.struct("component", F.least("tile", "other"), F.greatest("tile", "other")).alias("pair"))
    # Pairs grow with the corpus, so texts are shuffled to them at every size.
    gathered = usable_texts.join(pairs.hint("merge"), F.col("doc_id") == F.col("node")).select(F.xxhash64("pair").alias("block"), "doc_id", "text")
    verified = gathered.repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(_compare, "a long, b long")
    linked = components(spark, verified)
    classes = equal.join(linked, F.col("first") == F.col("node"), "left").select(
        F.col("n_shingles").alias("_n"), F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.coalesce("component", "first").alias("component_id")
    )
    same = (F.col("n_shingles") == F.col("_n")) & (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b"))
    return sets.join(classes, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one with the smallest doc_id.

    Rows count one by one, whatever their ids: of rows with the same text one
    stays, even if they have the same id or none. Texts without words all stay.
    """
    own = docs.select(F.monotonically_increasing_id().alias("_key"), F.struct(*[F.col(c) for c in docs.columns]).alias("_row"))
    keyed = materialize(spark, own, "keyed_documents")
    classes = near_duplicate_classes(spark, keyed.select(F.col("_key").alias("doc_id"), F.col("_row.text").alias("text")))
    named = classes.select("component_id", F.col("doc_id").alias("_k")).join(keyed.select("_key", F.col("_row.doc_id").alias("_id")), F.col("_k") == F.col("_key"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_k"))
    kept = named.groupBy("component_id").agg(first.alias("_first")).select("_first._k")
    # Their number grows with the corpus, so the join is a shuffled one at every size.
    return keyed.join(kept.hint("merge"), F.col("_key") == F.col("_k"), "left_semi").select("_row.*")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate class of every document of a corpus."""
    return near_duplicate_classes(spark, read_table(spark, location, "documents"))
