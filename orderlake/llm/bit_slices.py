"""Exact nearest vectors by inner product from a bit-sliced index.

Components are quantised to integers. The index keeps, for a block of vectors,
one bitmap per dimension and bit. A query multiplies and adds whole columns of
vectors with bitmap arithmetic, which gives the scores as bitmaps too. The best
rows are then read off from the most significant bitmap downwards; rows that
tie at the boundary are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.columns import read_table

SCALE = 256
BLOCK_ROWS = 1 << 14
GROUP_QUERIES = 1 << 14


@dataclass
class Slices:
    """Bitmaps of a block: for each dimension its least value and its bits, lowest first."""

    n: int
    least: np.ndarray
    widths: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Slices":
        n, dims = vectors.shape
        least = vectors.min(axis=0)
        above = (vectors - least).astype(np.uint64)
        widths = np.array([int(top).bit_length() for top in above.max(axis=0)], np.int64)
        padded = np.zeros((int(widths.sum()), -(-n // 64) * 64), bool)
        row = 0
        for d in range(dims):
            for bit in range(widths[d]):
                padded[row, :n] = above[:, d] >> np.uint64(bit) & np.uint64(1)
                row += 1
        return cls(n, least, widths, np.packbits(padded, axis=1, bitorder="little").view(np.uint64))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of a sum that ranks the rows, lowest bit first, and what to add to it for the scores."""
        size = np.repeat(np.abs(query), self.widths)
        bit = np.concatenate([np.arange(w) for w in self.widths]) if len(self.widths) else np.zeros(0, np.int64)
        # A negative factor counts how far the value is from the dimension's largest.
        flip = np.where(np.repeat(query < 0, self.widths), ~np.uint64(0), np.uint64(0))
        added = int(np.dot(query, self.least)) + int(np.sum(np.where(query < 0, query, 0) * ((1 << self.widths) - 1)))
        out, carried, weight = [], np.zeros((0, self.bitmaps.shape[1]), np.uint64), 0
        top = int(size.max(initial=0)).bit_length() + int(self.widths.max(initial=0))
        while weight < top or len(carried):
            shift = weight - bit
            own = np.flatnonzero((shift >= 0) & (size >> np.maximum(shift, 0) & 1 == 1))
            summands, carried = np.concatenate([carried, self.bitmaps[own] ^ flip[own, None]]), []
            while len(summands) > 1:
                if len(summands) == 2:
                    a, b = summands
                    carried.append((a & b)[None])
                    summands = (a ^ b)[None]
                else:
                    third = len(summands) // 3
                    a, b, c = summands[:third], summands[third : 2 * third], summands[2 * third : 3 * third]
                    half = a ^ b
                    carried.append(a & b | half & c)
                    summands = np.concatenate([half ^ c, summands[3 * third :]])
            out.append(summands[0] if len(summands) else np.zeros(self.bitmaps.shape[1], np.uint64))
            carried = np.concatenate(carried) if carried else np.zeros((0, self.bitmaps.shape[1]), np.uint64)
            weight += 1
        return out, added

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows and their scores; of rows that tie, the first. Rows in ``without`` are left out."""
        sums, added = self.scores(query)
        open_ = self._bitmap(np.setdiff1d(np.arange(self.n), without, assume_unique=True))
        sure = np.zeros_like(open_)
        for level in reversed(sums):
            high = sure | open_ & level
            count = int(np.bitwise_count(high).sum())
            if count > k:
                open_ &= level
            else:
                sure, open_ = high, open_ & ~level
        rows = self._rows(sure)
        rows = np.concatenate([rows, self._rows(open_)[: k - len(rows)]])
        word, shift = rows // 64, (rows % 64).astype(np.uint64)
        total = np.zeros(len(rows), np.int64)
        for weight, level in enumerate(sums):
            total += (level[word] >> shift & np.uint64(1)).astype(np.int64) << weight
        return rows, total + added

    def _bitmap(self, rows: np.ndarray) -> np.ndarray:
        bits = np.zeros(-(-self.n // 64) * 64, bool)
        bits[rows] = True
        return np.packbits(bits, bitorder="little").view(np.uint64)

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64)
        word, bit = np.nonzero(bits)
        return words[word] * 64 + bit


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; NULL if the vector or a component is NULL or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


FOUND = "query_id long, vec_id long, score long"


def _search(table: pa.Table, k: int) -> pa.RecordBatch:
    """Index the rows of ``table`` that do not ask, all of one length, and find the ``k`` best for each that does."""
    indexed, asking = table.filter(pc.invert(table["asks"])).sort_by("vec_id"), table.filter(table["asks"])
    found = [(np.zeros(0, np.int64),) * 3]
    if indexed.num_rows and asking.num_rows:
        slices, ids = Slices.build(_matrix(indexed["vector"])), indexed["vec_id"].to_numpy()
        for query_id, query in zip(asking["vec_id"].to_numpy(), _matrix(asking["vector"])):
            own = np.arange(*np.searchsorted(ids, [query_id, query_id + 1]))
            best, scores = slices.top(query, k, own)
            found.append((np.full(len(best), query_id), ids[best], scores))
    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
    return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding. Returns (query_id, rank, vec_id,
    score); ties go to the smaller vec_id. Vectors that are NULL, or hold a
    NULL or non-finite component, and rows without id take no part. Vectors of
    different lengths do not meet, those of length 0 not at all. Rows with the
    query's id are its own; if an id has several vectors, the smallest asks.
    """
    rows = vectors.select("vec_id", quantised(F.col("embedding")).alias("vector")).where("vec_id is not null and size(vector) > 0").withColumn("dims", F.size("vector"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    n_blocks, n_groups = 1 + n // BLOCK_ROWS, 1 + n_queries // GROUP_QUERIES
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_groups))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    asked = rows.where(is_query).groupBy("vec_id", "dims").agg(F.min("vector").alias("vector"))
    # Every block of rows meets every group of queries in a task of its own, which indexes the block. Both are dealt
    # there by one shuffle: a join could send all copies of the queries through the driver.
    dealt = rows.select("vec_id", "dims", "vector", F.lit(False).alias("asks"), block.alias("block"), each(n_groups).alias("group")).union(
        asked.select("vec_id", "dims", "vector", F.lit(True), each(n_blocks), group)
    )
    tasks = dealt.repartitionById(n_blocks * n_groups, (F.col("group") * n_blocks + F.col("block")).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts)
            for dims in table["dims"].unique():
                yield _search(table.filter(pc.equal(table["dims"], dims)), k)

    of_blocks = tasks.select("vec_id", "dims", "vector", "asks").mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return of_blocks.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, location: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest of all embeddings for every embedding whose id ``every`` divides."""
    return nearest(read_table(spark, location, "embeddings"), F.col("vec_id") % every == 0, k)
