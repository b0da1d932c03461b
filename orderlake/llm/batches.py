"""Cut Arrow batches of texts into slices of bounded size, and free what tasks leave in memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4 << 20, max_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of ``max_rows`` at most whose texts add up to ``max_bytes`` at most, or that hold a single longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            last = min(last, first + (max_rows or batch.num_rows))
            yield batch.slice(first, last - first)
            first = last
    # Python processes outlive their tasks, and so does what they hold.
    pa.default_memory_pool().release_unused()


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def freeing_memory(task: Task) -> Task:
    """``task`` for mapInArrow, which gives unused memory back to the system at its end.

    Otherwise an idle Python process keeps it, beside the work that Spark does next.
    """
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        _powers.cache_clear()
        pa.default_memory_pool().release_unused()
        # Not every C library has this call.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
        if trim:
            trim(0)

    return run


BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int, exponent: int) -> np.ndarray:
    out = np.full(1 << exponent, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of ``values``; a span ends where the next one starts."""
    size = max(20, (len(values) + 1).bit_length())
    terms = (values + np.uint64(1)) * _powers(BASE, size)[: len(values)]
    return np.add.reduceat(terms, starts) * _powers(pow(BASE, -1, 1 << 64), size)[starts]


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of ``values`` from each start to its end; slices may overlap."""
    size = max(20, (len(values) + 1).bit_length())
    sums = np.append(np.uint64(0), np.cumsum((values + np.uint64(1)) * _powers(BASE, size)[: len(values)]))
    return (sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts]


def packed_by_group(rows: np.ndarray, key: str, n_groups: int) -> pa.RecordBatch:
    """Records as one binary value for each group that their ``key`` falls into."""
    group = (rows[key] % np.uint64(n_groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(n_groups + 1))
    filled = np.flatnonzero(np.diff(edges))
    packed = [rows[order[edges[g] : edges[g + 1]]].tobytes() for g in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(packed, pa.binary())], ["group", "rows"])


def unpacked(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> np.ndarray:
    """All records of the binary values in a partition's first column."""
    parts = [np.frombuffer(value.as_buffer(), kind) for batch in batches for value in batch.column(0)]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each range, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))
