"""Simple-8b: integers packed into 64-bit words, several to a word.

The top four bits of a word select how many ids it holds and with how many
bits each. Ids are coded in blocks of equal length, and the first word of each
block is on record, so blocks can be coded and decoded side by side or alone.
An id too large for a word is an escape: selector 0 and its place in a list of
raw ids.

Layout of a coded array, little-endian: magic, number of ids, words and raw
ids (four unsigned 64-bit), block starts (unsigned 32-bit, padded to 8 bytes),
words, raw ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAGIC = int.from_bytes(b"ids-s8b1", "little")
BLOCK = 1024
# Ids per word and bits per id for selectors 0 (escape) to 15.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _full_words(own: np.ndarray, place: np.ndarray, ends: np.ndarray, selector: int) -> Iterator[tuple[np.ndarray, int]]:
    """Words of one selector by how many ids they hold, which is fewer only at the end of a block."""
    if BITS[selector]:
        held = np.minimum(COUNTS[selector], ends[own] - place[own])
        for n_ids in np.unique(held).tolist():
            yield own[held == n_ids], n_ids


def encode(ids: np.ndarray) -> bytes:
    """Code unsigned integers of up to 64 bits."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    starts = np.arange(0, n, BLOCK)
    sizes = np.minimum(BLOCK, n - starts)
    # Bits of each id, one block per row; rows end in zeros, which fit any word.
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    raw_at = np.flatnonzero(bits > BITS[0])
    most = np.zeros((len(starts), BLOCK + 128), np.uint8)
    most[:, :BLOCK] = np.append(bits, np.zeros(-n % BLOCK, np.uint8)).reshape(-1, BLOCK)
    # Most bits of the next 1, 2, 4, ... ids, and from these of any number.
    runs = [most]
    for k in range(6):
        longer = runs[-1].copy()
        np.maximum(longer[:, : -(1 << k)], runs[-1][:, 1 << k :], out=longer[:, : -(1 << k)])
        runs.append(longer)
    densest = np.zeros((len(starts), BLOCK), np.uint8)
    for s in range(15, 0, -1):
        k = int(COUNTS[s]).bit_length() - 1
        further = COUNTS[s] - (1 << k)
        fits = np.maximum(runs[k][:, :BLOCK], runs[k][:, further : further + BLOCK]) <= BITS[s]
        densest = np.where(fits, np.uint8(s), densest)
    at, block = np.zeros(len(starts), np.int64), np.arange(len(starts))
    chain = []
    while len(block):
        chosen = densest[block, at]
        chain.append((block * BLOCK + at, chosen))
        at = at + COUNTS[chosen]
        going = at < sizes[block]
        at, block = at[going], block[going]
    place, selector = (np.concatenate(x) for x in zip(*chain)) if chain else (np.zeros(0, np.int64), np.zeros(0, np.uint8))
    order = np.argsort(place)
    place, selector = place[order], selector[order]
    ends = np.minimum((place // BLOCK + 1) * BLOCK, n)
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == 0:
            words[own] |= np.searchsorted(raw_at, place[own]).astype(np.uint64)
            continue
        for rows, n_ids in _full_words(own, place, ends, s):
            at, packed = place[rows], words[rows]
            for k in range(n_ids):
                packed |= ids[at + k] << np.uint64(k * BITS[s])
            words[rows] = packed
    offsets = np.searchsorted(place, starts).astype("<u4")
    header = np.array([MAGIC, n, len(words), len(raw_at)], "<u8")
    padding = b"\0" * (offsets.nbytes % 8)
    return b"".join([header.tobytes(), offsets.tobytes(), padding, words.astype("<u8").tobytes(), ids[raw_at].astype("<u8").tobytes()])


def _parts(data: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    magic, n, n_words, n_raw = np.frombuffer(data, "<u8", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a Simple-8b array")
    n_blocks = -(-n // BLOCK)
    words_at = 32 + 8 * -(-n_blocks // 2)
    offsets = np.frombuffer(data, "<u4", n_blocks, 32).astype(np.int64)
    return n, offsets, np.frombuffer(data, "<u8", n_words, words_at), np.frombuffer(data, "<u8", n_raw, words_at + 8 * n_words)


def _unpack(n: int, offsets: np.ndarray, words: np.ndarray, raw: np.ndarray) -> np.ndarray:
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    place = np.cumsum(counts) - counts
    # Each block starts anew at its own place, as its last word may be part empty.
    sizes = np.diff(np.append(offsets, len(words)))
    place += np.repeat(np.arange(len(offsets)) * BLOCK - place[offsets], sizes)
    ends = np.repeat(np.minimum(np.arange(1, len(offsets) + 1) * BLOCK, n), sizes)
    out = np.zeros(n, np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == 0:
            out[place[own]] = raw[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for rows, n_ids in _full_words(own, place, ends, s):
            at, packed = place[rows], words[rows]
            for k in range(n_ids):
                out[at + k] = (packed >> np.uint64(k * BITS[s])) & mask
    return out


def decode(data: bytes) -> np.ndarray:
    """All ids of a coded array."""
    n, offsets, words, raw = _parts(data)
    return _unpack(n, offsets, words, raw) if n else np.zeros(0, np.uint64)


def decode_block(data: bytes, block: int) -> np.ndarray:
    """The ids of one block, reading only its words."""
    n, offsets, words, raw = _parts(data)
    end = offsets[block + 1] if block + 1 < len(offsets) else len(words)
    return _unpack(min(BLOCK, n - block * BLOCK), np.zeros(1, np.int64), words[offsets[block] : end], raw)
