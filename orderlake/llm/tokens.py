"""Token ids of many texts at once, from a tokenizers file with a byte-level BPE.

The tokenizer splits text into short pieces and encodes each by itself, so
equal pieces have equal ids. Here the same split is made over whole batches of
text, the library encodes each distinct piece once, and the ids of all pieces
are then put together. This gives the library's ids several times faster.
Tokens that the file adds to its vocabulary, such as <|endoftext|>, are cut out
of the texts first and have one id each, as in the library.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
# Endings that the split cuts off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
CHUNK_CHARS = 1 << 19
MAX_PIECES = 2_000_000
SLOT_BITS = 22
# The library's results take much more room than the ids in them.
PIECES_AT_ONCE = 5_000
SLOTS = 1 << SLOT_BITS
BASE = 0x9E3779B97F4A7C15


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """Number of ids of a tokenizer file, from 0 to its highest one."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values(), default=0) + 1


@lru_cache(maxsize=1)
def encoder(path: str) -> "BatchEncoder":
    """This process's encoder for a tokenizer file; it keeps the pieces it has met."""
    return BatchEncoder(path)


def forget_encoder() -> None:
    """Free the pieces that earlier tasks left in this process, before work that needs the memory."""
    encoder.cache_clear()


class BatchEncoder:
    """Encodes lists of texts to the ids that the library gives without ``add_special_tokens``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # A task has one core, and each thread of the library would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = {token.content: (number, token) for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        for content, (_, token) in added.items():
            if token.lstrip or token.rstrip or token.single_word:
                raise ValueError(f"{path}: added token {content!r} depends on the text around it, which is not supported")
        self.added = {content: number for content, (number, _) in added.items()}
        # Where several begin at one place, the longest counts.
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.powers = self._powers(BASE, 1)
        self.inverses = self._powers(pow(BASE, -1, 1 << 64), 1)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.piece_of = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, np.uint64(base % (1 << 64)))
        out[0] = 1
        return np.multiply.accumulate(out)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text."""
        parts, counts, first, chars = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0, 0
        for i, text in enumerate(texts):
            chars += len(text)
            if chars >= CHUNK_CHARS or i == len(texts) - 1:
                ids, n = self._encode_chunk(texts[first : i + 1])
                parts.append(ids)
                counts.append(n)
                first, chars = i + 1, 0
        return np.concatenate(parts), np.concatenate(counts)

    def _encode_chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not any(token in text for token in self.added for text in texts):
            return self._encode_plain(texts)
        # Each text becomes plain text, token, plain text and so on.
        parts = [self.cut(text) for text in texts]
        ids, counts = self._encode_plain([part for own in parts for part in own[::2]])
        found = np.array([self.added[part] for own in parts for part in own[1::2]], np.uint32)
        tokens = np.array([len(own) // 2 for own in parts])
        plain = np.cumsum(tokens + 1)
        follows = np.delete(np.cumsum(counts), plain - 1)
        return np.insert(ids, follows, found), np.add.reduceat(counts, plain - tokens - 1) + tokens

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        text = "".join(texts)
        if not text:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        text_starts = np.cumsum(lengths) - lengths
        starts = self._piece_starts(points, text_starts[lengths > 0])
        pieces = self._lookup(text, points, starts)
        begins = self.ends[pieces]
        sizes = self.ends[pieces + 1] - begins
        before = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        ids = self.ids[np.repeat(begins - before, sizes) + np.arange(total)]
        edges = np.append(before, total)[np.searchsorted(starts, np.append(text_starts, len(points)))]
        return ids, np.diff(edges)

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            # The tokenizer itself says what a character joins with.
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for point in np.unique(points[kinds == UNKNOWN]).tolist():
                joins = [kind for before, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)) if len(split(before + chr(point))) == 1]
                self.kinds[point] = joins[0] if joins else SPACE
            kinds = self.kinds[points]
        return kinds

    def _piece_starts(self, points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        kinds = self._kinds_of(points)
        start = np.empty(len(points), bool)
        start[0] = True
        np.not_equal(kinds[1:], kinds[:-1], out=start[1:])
        # The last white space before a word stands apart; a blank joins the word.
        last = start[1:] & (kinds[:-1] == SPACE)
        last[text_starts[1:] - 1] = False
        start[:-1] |= last
        start[1:] &= ~(last & (points[:-1] == 32))
        start[text_starts] = True
        quotes = np.flatnonzero(points == 39)
        quotes = quotes[start[quotes]]
        if len(quotes):
            padded = np.append(points, np.zeros(3, np.uint32))
            follows = np.searchsorted(text_starts, quotes, "right")
            text_end = np.append(text_starts, len(points))[follows]
            for ending in ENDINGS:
                match = quotes + len(ending) < text_end
                for k, letter in enumerate(ending):
                    match &= padded[quotes + 1 + k] == ord(letter)
                found = quotes[match]
                start[found + 1] = False
                after = found + 1 + len(ending)
                start[after[after < len(points)]] = True
        return np.flatnonzero(start)

    def _lookup(self, text: str, points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of each piece in the store, new pieces encoded and added."""
        if len(points) >= len(self.powers):
            self.powers = self._powers(BASE, len(points) + 1)
            self.inverses = self._powers(pow(BASE, -1, 1 << 64), len(points) + 1)
        hashes = np.add.reduceat((points + np.uint64(1)) * self.powers[: len(points)], starts) * self.inverses[starts]
        hashes = np.maximum(hashes ^ (hashes >> np.uint64(29)), np.uint64(1))
        pieces = self._find(hashes)
        new = np.flatnonzero(pieces < 0)
        if len(new):
            if len(self.ends) > MAX_PIECES:
                self._forget()
                new = np.arange(len(starts))
            distinct, first, where = np.unique(hashes[new], return_index=True, return_inverse=True)
            ends = np.append(starts[1:], len(points))
            rows = new[first]
            spans = list(zip(starts[rows].tolist(), ends[rows].tolist()))
            sizes, flat = [], []
            for first in range(0, len(spans), PIECES_AT_ONCE):
                found = self.tokenizer.encode_batch_fast([text[a:b] for a, b in spans[first : first + PIECES_AT_ONCE]], add_special_tokens=False)
                lists = [e.ids for e in found]
                sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
                flat.append(np.fromiter(chain.from_iterable(lists), np.uint32))
            added = self._add(distinct, np.concatenate(sizes), np.concatenate(flat))
            pieces[new] = added[where]
        return pieces

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        out = np.where(self.keys[slots] == hashes, self.piece_of[slots], -1)
        open_ = np.flatnonzero((out < 0) & (self.keys[slots] != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % SLOTS
            keys = self.keys[slots[open_]]
            hit = keys == hashes[open_]
            out[open_[hit]] = self.piece_of[slots[open_[hit]]]
            open_ = open_[~hit & (keys != 0)]
        return out

    def _add(self, hashes: np.ndarray, sizes: np.ndarray, flat: np.ndarray) -> np.ndarray:
        used, known = int(self.ends[-1]), len(self.ends) - 1
        if used + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32))
        self.ids[used : used + len(flat)] = flat
        self.ends = np.append(self.ends, used + np.cumsum(sizes))
        numbers = np.arange(known, known + len(sizes), dtype=np.int32)
        slots, left = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.arange(len(sizes))
        while len(left):
            free = self.keys[slots[left]] == 0
            self.keys[slots[left[free]]] = hashes[left[free]]
            won = self.keys[slots[left]] == hashes[left]
            self.piece_of[slots[left[won]]] = numbers[left[won]]
            left = left[~won]
            slots[left] = (slots[left] + 1) % SLOTS
        return numbers
