"""Sort the suffixes of a long text by induction, with queues that spill to disk.

A suffix follows from the one that starts a place later: suffixes are scanned in
order, and each puts its predecessor at the end of the queue of its first
symbol. Two scans suffice once the few suffixes at local minima are sorted.
Those are first sorted by the pieces between them with the same two scans; the
pieces get numbers, and the much shorter text of numbers is sorted in turn.

Common prefixes travel along: two neighbours in a queue share one symbol more
than the least that lies between the suffixes they came from. Prefixes beyond
a given length are not told apart.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from orderlake.llm.batches import mixed, span_hashes

# Ends the text, and may stand between its parts; data has no symbols below 2.
END, BREAK = 0, 1


class SpillingQueues:
    """First-in first-out queues of (place, rank) by symbol; beyond ``in_memory`` entries they go to a temporary file."""

    def __init__(self, in_memory: int):
        self.in_memory, self.held = in_memory, 0
        self.parts: dict[int, list] = defaultdict(list)
        self.file = None

    def put(self, symbol: int, places: np.ndarray, ranks: np.ndarray) -> None:
        self.parts[symbol].append(np.stack([places, ranks]).astype(np.int32))
        self.held += len(places)
        if self.held > self.in_memory:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for parts in self.parts.values():
                for i, part in enumerate(parts):
                    if isinstance(part, np.ndarray):
                        parts[i] = (self.file.tell(), part.size)
                        self.file.write(part.tobytes())
            self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        out = [np.zeros((2, 0), np.int32)]
        for part in self.parts.pop(symbol, []):
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(4 * part[1]), np.int32).reshape(2, -1)
            else:
                self.held -= part.shape[1]
            out.append(part)
        return np.concatenate(out, axis=1)


Sorted = dict[int, tuple[np.ndarray, np.ndarray]]


class SuffixSorter:
    """Sorts the suffixes of ``text`` (bytes from 2 up, BREAK between parts, END at the end) by their first ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int, in_memory: int = 1 << 24):
        self.text, self.depth, self.in_memory = text, depth, in_memory
        n = len(text)
        changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
        run_end = np.repeat(changes, np.diff(np.append(-1, changes)))
        self.runs = np.minimum(run_end - np.arange(n) + 1, depth).astype(np.uint8)
        # A suffix rises if it is smaller than the one after it; END counts as rising.
        following = np.append(text, text[-1:])[run_end + 1]
        self.rises = text < following
        self.rises[-1] = True
        self.minima = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]) + 1

    def _scan(self, symbols: Iterable[int], own: np.ndarray, given: Sorted) -> Sorted:
        """One induction: sorts the suffixes in ``own`` from the ``given`` ones, which follow them under each symbol."""
        queues, out = SpillingQueues(self.in_memory), {}
        shared, rank = np.zeros(len(self.text) + 1, np.uint8), 0

        def pass_on(places: np.ndarray, common: np.ndarray) -> None:
            nonlocal rank
            shared[rank : rank + len(places)] = common
            before = np.maximum(places - 1, 0)
            some = np.flatnonzero((places > 0) & own[before])
            before = before[some]
            first = self.text[before]
            order = np.argsort(first, kind="stable")
            edges = np.searchsorted(first[order], np.arange(257))
            for symbol in np.flatnonzero(np.diff(edges)).tolist():
                part = order[edges[symbol] : edges[symbol + 1]]
                queues.put(symbol, before[part], some[part] + rank)
            rank += len(places)

        for symbol in symbols:
            found, last = [(np.zeros(0, np.int32), np.zeros(0, np.uint8))], -1
            while True:
                places, sources = queues.take(symbol)
                if not len(places):
                    break
                starts = np.append(last, sources[:-1]) + 1
                base = starts[0]
                least = np.minimum.reduceat(shared[base : sources[-1] + 1], starts - base)
                common = np.minimum(least.astype(np.int64) + 1, self.depth).astype(np.uint8)
                if last < 0:
                    common[0] = 0
                last = sources[-1]
                pass_on(places, common)
                found.append((places, common))
            out[symbol] = tuple(np.concatenate(x) for x in zip(*found))
            if symbol in given and len(given[symbol][0]):
                places, common = given[symbol]
                common = common.copy()
                own_places = out[symbol][0]
                common[0] = min(self.runs[own_places[-1]], self.runs[places[0]]) if len(own_places) else 0
                pass_on(places, common)
        return out

    def _induce(self, minima: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes from largest to smallest, each with what it shares with the one before."""
        present = np.flatnonzero(np.bincount(self.text, minlength=256)).tolist()
        first = self.text[minima]
        seeds = {s: (minima[first == s], common[first == s]) for s in present}
        falling = self._scan(present, ~self.rises, seeds)
        downwards = {s: (p[::-1], np.append(np.uint8(0), c[:0:-1])[: len(c)]) for s, (p, c) in falling.items()}
        # The end of the text is the only rising suffix that nothing leads to.
        end = len(self.text) - 1
        downwards[END] = (np.array([end]), np.zeros(1, np.uint8))
        rising = self._scan(present[::-1], self.rises, downwards)
        places, shared = [], []
        for s in present[::-1]:
            (up, up_common), (down, down_common) = rising[s], downwards[s]
            if len(up) and len(down):
                down_common = down_common.copy()
                down_common[0] = min(self.runs[up[-1]], self.runs[down[0]])
            places += [up, down]
            shared += [up_common, down_common]
        return np.concatenate(places), np.concatenate(shared)

    def _sorted_minima(self) -> np.ndarray:
        """The local minima in the order of their suffixes."""
        minima = self.minima
        order = self._induce(minima[np.argsort(self.text[minima], kind="stable")], np.zeros(len(minima), np.uint8))[0][::-1]
        nth = np.full(len(self.text), -1, np.int32)
        nth[minima] = np.arange(len(minima))
        pieces = nth[order]
        pieces = pieces[pieces >= 0]
        # A piece runs up to and including the next minimum.
        content = mixed(span_hashes(self.text[minima[0] :].astype(np.uint64), minima - minima[0]))
        content += mixed((np.append(self.text[minima[1:]], 0) + 512 * np.append(np.diff(minima), 0)).astype(np.uint64))
        names = np.empty(len(minima), np.int64)
        names[pieces] = np.cumsum(np.append(True, content[pieces][1:] != content[pieces][:-1]))
        # The text of names: each round orders twice as many names at once.
        reach = 1
        while reach < self.depth and names.max() < len(names):
            pair = names * (len(names) + 1) + np.append(names[reach:], np.zeros(min(reach, len(names)), np.int64))
            names = np.unique(pair, return_inverse=True)[1] + 1
            reach *= 2
        return minima[np.argsort(names, kind="stable")]

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols suffixes share, up to ``depth``."""
        padded = np.append(self.text, np.zeros(self.depth + 8, np.uint8))
        out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for at in range(0, self.depth, 8):
            some = np.lib.stride_tricks.sliding_window_view(padded, 8)
            differ = some[a[open_] + at] != some[b[open_] + at]
            first = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
            out[open_] += first
            open_ = open_[first == 8]
        return np.minimum(out, self.depth).astype(np.uint8)

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all suffixes, largest first, and the length that each shares with the one before."""
        minima = self._sorted_minima()
        common = np.append(np.uint8(0), self._common(minima[:-1], minima[1:]))
        return self._induce(minima, common)


def repeated_places(parts: list[bytes], depth: int, keep_first: bool = False) -> list[np.ndarray]:
    """For each part of UTF-8 text, where strings of ``depth`` bytes start that also start elsewhere in the parts.

    With ``keep_first`` only where they also start earlier.
    """
    # Bytes 254 and 255 never occur in UTF-8, so adding 2 frees the symbols END and BREAK.
    joined = np.frombuffer(b"\xff".join(parts) + b"\xfe", np.uint8) + np.uint8(2)
    places, shared = SuffixSorter(joined, depth).sort()
    again = shared >= depth
    firsts = np.minimum.reduceat(places, np.flatnonzero(~again))
    again[:-1] |= again[1:]
    found = np.zeros(len(joined), bool)
    found[places[again]] = True
    if keep_first:
        found[firsts] = False
    ends = np.cumsum([len(p) + 1 for p in parts])
    # Strings that run on into the next part do not count.
    return [np.flatnonzero(found[end - len(p) - 1 : max(end - len(p) - 1, end - depth)]) for p, end in zip(parts, ends.tolist())]
