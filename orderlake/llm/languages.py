"""Language of text by a linear-chain conditional random field over its words.

Each word is scored for every language by its character n-grams, its affixes
and itself; learnt transitions say how likely the next word changes language.
Forward-backward then gives each word's probabilities in its context, also in
text that switches languages. A document's language is the one that most of
its words have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import text_slices
from orderlake.llm.columns import read_table

# Documents to learn from, drawn by a hash of their ids. Languages have equal
# shares, of LEAST_SHARE at least, so that rare ones are learnt too.
TRAINING_DOCS, LEAST_SHARE = 600, 20
UNDETERMINED = "und"
TABLE = 1 << 16
# Words whose messages are passed one by one; longer texts are joined from such spans.
SPAN = 32
STEPS, RATE, DECAY = 30, 0.2, 1e-3


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@dataclass
class Words:
    """Hashed features of words that are laid end to end.

    ``grams`` has one entry per character, ``first`` each word's first
    character; ``whole`` has each word's affixes and itself; ``lettered`` tells
    words with a letter and ``counts`` how many words each text has.
    """

    grams: np.ndarray
    first: np.ndarray
    whole: np.ndarray
    lettered: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        lowered = [text.lower() + "\n" for text in texts]
        points = np.frombuffer(("\n" + "".join(lowered)).encode("utf-32-le"), np.uint32)
        inside = (points != 32) & ((points < 9) | (points > 13))
        known = np.where(inside, points, 32)
        mixed = known[:-2] * np.uint32(0x9E3779B1) ^ known[1:-1] * np.uint32(0x85EBCA77) ^ known[2:] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        own = inside[1:-1]
        hashes = mixed[own]
        starts = own & ~inside[:-2]
        first = np.flatnonzero(starts[own])
        last = np.append(first[1:], len(hashes)) - 1
        slot = lambda h, salt: ((h ^ np.uint32(salt)) * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.int32)
        if len(first):
            prefix = hashes[first] + np.uint32(3) * hashes[np.minimum(first + 1, last)]
            suffix = hashes[last] + np.uint32(5) * hashes[np.maximum(last - 1, first)]
            whole = np.stack([slot(prefix, 1), slot(suffix, 2), slot(np.add.reduceat(hashes, first, dtype=np.uint32), 3)], axis=1)
            lettered = np.logical_or.reduceat(_letters()[points[1:-1][own]], first)
        else:
            whole, lettered = np.zeros((0, 3), np.int32), np.zeros(0, bool)
        ends = np.cumsum([len(text) for text in lowered])
        seen = np.searchsorted(np.flatnonzero(starts), np.append(0, ends))
        return cls(slot(hashes, 0), first, whole, lettered, np.diff(seen))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's score for every language; 0 without a letter."""
        if not len(self.first):
            return np.zeros((0, weights.shape[1]), np.float32)
        out = np.add.reduceat(weights[self.grams], self.first) + weights[self.whole].sum(axis=1)
        return out * self.lettered[:, None]


def _norm(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-30)


def _messages(potentials: np.ndarray, valid: np.ndarray, change: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages at every word of many spans at once."""
    ahead, back = np.empty_like(potentials), np.empty_like(potentials)
    for t in range(potentials.shape[1]):
        before = np.where(valid[:, t, None], _norm(before @ change * potentials[:, t]), before)
        ahead[:, t] = before
    for t in reversed(range(potentials.shape[1])):
        back[:, t] = after
        after = np.where(valid[:, t, None], _norm((potentials[:, t] * after) @ change.T), after)
    return ahead, back


def word_probabilities(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of every language for each word, given its whole text."""
    n, labels = scores.shape
    spans = -(-counts // SPAN)
    nth = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
    start = np.repeat(np.cumsum(counts) - counts, spans) + nth * SPAN
    end = np.minimum(start + SPAN, np.repeat(np.cumsum(counts), spans))
    places = start[:, None] + np.arange(SPAN)
    valid = places < end[:, None]
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-1e30))[np.minimum(places, max(0, n - 1))] if n else np.zeros((0, SPAN, labels))
    change = np.exp(transitions).astype(potentials.dtype)
    # What each span does to any message that enters it.
    through = np.broadcast_to(np.eye(labels, dtype=potentials.dtype), (len(start), labels, labels)).copy()
    for t in range(SPAN):
        moved = through @ change * potentials[:, t, None, :]
        moved /= np.maximum(moved.sum(axis=(1, 2), keepdims=True), 1e-30)
        through = np.where(valid[:, t, None, None], moved, through)
    before = np.full((len(start), labels), 1 / labels, potentials.dtype)
    after = before.copy()
    by_place = np.argsort(nth, kind="stable")
    edges = np.searchsorted(nth[by_place], np.arange(int(nth.max(initial=-1)) + 2))
    later = [by_place[a:b] for a, b in zip(edges[1:], edges[2:])]
    for rows in later:
        before[rows] = _norm(np.einsum("ni,nij->nj", before[rows - 1], through[rows - 1]))
    for rows in reversed(later):
        after[rows - 1] = _norm(np.einsum("nij,nj->ni", through[rows], after[rows]))
    ahead, back = _messages(potentials, valid, change, before, after)
    return _norm(ahead * back)[valid]


@dataclass
class LanguageModel:
    """Languages, feature weights and transitions of a trained field."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its mean probability over the words with a letter; ``und`` and 0 without one."""
        words = Words.of(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        likely = word_probabilities(words.scores(self.weights), words.counts, self.transitions) * words.lettered[:, None]
        edges = np.append(0, np.cumsum(words.counts))
        sums = np.diff(np.vstack([np.zeros(len(self.languages)), np.cumsum(likely, axis=0, dtype=float)])[edges], axis=0)
        lettered = np.diff(np.append(0, np.cumsum(words.lettered))[edges])
        best = sums.argmax(axis=1)
        share = sums.max(axis=1) / np.maximum(lettered, 1)
        return [self.languages[b] if n else UNDETERMINED for b, n in zip(best, lettered)], np.clip(share, 0, 1)


def fit(texts: list[str], languages: list[str], seed: int = 9) -> LanguageModel:
    """Learn from texts in one language each, joined at random so that languages change."""
    names = sorted(set(languages))
    words = Words.of(texts)
    label = np.repeat([names.index(x) for x in languages], words.counts).astype(int)
    n, k = len(label), len(names)
    # Half spans of one text each; two of them, dealt at random, make a sequence.
    half = SPAN // 2
    pieces = np.concatenate([np.arange(e - c, e - half + 1, half) for e, c in zip(np.cumsum(words.counts), words.counts)] or [np.zeros(0, int)]).astype(int)
    pairs = np.random.default_rng(seed).permutation(pieces)[: len(pieces) // 2 * 2].reshape(-1, 2)
    # Most text goes on in its language, so most sequences do too.
    keep = pairs[:, 0] + half
    same = (np.arange(len(pairs)) % 8 > 0) & (keep + half <= n) & (label[np.minimum(keep + half - 1, n - 1)] == label[pairs[:, 0]]) if n else np.zeros(0, bool)
    pairs[same, 1] = keep[same]
    places = (pairs[:, :, None] + np.arange(half)).reshape(-1, SPAN)
    weights, transitions = np.zeros((TABLE, k), np.float32), np.zeros((k, k), np.float32)
    if not len(places) or k < 2:
        return LanguageModel(names, weights, transitions)
    truth = np.eye(k, dtype=np.float32)[label[places]]
    jumps = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    valid, flat = np.ones(places.shape, bool), np.full((len(places), k), 1 / k, np.float32)
    sizes = np.diff(np.append(words.first, len(words.grams)))
    squares, jump_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(STEPS):
        scores = words.scores(weights)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))[places]
        change = np.exp(transitions)
        ahead, back = _messages(potentials, valid, change, flat, flat)
        wrong = np.zeros((n, k), np.float32)
        np.add.at(wrong, places.ravel(), (_norm(ahead * back) - truth).reshape(-1, k))
        wrong *= words.lettered[:, None]
        both = ahead[:, :-1, :, None] * change * (potentials[:, 1:] * back[:, 1:])[:, :, None, :]
        expected = (both / both.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        slope = np.empty_like(weights)
        for j in range(k):
            slope[:, j] = np.bincount(words.grams, np.repeat(wrong[:, j], sizes), TABLE)
            slope[:, j] += np.bincount(words.whole.ravel(), np.repeat(wrong[:, j], words.whole.shape[1]), TABLE)
        slope += DECAY * len(places) * weights
        squares += slope**2
        weights -= RATE * slope / np.sqrt(squares)
        jump_squares += (expected - jumps) ** 2
        transitions -= RATE * (expected - jumps) / np.sqrt(jump_squares)
    return LanguageModel(names, weights, transitions)


def train(docs: DataFrame, rows: int = TRAINING_DOCS) -> LanguageModel:
    """Fit to documents with a text and a language, drawn by a hash of doc_id within each language.

    Of n languages each has at most ``rows`` / n documents, or LEAST_SHARE if that is more.
    """
    usable = docs.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "text", "lang")
    share = max(LEAST_SHARE, rows // max(1, docs.where("lang is not null").select("lang").distinct().count()))
    # Ids first, so that no task sends the driver texts that are not drawn. Ranks
    # are cut before the shuffle too, so a common language is no large partition.
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id")))
    drawn = usable.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= share).select("doc_id", "lang").distinct()
    sample = usable.join(F.broadcast(drawn), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text")).orderBy("doc_id", "lang").collect()
    return fit([r.text for r in sample], [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its text alone.

    A NULL text and a text without a letter are ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, 1 << 20):
            languages, scores = model.predict([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, which is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, by a model learnt outside the held-out fifth."""
    docs = read_table(spark, location, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")
