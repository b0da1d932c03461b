"""A quality classifier made of a few readable rules over text statistics.

Small trees over the statistics suggest rules: each path from a root is a
conjunction of thresholds. A logistic regression with a lasso penalty weighs
the rules and drops most of them. The rest becomes one Spark expression, so
scoring a corpus needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.columns import let, read_table, run_hashes, words

# Labelled documents to learn from, drawn by a hash of their ids.
TRAINING_ROWS = 10_000
THRESHOLD = 0.7
TREES, DEPTH, CUTS = 60, 3, 24
PENALTY, STEPS = 0.002, 500

Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text, none of them its length; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    per_char = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))
    share_distinct = lambda items: let(items, lambda x: F.when(F.size(x) > 0, F.size(F.array_distinct(x)) / F.size(x)).otherwise(1.0))
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    return {
        "symbols": per_char(r"[#*$%&<>@^~=\\{}\[\]]"),
        "bars": per_char(r"\|"),
        "exclamations": per_char("!"),
        "capitals": per_char(r"\p{Lu}"),
        "digits": per_char("[0-9]"),
        "blanks": per_char(r"\s"),
        # Runs of four words hardly repeat in clean prose, however long it is.
        "distinct_runs": let(words(text), lambda w: share_distinct(run_hashes(w, doublings=2))),
        "distinct_lines": share_distinct(lines),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of intercept plus weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        """The probability of good quality as a Spark expression."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            holds = F.lit(True)
            for name, side, cut in conditions:
                holds &= (statistics[name] <= cut) if side == "<=" else (statistics[name] > cut)
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], cuts: list[np.ndarray], rng, path: tuple = ()) -> Iterator[tuple[Condition, ...]]:
    """Grow one tree and give every path from its root as a rule."""
    if path:
        yield path
    if len(path) == DEPTH or len(y) < 10 or y.min() == y.max():
        return
    best = (1e-9, 0, 0.0)
    for f in rng.choice(len(names), max(2, len(names) // 2), replace=False):
        for cut in cuts[f]:
            left = x[:, f] <= cut
            n = left.sum()
            if 0 < n < len(y):
                gain = n * (len(y) - n) * (y[left].mean() - y[~left].mean()) ** 2 / len(y) ** 2
                best = max(best, (gain, f, cut))
    gain, f, cut = best
    if gain > 1e-6:
        left = x[:, f] <= cut
        for side, own in (("<=", left), (">", ~left)):
            yield from _tree_rules(x[own], y[own], names, cuts, rng, (*path, (names[f], side, float(cut))))


def _lasso_logistic(r: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and sparse weights by accelerated proximal gradient steps."""
    r = np.column_stack([np.ones(len(y)), r])
    step = 4 * len(y) / max(1e-9, np.linalg.norm(r, 2) ** 2)
    w = ahead = np.zeros(r.shape[1])
    momentum = 1.0
    for _ in range(STEPS):
        wrong = 1 / (1 + np.exp(-np.clip(r @ ahead, -30, 30))) - y
        moved = ahead - step * (r.T @ wrong) / len(y)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * PENALTY, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = moved + (momentum - 1) / following * (moved - w), moved, following
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], seed: int = 5) -> RuleModel:
    """Learn rules from rows of statistics and labels 0 or 1.

    Without rows the score is 0.5; with one label only, it is near that label.
    """
    if not len(y):
        return RuleModel(0.0, ())
    if y.min() == y.max():
        return RuleModel(4.0 if y[0] else -4.0, ())
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0.02, 0.98, CUTS))) for f in range(len(names))]
    found: dict[tuple[Condition, ...], None] = {}
    for _ in range(TREES):
        own = rng.choice(len(y), min(len(y), 2000))
        found |= dict.fromkeys(_tree_rules(x[own], y[own], names, cuts, rng))
    column = {name: x[:, i] for i, name in enumerate(names)}
    holds: dict[bytes, tuple] = {}
    for rule in sorted(found, key=len):
        rows = np.logical_and.reduce([column[n] <= c if side == "<=" else column[n] > c for n, side, c in rule])
        if 0 < rows.sum() < len(y):
            holds.setdefault(np.packbits(rows).tobytes(), (rule, rows))
    rules, rows = zip(*holds.values()) if holds else ((), ())
    intercept, weights = _lasso_logistic(np.column_stack(rows).astype(float) if rows else np.zeros((len(y), 0)), y)
    return RuleModel(intercept, tuple((round(float(w), 4), rule) for w, rule in zip(weights, rules) if abs(w) > 1e-3))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit rules to at most ``rows`` labelled documents of (doc_id, quality), drawn by a hash of doc_id."""
    drawn = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    statistics = text_statistics(F.col("text"))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", *[c.alias(n) for n, c in statistics.items()])
    # At most ``rows`` rows of numbers, or more if ids repeat.
    table = sample.orderBy("doc_id", *statistics).limit(rows).toPandas()
    return fit_rules(table[list(statistics)].to_numpy(float), table["quality"].to_numpy(float), list(statistics))


def quality_score(text: Column, model: RuleModel) -> Column:
    """The model's score of a text, from 0 to 1; NULL counts as empty."""
    names = list(text_statistics(text))
    statistics = F.struct(*[c.alias(n) for n, c in text_statistics(text).items()])
    return let(statistics, lambda s: model.score({n: s[n] for n in names}))


def score_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, which replaces one of that name.

    NULL and empty texts are scored like any other, with the statistics of an empty text.
    """
    own = F.struct(*[F.col(c) for c in docs.columns if c != "score"]).alias("_row")
    rated = docs.select(own, quality_score(F.col("text"), model).alias("score"))
    return rated.select("_row.*", "score")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def corpus_model(spark: SparkSession, location: str) -> RuleModel:
    """The model for a data folder, from its labels outside the held-out quarter."""
    labels = read_table(spark, location, "labels").where(~held_out(F.col("doc_id")))
    return train(read_table(spark, location, "documents"), labels)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return score_documents(docs, corpus_model(spark, location)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
