"""The rule ensemble: held-out accuracy, odd texts, and the expression against plain Python."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import quality_rules


def labelled_texts(n):
    """Texts made up for the test: plain sentences, and decorated or repeated ones."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    for i in range(n):
        plain = [word() for _ in range(rng.randrange(20, 60))]
        junk = [w + "$$$" for w in plain] if i % 4 else plain[:5] * 12
        yield i, " ".join(junk if i % 3 == 0 else plain), int(i % 3 != 0)


def test_learns_quality_from_other_documents(spark, documents):
    rows = list(labelled_texts(600))
    docs = documents([(i, t, "s") for i, t, _ in rows], ", score long, blanks long")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(9999, None), (None, 1)], "doc_id long, quality int")
    model = quality_rules.train(docs, labels.where(~quality_rules.held_out(F.col("doc_id")) | F.col("doc_id").isNull()))
    scored = {r.doc_id: r.score for r in quality_rules.score_documents(docs, model).collect()}
    assert len(scored) == 600 and np.mean([(scored[i] >= 0.7) == bool(q) for i, _, q in rows]) > 0.97


def test_odd_texts_have_a_score(spark, documents):
    model = quality_rules.RuleModel(0.5, ((1.0, (("blanks", ">", 0.1), ("digits", "<=", 0.5))),))
    docs = documents([(1, None, None), (2, "", "s"), (3, "a b c", "s"), (4, "12345", "s"), (5, "word " * 50000, "s")])
    got = {r.doc_id: r.score for r in quality_rules.score_documents(docs, model).collect()}
    logistic = lambda x: 1 / (1 + math.exp(-x))
    want = {1: 0.5, 2: 0.5, 3: 1.5, 4: 0.5, 5: 1.5}
    assert all(abs(got[i] - logistic(x)) < 1e-9 for i, x in want.items())


def test_nothing_or_one_label_to_learn_from(spark, documents):
    none = quality_rules.train(documents([]), spark.createDataFrame([], "doc_id long, quality int"))
    assert none.rules == () and quality_rules.score_documents(documents([]), none).count() == 0
    assert quality_rules.fit_rules(np.ones((3, 1)), np.ones(3), ["blanks"]).intercept > 1
