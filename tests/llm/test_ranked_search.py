"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

from orderlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \t\n", "Ärger,ärger ärger", "...", "a", "A a a", "w1w2", "日本 語", "x" * 70_000, "w1 " * 20_000]


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    found = [(i, Counter(terms_of(t))) for i, t, _ in docs]
    lengths = [sum(c.values()) for _, c in found]
    n_docs, all_terms = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scored = []
        for (doc_id, counts), n in zip(found, lengths):
            score = 0
            for t in set(terms_of(text)) & set(counts):
                m = 100 - 90 + 90 * n * n_docs // all_terms
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_ranks_equal_scoring_every_document(spark, documents, monkeypatch):
    rng = random.Random(3)
    word = lambda: f"{rng.choice('wWv')}{int(rng.paretovariate(0.6)) % 90}"
    rows = [(i, rng.choice(" ,;\n").join(word() for _ in range(rng.randrange(1, 40))), "s") for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1], "s") for i in range(40)] + [(2000 + i, t, None) for i, t in enumerate(ODD)]
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 30])))) for i in range(12)]
    items += [(50, " ".join(f"w{i}" for i in range(90))), (51, None), (52, "?!"), (53, "unheard of"), (54, "ÄRGER ärger a")]
    docs, asked = documents(rows, ", rank long, score long"), spark.createDataFrame(items, "item_id long, text string")
    for block_terms, block_rows in ((1 << 14, 1 << 12), (40, 7)):
        monkeypatch.setattr(ranked_search, "ITEM_TERMS", block_terms)
        monkeypatch.setattr(ranked_search, "BLOCK_ROWS", block_rows)
        got = ranked_search.rank_documents(spark, docs.repartition(3), asked, 10)
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, items, 10)


def test_rows_of_one_item_count_together_and_null_ids_rank(spark, documents):
    docs = documents([(None, "red", "s"), (2, "blue", "s"), (1, "red blue", "s"), (1, "red blue", "s"), (4, "green", "s")])
    items = spark.createDataFrame([(None, "red"), (7, "red"), (7, "BLUE"), (7, "red")], "item_id long, text string")
    got = {(r.item_id, r["rank"]): r.doc_id for r in ranked_search.rank_documents(spark, docs, items).collect()}
    assert got == {(7, 1): 1, (7, 2): 1, (7, 3): None, (7, 4): 2, (None, 1): None, (None, 2): 1, (None, 3): 1}


def test_no_documents_or_items(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert ranked_search.rank_documents(spark, documents([]), one).count() == 0
    assert ranked_search.rank_documents(spark, documents([(1, None, "s")]), one).count() == 0
    assert ranked_search.rank_documents(spark, documents([(1, "red", "s")]), none).count() == 0
