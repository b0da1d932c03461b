"""Near-duplicate classes and components against brute force."""

import random
import re

from orderlake.llm import near_duplicates
from orderlake.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    sets = {}
    for i, text, _ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def corpus():
    """Random texts with copies at all distances, and a passage that many share."""
    rng = random.Random(12)
    rows, passage = [], [f"p{i}" for i in range(40)]
    for size in (1, 3, 5, 6, 9, 20, 60, 150, 400, 900):
        for _ in range(3):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for _ in range(9):
                rows.append(edited(rng, base, rng.randrange(1 + size // 20)) + [f"end{rng.randrange(9)}"] * rng.randrange(2))
    rows += [[f"x{rng.randrange(10**6)}" for _ in range(30)] + passage for _ in range(60)]
    texts = [" ".join(w) for w in rows] + [None, "", " \n", "A b C d É f g", "a B c d É f g", "a b c d é f g"]
    rng.shuffle(texts)
    return [(i, t, "s") for i, t in enumerate(texts)]


def test_classes_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)
    rows = corpus()
    got = near_duplicates.near_duplicate_classes(spark, documents(rows, ", component_id long, n_shingles long")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows) and len(got) == len(rows)


def test_odd_ids_and_empty_table(spark, documents):
    got = near_duplicates.near_duplicate_classes(spark, documents([(None, "a b", "s"), (3, "a b", "s"), (2, "a b", "s"), (2, "a b", "s")])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in got if r.doc_id) == [(2, 2), (2, 2), (3, 2)] and len(got) == 4
    assert near_duplicates.near_duplicate_classes(spark, documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(200, 260)] + [(5, 5), (260, 261), (261, 200)]
    got = dict(map(tuple, components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 131)} | {7: 7} | {i: 7 for i in range(200, 262)}


def test_many_short_texts_in_one_batch(spark, documents):
    n = 5000
    rows = [(i, f"a{i} b{i} c{i}", "s") for i in range(n)] + [(n + i, f"a{i} b{i} c{i}", "s") for i in range(n)]
    got = near_duplicates.near_duplicate_classes(spark, documents(rows).coalesce(1)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (1, i % n) for i in range(2 * n)}


def test_exact_copies_are_not_tied_one_by_one(spark, documents, monkeypatch):
    tied = []
    monkeypatch.setattr(near_duplicates, "components", lambda spark, links: tied.append(links.count()) or components(spark, links))
    got = near_duplicates.near_duplicate_classes(spark, documents([(i, "one text that all of them share", "s") for i in range(40)])).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 40 and tied == [0, 0]


def test_blocks_of_long_texts_are_compared_in_parts(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 40_000)
    rng, blocks, compare = random.Random(6), spark.sparkContext.accumulator(0), near_duplicates._compare

    def counted(batches):
        for links in compare(batches):
            blocks.add(1)
            yield links

    monkeypatch.setattr(near_duplicates, "_compare", counted)
    base = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
    rows = [(i, " ".join(edited(rng, base, 4)), "s") for i in range(24)]
    got = near_duplicates.near_duplicate_classes(spark, documents(rows)).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 24
    # 24 texts of 15 KB fill nine tiles, which meet in up to 36 pairs.
    assert blocks.value > 20
