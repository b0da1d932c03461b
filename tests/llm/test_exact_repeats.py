"""Suffix sorting and the removal of repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import exact_repeats
from orderlake.llm.suffix_sorting import SuffixSorter


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = random.Random(1)
    for _ in range(150):
        depth = rng.choice([3, 8, 200])
        text = np.array([rng.randrange(1, rng.choice([3, 5])) for _ in range(rng.randrange(1, 60))] + [0], np.uint8)
        places, shared = SuffixSorter(text, depth, in_memory=rng.choice([5, 1000])).sort()
        suffixes = [bytes(text[i:i + depth]) for i in places]
        assert sorted(places) == list(range(len(text))) and suffixes == sorted(suffixes, reverse=True)
        for a, b, n in zip(suffixes, suffixes[1:], shared[1:].tolist()):
            assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def brute_force(texts):
    strings = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if strings[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(t, gone) if not g), runs))
    return out


def corpus():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, long = prose(70), prose(300)
    texts = [prose(20) + " " + passage + " " + prose(rng.randrange(30)) for _ in range(12)]
    texts += [long, long, long[:700] + "X" + long[700:], long[5:900], passage + passage, "ab" * 400, "é" * 99, "x" * 199, "y" * 200, "z" * 201]
    texts += [passage[:150] + prose(9) + passage[150:], None, "", prose(5), prose(400)]
    return texts


@pytest.fixture(params=["sorted", "crowded", "in pieces"])
def small_limits(request, monkeypatch):
    """Limits that the small corpus exceeds, so that all ways of comparing segments are taken."""
    monkeypatch.setattr(exact_repeats, "SORT_BYTES", 3000)
    if request.param == "crowded":
        monkeypatch.setattr(exact_repeats, "SORT_SEGMENTS", 3)
    if request.param == "in pieces":
        monkeypatch.setattr(exact_repeats, "PIECE_BYTES", 150)
        monkeypatch.setattr(exact_repeats, "SLICE_BYTES", 1)


def test_kept_bytes_equal_brute_force(spark, documents, small_limits):
    texts = corpus()
    frame = documents([(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", None)], ", n_spans long, key long")
    got = {r.doc_id: (bytes(r.kept_bytes), r.n_spans) for r in exact_repeats.without_repeats(spark, frame).collect()}
    want = brute_force([(t or "").encode() for t in texts])
    assert got == dict(enumerate(want)) | {None: (b"no id", 0)}


def test_one_copy_of_each_passage_can_stay(spark, documents, small_limits):
    texts = [t for t in corpus() if t]
    frame = documents([(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "again")])
    # Texts count in the order of a hash; a string goes wherever it occurred before.
    seen, want = set(), {}
    for row in frame.where("source = 's'").orderBy(F.xxhash64("doc_id", "text")).collect():
        data = row.text.encode()
        gone = [False] * len(data)
        for i in range(len(data) - 199):
            if data[i : i + 200] in seen:
                gone[i : i + 200] = [True] * 200
            seen.add(data[i : i + 200])
        spot, kept = 0, []
        for letter in row.text:
            size = len(letter.encode())
            kept += [letter] * (not any(gone[spot : spot + size]))
            spot += size
        want[row.doc_id] = "".join(kept)
    left = exact_repeats.remove_repeats(spark, frame, keep_first=True).collect()
    assert len(left) == len(texts) + 1 and all(r.text == want[r.doc_id] for r in left)
    assert sum(map(len, want.values())) < sum(map(len, texts)) - 3000 and any(shared in "".join(want.values()) for shared in texts[12:13])


def test_replacement_characters_and_own_columns_stay(spark, documents):
    passage = "é" * 150
    # The letters after the passage share their first byte, so it goes, and they with it.
    frame = documents([(1, "a�-" + passage + "ö� b", "s"), (2, "c�+" + passage + "ä d", "s")], ", kept_bytes long, n_spans long, score long")
    out = exact_repeats.remove_repeats(spark, frame).collect()
    assert {r.doc_id: r.text for r in out} == {1: "a�-� b", 2: "c�+ d"}
    assert all((r.kept_bytes, r.n_spans, r.score) == (7, 7, 7) for r in out)


def test_removal_keeps_columns_and_whole_characters(spark, documents):
    frame = documents([(i, t, "s") for i, t in enumerate(corpus())])
    out = exact_repeats.remove_repeats(spark, frame)
    texts = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == frame.columns and len(texts) == len(corpus()) and not any("�" in (t or "") for t in texts.values())
    assert exact_repeats.remove_repeats(spark, documents([])).count() == 0
