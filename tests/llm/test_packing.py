"""Packing: every id once, full windows, neighbours together."""

import random
import zlib
from collections import defaultdict

import numpy as np

from orderlake.llm import packing, tokens


def weights(lists):
    """What BM25 gives each token for the number of lists that hold it."""
    holders = np.bincount([t for x in lists for t in set(x)])
    return np.log((len(lists) - holders + 0.5) / (holders + 0.5))


def test_scores_equal_bm25_by_hand():
    lists = [[1, 2, 2, 3], [2, 4], [5, 6], [5, 6, 7], [8], [9, 9]]
    sizes = np.array([len(x) for x in lists])
    got = packing.ShardIndex(np.concatenate(lists), sizes, weights(lists)).scores(0)
    n, mean = len(lists), sizes.mean()
    for i, x in enumerate(lists):
        want = 0.0
        for term in set(lists[0]):
            df = sum(term in y for y in lists)
            idf, tf = max(0.0, np.log((n - df + 0.5) / (df + 0.5))), x.count(term)
            want += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(x) / mean))
        assert abs(got[i] - want) < 1e-9


def test_best_lists_begin_the_full_ranking():
    rng = np.random.default_rng(3)
    for n in (1, 15, 16, 17, 500):
        # Few different scores, so that many are equal.
        scores, sizes = rng.integers(0, 9, n) / 2, rng.integers(1, 50, n)
        ranking = np.argsort(-scores, kind="stable")
        for room in (1, 60, 2000, 10**6):
            got = packing.best_lists(scores, sizes, room)
            assert got.tolist() == ranking[: len(got)].tolist()
            assert sizes[got[:-1]].sum() < room and (sizes[got].sum() >= room or len(got) == n)


def test_an_index_drops_used_lists_and_scores_the_others_as_before():
    rng = np.random.default_rng(4)
    lists = [rng.integers(0, 40, 12).tolist() for _ in range(30)]
    index = packing.ShardIndex(np.concatenate(lists), np.full(30, 12), weights(lists))
    before, held, wanted = [index.scores(i) for i in range(30)], len(index.owners), np.arange(30) % 3 == 0
    index.keep(wanted)
    assert len(index.owners) < held / 2
    for i in range(30):
        assert index.scores(i).tolist() == np.where(wanted, before[i], 0).tolist()


def test_every_id_lies_in_one_piece_and_windows_are_full(spark, documents):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["red", "blue", "green"]) for _ in range(rng.randrange(90))), "s") for i in range(150)]
    rows += [(150, None, None), (151, "", "s"), (152, "very long " * 3000, "s"), (152, "very long " * 3000, "s"), (None, "no id", "s")]
    out = packing.pack_documents(spark, documents(rows, ", start long").coalesce(1), tokens.tokenizer_file(), 64, with_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append(r)
        texts[r.doc_id].append(r)
        assert len(r.ids) == r.length > 0 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    fill = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        fill.append(sum(r.length for r in own))
    assert sorted(fill)[1:] == [64] * (len(fill) - 1)
    encode = tokens.encoder(tokens.tokenizer_file()).tokenizer.encode
    for i, text, _ in rows:
        want = encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(texts[i], key=lambda r: r.start)
        if i != 152:
            assert [x for r in own for x in r.ids] == want
        assert {r.doc_tokens for r in own} == {len(want)} and sum(r.length for r in own) == len(want) * (2 if i == 152 else 1)


def test_neighbours_share_a_window():
    lists = [[k % 4 * 10 + j for j in range(10)] for k in range(16)]
    sizes = np.full(16, 10)
    for pieces in packing.fill_windows(np.concatenate(lists), sizes, weights(lists), 40):
        assert len({i % 4 for i, _, _ in pieces}) == 1


def test_related_documents_from_far_apart_share_a_window(spark, documents, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 4000)
    monkeypatch.setattr(packing, "TASK_BYTES", 1 << 15)
    rng = random.Random(6)
    common = ["the", "of", "and", "to", "in", "is", "was", "for", "that", "with"]
    names = ["".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(4000)]
    # Each topic has names of its own, and one document in each half of the corpus.
    topic = [names[20 * i : 20 * i + 20] for i in range(200)]
    write = lambda own: " ".join(rng.choice(common) if rng.random() < 0.5 else rng.choice(own) for _ in range(60))
    rows = [(i, write(topic[i % 200]), "s") for i in range(400)]
    out = packing.pack_documents(spark, documents(rows), tokens.tokenizer_file(), 512).collect()
    windows = defaultdict(set)
    for r in out:
        windows[r.doc_id].add(r.sequence_id)
    # A window has room for one pair and two others; by chance only two pairs would meet at all.
    assert 100 < len(set().union(*windows.values())) < 120
    assert sum(bool(windows[i] & windows[i + 200]) for i in range(200)) > 60


def test_large_groups_of_copies_are_dealt_to_several_tasks(spark, documents, monkeypatch):
    monkeypatch.setattr(packing, "TASK_BYTES", 1 << 12)
    out = packing.pack_documents(spark, documents([(i, "the same words again and again", "s") for i in range(3000)]), tokens.tokenizer_file(), 64).collect()
    tasks = {r.sequence_id >> 32 for r in out}
    assert len(tasks) > 5 and sum(r.length for r in out) == sum({r.doc_id: r.doc_tokens for r in out}.values())


def test_no_documents_no_pieces(spark, documents):
    assert packing.pack_documents(spark, documents([]), tokens.tokenizer_file()).count() == 0
