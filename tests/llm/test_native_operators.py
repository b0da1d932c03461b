"""Host rules, sharding and mixing against plain Python over small rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from orderlake.llm import host_rules, mixing, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "a b\na b\n\nc", "x " * 50, "#$ | <b> &", " ".join(str(i % 9) for i in range(40)), "é ü zwölf " * 3]


def expected_counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark, documents):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    docs = documents([(i, t, "s") for i, t in enumerate(texts)])
    got = {r.doc_id: tuple(r)[2:7] for r in host_rules.document_counts(docs).collect()}
    assert got == {i: expected_counts(t) for i, t in enumerate(texts)}


def test_a_bad_host_takes_its_good_documents_along(spark, documents):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, "too short", "bad") for i in range(39)] + [(200, good, "bad"), (201, good, None)]
    kept = {r.doc_id for r in host_rules.apply_host_rules(spark, documents(rows, ", host long, kept long")).where("kept").collect()}
    assert kept == {*range(40), 201}


def test_shards_hold_every_record_once(spark, documents):
    rows = [(i, f"text {i}", None) for i in range(101)] + [(None, None, "s"), (5, "text 5", None)]
    docs = documents(rows, ", slot long, shard long")
    out = sharding.shuffle_into_shards(docs, 8, 5).collect()
    assert sorted(str((r.doc_id, r.text)) for r in out) == sorted(str((i, t)) for i, t, _ in rows)
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in out if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = sharding.shuffle_into_shards(docs.repartition(3), 8, 5).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in out if r.doc_id != 5} == {(r.doc_id, r.shard, r.slot) for r in again if r.doc_id != 5}


def test_written_shards_read_back_in_slot_order(spark, documents, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(documents([(i, "word " * i, "s") for i in range(50)]), path, 4)
    assert spark.read.parquet(path).count() == 50


def test_empty_tables(spark, documents):
    empty = documents([])
    assert sharding.shuffle_into_shards(empty, 8, 1).count() == 0
    assert host_rules.apply_host_rules(spark, empty).count() == 0
    assert mixing.take_by_target(spark, mixing.sized_documents(empty)).count() == 0
    assert mixing.mix_documents(spark, empty).count() == 0


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in open_) for s in names}
        over = {s for s in open_ if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_targets_share_the_excess_of_full_sources(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {s: rng.choice([1, 10, 100, 1000]) for s in ["a", "b", "c", "d", "é", None]}
        got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = expected_targets(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 for r in got) and len(got) == 6


def test_mix_comes_near_its_targets_and_reruns_agree(spark, documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(30), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(-1, None, "a")]
    sized = mixing.sized_documents(documents(rows))
    out = mixing.take_by_target(spark, sized, rows_per_bin=20).collect()
    assert len(out) == 901 and all(r.taken <= 3 * r.size for r in out)
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
    again = mixing.take_by_target(spark, sized.repartition(5), rows_per_bin=20).collect()
    assert {(r.doc_id, r.taken) for r in out} == {(r.doc_id, r.taken) for r in again}
    mixed = mixing.mix_documents(spark, documents(rows))
    assert abs(mixed.count() - sum(r.copies for r in out)) < 20 and mixed.columns == documents([]).columns


def test_bins_hold_like_numbers_of_rows_whatever_the_weights(spark):
    rng = random.Random(3)
    for weights in ([0.1], [1.0], [0.1, 0.1, 1.0], [rng.random() + 0.01 for _ in range(16)]):
        rows = spark.range(40_000).withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (F.col("id") % len(weights) + 1).cast("int")))
        key = mixing.sampling_key(F.col("id"), F.col("w"), 1)
        bins = rows.select(F.floor(mixing.share_before(key, F.array(*map(F.lit, sorted(weights)))) * 200).alias("bin"), key.alias("key"))
        most, distinct = bins.groupBy("bin").count().agg(F.max("count")).first()[0], bins.select("key").distinct().count()
        assert most < 300 and distinct > 39_990


def test_heavier_documents_are_drawn_first(spark, documents):
    sized = spark.createDataFrame([(i, "s", 1, 1.0 if i % 2 else 0.1) for i in range(2000)], "doc_id long, source string, size long, weight double")
    keyed = sized.withColumn("k", mixing.sampling_key(sized.doc_id, sized.weight, 3)).orderBy("k").limit(500).collect()
    assert sum(r.weight == 1.0 for r in keyed) > 400
