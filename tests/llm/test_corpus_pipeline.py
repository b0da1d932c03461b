"""The stages from raw documents to packed sequences over a small corpus made up for the test."""

import random

import corpus_pipeline
from orderlake.llm import tokens


def test_stages_take_effect_on_what_came_before(spark, documents, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    shared = prose(60)
    rows = [(i, prose(50), "ab"[i % 2]) for i in range(200)]
    rows += [(200 + i, " ".join(w + "$$$" for w in prose(50).split()), "a") for i in range(60)]
    rows += [(300, rows[0][1], "b"), (301, rows[1][1] + " more", "b"), (302, prose(80) + " " + shared, "a"), (303, prose(90) + " " + shared, "b")]
    docs = documents(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200)) for i in range(260)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        path = str(tmp_path / name.replace(" ", "_"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality classifier"]) == {*range(200), 300, 301, 302, 303}
    assert set(kept["near duplicates"]) == {*range(200), 302, 303}
    assert set(kept["repeated passages"]) == {*range(200), 302, 303}
    cut = {i: len(text) - len(kept["repeated passages"][i]) for i, text, _ in rows[-2:]}
    assert min(cut.values()) == 0 and 300 < max(cut.values()) <= len(shared) + 2
    assert set(kept["source mix"]) <= set(kept["repeated passages"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept["source mix"])
    encode = tokens.encoder(tokens.tokenizer_file()).tokenizer.encode
    for r in packed:
        ids = encode(kept["source mix"][r.doc_id], add_special_tokens=False).ids + [0]
        assert r.ids == ids[r.start : r.start + r.length]


def test_rows_delivered_twice_keep_their_text(spark, documents, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    texts = {name: prose(120) for name in ("twice", "no id", "equal", "single")}
    rows = [(1, texts["twice"], "a")] * 2 + [(None, texts["no id"], "a")] * 2 + [(2, texts["equal"], "a"), (3, texts["equal"], "b"), (4, texts["single"] + " �", "a"), (5, None, None), (6, "", "b")]
    docs = documents(rows, ", score long, kept_bytes long, n_spans long, key long, copies long")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, str(tmp_path))
        found = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect())
        assert found == [(False, 1, texts["twice"]), (False, 2, texts["equal"]), (False, 4, texts["single"] + " �"), (False, 5, ""), (False, 6, ""), (True, 0, texts["no id"])]
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, str(tmp_path))
    assert docs.columns == mixed.columns and all((r.score, r.kept_bytes, r.n_spans, r.key, r.copies) == (7,) * 5 for r in mixed.collect())


def test_an_empty_corpus_gives_an_empty_result(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
