"""Language identification: exact messages, held-out accuracy, switching text."""

import itertools
import random

import numpy as np

from orderlake.llm import languages

SYLLABLES = {"aa": ["ba", "to", "mi"], "bb": ["schö", "ung", "kt"], "cc": ["eau", "ré", "oi"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_probabilities_equal_a_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(languages, "SPAN", 2)
    rng = np.random.default_rng(1)
    scores, change = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    got = languages.word_probabilities(scores, np.array([5, 0, 1]), change)
    want, total = np.zeros((5, 2)), 0.0
    for path in itertools.product(range(2), repeat=5):
        p = np.exp(change[:, path[0]]).sum() * np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
        total += p
        for t, y in enumerate(path):
            want[t, y] += p
    assert np.allclose(got[:5], want / total) and np.allclose(got.sum(axis=1), 1)


def test_held_out_documents_and_odd_texts(spark, documents):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(20, 80)), lang) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "to ba", None)], "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id < 200 or doc_id >= 900"))
    asked = rows[200:] + [(902, None, "und"), (903, " 12 !!", "und"), (904, "", "und"), (905, "schöung " * 30000, "bb")]
    frame = spark.createDataFrame([(i, t, 1) for i, t, _ in asked], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in languages.identify(frame, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in asked]) > 0.97
    assert all(got[i].lang_pred == lang for i, _, lang in asked[-4:]) and all(0 <= r.score <= 1 for r in got.values())


def test_words_are_told_apart_where_text_switches():
    rng = random.Random(4)
    made = [(sentence(rng, lang, 60), lang) for _ in range(60) for lang in SYLLABLES]
    model = languages.fit(*zip(*made))
    words = languages.Words.of([sentence(rng, "aa", 20) + " " + sentence(rng, "cc", 20)])
    labels = languages.word_probabilities(words.scores(model.weights), words.counts, model.transitions).argmax(axis=1)
    assert np.mean(labels == [0] * 20 + [2] * 20) > 0.9


def test_nothing_to_learn_or_ask(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = languages.train(empty)
    assert languages.identify(empty, model).count() == 0 and model.predict(["word"])[0] == ["und"]


def test_rare_languages_are_learnt(spark):
    rng = random.Random(7)
    langs = ["aa"] * 2500 + ["bb"] * 2500 + ["cc"] * 4
    rows = [(i, sentence(rng, lang, 40), lang) for i, lang in enumerate(langs)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    assert model.predict([sentence(rng, lang, 40) for lang in model.languages])[0] == model.languages
