"""Language identification and toxicity on texts made up for these tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from barwright.llm import language_id, toxicity

WORDS = {
    "en": "the cat and dog with house that river from where stone light water".split(),
    "de": "der hund und katze mit haus nicht fluss von stein licht wasser schöne".split(),
    "fr": "le chien et chat avec maison rivière où pierre lumière eau belle être".split(),
}


def sentence(language, rng, n=30):
    return " ".join(rng.choice(WORDS[language]) for _ in range(n))


@pytest.fixture(scope="module")
def trees():
    rng = random.Random(1)
    return language_id.train((x, sentence(x, rng)) for x in WORDS for _ in range(30))


def test_code_lengths_are_those_of_a_distribution(trees):
    """After any context the probabilities of all 256 bytes add up to one."""
    for before in (b"", b"t", b"th", b" th", b"\xff\xfe"):
        start = trees.code_lengths(before)
        each = np.array([trees.code_lengths(before + bytes([b])) - start for b in range(256)])
        assert np.allclose(np.exp2(-each).sum(0), 1, atol=0.02)


def test_long_texts_are_scored_whole(trees, monkeypatch):
    text = sentence("fr", random.Random(2), 400).encode()
    want = trees.code_lengths(text)
    monkeypatch.setattr(language_id, "BLOCK", 97)
    assert np.allclose(trees.code_lengths(text), want, rtol=1e-5)


def test_predicts_unseen_texts_and_odd_rows(spark, trees):
    rng = random.Random(3)
    texts = [(i, sentence(x, rng), x) for i, x in enumerate(list(WORDS) * 5)]
    odd = [(90, None, "und"), (91, "", "und"), (92, "123 ... !", "und"), (93, "der", "de"), (93, "der", "de")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in texts + odd], "doc_id long, text string, score string")
    found = language_id.predict(docs, trees).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == sorted((i, x) for i, _, x in texts + odd)
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.predict(docs.limit(0), trees).collect() == []


def test_trains_on_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.predict(docs, language_id.train_on(docs)).first().lang_pred == "und"


def test_learns_from_long_texts(spark):
    rng = random.Random(6)
    rows = [(i, sentence(x, rng, 5_000 if x == "fr" else 30), x) for i, x in enumerate(list(WORDS) * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train_on(docs)
    assert trees.languages == sorted(WORDS)
    assert {(r.doc_id, r.lang_pred) for r in language_id.predict(docs, trees).collect()} == {(i, x) for i, _, x in rows}


def test_corpus_without_known_languages_stays(spark):
    texts = [None, "", "12 !", "some text", "été"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {3, 4}


def test_only_texts_in_a_language_of_the_corpus_stay(spark):
    """The encoded data is random and made up for the test."""
    rng = random.Random(11)
    rows = [(i, sentence(x, rng), x) for i, x in enumerate(list(WORDS) * 20)]
    noise = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=400))
    odd = [(900, noise, None), (901, "文字だけの文章です。" * 9, None), (902, "der Hund", None), (903, "12 !", None), (904, None, "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in rows} | {902}


def test_toxicity_finds_marked_words_in_new_texts(spark):
    """The insults are mild and made up for the test."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words, bad = sentence("en", rng, 40).split(), i % 4 == 0
        for _ in range(2 * bad):
            words.insert(rng.randrange(40), rng.choice(["dimwit", "knucklehead"]))
        rows.append((i, " ".join(words), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.3) == bool(bad) for i, _, bad in rows[300:])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000), (3, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())


def test_toxicity_is_learned_from_long_texts(spark):
    """All texts with the mild insults, made up for the test, are longer than an excerpt."""
    rng = random.Random(8)
    rows = [(i, sentence("en", rng, 60), 0) for i in range(60)]
    for i in range(60, 100):
        words = sentence("en", rng, 600).split()
        words[::10] = [rng.choice(["dimwit", "knucklehead"]) for _ in words[::10]]
        rows.append((i, " ".join(words), 1))
    docs = spark.createDataFrame(rows + [(200, None, 1), (201, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train_on(docs, docs.select("doc_id", "toxic"), per_label=50, most_chars=1000)
    assert model.score(b"the dimwit and the knucklehead with that dimwit") > 0.5 > model.score(b"the cat and dog with house")


def test_toxicity_of_a_text_in_blocks_is_that_of_the_whole(monkeypatch):
    rng = np.random.default_rng(1)
    model, text = toxicity.Classifier(rng.normal(size=1 << toxicity.TABLE_BITS) / 100, 0.1), sentence("fr", random.Random(9), 200).encode()
    want = model.score(text)
    monkeypatch.setattr(toxicity, "BLOCK", 13)
    assert model.score(text) == pytest.approx(want)


def test_toxicity_without_both_labels_is_the_share():
    assert toxicity.train(["a", "b"], [0, 0], 0.2).score(b"anything") == pytest.approx(0.2)
