"""Passages of test items, ranked search and whitening against plain versions of the same."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import decontamination, jobs, search, terms, whitening

DOCS = "doc_id long, text string, found string, score string, name string"


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(rng, n, vocabulary=30):
    """Made-up words: few different ones, so that texts share runs of them."""
    return " ".join(rng.choice(("W%d", "w%d,", "é%d")) % rng.randrange(vocabulary) for _ in range(n))


def made_tables(spark, seed):
    rng = random.Random(seed)
    items = [(i, sentence(rng, rng.choice([0, 1, 3, 12, 40]))) for i in range(12)] + [(12, None), (None, sentence(rng, 15)), (3, sentence(rng, 11))]
    docs = [(i, sentence(rng, rng.choice([0, 2, 60, 300]))) for i in range(60)]
    docs += [(i + 60, f"{sentence(rng, 9)} {rng.choice(items)[1] or ''} {sentence(rng, 5)}") for i in range(30)]
    docs += [(100, None), (101, ""), (102, "?!"), (103, docs[60][1]), (None, docs[61][1])] + docs[62:64]
    clash = lambda rows: [(i, t, "x", "y", "z") for i, t in rows]  # columns named like those made on the way
    return spark.createDataFrame(clash(docs), DOCS), spark.createDataFrame(items, "item_id long, text string"), docs, items


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_passages_as_found_by_comparing_all_windows(spark, broadcast_bytes):
    docs, benchmark, doc_rows, item_rows = made_tables(spark, 1)
    want = []
    for i, text in doc_rows:
        own, hit, items = words(text), set(), set()
        for name, item in item_rows:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if size else set()
            for a in range(len(own)):
                if tuple(own[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    items |= {str(name)} - {"None"}
        want.append((i, len(own), len(hit), sorted(items)))
    found = decontamination.find_passages(docs, benchmark, broadcast_bytes=broadcast_bytes)
    got = found.select("doc.doc_id", "found.n_words", decontamination.words_hit(), "found.items").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert any(w[2] for w in want)


def test_passages_and_documents_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before, {item.upper()}! After."), (2, "Clean text."), (3, None), (4, item)]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, new int")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    cut = decontamination.without_passages(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Before, ! After.", 2: "Clean text.", 3: None, 4: ""}
    kept = decontamination.without_documents(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def ranked(doc_rows, item_rows, most):
    """Every document scored for every query."""
    held = [(i, Counter(words(t))) for i, t in doc_rows]
    n = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    queries = {}
    for name, text in item_rows:
        queries.setdefault(name, set()).update(words(text))
    found = []
    for name, query in queries.items():
        scored = []
        for i, c in held:
            length = 10 + 90 * sum(c.values()) * n // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length)) for t in query if t in c)
            if score > 0:
                scored.append((-score, i is None, i))
        found += [(name, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:most])]
    return found


@pytest.mark.parametrize("held_cells", [1 << 23, 200])
def test_search_ranks_as_scoring_every_document(spark, monkeypatch, held_cells):
    monkeypatch.setattr(search, "HELD_CELLS", held_cells)
    docs, benchmark, doc_rows, item_rows = made_tables(spark, 2)
    got = [tuple(r) for r in search.search(docs.repartition(3), benchmark, most=4).collect()]
    assert sorted(got, key=str) == sorted(ranked(doc_rows, item_rows, 4), key=str)


def test_blocks_are_skipped_and_nothing_is_lost():
    """One query over many documents, in tables of few rows: most are never scored."""
    rng = np.random.default_rng(3)
    own, weight = np.arange(40), np.linspace(1, 500, 40).astype(np.int64)
    table = rng.integers(0, 1000, (4000, 40)) * (rng.random((4000, 40)) < 0.1)
    row, term = np.nonzero(table)
    group, best = search.Group([0], [own], weight), [search.Best(10)]
    group.rows = 500
    group.search(np.arange(4000), row, term, table[row, term], best)
    scores = table @ weight
    want = np.lexsort((np.arange(4000), -scores))[:10]
    assert best[0].ids.tolist() == want.tolist() and best[0].scores.tolist() == scores[want].tolist()


def test_long_texts_are_taken_apart_between_terms(monkeypatch):
    text = ("Word é1 " * 5000 + "x" * 3000 + " end").encode()
    whole = [t for some in terms.terms(text) for t in some]
    monkeypatch.setattr(terms, "HELD_BYTES", 100)
    assert [t for some in terms.terms(text) for t in some] == whole
    assert len(whole) == 10002


def test_empty_tables(spark):
    docs, benchmark, *_ = made_tables(spark, 1)
    none = docs.limit(0)
    assert decontamination.find_passages(none, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).where(F.size("found.items") > 0).count() == 0
    assert search.search(none, benchmark).count() == search.search(docs, benchmark.limit(0)).count() == 0


def test_whitened_vectors_have_unit_covariance(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(0, vectors[0].tolist())]
    odd = [(5000, None), (5001, [None] * 6), (5002, [float("nan")] * 6), (5003, [float("inf")] * 6)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(np.array([v for _, v in rows]).astype(np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    variance = np.sort(np.linalg.eigvalsh(centred.T @ centred / n))[::-1]
    assert len(got) == n * 6 and set(got.n) == {n}
    assert sorted(got[got.component == 1].deviation) == sorted(((n * x - sums) ** 2).sum(1))
    assert np.allclose(sorted(set(got.explained), reverse=True), variance / variance.sum())
    own = np.stack(got.groupby("component").whitened.apply(lambda c: np.sort(np.abs(c))))
    assert np.allclose((own**2).mean(1), 1)
    assert got.identity_error.max() < 1e-9


def test_vectors_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "row int, v array<double>")
    same, fit = whitening.whiten(rows, "v")
    assert same.columns == ["row", "v"] and [r.v for r in same.collect()] == [[], []] and fit.explained == []
    assert whitening.whiten(rows.limit(0), "v")[0].count() == 0
    with pytest.raises(ValueError):
        whitening.dimension_sums(rows.union(spark.createDataFrame([(3, [1.0])], rows.schema)), "v")
