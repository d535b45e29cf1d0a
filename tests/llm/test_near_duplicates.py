import random
from itertools import combinations

import numpy as np
import xxhash

from barwright.llm import near_duplicates as nd
from barwright.llm.components import components


def plain_simhash(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    n = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, distance):
    """Smallest reachable position of each value, by comparing all pairs."""
    lead = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance:
                    lead[i] = lead[j] = min(lead[i], lead[j])
    return lead


def test_simhash_equals_its_definition():
    for text in ["", "  \n", "One", "one Two", "a b c d e f g", "É é X x " * 50]:
        assert nd.simhash(text.encode(), 3) == plain_simhash(text)


def test_trie_join_finds_exactly_the_close_pairs(monkeypatch):
    monkeypatch.setattr(nd, "HELD_PAIRS", 50)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for c in centres * 12})
    starts = np.array([0, len(values)])
    found = {
        (min(pair), max(pair))
        for a, b in nd.trie_pairs(np.array(values, np.uint64), starts, 3)
        for pair in zip(a.tolist(), b.tolist())
    }
    close = {(i, j) for i, j in combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= 3}
    assert found == close


def test_links_connect_what_comparing_all_pairs_does(spark):
    rng = random.Random(5)
    values = list({c ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for c in [rng.getrandbits(64) for _ in range(15)] for _ in range(6)})
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "node long, fingerprint long")
    found = {r.node: r.component for r in components(nd.links(nodes, 3)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == groups(values, 3)


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (9, text + " more"), (4, None), (6, ""), (8, "another text of its own"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as component_id")
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()}
    assert found[5] == found[3] == 3 and found[6] == found[4] == 4 and found[8] == 8
    kept = nd.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {3, 4, 8, None} <= {r.doc_id for r in kept.collect()} <= {3, 4, 8, 9, None}
    assert nd.near_duplicates(docs.limit(0)).collect() == []


def test_repeated_rows_and_texts_without_ids_stay_once(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(300)) for w in ("word", "term"))
    rows = [(3, text), (3, text), (5, text), (None, text), (None, other), (None, other), (7, "own"), (7, "own"), (7, "same id")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(5)
    kept = sorted(((r.doc_id or 0, r.text) for r in nd.one_of_each(docs).collect()))
    assert kept == [(0, other), (3, text), (7, "own"), (7, "same id")]
