"""Quality rules, fingerprints and the URL filter, with only DataFrame functions on their way."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barwright.llm import fingerprints, quality_rules, url_filter

TEXTS = [
    None, "", " \n ", "one", "a b c d e f g h i j k l", "x y z v w " * 9, "a b c d e a b c d e f", "l 1\nl 1\n\n\nl 1\n l 1",
    "### $$ <b> é\u00a0ü", "the of and to in that is it for was " * 30, "%" * 400, "ÄÖ " * 3000,
]


def table(spark, texts, **more):
    rows = [(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("words", F.lit("clash"))


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_their_definitions(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice("abc\n#") for _ in range(rng.randrange(40))) for _ in range(100)]
    found = quality_rules.judge(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == list(map(plain_measures, texts))
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert quality_rules.judge(table(spark, texts).limit(0)).collect() == []


def test_distance_is_jensen_shannon(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.0, 0.9]
    kl = lambda a, b: sum(x * math.log2(x / y) for x, y in zip(a, b) if x)
    m = [(x + y) / 2 for x, y in zip(p, q)]
    row = spark.range(1).select(quality_rules.distance(F.lit(p), F.lit(q)), quality_rules.distance(F.lit(p), F.lit(p))).first()
    assert abs(row[0] - math.sqrt((kl(p, m) + kl(q, m)) / 2)) < 1e-9 and row[1] < 1e-6


def test_symbols_between_words_are_rejected(spark):
    rng = random.Random(3)
    plain = [" ".join(rng.choice("the of and house river stone light".split()) + str(i)[:1] * 0 for i in range(80)) for _ in range(40)]
    noisy = [re.sub(r"(\w+)", r"\1###", t) for t in plain[:2]]
    found = {r.doc_id: r for r in quality_rules.judge(table(spark, plain + noisy), most_repeated=1.0).collect()}
    assert all(found[i].kept for i in range(40)) and not found[40].kept and not found[41].kept


def test_texts_without_common_words_are_rejected(spark):
    """The lists of invented words are made up for the test."""
    rng = random.Random(8)
    names = ["".join(rng.choices("aeinorst", k=6)) for _ in range(3000)]
    plain = [" ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.2 else rng.choice(names) for _ in range(150)) for _ in range(60)]
    lists = [" ".join(rng.choices(names, k=150)) for _ in range(4)]
    found = {r.doc_id: r.kept for r in quality_rules.judge(table(spark, plain + lists)).collect()}
    assert [i for i, kept in sorted(found.items()) if not kept] == [60, 61, 62, 63]
    # In a language without these words nothing is told by them.
    assert all(r.kept for r in quality_rules.judge(table(spark, lists)).collect())


def test_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    names = [f"term{i}" for i in range(900)]
    texts = [" ".join(rng.sample(names, 60)) for _ in range(150)]
    docs = table(spark, texts)
    known = fingerprints.lexicon(docs, 0.5, 5)
    pairs = [(t, t, t[: len(t) * 3 // 4] + " new", texts[i - 1]) for i, t in enumerate(texts)]
    mark = lambda c: fingerprints.fingerprint(F.col(c), known)
    rows = spark.createDataFrame(pairs, "a string, b string, c string, d string").select(
        *[fingerprints.likeness(mark("a"), mark(c)).alias(c) for c in "bcd"]
    ).collect()
    assert all(r.b == 1.0 for r in rows)
    assert sum(r.c > r.d for r in rows) >= 0.95 * len(rows)


def test_fingerprints_of_odd_texts(spark):
    docs = table(spark, TEXTS)
    marks = docs.select(fingerprints.as_text(fingerprints.fingerprint(F.col("text"), [])).alias("p")).collect()
    size = math.prod(fingerprints.LEXICON_SUBSETS) + math.prod(fingerprints.WORD_SUBSETS)
    assert {len(r.p) for r in marks} == {2 * size}
    assert marks[0].p == marks[1].p == "00" * size != marks[3].p
    assert fingerprints.with_following(docs.limit(0)).collect() == [] == fingerprints.lexicon(docs.limit(0))


def test_edited_copies_of_long_texts_stay_near(spark):
    rng = random.Random(5)
    names = [f"term{i}" for i in range(4000)]
    texts = [" ".join(rng.choices(names, k=3000)[:n] + ["the"] * n) for n in (3000, 2000, 400) for _ in range(4)]
    known = fingerprints.lexicon(table(spark, [" ".join(names[:600])] + ["the"] * 2), 0.5, 5)
    assert len(known) == 600
    rows = spark.createDataFrame(
        [(t, " ".join(t.split()[len(t.split()) // 8 :]), texts[i - 1]) for i, t in enumerate(texts)], "a string, b string, c string"
    )
    mark = lambda c: fingerprints.fingerprint(F.col(c), known)
    found = rows.select(fingerprints.likeness(mark("a"), mark("b")), fingerprints.likeness(mark("a"), mark("c"))).collect()
    assert all(edited > 0.4 > 0.3 > other for edited, other in found)


def test_texts_without_terms_of_the_lexicon_are_near_their_copies(spark):
    """The edit brings in the only word of the lexicon."""
    text = " ".join(f"word{i}" for i in range(40))
    rows = spark.createDataFrame([(text, text + " known", "quite other words stand here")], "a string, b string, c string")
    known = [r[0] for r in spark.range(1).select(F.xxhash64(F.lit("known"))).collect()]
    mark = lambda c: fingerprints.fingerprint(F.col(c), known)
    near, far = rows.select(fingerprints.likeness(mark("a"), mark("b")), fingerprints.likeness(mark("a"), mark("c"))).first()
    assert near > 0.9 and far < 0.2


def test_following_texts_across_blocks(spark):
    ids = [3, 5, 255, 256, 257, 900, 5000, 5001]
    docs = spark.createDataFrame([(i, f"t{i}") for i in reversed(ids)], "doc_id long, text string")
    heads = {r.doc_id: r["head"] for r in fingerprints.with_following(docs).collect()}
    assert (heads[255], heads[257], heads[900], heads[5001]) == ("t256", "t900", "t5000", "t3")


def test_rows_that_share_the_first_id_come_back_once_each(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a b"), (2, "c"), (300, "d"), (300, "e")]
    found = fingerprints.with_following(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == rows
    assert {(r.doc_id, r["head"]) for r in found} == {(1, "d"), (2, "d"), (300, "a b")}


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_rule_decides(spark):
    urls = {
        "http://A.Example.COM/en/1?q#f": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.org?a=/b": ("x.org", "", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.org#a://b/c": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = url_filter.judge(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    assert url_filter.judge(pages.limit(0), RULES).collect() == []


def test_pages_like_blocked_ones_are_blocked(spark):
    """Some pages of one branch are decided; the others of that branch follow them, its siblings don't."""
    rules = [("block", f"h.org/ads/{i}") for i in range(1, 8)] + [("allow", f"h.org/news/{i}") for i in range(1, 8)]
    urls = [f"http://h.org/{branch}/{i}00" for branch in ("ads", "news", "about") for i in range(1, 10)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.path.split("/")[1], r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert verdicts == {("ads", "block"), ("news", "allow"), ("about", "allow")}


def verdicts_of(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.path: r.verdict for r in url_filter.judge(pages, rules).collect()}


@pytest.mark.parametrize("others", [5, 60, 300])
def test_names_beside_a_blocked_branch_change_nothing(spark, others):
    names = [f"{a}{b}{c}name" for a in "abcdefgh" for b in "ijklmnop" for c in "qrstu"][:others]
    found = verdicts_of(spark, ["http://h.net/es/x", *[f"http://h.net/{n}/x" for n in names]], [("block", "net/es/")])
    assert found.pop("/es/x") == "block" and set(found.values()) == {"allow"} and len(found) == others


def test_deep_branches_are_told_apart(spark):
    rules = [("block", f"h.org/a/b/c/d/ads/{i}") for i in range(1, 7)] + [("allow", f"h.org/a/b/c/d/news/{i}") for i in range(1, 7)]
    found = verdicts_of(spark, [f"http://h.org/a/b/c/d/{name}/{i}00" for name in ("ads", "news") for i in range(1, 10)], rules)
    assert {(path.split("/")[5], verdict) for path, verdict in found.items()} == {("ads", "block"), ("news", "allow")}
