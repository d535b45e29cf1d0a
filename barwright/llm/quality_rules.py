"""Quality rules: does a document look like text in any language?

A document's characters by class, and its common words, are two histograms.
They are compared with those of each language in the corpus by Jensen-Shannon
distance, which is 0 for equal and 1 for disjoint distributions.  A document
that is far from every language is rejected.  Short documents have noisy
histograms, so each comparison counts only from a minimum length on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.text import let, whole, words
from barwright.session import shared_dir

#: Frequent short words of English, German, French and Spanish.  Words of two languages count for both.
COMMON_WORDS = sorted(set(
    "the of and to in that is it for was "
    "der die und den von zu das mit ist nicht "
    "de la le et les des un que est pour "
    "el los y en del las por con una para".split()
))
#: Classes of characters, as patterns; each is counted among what the ones before left over.
CLASSES = {"lower": "[a-z]+", "space": r"[ \t-\r]+", "symbol": "[#*$%&|<>]+", "upper": "[A-Z]+", "digit": "[0-9]+", "stop": "[.,;:!?'\"()-]+", "letter": r"\p{L}+"}
WINDOW = 5
#: A language whose texts are nearer than this to having no common word is not told by them.
TELLING = 0.2


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, characters, common) of each text.

    ``characters`` counts the characters in words by class, ``common`` the COMMON_WORDS;
    both end with all others.
    """
    rows = docs.select("doc_id", "lang", whole("text").alias("left"), words("text").alias("words"))
    lines = F.filter(F.split("left", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = rows.select(
        "doc_id", "lang", "left", F.length("left").alias("n_chars"), lines.alias("lines"),
        F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("words", lambda w: w.isin(COMMON_WORDS)).alias("common_words"),
    )
    rows = _with_repeated_words(rows)
    for name, pattern in CLASSES.items():
        rows = rows.withColumn("rest", F.regexp_replace("left", pattern, ""))
        rows = rows.withColumn(name, F.length("left") - F.length("rest")).drop("left").withColumnRenamed("rest", "left")
    others = F.length("left")
    common = let(
        F.col("common_words"),
        lambda found: F.array(*[F.size(found) - F.size(F.array_remove(found, w)) for w in COMMON_WORDS]),
    )
    return rows.select(
        "doc_id", "lang", "n_words",
        (F.col("n_chars") - F.col("space")).cast("long").alias("word_chars"),
        F.col("symbol").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(*[c for c in CLASSES if c != "space"], others).alias("characters"),
        F.concat(common, F.array(F.col("n_words").cast("int") - F.size("common_words"))).alias("common"),
    )


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """``n_repeat_words``: the words in windows of WINDOW = 2 + 2 + 1 words whose hash is found twice or more."""

    def joined(a: str, b: str, by: int) -> Column:
        later = F.slice(b, by + 1, F.greatest(F.lit(0), F.size(b) - by))
        return F.zip_with(a, later, lambda x, y: F.xxhash64(x, y))

    rows = rows.withColumn("two", joined("hashes", "hashes", 1)).withColumn("four", joined("two", "two", 2))
    rows = rows.withColumn("windows", joined("four", "hashes", 4))
    rows = rows.withColumn("windows", F.slice("windows", 1, F.greatest(F.lit(0), F.size("hashes") - WINDOW + 1)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    rows = rows.withColumn("placed", F.when(repeats, F.sort_array(placed)))
    twice = F.filter(
        "placed",
        lambda p, i: (p["hash"] == F.get("placed", i + 1)["hash"]) | (p["hash"] == F.get("placed", i - 1)["hash"]),
    )
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, lambda p: p["place"])))
    # Windows overlap: each adds its words up to the next one's first.
    added = F.transform("places", lambda p, i: F.least(F.lit(WINDOW), F.get("places", i + 1) - p).cast("long"))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda c: F.coalesce(F.try_divide(c, total), F.lit(0.0)))


def _information(shares: Column) -> Column:
    """The entropy of a distribution in bits."""
    return -F.aggregate(shares, F.lit(0.0), lambda a, p: a + F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two distributions over the same classes."""
    middle = F.zip_with(p, q, lambda a, b: (a + b) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), _information(middle) - (_information(p) + _information(q)) / 2))


def references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """The two histograms of each language's whole corpus: a few numbers a language."""
    sums = [
        F.array(*[F.sum(F.get(name, F.lit(i))).cast("double") for i in range(size)]).alias(name)
        for name, size in (("characters", len(CLASSES)), ("common", len(COMMON_WORDS) + 1))
    ]
    found = measured.where("lang is not null and n_words > 0").groupBy("lang").agg(*sums)
    return [(r.characters, r.common) for r in found.orderBy("lang").select(*map(_named_shares, ("characters", "common"))).collect()]


def distance_without(common: list[float]) -> float:
    """The distance between a language's common words and a text that has none of them."""
    others = common[-1]
    bits = (1 - others) / 2 - (1 + others) / 2 * math.log2((1 + others) / 2)
    return math.sqrt(max(0.0, bits + (others / 2 * math.log2(others) if others else 0.0)))


def _named_shares(name: str) -> Column:
    return _shares(F.col(name)).alias(name)


def judge(
    docs: DataFrame,
    least_words: int = 10,
    most_repeated: float = 0.2,
    most_characters: float = 0.35,
    least_characters: int = 200,
    most_common: float = 0.95,
    least_common: int = 50,
) -> DataFrame:
    """Every document's measures, distances and verdict.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of
    them in repeated five-word windows.  ``kept``: not so, and some language within
    ``most_characters`` of its characters, if it has ``least_characters``, and one near
    its common words, if it has ``least_common`` words: within ``most_common`` times the
    distance of a text without any, or within TELLING.

    A null text has no words.  Repeated rows come back repeated; a null language is no
    reference; without any reference only the base decides.
    """
    shared_dir(docs.sparkSession)
    measured = measures(docs).checkpoint()
    known = references(measured)
    measured = measured.withColumns({"characters": _shares(F.col("characters")), "common": _shares(F.col("common"))})

    def distances(name: str, at: int) -> Column:
        return F.array(*[distance(F.col(name), F.array(*map(F.lit, r[at]))) for r in known] or [F.lit(0.0)])

    limits = F.array(*[F.lit(max(TELLING, most_common * distance_without(r[1]))) for r in known] or [F.lit(0.0)])
    near = F.exists(F.arrays_zip(F.col("common_distances").alias("far"), limits.alias("most")), lambda x: x["far"] <= x["most"])
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    likely = (
        (F.col("word_chars") < least_characters) | (F.col("character_distance") <= most_characters)
    ) & ((F.col("n_words") < least_common) | near)
    return (
        measured.withColumn("character_distance", F.array_min(distances("characters", 0)))
        .withColumn("common_distances", distances("common", 1))
        .withColumn("common_distance", F.array_min("common_distances"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & likely)
        .drop("lang", "characters", "common", "common_distances")
    )
