"""I-Match document fingerprints with randomised lexicons.

Only terms within a band of inverse document frequency count: neither the words
that every document has nor rare ones.  This lexicon is cut at random into
subsets.  A document's distinct terms of each subset, sorted, are hashed, and the
hashes side by side are the fingerprint.  An edit changes the hashes of the
subsets that its terms belong to, so the share of equal hashes tells how much
two documents have in common.

There are so many subsets that even texts of thousands of words have few terms in
each.  Texts with hardly any term of the lexicon are told apart by subsets of all words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.text import let, whole, words

#: Random subsets of the lexicon, as groups times subsets in a group.  Each has two digits of a fingerprint.
LEXICON_SUBSETS = (16, 16)
#: Random subsets of all words, which follow those of the lexicon.
WORD_SUBSETS = (4, 8)
#: Subsets of the lexicon that a text or pair must fill to be judged by them.
LEAST_FILLED = 8


def terms(text: Column) -> Column:
    """The hashes of a text's distinct words."""
    return F.array_distinct(F.transform(words(text), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least_idf: float = math.log(20), most_idf: float = math.log(100)) -> list[int]:
    """The terms of all documents whose inverse document frequency lies in the band.

    A term of the band is in at least one of ``exp(most_idf)`` documents, so there are
    at most that many times the terms of an average document, whatever the corpus.
    """
    n = docs.count()
    found = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = found.where(F.col("count").between(n * math.exp(-most_idf), n * math.exp(-least_idf)))
    return sorted(r.term for r in band.select("term").collect())


def _hashes(chosen: Column, subsets: tuple[int, int]) -> Column:
    """A hash from 1 to 255 of the sorted terms in each random subset, 0 for one without terms."""
    groups, size = subsets

    def hashed(part: Column) -> Column:
        return F.when(F.size(part) > 0, F.pmod(F.xxhash64(part), F.lit(255)) + 1).otherwise(0).cast("int")

    def within(group: Column) -> Column:
        at = lambda t: F.pmod(F.shiftright(t, 8), F.lit(size))
        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda j: let(F.filter(group, lambda t: at(t) == j), hashed))

    dealt = F.transform(
        F.sequence(F.lit(0), F.lit(groups - 1)), lambda i: let(F.filter(chosen, lambda t: F.pmod(t, F.lit(groups)) == i), within)
    )
    return F.flatten(dealt)


def _filled(hashes: Column) -> Column:
    return F.size(F.array_remove(hashes, 0))


def fingerprint(text: Column, known: list[int]) -> Column:
    """The fingerprint of each text: a hash for each subset of the lexicon, then for each subset of all words.

    The latter are 0 if the text fills LEAST_FILLED subsets of the lexicon, since no
    comparison needs them then.  A null or empty text has only zeros.  Equal texts have
    equal fingerprints.
    """
    none = F.array_repeat(F.lit(0), math.prod(WORD_SUBSETS))

    def both(own: Column) -> Column:
        by_lexicon = let(F.filter(own, lambda t: t.isin(known)), lambda band: _hashes(band, LEXICON_SUBSETS))
        return let(by_lexicon, lambda a: F.concat(a, F.when(_filled(a) < LEAST_FILLED, _hashes(own, WORD_SUBSETS)).otherwise(none)))

    return let(F.sort_array(terms(text)), both)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets of which either text has terms; 1 if neither has any.

    The subsets are those of the lexicon if the two texts fill LEAST_FILLED of them, else
    those of all words.
    """
    size = math.prod(LEXICON_SUBSETS)

    def filled(first: int, count: int) -> Column:
        pairs = F.arrays_zip(F.slice(a, first, count).alias("a"), F.slice(b, first, count).alias("b"))
        return F.filter(pairs, lambda p: (p["a"] > 0) | (p["b"] > 0))

    def share(pairs: Column) -> Column:
        equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        return F.when(F.size(pairs) > 0, equal / F.size(pairs)).otherwise(1.0)

    by_words = filled(size + 1, math.prod(WORD_SUBSETS))
    return let(filled(1, size), lambda pairs: F.when(F.size(pairs) >= LEAST_FILLED, share(pairs)).otherwise(let(by_words, share)))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(prints, lambda p: F.lpad(F.hex(p), 2, "0")), ""))


def with_following(docs: DataFrame, most_blocks: int = 1 << 20) -> DataFrame:
    """(doc_id, text, block, head): documents dealt out by ranges of their ids.

    ``head`` is the text after the block's last one: the first of the next block that
    has any, and of the first block after the last; of rows that share an id, the smallest text.  There are at most ``most_blocks``
    blocks, which bounds what is broadcast and what one task orders: a row a block.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(256, ((high or 0) - (low or 0)) // most_blocks + 1)
    rows = docs.select("doc_id", whole("text").alias("text"), F.floor(F.col("doc_id") / width).alias("block"))
    firsts = rows.groupBy("block").agg(F.min("doc_id").alias("first")).orderBy("block").collect()
    ids = [r.first for r in firsts]
    spark = docs.sparkSession
    after = spark.createDataFrame(
        list(zip((r.block for r in firsts), ids[1:] + ids[:1])), "of_block long, following long"
    )
    heads = rows.select(F.col("doc_id").alias("following"), F.col("text").alias("head")).join(F.broadcast(after), "following")
    heads = heads.groupBy("of_block").agg(F.min("head").alias("head"))  # rows may share the first id
    return rows.join(heads, F.col("block") == F.col("of_block"), "left").select("doc_id", "text", "block", "head")
