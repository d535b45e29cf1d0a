"""Jobs over whole tables: each applies one operator and returns one row per input row or piece.

All take the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm import (
    decontamination,
    fingerprints,
    language_id,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    quality_rules,
    search,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from barwright.llm.text import read

#: Where pages are wanted or not, whatever the pages around them are like.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text; its folder is ``TOKENIZER_DIR`` unless given."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pseudonym_key() -> bytes:
    """The secret in ``PSEUDONYM_KEY``, which links values across runs; without it a new one for this run."""
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates that it belongs to."""
    found = near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, with sources weighing 5, 2, 1."""
    return mixing.mix(*mixing.sizes(read(spark, tables_dir, "documents"))).select(
        "doc.doc_id", "size", "source_size", "target", mixing.taken_words().alias("taken")
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is never learned from."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trees = language_id.train_on(docs.where(~held_out))
    return language_id.predict(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def pseudonymize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in the place of personal data, and how many values were replaced."""
    new = pseudonyms.pseudonymized(F.col("text"), pseudonym_key())
    return read(spark, tables_dir, "documents").select("doc_id", new.alias("new")).select("doc_id", "new.*")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), tokenizer_text("word_bpe_49k.json"), end_id=1, length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the documents is never learned from."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_on(docs, read(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    counted = token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_text("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document's words, symbols and repetitions, and judge whether to keep it."""
    return quality_rules.judge(read(spark, tables_dir, "documents"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url: by URL_RULES, or else as similar pages of its host."""
    return url_filter.judge(read(spark, tables_dir, "pages"), URL_RULES)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare both and the next document.

    In the copy the next document's beginning replaces the last quarter.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    known = fingerprints.lexicon(docs)
    rows = fingerprints.with_following(docs).withColumn("own", fingerprints.fingerprint(F.col("text"), known))
    order = Window.partitionBy("block").orderBy("doc_id")
    is_last = F.lead("doc_id").over(order).isNull()
    rows = rows.select(
        "doc_id", "text", "own", "head", is_last.alias("is_last"), F.length("text").alias("n"),
        F.lead("text").over(order).alias("later"), F.lead("own").over(order).alias("later_own"),
    )
    part = F.floor(F.col("n") / 4).cast("int")
    following = F.when(F.col("is_last"), F.col("head")).otherwise(F.col("later"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n") - part), F.substring(following, F.lit(1), part))
    next_own = F.when(F.col("is_last"), fingerprints.fingerprint(F.col("head"), known)).otherwise(F.col("later_own"))
    rows = rows.select("doc_id", "n", "own", edited.alias("edited"), next_own.alias("next_own"))
    rows = rows.withColumn("edited_own", fingerprints.fingerprint(F.col("edited"), known))
    return rows.select(
        "doc_id",
        F.col("n").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_own")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, ten words or more in a row, and in which."""
    found = decontamination.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), length=10)
    hit = decontamination.words_hit()
    return found.select(
        "doc.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), most=10)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finite embedding on its eight main components, whitened, and how far it lies from the mean.

    Entries are first rounded down to 1/1024, as whole numbers, whose sums are exact.
    """
    rows = read(spark, tables_dir, "embeddings").where(whitening.is_finite(F.col("embedding")))
    # Spark may compute this before it drops infinite entries, which would overflow.
    whole = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 1024), F.lit(100_000)))
    rows = rows.select("vec_id", whole.alias("x"))
    n, sums = whitening.dimension_sums(rows, "x")
    apart = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<bigint>"), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    white, fit = whitening.whiten(rows.select("vec_id", deviation.try_cast("long").alias("deviation"), "x"), "x", 8, (n, sums))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("x").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
