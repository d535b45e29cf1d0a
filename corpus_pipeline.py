"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, as a stored table.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import jobs, language_id, mixing, near_duplicates, packing, pseudonyms
from barwright.llm.text import read
from barwright.session import new_work_dir


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, and its length if there is a column for it."""
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    docs = docs.select(*columns)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


#: Prose takes 2 to 3 bits a byte under the tree of its language, with keys or numbers in it up to 6; bytes without any pattern take 8.
MOST_BITS = 6.5
#: Bytes below which a text is too short to be told from noise.
LEAST_BYTES = 32


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages.

    These are texts that no language's context tree codes in at most MOST_BITS bits a
    byte, such as encoded data or unknown scripts, and those that are null or have no letter.
    """
    trees = language_id.train_on(docs)
    if not trees.languages:  # nothing to tell languages apart by
        return docs.where(F.col("text").rlike(language_id.LETTER))
    found = language_id.prediction(trees, F.col("text"))
    fits = (found["bits_per_byte"] <= MOST_BITS) | (F.octet_length("text") < LEAST_BYTES)
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & fits)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    return near_duplicates.one_of_each(docs, shingle_words=3, distance=3)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    return _with_text(docs, pseudonyms.pseudonymized(F.col("text"), jobs.pseudonym_key())["text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, whole, repeated or in part, so that the sources get their target weights."""
    mixed = mixing.taken_documents(docs, mixing.mix(*mixing.sizes(docs, mixing.row_key().alias("key"))))
    return _with_text(mixed, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048."""
    return packing.pack(docs, jobs.tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
