"""Bounded samples of labelled rows, for models that are trained on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


def sample_by_label(docs: DataFrame, label: str, per_label: int, most_chars: int, seed: int = 5) -> list[Row]:
    """Up to ``per_label`` rows (label, text) of each value of ``label``, chosen by a hash of their ids.

    Only whole texts of 1 to ``most_chars`` characters are drawn, so the sample's
    size is bounded whatever the table's.  Equal texts count once.  Reruns agree.
    """
    fit = docs.where(F.col(label).isNotNull() & F.length("text").between(1, most_chars))
    counts = fit.groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30))
    rows = []
    for value, count in counts:
        drawn = fit.where(F.col(label) == value)
        if count > per_label:  # about half as many again as are needed
            drawn = drawn.where(place < int((1 << 30) * min(1.0, 1.5 * per_label / count)))
        drawn = drawn.select(F.col(label).alias("label"), "text", place.alias("place"))
        rows += drawn.dropDuplicates(["text"]).orderBy("place", "text").limit(per_label).collect()
    return rows


def excerpt(text: str, most_chars: int):
    """The middle ``most_chars`` characters of a longer text; long texts often begin and end with notices unlike the rest."""
    before = F.floor((F.length(text) - most_chars) / 2).cast("int")
    return F.when(before > 0, F.substring(text, before + 1, F.lit(most_chars))).otherwise(F.col(text))


def sample_by_own_labels(docs: DataFrame, labels: DataFrame, label: str, per_label: int, most_chars: int, seed: int = 5) -> list[Row]:
    """Up to ``per_label`` rows (label, text) of each value in ``labels`` (doc_id, ``label``), chosen by a hash of their ids.

    The ids are chosen first, half as many again as are needed, and so few that every
    executor can hold them.  The texts are then picked in one scan, without a shuffle
    of others.  Of longer texts the sample has an excerpt.  Equal texts count once.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30))
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"), place.alias("place"))
    wanted = F.lit(False)
    for value, count in known.groupBy("label").count().collect():
        wanted = wanted | ((F.col("label") == value) & (F.col("place") < int((1 << 30) * min(1.0, 1.5 * per_label / count))))
    order = Window.partitionBy("label").orderBy("place")
    chosen = known.where(wanted).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * per_label)
    texts = docs.where("text <> ''").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    drawn = texts.select("label", excerpt("text", most_chars).alias("text"), "place").dropDuplicates(["text"])
    order = Window.partitionBy("label").orderBy("place", "text")
    drawn = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label)
    return drawn.orderBy("label", "rank").select("label", "text").collect()
