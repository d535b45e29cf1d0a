"""Mix documents of many sources to target weights by Sainte-Lague apportionment.

Sizes are words.  The mix is a number of equal blocks of words.  Blocks go to
sources by highest quotient (target over 1, 3, 5, ...), and each source's blocks
go to its shards in the same way, which gives every shard an integer quota.  A
shard lays its documents in a seeded order on one line, cuts the line into equal
blocks and takes as many of them as its quota says, whole rounds first and then
a run of blocks from a seeded start.  So nearly all documents are taken whole.

Only sums for each source and shard are gathered; a source of any size is
spread over shards of ``shard_words`` words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.text import whole, words
from barwright.session import shared_dir


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size) with each source's ``target`` words.

    The sources in code-point order, null last, weigh ``weights``, repeated.
    They share ``share`` times all words by weight; a target stops at ``most``
    times its source's size and the others share the excess.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(most)))
    # With the sources sorted by where they stop, the words for one unit of weight rise
    # while the sources before stop short of their share, and fall after: the peak is the level.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        rows.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def apportion(units: DataFrame, group: list[str], unit: str, votes: str, seats: str) -> DataFrame:
    """``units`` with the ``quota`` of each: the ``seats`` of its group by highest votes / (2 k + 1).

    With n units in a group a quota lies within n / 2 times the unit's share, and
    one, of the exact quota, so only the quotients in that range are ranked: about
    two for each unit.
    """
    of_group = Window.partitionBy(*group)
    share = F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(of_group), F.lit(0)), F.lit(0.0))
    slack = F.ceil(F.count(F.lit(1)).over(of_group) * share / 2) + 1
    ranged = (
        units.withColumn("exact", F.floor(share * F.col(seats)))
        .withColumn("slack", slack)
        .withColumn("sure", F.greatest(F.lit(0), F.col("exact") - F.col("slack")).cast("long"))
        .withColumn("left", F.col(seats) - F.sum("sure").over(of_group))
        .withColumn("k", F.explode(F.sequence("sure", (F.col("exact") + F.col("slack")).cast("long"))))
    )
    best = of_group.orderBy((F.col(votes) / (2 * F.col("k") + 1)).desc(), F.col(unit).asc_nulls_last(), "k")
    won = (F.row_number().over(best) <= F.col("left")) & (F.col(votes) > 0)
    return (
        ranged.withColumn("won", won.cast("long"))
        .groupBy(*units.columns)
        .agg((F.first("sure") + F.sum("won")).alias("quota"))
    )


def _common(a: Column, b: Column, low: Column, high: Column) -> Column:
    """The part of [low, high) inside [a, b), counted from ``a``; empty where they don't meet."""
    start = F.greatest(a, low)
    return F.struct((start - a).alias("start"), (F.greatest(start, F.least(b, high)) - a).alias("end"))


def row_key(of: str = "") -> Column:
    """What tells documents apart whose ids are missing or repeated: a hash of id, source and text."""
    parts = [F.coalesce(F.concat(F.lit("+"), F.col(f"{of}{c}").cast("string")), F.lit("-")) for c in ("doc_id", "source", "text")]
    return F.md5(F.concat_ws(" ", *parts))


def sizes(docs: DataFrame, *more: Column) -> tuple[DataFrame, Column]:
    """Ids, sources and words of the documents, stored, with ``more`` columns, and the column of words: what ``mix`` needs."""
    shared_dir(docs.sparkSession)
    stored = docs.select("doc_id", "source", *more, F.size(words("text")).cast("long").alias("words")).checkpoint()
    return stored, F.col("words")


def mix(
    docs: DataFrame,
    size: Column | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    block_words: int = 64,
    shard_words: int = 1 << 20,
    seed: int = 17,
) -> DataFrame:
    """Every document with what the mix takes of it.

    Returns ``doc`` (the input row as a struct, so that no column name can
    clash), ``size``, ``source_size``, ``target``, ``copies`` (times the whole
    text is taken) and ``pieces`` (ranges of its words taken once more).
    A null text has size 0; null is a source of its own; rows that repeat are
    documents of their own; an empty table gives an empty result.  ``docs`` is
    read three times, so pass a stored table.  ``size`` gives a document's words where
    they are known already.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").alias("source"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("place"),
        (F.size(words("text")).cast("long") if size is None else size).alias("size"),
    )
    sources = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    ).withColumn("all", F.lit(0))
    blocks = F.round(F.sum("target").over(Window.partitionBy("all")) / block_words).cast("long")
    sources = apportion(sources.withColumn("blocks", blocks), ["all"], "source", "target", "blocks")
    sources = sources.select(
        F.col("source").alias("of_source"), "source_size", "target", F.col("quota").alias("source_quota"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).alias("shards"),
    )
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "shard", F.pmod(F.xxhash64("place"), "shards")
    )
    shards = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota")
    )
    blocks = F.greatest(F.lit(1), F.round(F.col("shard_size") / block_words)).cast("long")
    quota = F.least("quota", (blocks * F.lit(most)).cast("long"))
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), blocks)

    def edge(block: Column) -> Column:
        return F.floor(block * F.col("shard_size") / blocks)

    shards = apportion(shards, ["source"], "shard", "shard_size", "source_quota").select(
        F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size",
        F.floor(quota / blocks).alias("copies"),
        edge(first).alias("run_start"),
        edge(first + quota % blocks).alias("run_end"),  # beyond the line's end it goes on at its start
    )
    line = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    a, b = F.col("end") - F.col("size"), F.col("end")
    pieces = F.array(
        _common(a, b, F.col("run_start"), F.least("run_end", "shard_size")),
        _common(a, b, F.lit(0), F.col("run_end") - F.col("shard_size")),
    )
    return (
        dealt.withColumn("doc_id", F.col("doc.doc_id"))
        .withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .join(shards, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")))
        .select(
            "doc", "size", "source_size", "target", "copies",
            F.filter(pieces, lambda p: p["end"] > p["start"]).alias("pieces"),
        )
    )


def taken_words() -> Column:
    """The words that the mix takes of a row of ``mix``, repeats counted."""
    return F.col("copies") * F.col("size") + F.aggregate(
        "pieces", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"]
    )


def taken_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each copy or piece that is taken.

    ``mixed``: what ``mix`` takes of these documents, or of their ``sizes`` with the
    ``row_key`` as ``key``, which spares moving the texts more than once.  A piece that is the whole text
    keeps it as it is; another piece is its words, joined by single spaces.  Documents
    of which nothing is taken go.  Of rows that are equal in id, source and text, the
    result has as many as the mix takes of them together.
    """
    text = whole("doc.text")

    def piece(p: Column) -> Column:
        length = p["end"] - p["start"]
        part = F.slice(words(text), (p["start"] + 1).cast("int"), length.cast("int"))
        return F.when(length == F.col("size"), text).otherwise(F.array_join(part, " "))

    has_text = "text" in mixed.schema["doc"].dataType.names
    key = row_key("doc.") if has_text else F.col("doc.key")
    taken = mixed.where(((F.col("copies") > 0) & (F.col("size") > 0)) | (F.size("pieces") > 0)).groupBy(key.alias("key")).agg(
        F.first("size").alias("size"), F.sum("copies").alias("copies"), F.flatten(F.collect_list("pieces")).alias("pieces")
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("doc")).groupBy("key").agg(F.first("doc").alias("doc")).join(taken, "key")
    texts = F.concat(F.array_repeat(text, F.col("copies").cast("int")), F.transform("pieces", piece))
    return rows.select("doc", F.explode(texts).alias("taken")).select(
        *[F.col("taken" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns]
    )
