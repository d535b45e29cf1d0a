"""Benchmark decontamination: passages of test items in training documents.

A window is a run of ten terms of an item; an item with fewer terms is one window.
The windows go to the executors as a broadcast set, which documents are scanned
against.  A hash finds candidates, and their terms are then compared, so that no
collision counts.  The set has a bounded size: test items beyond it are looked up
in further passes, each adding to what earlier ones found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.terms import TERM_AS_WRITTEN, blocks, numbers, terms
from barwright.llm.text import whole
from barwright.session import shared_dir

#: Bytes of test items whose windows are broadcast together.  They take about 30 times as much memory.
BROADCAST_BYTES = 4_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Passages are runs of terms: the position of the first, and of the one after the last.
FOUND = "struct<n_words:bigint,items:array<string>,passages:array<struct<first:bigint,end:bigint>>>"


def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` numbers."""
    ids = ids.view(np.uint64)
    count = len(ids) - length + 1
    found = ids[:count].copy()
    for i in range(1, length):
        found *= FACTOR
        found += ids[i : count + i]
    return found


class Windows:
    """The windows of test items, by their length."""

    def __init__(self, items: Iterable[tuple[str | None, str]], length: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, dict[tuple[int, ...], set[str | None]]] = {}
        for name, text in items:
            ids = [self.vocabulary.setdefault(t, len(self.vocabulary)) for some in terms(text.encode()) for t in some]
            size = min(length, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                self.items.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set()).add(name)
        self.hashes = {
            size: np.unique(np.concatenate([_hashes(np.array(w), size) for w in windows])) for size, windows in self.items.items()
        }

    def search(self, ids: np.ndarray) -> Iterator[tuple[int, int, set[str | None]]]:
        """Where windows occur among a document's terms, and the items that they are from."""
        for size, hashes in self.hashes.items():
            if len(ids) < size:
                continue
            here = _hashes(ids, size)
            near = hashes[np.searchsorted(hashes, here).clip(max=len(hashes) - 1)]
            for i in np.flatnonzero(near == here).tolist():
                if names := self.items[size].get(tuple(ids[i : i + size].tolist())):
                    yield i, i + size, names


def _joined(passages: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Passages in order, those that overlap or touch made one."""
    joined: list[tuple[int, int]] = []
    for first, end in sorted(passages):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def _scan(spark, windows: Windows, text: Column, before: Column) -> Column:
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(FOUND)
    def scanned(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        known, rows = shared.value, []
        for text, old in zip(texts, earlier.to_pylist()):
            ids = numbers(text.as_py(), known.vocabulary)
            items = set(old["items"]) if old else set()
            passages = [(p["first"], p["end"]) for p in old["passages"]] if old else []
            for first, end, names in known.search(ids):
                passages.append((first, end))
                items |= names
            rows.append({
                "n_words": len(ids), "items": sorted(items - {None}),
                "passages": [{"first": a, "end": b} for a, b in _joined(passages)],
            })
        passage = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("passages", pa.list_(passage))]))

    return scanned(text, before)


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, item: str = "item_id",
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Each document as ``doc``, with ``found``: its number of terms, the items in it, and the passages.

    ``items`` are distinct ids as text, in order.  An item without an id leaves
    passages, but no name.  A null text has no terms, on either side; repeated rows
    come back repeated.  Without documents the result is empty, without test items
    nothing is found.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    items = benchmark.select(F.col(item).cast("string").alias("name"), "text").where("text is not null")
    text = whole("doc.text").cast("binary")
    scans = 0
    for block in blocks(items, "text", broadcast_bytes):
        if scans:  # else one task would hold the windows of all blocks
            rows = rows.checkpoint()
        rows = rows.select("doc", _scan(spark, Windows(block, length), text, F.col("found")).alias("found"))
        scans += 1
    return rows if scans else rows.select("doc", _scan(spark, Windows([], length), text, F.col("found")).alias("found"))


def words_hit(found: str = "found") -> Column:
    """How many terms lie in passages."""
    return F.aggregate(f"{found}.passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["first"])


def without_documents(docs: DataFrame, benchmark: DataFrame, length: int = 10, most_share: float = 0.0) -> DataFrame:
    """The documents of whose terms at most ``most_share`` lie in passages of test items."""
    found = find_passages(docs, benchmark, length)
    return found.where(words_hit() <= F.lit(most_share) * F.col("found.n_words")).select("doc.*")


def without_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """All documents, with the passages of test items cut out of their texts."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rest = []
        for text, spans in zip(texts, passages.to_pylist()):
            text = text.as_py()
            if text is None or not spans:
                rest.append(text)
                continue
            data, kept, at, ends = text.encode(), [], 0, iter(spans)
            span = next(ends)
            for i, term in enumerate(TERM_AS_WRITTEN.finditer(data)):
                if i == span["first"]:
                    kept.append(data[at : term.start()])
                if i == span["end"] - 1:
                    at = term.end()
                    if (span := next(ends, None)) is None:
                        break
            rest.append(b"".join([*kept, data[at:]]).decode())
        return pa.array(rest, pa.string())

    found = find_passages(docs, benchmark, length)
    new = cut(F.col("doc.text"), F.col("found.passages"))
    return found.withColumn("new", new).select(*[F.col("new").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
