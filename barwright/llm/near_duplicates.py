"""Near-duplicate documents by SimHash, joined through a binary trie.

A document's 64-bit fingerprint holds, for each bit, what the hashes of most of
its word shingles have there.  Fingerprints that differ in few bits are linked.

The search deals the distinct fingerprints out by bits that a close pair must
share: of ``distance`` + 2 blocks, two at least are equal.  Within such a group
a binary trie is joined with itself: pairs of nodes go down together, a pair
that takes different turns spends one bit, and it is dropped once it has spent
more than ``distance``.  Each task returns a spanning forest of what it linked,
never all pairs, and the forests are merged by distributed components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.components import components
from barwright.llm.text import whole
from barwright.session import shared_dir

#: Pairs of trie nodes that are held at a time.
HELD_PAIRS = 1 << 20


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text; 0 without a word.

    A-Z count as lower case.  A text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    major = bits.sum(axis=0, dtype=np.int64) * 2 > n
    return int(np.packbits(major, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *more: str) -> DataFrame:
    """(doc_id, columns named in ``more``, fingerprint as a long) of every document; a null text counts as empty."""
    names = ["doc_id", *more]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(x.as_py(), shingle_words) for x in batch.column(len(names))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(prints.view(np.int64))], names=[*names, "fingerprint"]
            )

    kinds = "".join(f"{name} {docs.schema[name].dataType.simpleString()}, " for name in names)
    return docs.select(*names, whole("text").cast("binary").alias("text")).mapInArrow(run, f"{kinds}fingerprint long")


def trie_pairs(prints: np.ndarray, starts: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs that differ in at most ``distance`` bits and lie in one group.

    ``prints``: distinct and ascending within each group; ``starts``: where groups
    start, and the end.  A trie node is the range of fingerprints below it.
    """
    a, b = starts[:-1], starts[1:]
    waiting = [(63, a, b, a, b, np.full(len(a), distance))]
    while waiting:
        bit, a, a_end, c, c_end, left = waiting.pop()
        alone = (a_end - a == 1) & (c_end - c == 1)
        if alone.any():
            x, y = a[alone], c[alone]
            near = (x != y) & (np.bitwise_count(prints[x] ^ prints[y]) <= distance)
            yield x[near], y[near]
            a, a_end, c, c_end, left = (v[~alone] for v in (a, a_end, c, c_end, left))
        if not len(a):
            continue
        if len(a) > HELD_PAIRS:
            half = len(a) // 2
            waiting.append((bit, a[:half], a_end[:half], c[:half], c_end[:half], left[:half]))
            waiting.append((bit, a[half:], a_end[half:], c[half:], c_end[half:], left[half:]))
            continue
        zeros = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)])
        a_mid, c_mid = a + zeros[a_end] - zeros[a], c + zeros[c_end] - zeros[c]
        other = a != c  # a node paired with itself has each unlike pair of children once
        steps = [
            (a, a_mid, c, c_mid, left),
            (a_mid, a_end, c_mid, c_end, left),
            (a, a_mid, c_mid, c_end, left - 1),
            tuple(v[other] for v in (a_mid, a_end, c, c_mid, left - 1)),
        ]
        a, a_end, c, c_end, left = (np.concatenate(v) for v in zip(*steps))
        keep = (a < a_end) & (c < c_end) & (left >= 0)
        waiting.append((bit - 1, *(v[keep] for v in (a, a_end, c, c_end, left))))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the trees that ``a`` and ``b`` stand in, pair by pair, one root: the smallest."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _linked(distance: int):
    """Links (a, b) between the nodes of each group of rows that are equal in ``part`` and ``bits``."""

    def spanning(rows: pa.Table) -> pa.RecordBatch:
        part, bits, node, prints = (c.to_numpy() for c in rows.columns)
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, bits, part))
        part, bits, node, prints = part[order], bits[order], node[order], prints[order]
        new = np.flatnonzero((part[1:] != part[:-1]) | (bits[1:] != bits[:-1])) + 1
        starts = np.concatenate([[0], new, [len(part)]])
        label = np.arange(len(part))
        for a, b in trie_pairs(prints, starts, distance):
            _merge(label, a, b)
        led = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(node[led]), pa.array(node[label[led]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last group so far, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if kept is None else pa.concat_tables([kept, rows])
            part, bits = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            whole_rows = int(np.flatnonzero((part != part[-1]) | (bits != bits[-1]))[-1:].sum() + 1)
            if part[0] == part[-1] and bits[0] == bits[-1]:
                whole_rows = 0
            kept = rows.slice(whole_rows)
            if whole_rows:
                yield spanning(rows.slice(0, whole_rows))
        if kept is not None and len(kept):
            yield spanning(kept)

    return run


def links(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links that connect all ``node``s whose distinct ``fingerprint``s are close.

    Any two within ``distance`` bits are connected through the links, directly or not.
    """
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)
    ])
    return (
        nodes.where("node is not null")
        .select(F.explode(keys).alias("key"), "node", "fingerprint")
        .select("key.part", "key.bits", "node", "fingerprint")
        .repartition("part", "bits")
        .sortWithinPartitions("part", "bits")
        .mapInArrow(_linked(distance), "a long, b long")
    )


def groups(prints: DataFrame, distance: int) -> DataFrame:
    """(of, group): each distinct ``fingerprint``, and the smallest that links of at most ``distance`` bits reach."""
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    found = components(links(nodes, distance))
    return nodes.join(found, "node", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``distance`` bits
    reach, the document's own included.  A null text counts as empty; texts without
    a word have fingerprint 0 and link like others; repeated rows come back
    repeated; a document without an id leads no other.  An empty table gives an
    empty result.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    found = components(links(nodes, distance))
    of_print = nodes.join(found, "node", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(of_print, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates: of those with the smallest id, or without any id if none has one.

    Rows that share an id, or have none, are told apart by their texts; of rows
    equal in both, any one stays.
    """
    shared_dir(docs.sparkSession)
    # From values alone, so that it is the same whenever the rows are computed again.
    key = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), whole("text")))
    prints = fingerprints(docs.select("doc_id", "text", key.alias("key")), shingle_words, "key").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    # Once by fingerprint, so that a large group is joined as few rows.
    firsts = prints.groupBy("fingerprint").agg(first.alias("first")).select("fingerprint", "first.*")
    grouped = firsts.join(groups(prints, distance), F.col("fingerprint") == F.col("of"))
    chosen = grouped.groupBy("group").agg(first.alias("first")).select("first.key")
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.groupBy("key").agg(F.first("doc").alias("doc")).join(chosen, "key", "left_semi").select("doc.*")
