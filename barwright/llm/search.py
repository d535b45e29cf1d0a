"""Ranked lexical search: the documents that score highest for each query.

Each task keeps an inverted index of some thousand documents at a time.  A term's
posting list is cut into blocks of documents that are alike, and each block has a
summary: the most that any of its documents gains from each term.  What a summary
promises a query is never less than the score of a document in the block, so a
block is skipped only if that is below the scores that the query has already found.
Tasks return their best documents, which are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barwright.llm.terms import blocks, numbers, terms
from barwright.llm.text import whole

#: Bytes of queries that are searched for in one pass over the documents.
QUERY_BYTES = 8_000_000
#: Distinct terms of the queries that a task looks at together, and table cells that it holds for them.
HELD_TERMS, HELD_CELLS = 4096, 1 << 23
#: About as many documents are in a block.
BLOCK = 16
NO_ID = np.iinfo(np.int64).max


def gain(tf: np.ndarray, n: np.ndarray, all_docs: int, all_terms: int) -> np.ndarray:
    """What ``tf`` occurrences in a document of ``n`` terms add to its score, times the term's weight."""
    length = 10 + 90 * n * all_docs // all_terms
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def weights(df: np.ndarray, all_docs: int) -> np.ndarray:
    """The weight of terms that ``df`` documents hold."""
    return np.floor(1000 * np.log((2 * all_docs + 2) / (2 * df + 1))).astype(np.int64)


class Best:
    """The highest-scoring documents of one query; of equal scores those with smaller ids."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document that scores less can't come in."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[first], ids[first]


class Group:
    """Some queries, and a table of what documents gain from each of their terms."""

    def __init__(self, queries: list[int], own: list[np.ndarray], weight: np.ndarray):
        self.terms = np.unique(np.concatenate(own))
        self.weight = weight[self.terms].astype(float)
        self.queries = {q: np.searchsorted(self.terms, t) for q, t in zip(queries, own)}
        #: Documents are alike if their gains point the same way after a projection.
        self.plane = np.random.default_rng(1).normal(size=(len(self.terms), 16)).astype(np.float32)
        self.rows = max(1, HELD_CELLS // len(self.terms))

    def search(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, gains: np.ndarray, best: list[Best]) -> None:
        """Add documents to the ``best`` of each query.  ``row``, ``term``, ``gains``: the cells of the table, by row."""
        place = np.searchsorted(self.terms, term).clip(max=len(self.terms) - 1)
        ours = self.terms[place] == term
        row, place, gains = row[ours], place[ours], gains[ours]
        for start in range(0, len(ids), self.rows):
            low, high = np.searchsorted(row, [start, start + self.rows])
            table = np.zeros((min(self.rows, len(ids) - start), len(self.terms)), np.float32)  # exact below 2 ** 24
            table[row[low:high] - start, place[low:high]] = gains[low:high]
            self._search(table, ids[start : start + self.rows], best)

    def _search(self, table: np.ndarray, ids: np.ndarray, best: list[Best]) -> None:
        most = table.max(0) * self.weight
        order = np.argsort(-most, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        waiting: dict[int, list[tuple[int, np.ndarray, float]]] = {}
        for q, own in self.queries.items():
            own = own[np.argsort(rank[own])]
            # A document without the first terms can't gain more than this from the others.
            left = np.cumsum(most[own][::-1])[::-1]
            for i, t in enumerate(own.tolist()):
                if left[i] > 0:
                    waiting.setdefault(t, []).append((q, own[i:], left[i]))
        seen = {q: np.zeros(len(ids), bool) for q in self.queries}
        near = (table * self.weight.astype(np.float32)) @ self.plane
        near /= np.linalg.norm(near, axis=1, keepdims=True).clip(min=1e-9)
        for t in order.tolist():
            asked = [(q, rest) for q, rest, left in waiting.get(t, ()) if left >= best[q].least]
            if not asked:
                continue
            docs = np.flatnonzero(table[:, t])
            docs, starts = self._blocks(docs, near[docs])
            summaries = np.maximum.reduceat(table[docs], starts)
            sizes = np.diff([*starts, len(docs)])
            for q, rest in asked:
                promised = summaries[:, rest].astype(float) @ self.weight[rest]
                found = docs[np.repeat(promised >= best[q].least, sizes)]
                found = found[~seen[q][found]]
                if len(found):
                    seen[q][found] = True
                    own = self.queries[q]
                    scores = (table[np.ix_(found, own)].astype(float) @ self.weight[own]).astype(np.int64)
                    high = scores >= best[q].least
                    best[q].add(scores[high], ids[found[high]])

    @staticmethod
    def _blocks(docs: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A posting list in blocks, and where they start: each document joins the leader that it is most like."""
        leader = (near @ near[::BLOCK].T).argmax(1)
        order = np.argsort(leader, kind="stable")
        leader = leader[order]
        return docs[order], np.flatnonzero(np.concatenate([[True], leader[1:] != leader[:-1]]))


def _groups(queries: list[np.ndarray], weight: np.ndarray) -> Iterator[Group]:
    """The queries in groups of at most HELD_TERMS distinct terms, a longer query in a group of its own."""
    held: list[int] = []
    known: set[int] = set()
    for q, own in enumerate(queries):
        if not len(own):
            continue
        if held and len(known | set(own.tolist())) > HELD_TERMS:
            yield Group(held, [queries[i] for i in held], weight)
            held, known = [], set()
        held.append(q)
        known |= set(own.tolist())
    if held:
        yield Group(held, [queries[i] for i in held], weight)


def _counted(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all terms, and the documents that hold each term of the vocabulary."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                ids = numbers(text.as_py(), shared.value)
                counts[-2] += len(ids) > 0
                counts[-1] += len(ids)
                counts[np.unique(ids[ids >= 0])] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["term", "times"])

    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for term, times in texts.mapInArrow(run, "term long, times long").groupBy("term").agg(F.sum("times")).collect():
        counts[term] = times
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _found(docs: DataFrame, queries: list[set[bytes]], most: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for each query, by its place in the list."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    texts = docs.select(whole("text").cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    all_docs, all_terms, df = _counted(texts.select("text"), vocabulary)
    own = [np.array(sorted(vocabulary[t] for t in query), np.int64) for query in queries]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, own, weights(df, all_docs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own, weight = shared.value
        groups = list(_groups(own, weight))
        best = [Best(most) for _ in own]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            rows, held, gains = [], [], []
            for row, text in enumerate(batch.column("text")):
                found = numbers(text.as_py(), known)
                term, tf = np.unique(found[found >= 0], return_counts=True)
                if len(term):
                    rows.append(np.full(len(term), row)), held.append(term)
                    gains.append(gain(tf, len(found), all_docs, all_terms))
            if rows:
                for group in groups:
                    group.search(ids, np.concatenate(rows), np.concatenate(held), np.concatenate(gains), best)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        columns = [pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([b.scores for b in best]))]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return texts.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = 10, query_id: str = "item_id") -> DataFrame:
    """(``query_id``, rank, doc_id, score): the ``most`` highest-scoring of all ``docs`` for each query.

    Only scores above 0 count.  Equal scores rank by ascending doc_id, a document
    without an id last; repeated documents rank one by one.  Rows that share a query id are one
    query, which has each of its terms once.  Null texts have no terms, on
    either side; without documents or queries the result is empty.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_id].dataType
    asked = queries.groupBy(F.col(query_id).alias("name")).agg(F.array_join(F.collect_set("text"), "\n").alias("text"))
    found = spark.createDataFrame([], StructType([StructField(query_id, kind), *[StructField(c, LongType()) for c in ("doc_id", "score")]]))
    for block in blocks(asked, "text", QUERY_BYTES):
        own = [{term for some in terms((row.text or "").encode()) for term in some} for row in block]
        if not any(own):
            continue
        names = spark.createDataFrame(
            [(i, row.name) for i, row in enumerate(block)], StructType([StructField("query", LongType()), StructField(query_id, kind)])
        )
        found = found.union(_found(docs, own, most).join(names, "query").select(query_id, "doc_id", "score"))
    # First within parts of a query's candidates, which grow with the number of tasks.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    for keys in ([query_id, part], [query_id]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return found.select(query_id, "rank", "doc_id", "score")
