"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to three bytes deep, says how
likely every next byte is.  A context gives a part of its probability, the
escape, to the bytes that it has not seen, which share it as the next shorter
context says.  The statistics are frozen after training, so a text's code
length under a language is an exact sum of table entries, one for each byte.
The language with the shortest code is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.samples import sample_by_label

#: What is predicted for a text without a letter.
UNDETERMINED = "und"
#: What a text must have to be in a language.
LETTER = r"\p{L}"
#: Bytes of a text that are scored at a time.
BLOCK = 1 << 20


@dataclass
class ContextTrees:
    """Code lengths in bits for all languages.

    Symbols: 0 stands before a text's start, then the bytes seen in training, the
    last for any other byte.  ``node`` leads from the last three symbols to the
    longest context in the tree; ``bits[node, symbol]`` has a column per language.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        n, total = self.bits.shape[1], np.zeros(len(self.languages))
        for start in range(0, len(text), BLOCK):
            symbols = self.symbol[np.frombuffer(text[max(0, start - 3) : start + BLOCK], np.uint8)]
            before = np.concatenate([np.zeros(3, np.int32), symbols]) if start == 0 else symbols
            now = before[3:]
            context = (before[:-3] * n + before[1:-2]) * n + before[2:-1]
            rows = self.bits.reshape(-1, len(self.languages)).take(self.node[context] * n + now, axis=0)
            total += np.ones(len(now), np.float32) @ rows
        return total


def _predictions(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """P(symbol) for each context (row): seen ones by count, the escape shared as ``shorter`` has it."""
    seen, total = (counts > 0).sum(1, keepdims=True), counts.sum(1, keepdims=True)
    rest = np.where(counts > 0, 0, shorter)
    rest_sum = rest.sum(1, keepdims=True)
    escape = np.where(rest_sum > 0, seen / np.maximum(total + seen, 1), 0)
    p = counts / np.maximum(total, 1) * (1 - escape) + rest / np.maximum(rest_sum, 1e-300) * escape
    return np.where(total > 0, p, shorter)


def train(samples: Iterable[tuple[str, str]], most_contexts: int = 8_000) -> ContextTrees:
    """Context trees from (language, text) pairs.

    The tree keeps the ``most_contexts`` most frequent contexts of three bytes, which
    bounds the tables that executors receive.
    """
    by_language: dict[str, list[bytes]] = {}
    for language, text in samples:
        by_language.setdefault(language, []).append(text.encode())
    languages = sorted(by_language)
    if not languages:
        return ContextTrees([], np.zeros(256, np.int32), np.zeros(8, np.int32), np.zeros((1, 2, 0), np.float32))
    used = np.unique(np.frombuffer(b"".join(x for texts in by_language.values() for x in texts), np.uint8))
    n = len(used) + 2
    symbol = np.full(256, n - 1, np.int32)
    symbol[used] = np.arange(1, n - 1)
    lines = []  # of each language, with three symbols 0 before each text
    for language in languages:
        texts = [symbol[np.frombuffer(x, np.uint8)] for x in by_language[language]]
        lines.append(np.concatenate([part for x in texts for part in (np.zeros(3, np.int32), x)]).astype(np.int64))
    triples = [(x[:-3] * n + x[1:-2]) * n + x[2:-1] for x in lines]
    found, times = np.unique(np.concatenate([c[x[3:] > 0] for c, x in zip(triples, lines)]), return_counts=True)
    third, second = np.sort(found[np.argsort(-times, kind="stable")[:most_contexts]]), np.unique(found % (n * n))
    # Nodes: one context of no byte, n of one, then those of two and of three.
    node = np.tile(np.arange(n, dtype=np.int32) + 1, n)
    node[second] = np.arange(len(second)) + 1 + n
    node = np.tile(node, n)
    node[third] = np.arange(len(third)) + 1 + n + len(second)
    tables = []
    even = np.ones((1, n))
    even[0, 0], even[0, -1] = 0, 256 - len(used)
    for x, triple in zip(lines, triples):
        now, real = x[3:], x[3:] > 0

        def count(context: np.ndarray, size: int) -> np.ndarray:
            return np.bincount(context[real] * n + now[real], minlength=size * n).reshape(size, n).astype(float)

        p0 = _predictions(count(np.zeros_like(now), 1), even / even.sum())
        p1 = _predictions(count(x[2:-1], n), p0)
        p2 = _predictions(count(np.searchsorted(second, triple % (n * n)), len(second)), p1[second % n])
        place = np.searchsorted(third, triple).clip(max=len(third) - 1)
        real &= third[place] == triple
        p3 = _predictions(count(place, len(third)), p2[np.searchsorted(second, third % (n * n))])
        table = np.concatenate([p0, p1, p2, p3])
        table[:, -1] /= max(1, 256 - len(used))  # one other byte, not all of them
        tables.append(np.maximum(table, 1e-9).astype(np.float32))
    own = np.stack(tables, axis=-1)
    # A passage in another language must not outweigh the rest of a text, so each
    # language codes a byte half by its own tree, half by the mean of all trees.
    own += own.mean(-1, keepdims=True)
    return ContextTrees(languages, symbol, node, 1 - np.log2(own))


def train_on(docs: DataFrame, label: str = "lang", per_language: int = 400, most_chars: int = 20_000) -> ContextTrees:
    """Trees from a bounded sample of ``docs``: ``per_language`` texts each, of longer ones the middle ``most_chars`` characters."""
    # Books often begin and end with notices in another language.
    before = F.floor((F.length("text") - most_chars) / 2).cast("int")
    middle = F.when(before >= 0, F.substring("text", before + 1, F.lit(most_chars))).otherwise(F.col("text"))
    excerpts = docs.select("doc_id", F.col(label).alias("label"), middle.alias("text"))
    return train((row.label, row.text) for row in sample_by_label(excerpts, "label", per_language, most_chars))


def prediction(trees: ContextTrees, text: Column) -> Column:
    """A struct (lang_pred, score, bits_per_byte) for a column of texts.

    ``score`` is the probability of the language given the whole text, all
    languages being equally likely before.  A text that is null or has no letter
    gets ``und``, score 0 and no bits per byte, and so does every text if there
    are no trees.
    """
    shared = SparkSession.active().sparkContext.broadcast(trees)

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predicted(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, scores, rates = [], [], []
        for text in texts:
            if not text.is_valid or not model.languages:
                names.append(UNDETERMINED), scores.append(0.0), rates.append(None)
                continue
            lengths = model.code_lengths(data := text.as_py())
            best = int(lengths.argmin())
            names.append(model.languages[best])
            scores.append(float(1 / np.exp2(lengths[best] - lengths).sum()))
            rates.append(float(lengths[best] / len(data)))
        columns = pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "bits_per_byte"])

    return predicted(F.when(text.rlike(LETTER), text.cast("binary")))


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """(doc_id, lang_pred, score, bits_per_byte) of every document, from its text alone.

    Repeated rows come back repeated; an empty table gives an empty result.
    """
    return docs.select("doc_id", prediction(trees, F.col("text")).alias("found")).select("doc_id", "found.*")
