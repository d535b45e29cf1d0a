"""Toxicity by a linear classifier on character n-grams, scaled by naive Bayes.

Each n-gram's count is scaled by the log-ratio of its frequency in toxic and in
other texts, and a regularised logistic regression learns what these evidences
are worth together (Wang and Manning, 2012).  N-grams that say little are left
out, so that a long harmless text doesn't add up to a toxic one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.samples import sample_by_own_labels

#: Lengths of n-grams in bytes, and the bits of the table that they are hashed to.
LENGTHS, TABLE_BITS = (4, 5, 6), 20
#: Bytes of a text that are scored at a time.
BLOCK = 1 << 20

#: A-Z as lower case, all white space and control characters as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:33] = 32
_FOLD[65:91] += 32


def features(text: bytes, start: int = 0, size: int | None = None) -> np.ndarray:
    """Table places of all n-grams of a text, a space added at either end; or of those that begin in ``size`` bytes from ``start``."""
    padded = np.frombuffer(b" " + text + b" ", np.uint8)
    size = len(padded) if size is None else size
    folded = _FOLD[padded[start : start + size + max(LENGTHS) - 1]].astype(np.uint64)
    out = []
    for length in LENGTHS:
        n = min(size, len(folded) - length + 1)
        if n > 0:
            code = np.full(n, length, np.uint64)
            for i in range(length):
                code = (code << np.uint64(8)) | folded[i : i + n]
            out.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS))
    return np.concatenate(out).astype(np.int32) if out else np.zeros(0, np.int32)


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """The probability that the whole text is toxic."""
        total = self.bias
        for start in range(0, len(text) + 2, BLOCK):
            total += float(self.weights.take(features(text, start, BLOCK)).sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(texts: list[str], toxic: list[int], share: float, most_features: int = 1500, penalty: float = 1.0) -> Classifier:
    """A classifier from labelled texts; ``share`` is the share of toxic texts where it will be used."""
    weights, y = np.zeros(1 << TABLE_BITS, np.float32), np.asarray(toxic, np.float64)
    prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if not 0 < y.sum() < len(y):
        return Classifier(weights, prior)
    found = [np.unique(features(text.encode()), return_counts=True) for text in texts]
    holding = np.zeros((2, 1 << TABLE_BITS))
    for (places, _), label in zip(found, toxic):
        holding[label, places] += 1
    sizes = np.array([[(1 - y).sum()], [y.sum()]])
    rate = (holding + 0.5) / (sizes + 1)
    ratio = np.log(rate[1] / rate[0])
    # How far a ratio lies from 0, in standard errors.
    certain = np.abs(ratio) / np.sqrt((1 / (holding + 0.5)).sum(0))
    certain[holding.sum(0) < 5] = 0
    chosen = np.argsort(-certain, kind="stable")[:most_features]
    column = np.full(1 << TABLE_BITS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(texts), len(chosen)), np.float32)
    for i, (places, counts) in enumerate(found):
        known = column[places] >= 0
        x[i, column[places[known]]] = counts[known]
    x *= ratio[chosen].astype(np.float32)
    w, bias = _logistic(x, y, penalty)
    weights[chosen] = w * ratio[chosen]
    drawn = float(np.log(y.mean() / (1 - y.mean())))
    return Classifier(weights, bias + prior - drawn)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Regularised logistic regression by accelerated gradient descent."""
    w = ahead = np.zeros(x.shape[1] + 1)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        probe = x.T @ (x @ probe)
        size = float(np.linalg.norm(probe)) or 1.0
        probe /= size
    step = 1 / (size / 4 + len(y) / 4 + penalty)
    for i in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead[:-1].astype(np.float32) + ahead[-1], -50, 50)))
        slope = np.append(x.T @ (p - y).astype(np.float32) + penalty * ahead[:-1], (p - y).sum())
        new = ahead - step * slope
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 3000, most_chars: int = 20_000) -> Classifier:
    """A classifier from ``labels`` (doc_id, toxic) and a bounded sample of their texts.

    At most ``per_label`` texts of each label; of longer ones the middle ``most_chars``
    characters.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    rows = sample_by_own_labels(docs, known, "toxic", per_label, most_chars)
    return train([r.text for r in rows], [int(r.label) for r in rows], share)


def toxicity(model: Classifier, text: Column) -> Column:
    """The probability (0 to 1) that each text of a column is toxic; a null text counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(x.as_py() or b"") for x in texts], pa.float64())

    return scored(text.cast("binary"))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, score) of every document; repeated rows come back repeated."""
    return docs.select("doc_id", toxicity(model, F.col("text")).alias("score"))
