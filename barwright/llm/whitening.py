"""Embedding whitening: vectors turned and scaled so that their covariance is the identity.

Centred vectors become the blocks of a distributed matrix.  Its transpose times
itself is the scatter matrix, which is as wide as a vector is long and is taken
apart on one machine.  The distributed matrix times the whitening matrix then
gives the new vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.session import shared_dir

#: Vectors in a block of the matrix.
BLOCK_ROWS = 1024
#: Parts of the scatter matrix that are summed at the same time.
SCATTER_PARTS = 64


@dataclass
class Whitening:
    """What the fit is like."""

    #: The share of each component in the variance, largest first.
    explained: list[float]
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, has entries, and none of them is null, infinite or undefined."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def _stored_blocks(rows: DataFrame, vector: str, mean: np.ndarray) -> DataFrame:
    """(rows, cells): up to BLOCK_ROWS rows and their centred vectors, column by column, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                cells = np.zeros((BLOCK_ROWS, len(mean)))
                cells[: len(part)] = part.column(1).flatten().to_numpy().reshape(len(part), -1) - mean
                kept = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0))
                yield pa.RecordBatch.from_arrays([kept, pa.array([cells.tobytes("F")], pa.binary())], names=["rows", "cells"])

    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector])
    kind = rows.select(row.alias("row")).schema["row"].dataType.simpleString()
    return rows.select(row.alias("row"), F.col(vector)).mapInArrow(run, f"rows array<{kind}>, cells binary").checkpoint()


def scatter(blocks: RDD, width: int) -> np.ndarray:
    """The sum of each block's transpose times itself, for an RDD of (number, DenseMatrix).

    Blocks take turns in SCATTER_PARTS columns of the block matrix.  Those in
    different columns share no row, so the product has blocks on its diagonal only,
    each summed by a task of its own.
    """
    placed = blocks.map(lambda b: ((b[0], b[0] % SCATTER_PARTS), b[1]))
    matrix = BlockMatrix(placed, BLOCK_ROWS, width)
    parts = matrix.transpose().multiply(matrix).blocks
    return parts.map(lambda b: b[1].toArray()).treeReduce(np.add)


def dimension_sums(rows: DataFrame, vector: str) -> tuple[int, list]:
    """How many vectors there are, and the sum of each dimension; whole numbers are summed exactly."""
    sums = rows.select(F.posexplode(vector).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n"))
    sums = sorted(sums.collect())
    if len({s.n for s in sums}) > 1:
        raise ValueError(f"the vectors in {vector} differ in length")
    return (sums[0].n if sums else 0), [s["sum"] for s in sums]


def whiten(rows: DataFrame, vector: str, components: int = 8, sums: tuple[int, list] | None = None) -> tuple[DataFrame, Whitening]:
    """``rows`` with ``vector`` projected on its first ``components`` and scaled to variance 1, and the fit.

    All rows are fitted and returned, repeated ones repeated.  ``vector`` must be finite and as long in each
    row.  Components without variance are left out, so equal vectors become empty
    ones, and an empty table stays empty.  ``sums``: the ``dimension_sums`` if they are known.
    """
    shared_dir(rows.sparkSession)
    n, sums = sums or dimension_sums(rows, vector)
    result = [F.array().cast("array<double>").alias(c) if c == vector else F.col(f"`{c}`") for c in rows.columns]
    fit = Whitening([], 0.0)
    if not n:
        return rows.select(*result), fit
    width = len(sums)
    stored = _stored_blocks(rows, vector, np.array([s / n for s in sums]))
    numbered = stored.rdd.zipWithIndex()
    blocks = numbered.map(lambda b: (b[1], DenseMatrix(BLOCK_ROWS, width, np.frombuffer(b[0].cells))))
    variance, turned = np.linalg.eigh(scatter(blocks, width) / n)
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > 1e-12 * max(variance.max(), 1e-300)]
    if not order:
        return rows.select(*result), fit
    fit.explained = (variance[order] / variance.sum()).tolist()
    whitening = turned[:, order] / np.sqrt(variance[order])
    wide = rows.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(*whitening.shape, whitening.ravel("F")))], 1)
    matrix = BlockMatrix(blocks.map(lambda b: ((b[0], 0), b[1])), BLOCK_ROWS, width)
    projected = matrix.multiply(BlockMatrix(wide, width, len(order))).blocks.map(lambda b: (b[0][0], b[1]))
    fit.identity_error = float(np.abs(scatter(projected, len(order)) / n - np.eye(len(order))).max())
    spark = rows.sparkSession
    new = spark.createDataFrame(projected.map(lambda b: (b[0], b[1].toArray().tolist())), "block long, new array<array<double>>")
    old = spark.createDataFrame(numbered.map(lambda b: (b[1], b[0].rows)), f"block long, rows {stored.schema['rows'].dataType.simpleString()}")
    both = old.join(new, "block").select(F.posexplode("rows").alias("at", "row"), "new")
    both = both.select("row", F.get("new", F.col("at")).alias("vector"))
    return both.select(*[F.col("vector").alias(c) if c == vector else F.col(f"row.`{c}`") for c in rows.columns]), fit
