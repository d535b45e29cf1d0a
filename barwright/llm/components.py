"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which
    turn every component into a star around its smallest node in a logarithmic
    number of rounds.  A hub's links are joined with its minimum, not grouped, so
    that adaptive execution can split them.  Rounds are checkpointed to shared storage.
    """
    shared_dir(links.sparkSession)
    edges = _ordered(links.select("a", "b"))
    before = None
    while True:
        edges = edges.checkpoint()
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            break
        before = mark
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        large = both.where("b > a").join(lowest, F.col("a") == F.col("of"))
        edges = _ordered(large.select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lowest = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        small = edges.join(lowest, F.col("a") == F.col("of"))
        edges = _ordered(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("of", "low")))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
