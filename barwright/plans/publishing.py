"""Jobs that publish tables: the fact, the recursive-indicator table and the layers.

Publishing replaces a table whole under its fixed schema.  The data tests run
either after publication (as the daily pipeline does) or, in strict mode,
before anything is written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import indicators as ind
from barwright.operators import quality, staging
from barwright.plans.workspace import Workspace
from barwright.sources import published
from barwright.sources.tables import read_raw

log = logging.getLogger(__name__)


@dataclass
class Publication:
    fact: DataFrame
    report: DataFrame
    published: bool


def build_and_publish(raw: DataFrame, fact_path: str, strict: bool = False) -> Publication:
    """Build the fact from raw bars and replace the published fact.

    Default: publish, then run the seven data tests on what was published.
    ``strict``: run the tests first and publish only if all pass, keeping the
    previous fact otherwise.
    """
    spark = raw.sparkSession
    fact = ind.resumable_fact(raw)
    if strict:
        fact = fact.checkpoint()
        report = quality.quality_report(staging.staged_bars(raw), fact.drop("resume")).checkpoint()
        passed = report.where(~F.col("passed")).limit(1).count() == 0
        if passed:
            published.publish_fact(fact, fact_path)
        else:
            log.warning("data tests failed; the published fact is left as it was")
        return Publication(fact.drop("resume"), report, passed)
    published.publish_fact(fact, fact_path)
    stored = published.read_fact(spark, fact_path)
    report = quality.quality_report(staging.staged_bars(raw), stored).checkpoint()
    return Publication(stored, report, True)


def refresh_fact(new_bars: DataFrame, raw: DataFrame, fact_path: str) -> str:
    """Bring the published fact up to date with ``new_bars``, which ``raw`` already holds; returns the new version.

    Symbols whose new bars are all later than their last published one go on from
    their stored state, and their history is not read.  A bar that is not later changes all that
    follow it, so such a symbol is computed again from its history, as is one
    without a state.  Without a published fact all of ``raw`` is published.
    ``new_bars`` is read several times and must not change in between.
    """
    spark = raw.sparkSession
    version = published.newest_fact(spark, fact_path)
    if version is None:
        return published.publish_fact(ind.resumable_fact(raw), fact_path)
    first = new_bars.groupBy("symbol").agg(F.min("trading_date").alias("first"))
    touched = first.join(published.read_states(spark, version), "symbol", "left").select(
        "symbol", "resume", F.coalesce(F.col("first") > F.col("trading_date"), F.lit(False)).alias("goes_on")
    ).checkpoint()
    going_on = touched.where("goes_on").select("symbol", "resume")
    bars = staging.dedup_bars(new_bars.join(going_on.select("symbol"), "symbol", "left_semi"))
    replaced = None
    late = touched.where(~F.col("goes_on")).select("symbol")
    if late.limit(1).count():
        replaced = ind.resumable_fact(raw.join(late, "symbol", "left_semi")).checkpoint()
    return published.change_fact(version, ind.extended_fact(bars, going_on), replaced)


def indicator_fact(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Flagship: raw bars to the published 16-column fact, data tests run after publishing."""
    ws = Workspace.at(spark, "indicator_fact", store)
    publication = build_and_publish(read_raw(spark, root), ws.path("fact"))
    publication.report.write.mode("overwrite").parquet(ws.path("quality_report"))
    return publication.fact


def strict_fact_publish(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Test the new fact before writing; publish only when all seven tests pass."""
    ws = Workspace.at(spark, "strict_fact_publish", store)
    return build_and_publish(read_raw(spark, root), ws.path("fact"), strict=True).report


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return quality.quality_report(staging.staged_bars(raw), ind.indicator_fact(raw))


def recursive_indicator_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the recursive-indicator table from full histories and return it as stored."""
    ws = Workspace.at(spark, "recursive_indicator_table", store)
    rows = ind.recursive_indicators(ind.returns_layer(read_raw(spark, root)))
    written, symbols = published.overwrite_recursive_table(rows, ws.path("recursive_indicators"))
    log.info("recursive indicator table: %d rows, %d symbols", written, symbols)
    return published.read_recursive_table(spark, ws.path("recursive_indicators"))


def indicator_overwrite(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the stored recursive-indicator table and report its rows and symbols."""
    ws = Workspace.at(spark, "indicator_overwrite", store)
    rows = ind.recursive_indicators(ind.returns_layer(read_raw(spark, root)))
    written, symbols = published.overwrite_recursive_table(rows, ws.path("recursive_indicators"))
    return spark.createDataFrame([(written, symbols)], "rows BIGINT, symbols BIGINT")


def publish_layers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The layered build: views for staging, returns and window indicators, the stored
    recursive table, then the fact joined from them and published."""
    ws = Workspace.at(spark, "publish_layers", store)
    raw = read_raw(spark, root)
    staged = staging.staged_bars(raw)
    staged.createOrReplaceTempView("staged_bars")
    returns = ind.with_returns(staged)
    returns.createOrReplaceTempView("returns_layer")
    window_layer = ind.sma_volatility_layer(returns)
    window_layer.createOrReplaceTempView("sma_volatility_layer")
    published.overwrite_recursive_table(ind.recursive_indicators(returns), ws.path("recursive_indicators"))
    recursive = published.read_recursive_table(spark, ws.path("recursive_indicators"))
    fact = ind.fact_join(spark.table("returns_layer"), spark.table("sma_volatility_layer"), recursive)
    published.publish_fact(fact, ws.path("fact"))
    stored = published.read_fact(spark, ws.path("fact"))
    quality.quality_report(staged, stored).write.mode("overwrite").parquet(ws.path("quality_report"))
    return stored
