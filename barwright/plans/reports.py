"""Report jobs over the raw table: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import indicators, reports, staging
from barwright import schemas
from barwright.plans.workspace import Workspace
from barwright.sources import published
from barwright.sources.tables import read_landed_lines, read_raw, read_table


def gap_report(spark: SparkSession, root: str, longer_than: int = 1) -> DataFrame:
    """Gaps in each symbol's series, in weekdays; a single missing weekday is mostly a holiday."""
    return reports.gap_report(staging.dedup_bars(read_raw(spark, root)), longer_than)


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_bars(staging.dedup_bars(read_raw(spark, root)))


def implausible_bars(spark: SparkSession, root: str) -> DataFrame:
    return reports.implausible_bars(staging.dedup_bars(read_raw(spark, root)))


def sector_returns(spark: SparkSession, root: str) -> DataFrame:
    return reports.sector_returns(indicators.returns_layer(read_raw(spark, root)))


def benchmark_beta(spark: SparkSession, root: str, benchmark: str = "ZZBM") -> DataFrame:
    return reports.benchmark_beta(indicators.returns_layer(read_raw(spark, root)), benchmark)


def trend_crossovers(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_crossovers(indicators.with_window_indicators(indicators.returns_layer(read_raw(spark, root))))


def trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_backtest(indicators.with_window_indicators(indicators.returns_layer(read_raw(spark, root))))


def indicator_power(spark: SparkSession, root: str) -> DataFrame:
    return reports.indicator_power(indicators.indicator_fact(read_raw(spark, root)))


def drawdown_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.drawdown_report(staging.dedup_bars(read_raw(spark, root)))


def fact_quality_drift(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the fact, add the late bars and publish it again; which days changed, and what moved them.

    Both publications stay readable.
    """
    ws = Workspace.at(spark, "fact_quality_drift", store)
    raw = read_raw(spark, root)
    late = read_table(spark, root, "late_bars", schemas.RAW)
    versions = [published.publish_fact(indicators.indicator_fact(bars), ws.path("fact")) for bars in (raw, raw.unionByName(late))]
    return reports.fact_drift(*[published.read_version(spark, v) for v in versions])


def landing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reports.landing_reconcile(read_landed_lines(spark, root), read_raw(spark, root))
