"""Data tests, profiles and range scans over the raw bar table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators import indicators as ind
from barwright.operators import quality, staging
from barwright.plans.workspace import Workspace
from barwright.sources import raw_store
from barwright.sources.tables import read_raw


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of all eight raw columns, in one pass."""
    return quality.check_not_null(read_raw(spark, root), schemas.RAW_COLUMNS)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of raw rows (before dedup) that occur more than once."""
    raw = read_raw(spark, root)
    return quality.check_unique(staging.with_surrogate_key(raw), "ohlcv_id")


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Raw (symbol, trading_date) pairs with more than one row."""
    return quality.check_unique_combination(read_raw(spark, root), schemas.KEY)


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_stats(read_raw(spark, root))


def approx_table_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_table_stats(read_raw(spark, root))


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.history_coverage(staging.dedup_bars(read_raw(spark, root)))


def raw_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_quality_profile(read_raw(spark, root))


# The range the stored-table scan reads by default: the last quarter of dates.
SCAN_DAYS = 90


def raw_table_scan(spark: SparkSession, root: str, symbols: list[str] | None = None,
                   date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Store the raw table date-partitioned and clustered, then scan a symbol and date range.

    Without dates, the range is the last ``SCAN_DAYS`` days up to the newest
    bar; only those date partitions are read.
    """
    ws = Workspace.fresh(spark, "raw_table_scan")
    raw = read_raw(spark, root)
    raw_store.write_raw(raw, ws.path("ohlcv_raw"))
    stored = raw_store.read_stored_raw(spark, ws.path("ohlcv_raw"))
    if date_to is None:
        date_to = stored.agg(F.max("trading_date")).first()[0]
    if date_from is None and date_to is not None:
        date_from = date_to - dt.timedelta(days=SCAN_DAYS - 1)
    if date_to is None:
        return stored.limit(0)
    return raw_store.scan_raw(stored, symbols, date_from, date_to)


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.latest_indicators(ind.indicator_fact(read_raw(spark, root)))
