"""Jobs over the raw bar table: staging, returns and indicators.

Each job takes a session and the folder holding the tables, reads
``ohlcv_raw`` with its declared schema and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import indicators as ind
from barwright.operators import staging
from barwright.sources.tables import read_raw


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return ind.returns_layer(read_raw(spark, root))


def dedup_bars(spark: SparkSession, root: str) -> DataFrame:
    """One raw bar per (symbol, trading_date): the smallest by prices, volume, sector."""
    return staging.dedup_bars(read_raw(spark, root))


def staged_bars(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bars with their surrogate key, registered as the view ``staged_bars``."""
    staged = staging.staged_bars(read_raw(spark, root))
    staged.createOrReplaceTempView("staged_bars")
    return staged


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_bars(read_raw(spark, root)).select("symbol", "trading_date", "ohlcv_id")


def ticker_row_num(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_row_number(staging.dedup_bars(read_raw(spark, root))).select(
        "symbol", "trading_date", "ticker_row_num"
    )


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    return _returns(spark, root).select("symbol", "trading_date", "daily_return")


def log_return(spark: SparkSession, root: str) -> DataFrame:
    return _returns(spark, root).select("symbol", "trading_date", "log_return")


def returns_layer(spark: SparkSession, root: str) -> DataFrame:
    """Staged bars with returns and row number, registered as the view ``returns_layer``."""
    returns = _returns(spark, root)
    returns.createOrReplaceTempView("returns_layer")
    return returns


def _windowed(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_window_indicators(_returns(spark, root))


def sma_20(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select("symbol", "trading_date", "sma_20")


def sma_50(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select("symbol", "trading_date", "sma_50")


def volatility_20d(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select("symbol", "trading_date", "volatility_20d")


def sma_volatility_layer(spark: SparkSession, root: str) -> DataFrame:
    """Row number, SMA-20, SMA-50 and volatility, registered as the view ``sma_volatility_layer``."""
    layer = ind.sma_volatility_layer(_returns(spark, root))
    layer.createOrReplaceTempView("sma_volatility_layer")
    return layer


def recursive_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.recursive_indicators(_returns(spark, root))


def ema_20(spark: SparkSession, root: str) -> DataFrame:
    return recursive_indicators(spark, root).select("symbol", "trading_date", "ema_20")


def ema_50(spark: SparkSession, root: str) -> DataFrame:
    return recursive_indicators(spark, root).select("symbol", "trading_date", "ema_50")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    return recursive_indicators(spark, root).select("symbol", "trading_date", "rsi_14")


def wilder_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    return ind.wilder_gain_loss(_returns(spark, root))


def warmup_mask(spark: SparkSession, root: str) -> DataFrame:
    return ind.warmup_mask(staging.dedup_bars(read_raw(spark, root)))


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """The recursive step's export, sorted by symbol then date (the order is part of the result)."""
    return ind.ordered_series(_returns(spark, root))


def cap_bars_per_symbol(spark: SparkSession, root: str, cap: int = 5000) -> DataFrame:
    """The ``cap`` newest staged bars per symbol, by default as many as the vendor sends."""
    return ind.cap_bars_per_symbol(staging.dedup_bars(read_raw(spark, root)), cap)


def hundred_newest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The 100 newest staged bars per symbol."""
    return cap_bars_per_symbol(spark, root, 100)


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.latest_indicators(ind.indicator_fact(read_raw(spark, root)))


def fact_join(spark: SparkSession, root: str) -> DataFrame:
    """The fact assembled by left joins of the three layers, as the layered model does."""
    returns = _returns(spark, root)
    return ind.fact_join(returns, ind.sma_volatility_layer(returns), ind.recursive_indicators(returns))
