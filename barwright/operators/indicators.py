"""Per-symbol series indicators over staged bars.

All windows share one specification, ``partitionBy(symbol).orderBy(date)``, so
Spark shuffles the staged bars once by symbol and every later window, and the
grouped Arrow step for the recursive indicators, reuses that partitioning and
sort.  Each symbol's staged history holds at most one row per calendar date,
which bounds the rows any single task holds for one symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barwright import schemas
from barwright.functions import recurrence
from barwright.operators.staging import dedup_bars, with_surrogate_key



def series_window() -> Window:
    """``partitionBy(symbol).orderBy(trading_date)``: one symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("trading_date")


# Warm-up lengths: an indicator is shown only once the row number reaches it.
WARMUP = {"rsi_14": 14, "sma_20": 20, "volatility_20d": 20, "ema_20": 20, "sma_50": 50, "ema_50": 50}


def trailing(rows: int) -> Window:
    """The last ``rows`` bars of the symbol, whatever their dates."""
    return series_window().rowsBetween(-(rows - 1), Window.currentRow)


def shown(value: Column, window: int) -> Column:
    """Warm-up mask: NULL until ``ticker_row_num`` reaches ``window``; rows are kept."""
    return F.when(F.col("ticker_row_num") >= window, value)


def with_row_number(bars: DataFrame) -> DataFrame:
    return bars.withColumn("ticker_row_num", F.row_number().over(series_window()).cast("long"))


def simple_return(close: Column, prev: Column) -> Column:
    """``(close - prev) / prev``; NULL when an operand is NULL or ``prev`` is 0."""
    return F.try_divide(close - prev, prev)


def log_return(close: Column, prev: Column) -> Column:
    """``ln(close / prev)``; NULL when undefined or the ratio is not positive."""
    ratio = F.try_divide(close, prev)
    return F.when(ratio > 0, F.ln(ratio))


def with_returns(bars: DataFrame) -> DataFrame:
    """Adds ``daily_return``, ``log_return`` and ``ticker_row_num`` (one window pass)."""
    prev = F.lag("close").over(series_window())
    return bars.select(
        "*",
        simple_return(F.col("close"), prev).alias("daily_return"),
        log_return(F.col("close"), prev).alias("log_return"),
        F.row_number().over(series_window()).cast("long").alias("ticker_row_num"),
    )


def with_window_indicators(returns: DataFrame) -> DataFrame:
    """Adds masked ``sma_20``, ``sma_50`` and ``volatility_20d`` to a returns relation."""
    return returns.select(
        "*",
        shown(F.avg("close").over(trailing(20)), 20).alias("sma_20"),
        shown(F.avg("close").over(trailing(50)), 50).alias("sma_50"),
        shown(F.stddev_samp("daily_return").over(trailing(20)), 20).alias("volatility_20d"),
    )


def _plus_doubles(schema: StructType, names) -> StructType:
    return StructType(list(schema.fields) + [StructField(n, DoubleType(), True) for n in names])


WINDOW_VALUES = ["sma_20", "sma_50", "volatility_20d"]
RECURSIVE_VALUES = ["ema_20", "ema_50", "rsi_14"]


def with_recursive_indicators(series: DataFrame) -> DataFrame:
    """Adds masked ``ema_20``, ``ema_50`` and ``rsi_14`` to each row.

    The recurrences cannot be written as SQL windows, so each symbol's rows go
    to a Python worker as one Arrow table; other columns pass through without
    conversion, which keeps BIGINT volume exact.  The input must carry
    ``symbol``, ``trading_date``, ``ticker_row_num``, ``close`` and
    ``daily_return``.
    """
    out_schema = _plus_doubles(series.schema, RECURSIVE_VALUES)
    return series.groupBy("symbol").applyInArrow(recurrence.recursive_columns, out_schema)


def returns_layer(raw: DataFrame) -> DataFrame:
    """Staged bars with ``daily_return``, ``log_return`` and ``ticker_row_num``."""
    staged = with_surrogate_key(dedup_bars(raw)).select(schemas.STAGED.fieldNames())
    return with_returns(staged)


def sma_volatility_layer(returns: DataFrame) -> DataFrame:
    return with_window_indicators(returns).select(
        "symbol", "trading_date", "ticker_row_num", "sma_20", "sma_50", "volatility_20d"
    )


RECURSIVE_INPUT = ["symbol", "trading_date", "ticker_row_num", "close", "daily_return"]


def recursive_indicators(returns: DataFrame) -> DataFrame:
    """EMA-20, EMA-50 and RSI-14 per staged bar, each symbol on its own."""
    return with_recursive_indicators(returns.select(RECURSIVE_INPUT)).select(schemas.RECURSIVE_COLUMNS)


def wilder_gain_loss(returns: DataFrame) -> DataFrame:
    """Gain and loss of each return and their unmasked Wilder smoothing (a = 1/14)."""
    base = returns.select("symbol", "trading_date", "daily_return")
    out_schema = _plus_doubles(base.schema, ["gain", "loss", "avg_gain", "avg_loss"])
    return base.groupBy("symbol").applyInArrow(recurrence.wilder_columns, out_schema).select(
        "symbol", "trading_date", "gain", "loss", "avg_gain", "avg_loss"
    )


def warmup_mask(bars: DataFrame) -> DataFrame:
    """Which indicators each staged bar may show (row-count based)."""
    return with_row_number(bars).select(
        "symbol", "trading_date", "ticker_row_num",
        (F.col("ticker_row_num") >= 14).alias("show_14"),
        (F.col("ticker_row_num") >= 20).alias("show_20"),
        (F.col("ticker_row_num") >= 50).alias("show_50"),
    )


def _with_all_indicators(series: DataFrame, columns, *more: StructField) -> DataFrame:
    schema = StructType([*_plus_doubles(series.schema, [*WINDOW_VALUES, *RECURSIVE_VALUES]), *more])
    return series.groupBy("symbol").applyInArrow(columns, schema)


def indicator_fact(raw: DataFrame) -> DataFrame:
    """Raw bars to the 16-column fact in one pipeline, with no self-join.

    Plan: a partial-then-final dedup aggregate on (symbol, date), one exchange
    on symbol, one sort, the returns, then one grouped Arrow step for all six
    indicators on the same partitions.
    """
    series = with_returns(dedup_bars(raw))
    return _with_all_indicators(series, recurrence.indicator_columns).select(schemas.FACT_COLUMNS)


RESUME = schemas.RESUMABLE_FACT["resume"]


def resumable_fact(raw: DataFrame) -> DataFrame:
    """``indicator_fact`` plus ``resume``, set on each symbol's last row: where its series stands after it."""
    series = with_returns(dedup_bars(raw))
    return _with_all_indicators(series, recurrence.resumable_columns, RESUME).select(schemas.RESUMABLE_FACT.fieldNames())


def extended_fact(bars: DataFrame, states: DataFrame) -> DataFrame:
    """The rows that ``resumable_fact`` gives for new bars, from each symbol's state instead of its history.

    ``bars``: one per symbol and date, all later than the symbol's rows so far.
    ``states``: (symbol, resume), one per symbol.  The last rows in the state go
    through the same windows as new ones, so that the results are equal to the last bit.
    """
    touched = states.join(bars.select("symbol").distinct(), "symbol", "left_semi")
    tails = touched.select(
        "symbol", F.lit(True).alias("known"), (F.col("resume.rows") - F.size("resume.tail")).alias("before"), F.inline("resume.tail")
    )
    rows = with_returns(bars.unionByName(tails, allowMissingColumns=True))
    before = F.coalesce(F.max("before").over(Window.partitionBy("symbol")), F.lit(0))
    series = rows.withColumn("ticker_row_num", F.col("ticker_row_num") + before).drop("before")
    schema = StructType([*_plus_doubles(series.schema, [*WINDOW_VALUES, *RECURSIVE_VALUES]), RESUME])
    own = touched.select(F.col("symbol").alias("of"), "resume").groupBy("of")
    return series.groupBy("symbol").cogroup(own).applyInArrow(recurrence.continued_columns, schema).select(
        schemas.RESUMABLE_FACT.fieldNames()
    )


def fact_join(returns: DataFrame, window_layer: DataFrame, recursive: DataFrame) -> DataFrame:
    """Left-join returns to the window and recursive indicator relations on the key.

    A key missing on a right side (a stale recursive table, say) gives NULLs;
    keys only on a right side are dropped.
    """
    w = window_layer.select("symbol", "trading_date", "sma_20", "sma_50", "volatility_20d")
    r = recursive.select(schemas.RECURSIVE_COLUMNS)
    return (
        returns.join(w, schemas.KEY, "left")
        .join(r, schemas.KEY, "left")
        .select(schemas.FACT_COLUMNS)
    )


def latest_indicators(fact: DataFrame) -> DataFrame:
    """The newest fact row of each symbol (dates are unique per symbol)."""
    cols = ["close", "daily_return", "sma_20", "sma_50", "volatility_20d", "ema_20", "ema_50", "rsi_14"]
    latest = F.max_by(F.struct(*cols), "trading_date").alias("latest")
    return fact.groupBy("symbol").agg(F.max("trading_date").alias("trading_date"), latest).select(
        "symbol", "trading_date", *[F.col(f"latest.{c}").alias(c) for c in cols]
    )


def ordered_series(returns: DataFrame) -> DataFrame:
    """The recursive step's input, globally sorted by symbol then date."""
    return returns.select("symbol", "trading_date", "ticker_row_num", "close", "daily_return").orderBy(
        "symbol", "trading_date"
    )


def cap_bars_per_symbol(bars: DataFrame, cap: int = 5000) -> DataFrame:
    """At most ``cap`` newest bars per symbol (one bar per date assumed)."""
    if cap < 1:
        raise ValueError("cap must be a positive integer")
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trading_date").desc())
    return bars.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= cap).drop("_rank")


# Reference SQL (DuckDB) over the ``ohlcv_raw`` view.  The shared CTEs in
# series.sql compute staged bars, returns, windows, both recurrences and the
# fact; each query selects from them.
def _series(select: str) -> str:
    from barwright.operators import reference_sql

    return reference_sql("series") + select


_FACT = ", ".join(schemas.FACT_COLUMNS)
INDICATOR_FACT_SQL = _series(f"SELECT {_FACT} FROM fact")
TICKER_ROW_NUM_SQL = _series("SELECT symbol, trading_date, ticker_row_num FROM fact")
DAILY_RETURN_SQL = _series("SELECT symbol, trading_date, daily_return FROM fact")
LOG_RETURN_SQL = _series("SELECT symbol, trading_date, log_return FROM fact")
RETURNS_LAYER_SQL = _series(
    "SELECT ohlcv_id, symbol, trading_date, open, high, low, close, volume, sector, "
    "daily_return, log_return, ticker_row_num FROM fact"
)
SMA_20_SQL = _series("SELECT symbol, trading_date, sma_20 FROM fact")
SMA_50_SQL = _series("SELECT symbol, trading_date, sma_50 FROM fact")
VOLATILITY_20D_SQL = _series("SELECT symbol, trading_date, volatility_20d FROM fact")
SMA_VOLATILITY_LAYER_SQL = _series(
    "SELECT symbol, trading_date, ticker_row_num, sma_20, sma_50, volatility_20d FROM fact"
)
EMA_20_SQL = _series("SELECT symbol, trading_date, ema_20 FROM fact")
EMA_50_SQL = _series("SELECT symbol, trading_date, ema_50 FROM fact")
RSI_14_SQL = _series("SELECT symbol, trading_date, rsi_14 FROM fact")
RECURSIVE_INDICATORS_SQL = _series("SELECT symbol, trading_date, ema_20, ema_50, rsi_14 FROM fact")
WILDER_GAIN_LOSS_SQL = _series("SELECT symbol, trading_date, gain, loss, avg_gain, avg_loss FROM fact")
WARMUP_MASK_SQL = _series(
    "SELECT symbol, trading_date, ticker_row_num, ticker_row_num >= 14 AS show_14, "
    "ticker_row_num >= 20 AS show_20, ticker_row_num >= 50 AS show_50 FROM fact"
)
ORDERED_SERIES_SQL = _series(
    "SELECT symbol, trading_date, ticker_row_num, close, daily_return FROM fact ORDER BY symbol, trading_date"
)
CAP_BARS_PER_SYMBOL_SQL = _series(
    "SELECT symbol, trading_date, open, high, low, close, volume, sector FROM ("
    " SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS k FROM fact)"
    " WHERE k <= 100"
)
LATEST_INDICATORS_SQL = _series(
    "SELECT symbol, trading_date, close, daily_return, sma_20, sma_50, volatility_20d, ema_20, ema_50, rsi_14"
    " FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS k FROM fact)"
    " WHERE k = 1"
)
INDICATOR_OVERWRITE_SQL = _series("SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols FROM fact")
