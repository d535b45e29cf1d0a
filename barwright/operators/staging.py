"""Staging: one bar per (symbol, trading_date) with its surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import schemas
from barwright.functions.keys import surrogate_key

# The order that picks the surviving row of a repeated key: the smallest by
# prices, then volume, then sector (by code point), NULLs first throughout.
DEDUP_ORDER = ["open", "high", "low", "close", "volume", "sector"]


def dedup_bars(raw: DataFrame) -> DataFrame:
    """Keep one whole raw row per key: the smallest by ``DEDUP_ORDER``.

    Written as ``min`` over a struct, which Spark orders field by field with
    NULLs first, so the choice is exact and never mixes rows.  Being an
    aggregate, it is reduced map-side before the shuffle: a symbol whose dates
    are reloaded many times (a third of the table, say) shrinks to one row per
    date on every mapper instead of landing whole on one reducer.
    """
    best = F.min(F.struct(*[F.col(c) for c in DEDUP_ORDER])).alias("best")
    return (
        raw.groupBy("symbol", "trading_date")
        .agg(best)
        .select("symbol", "trading_date", *[F.col(f"best.{c}").alias(c) for c in DEDUP_ORDER])
        .select(schemas.RAW_COLUMNS)
    )


def with_surrogate_key(bars: DataFrame) -> DataFrame:
    return bars.withColumn("ohlcv_id", surrogate_key())


def staged_bars(raw: DataFrame) -> DataFrame:
    """The staging relation: ``ohlcv_id`` then the eight columns of the kept row."""
    return with_surrogate_key(dedup_bars(raw)).select(schemas.STAGED.fieldNames())


# Reference SQL (DuckDB) over the ``ohlcv_raw`` view, used to test the operators above.
DEDUP_BARS_SQL = """
SELECT symbol, trading_date, open, high, low, close, volume, sector FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trading_date
        ORDER BY open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST,
                 close ASC NULLS FIRST, volume ASC NULLS FIRST, sector ASC NULLS FIRST) AS rn
    FROM ohlcv_raw)
WHERE rn = 1
"""

STAGED_BARS_SQL = f"""
SELECT symbol || '-' || strftime(trading_date, '%Y-%m-%d') AS ohlcv_id,
       symbol, trading_date, open, high, low, close, volume, sector
FROM ({DEDUP_BARS_SQL})
"""

SURROGATE_KEY_SQL = f"SELECT symbol, trading_date, ohlcv_id FROM ({STAGED_BARS_SQL})"
