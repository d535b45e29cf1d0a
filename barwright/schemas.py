"""Declared schemas of every relation the package reads or writes.

Nothing is ever inferred: readers pass these schemas explicitly so that a
dirty file cannot silently change a column's type.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ["symbol", "trading_date"]

PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


UNIVERSE = _fields(("symbol", StringType()), ("sector", StringType()))

RAW = _fields(
    ("symbol", StringType()),
    ("trading_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("sector", StringType()),
)
RAW_COLUMNS = RAW.fieldNames()

STAGED = _fields(("ohlcv_id", StringType()), *[(f.name, f.dataType) for f in RAW.fields])

LANDED_LINES = _fields(
    ("object_path", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
    ("written_at", TimestampType()),
)

VENDOR_RESPONSES = _fields(
    ("response_id", LongType()),
    ("run_id", LongType()),
    ("symbol", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("attempt", IntegerType()),
    ("requested_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

INGEST_RUNS = _fields(
    ("run_id", LongType()),
    ("mode", StringType()),
    ("as_of", DateType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("state", StringType()),
    ("triggered_by", StringType()),
)

RECURSIVE = _fields(
    ("symbol", StringType()),
    ("trading_date", DateType()),
    ("ema_20", DoubleType()),
    ("ema_50", DoubleType()),
    ("rsi_14", DoubleType()),
)
RECURSIVE_COLUMNS = RECURSIVE.fieldNames()

FACT = _fields(
    ("symbol", StringType()),
    ("trading_date", DateType()),
    ("sector", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("daily_return", DoubleType()),
    ("log_return", DoubleType()),
    ("sma_20", DoubleType()),
    ("sma_50", DoubleType()),
    ("volatility_20d", DoubleType()),
    ("ema_20", DoubleType()),
    ("ema_50", DoubleType()),
    ("rsi_14", DoubleType()),
)
FACT_COLUMNS = FACT.fieldNames()

# Where a symbol's series stands after a row: enough to go on with all indicators from the next row.
RESUME = _fields(
    ("rows", LongType()),
    ("tail", ArrayType(_fields(("trading_date", DateType()), ("close", DoubleType())))),
    ("ema_20", DoubleType()),
    ("ema_50", DoubleType()),
    ("avg_gain", DoubleType()),
    ("avg_loss", DoubleType()),
    ("close_nulls", LongType()),
    ("return_nulls", LongType()),
)
# The fact as stored: ``resume`` is set on each symbol's last row of a publication.
RESUMABLE_FACT = StructType([*FACT.fields, StructField("resume", RESUME)])

QUALITY_REPORT = _fields(
    ("relation", StringType()),
    ("test", StringType()),
    ("columns", StringType()),
    ("failures", LongType()),
    ("passed", BooleanType()),
)

# Bars carrying their vendor provenance (response and 1-based entry position).
SOURCED_BARS = _fields(
    ("response_id", LongType()),
    ("entry_no", IntegerType()),
    ("symbol", StringType()),
    ("trading_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("sector", StringType()),
)
