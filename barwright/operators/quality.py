"""Data tests and table profiles.

Each check is a single aggregate pass (or a grouped count) so it scales with
the table: NULL counts for many columns come from one ``agg``, and duplicate
checks are partial-aggregated on their key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright import schemas


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name``, its NULL count and ``passed``.  NaN is not NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("long").alias("nulls"), (F.col("nulls") == 0).alias("passed")
    )


def check_unique(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Values of ``column`` that occur more than once, with their ``copies``; NULLs skipped."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.col(column).alias(name or column), "copies")
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` with more than one row, equal rows or not."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


#: How a text that ends in a day of the month ends.
DAYS = [f"{day:02}" for day in range(1, 32)]


def _null_and_repeated(rows: DataFrame, nulls: list[str], *stem: str) -> DataFrame:
    """One row: NULLs in each column of ``nulls``, and ``repeated``, how many (``stem``, ``day``) occur more than once.

    ``day`` is 1 to 31, or 0.  Almost all are unique, so a group for each would keep
    every row in memory.  A group is a stem, with a counter for each of its days.
    """
    days = [f"day_{day}" for day in range(len(DAYS) + 1)]
    groups = rows.groupBy(*stem).agg(
        *[F.count_if(F.col("day") == i).alias(day) for i, day in enumerate(days)],
        *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in nulls],
    )
    repeated = sum((F.col(day) > 1).cast("long") for day in days)
    sums = {f"no_{c}": F.col(f"no_{c}") for c in nulls} | {"repeated": repeated}
    return groups.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])


def quality_report(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """The seven data tests on staged bars and the fact, one row per test.

    ``not_null`` failures count NULL rows; ``unique`` counts distinct non-null
    values seen more than once; ``unique_combination`` counts distinct
    combinations seen more than once.

    Each relation is read once.
    """
    # A key ends in the day of its date; any other text is a stem of its own.
    end = F.array_position(F.array(*map(F.lit, DAYS)), F.right("ohlcv_id", F.lit(2)))
    ids = staged.select("ohlcv_id", *schemas.KEY, end.alias("day")).withColumn(
        "stem", F.when(F.col("day") > 0, F.left("ohlcv_id", F.length("ohlcv_id") - 2)).otherwise(F.col("ohlcv_id"))
    )
    dates = fact.select(
        *schemas.KEY, F.trunc("trading_date", "month").alias("month"), F.coalesce(F.day("trading_date"), F.lit(0)).alias("day")
    )
    of_staged = _null_and_repeated(ids, ["ohlcv_id", *schemas.KEY], "stem")
    of_fact = _null_and_repeated(dates, schemas.KEY, "symbol", "month")
    tests = {
        ("staged_bars", "not_null", "ohlcv_id"): "staged.no_ohlcv_id",
        ("staged_bars", "unique", "ohlcv_id"): "staged.repeated",
        ("staged_bars", "not_null", "symbol"): "staged.no_symbol",
        ("staged_bars", "not_null", "trading_date"): "staged.no_trading_date",
        ("fact", "not_null", "symbol"): "fact.no_symbol",
        ("fact", "not_null", "trading_date"): "fact.no_trading_date",
        ("fact", "unique_combination", "symbol,trading_date"): "fact.repeated",
    }
    report = F.inline(F.array(*[
        F.struct(*[F.lit(x).alias(c) for c, x in zip(("relation", "test", "columns"), test)], F.col(count).alias("failures"))
        for test, count in tests.items()
    ]))
    return of_staged.alias("staged").crossJoin(of_fact.alias("fact")).select(report).withColumn("passed", F.col("failures") == 0)


def table_stats(raw: DataFrame) -> DataFrame:
    """Row count (repeats included) and exact distinct symbols."""
    return raw.agg(F.count("*").alias("rows"), F.count_distinct("symbol").alias("symbols"))


def approx_table_stats(raw: DataFrame) -> DataFrame:
    """Row count with sketched numbers of distinct symbols and dates, in one pass.

    A theta sketch is exact up to thousands of values and then off by about a percent.
    """
    def distinct(column: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, 14))

    return raw.agg(
        F.count("*").alias("rows"),
        distinct(F.col("symbol")).alias("symbols_approx"),
        distinct(F.unix_date("trading_date")).alias("dates_approx"),
    )


def history_coverage(staged: DataFrame) -> DataFrame:
    """Per symbol: staged bars and first and last trading dates."""
    return staged.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
    )


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Repeated keys, exact repeats and NULLs per value column, in one row.

    Whole rows are first counted per distinct row (NULL equals NULL in a
    grouping), which collapses exact reloads map-side; a second grouping per
    key then counts repeated keys.
    """
    cols = schemas.RAW_COLUMNS
    per_row = raw.groupBy(*cols).agg(F.count("*").alias("c"))
    per_key = per_row.groupBy("symbol", "trading_date").agg(
        F.sum("c").alias("rows"),
        F.count("*").alias("distinct_rows"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("c")).otherwise(0)).alias(f"null_{c}") for c in schemas.VALUE_COLUMNS],
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").alias("keys"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias("exact_repeats"),
        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("long").alias(f"null_{c}") for c in schemas.VALUE_COLUMNS],
    )


# Reference SQL (DuckDB) over the ``ohlcv_raw`` view.
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls, count_if({c} IS NULL) = 0 AS passed FROM ohlcv_raw"
    for c in schemas.RAW_COLUMNS
)

CHECK_UNIQUE_SQL = """
SELECT symbol || '-' || strftime(trading_date, '%Y-%m-%d') AS ohlcv_id, count(*) AS copies
FROM ohlcv_raw
WHERE symbol IS NOT NULL AND trading_date IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT symbol, trading_date, count(*) AS copies FROM ohlcv_raw GROUP BY 1, 2 HAVING count(*) > 1
"""

TABLE_STATS_SQL = "SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols FROM ohlcv_raw"

APPROX_TABLE_STATS_SQL = (
    "SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols_approx, "
    "count(DISTINCT trading_date) AS dates_approx FROM ohlcv_raw"
)

HISTORY_COVERAGE_SQL = """
SELECT symbol, count(DISTINCT trading_date) AS bars, min(trading_date) AS first_date, max(trading_date) AS last_date
FROM ohlcv_raw GROUP BY symbol
"""

RAW_QUALITY_PROFILE_SQL = """
WITH per_key AS (SELECT symbol, trading_date, count(*) AS c FROM ohlcv_raw GROUP BY 1, 2),
distinct_rows AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM ohlcv_raw))
SELECT (SELECT count(*) FROM ohlcv_raw) AS rows,
       (SELECT count(*) FROM per_key) AS keys,
       (SELECT count(*) FROM per_key WHERE c > 1) AS repeated_keys,
       (SELECT count(*) FROM ohlcv_raw) - (SELECT d FROM distinct_rows) AS exact_repeats,
       (SELECT count(*) FROM ohlcv_raw WHERE open IS NULL) AS null_open,
       (SELECT count(*) FROM ohlcv_raw WHERE high IS NULL) AS null_high,
       (SELECT count(*) FROM ohlcv_raw WHERE low IS NULL) AS null_low,
       (SELECT count(*) FROM ohlcv_raw WHERE close IS NULL) AS null_close,
       (SELECT count(*) FROM ohlcv_raw WHERE volume IS NULL) AS null_volume
"""


def quality_report_sql() -> str:
    """The seven-test report as DuckDB SQL."""
    from barwright.operators.indicators import _series

    return _series(""", staged_keys AS (SELECT ohlcv_id, symbol, trading_date FROM fact),
report AS (
    SELECT 1 AS k, 'staged_bars' AS relation, 'not_null' AS test, 'ohlcv_id' AS columns,
           count_if(ohlcv_id IS NULL) AS failures FROM staged_keys
    UNION ALL SELECT 2, 'staged_bars', 'unique', 'ohlcv_id',
           (SELECT count(*) FROM (SELECT ohlcv_id FROM staged_keys WHERE ohlcv_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 3, 'staged_bars', 'not_null', 'symbol', count_if(symbol IS NULL) FROM staged_keys
    UNION ALL SELECT 4, 'staged_bars', 'not_null', 'trading_date', count_if(trading_date IS NULL) FROM staged_keys
    UNION ALL SELECT 5, 'fact', 'not_null', 'symbol', count_if(symbol IS NULL) FROM fact
    UNION ALL SELECT 6, 'fact', 'not_null', 'trading_date', count_if(trading_date IS NULL) FROM fact
    UNION ALL SELECT 7, 'fact', 'unique_combination', 'symbol,trading_date',
           (SELECT count(*) FROM (SELECT symbol, trading_date FROM fact GROUP BY 1, 2 HAVING count(*) > 1))
)
SELECT relation, test, columns, failures, failures = 0 AS passed FROM report ORDER BY k
""")
