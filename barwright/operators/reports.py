"""Reports on staged bars and on the indicator fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators import loads, reference_sql
from barwright.sources import landing

INDICATORS = ["daily_return", "log_return", "sma_20", "sma_50", "volatility_20d", "ema_20", "ema_50", "rsi_14"]


def _series() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trading_date")


def _weekdays_before(day: Column) -> Column:
    """The Mondays to Fridays from Monday, 1969-12-29, to the day before ``day``."""
    days = F.unix_date(day) + 3
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def gap_report(staged: DataFrame, longer_than: int = 1) -> DataFrame:
    """Consecutive bars of a symbol with more than ``longer_than`` weekdays strictly between them."""
    last = F.lag("trading_date").over(_series())
    rows = staged.select("symbol", last.alias("last_date"), F.col("trading_date").alias("next_date"))
    between = _weekdays_before(F.col("next_date")) - _weekdays_before(F.date_add("last_date", 1))
    return rows.withColumn("weekdays", between.cast("long")).where(F.col("weekdays") > longer_than)


def monthly_bars(staged: DataFrame) -> DataFrame:
    """One bar per symbol and calendar month; NaN counts as NULL."""
    price = {c: F.when(~F.isnan(c), F.col(c)) for c in schemas.PRICE_COLUMNS}

    def at(pick, name: str) -> Column:
        return pick(price[name], F.when(price[name].isNotNull(), F.col("trading_date"))).alias(name)

    return staged.groupBy("symbol", F.trunc("trading_date", "month").alias("month")).agg(
        at(F.min_by, "open"), F.max(price["high"]).alias("high"), F.min(price["low"]).alias("low"),
        at(F.max_by, "close"), F.sum("volume").alias("volume"), F.count("*").alias("bars"),
    )


def implausible_bars(staged: DataFrame) -> DataFrame:
    """Bars whose prices or volume cannot be true.  A missing value is never a fault."""
    prices = {c: F.when(~F.isnan(c), F.col(c)) for c in schemas.PRICE_COLUMNS}
    high, low = prices["high"], prices["low"]

    def any_of(*faults: Column) -> Column:
        return F.greatest(*[F.coalesce(fault, F.lit(False)) for fault in faults], F.lit(False))

    flags = {
        "high_below_low": any_of(high < low),
        "outside_range": any_of(*[x for c in ("open", "close") for x in (prices[c] > high, prices[c] < low)]),
        "not_positive": any_of(*[p <= 0 for p in prices.values()]),
        "negative_volume": any_of(F.col("volume") < 0),
    }
    return staged.select(*schemas.KEY, *[f.alias(name) for name, f in flags.items()]).where(
        " or ".join(flags)
    )


def sector_returns(fact: DataFrame) -> DataFrame:
    """Mean daily return of each sector on each date, over the symbols that have one."""
    return fact.groupBy("sector", "trading_date").agg(
        F.avg("daily_return").alias("mean_return"), F.count("daily_return").alias("symbols")
    )


def benchmark_beta(fact: DataFrame, benchmark: str = "ZZBM") -> DataFrame:
    """Beta and correlation of each symbol's daily returns against the benchmark's, paired by date."""
    index = fact.where((F.col("symbol") == benchmark) & F.col("daily_return").isNotNull()).select(
        "trading_date", F.col("daily_return").alias("index_return")
    )
    pairs = fact.select("symbol", "trading_date", "daily_return").join(index, "trading_date", "left")
    both = F.col("daily_return").isNotNull() & F.col("index_return").isNotNull()
    own, of_index = F.when(both, F.col("daily_return")), F.when(both, F.col("index_return"))
    moved, index_moved = F.min(own) < F.max(own), F.min(of_index) < F.max(of_index)
    return pairs.groupBy("symbol").agg(
        F.count(own).alias("days"),
        F.when(index_moved, F.covar_samp(own, of_index) / F.nullif(F.var_samp(of_index), F.lit(0.0))).alias("beta"),
        F.when(
            index_moved & moved,
            F.covar_samp(own, of_index) / F.nullif(F.stddev_samp(own) * F.stddev_samp(of_index), F.lit(0.0)),
        ).alias("correlation"),
    )


def trend_crossovers(fact: DataFrame, apart: float = 0.000001) -> DataFrame:
    """Days on which a symbol's 20-bar average comes to lie on the other side of its 50-bar average."""
    difference = F.col("sma_20") - F.col("sma_50")
    side = F.when(difference > apart, "up").when(difference < -apart, "down")
    sided = fact.withColumn("direction", side).where(F.col("direction").isNotNull())
    return (
        sided.withColumn("before", F.lag("direction").over(_series()))
        .where(F.col("before") != F.col("direction"))
        .select(*schemas.KEY, "direction", "close", "sma_20", "sma_50")
    )


def trend_backtest(fact: DataFrame, apart: float = 0.000001) -> DataFrame:
    """What holding, in equal parts, every symbol whose 20-bar average lay above its 50-bar average would have earned.

    The averages are those of the symbol's previous bar, so no day's own prices decide
    what is held on it.  There are no costs.
    """
    rising = F.lag(F.col("sma_20") - F.col("sma_50") > apart).over(_series())
    earned = F.when(F.col("rising") & ~F.isnan("daily_return"), F.col("daily_return"))
    daily = fact.withColumn("rising", rising).groupBy("trading_date").agg(
        F.count(earned).alias("held"), F.coalesce(F.avg(earned), F.lit(0.0)).alias("portfolio_return")
    )
    # One row a calendar date is ordered as a whole.
    until = Window.orderBy("trading_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = daily.withColumn("value", F.product(F.col("portfolio_return") + 1).over(until))
    return valued.withColumn("drawdown", 1 - F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(until)))


def indicator_power(fact: DataFrame) -> DataFrame:
    """Rank correlation, on each date, between every indicator and the symbols' next returns.

    Averages count by how far the close stands above them.  NaN counts as NULL; values
    that agree to 9 places share the mean of their ranks.
    """
    signals = {c: F.col(c) for c in ("daily_return", "volatility_20d", "rsi_14")}
    signals |= {c: F.try_divide("close", c) for c in ("sma_20", "sma_50", "ema_20", "ema_50")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("indicator"), x.alias("signal")) for name, x in signals.items()]))
    rows = fact.withColumn("outcome", F.lead("daily_return").over(_series())).select("trading_date", "outcome", each.alias("of"))
    rounded = {c: F.when(~F.isnan(x), F.round(x, 9)) for c, x in (("signal", F.col("of.signal")), ("outcome", F.col("outcome")))}
    rows = rows.select("of.indicator", "trading_date", *[x.alias(c) for c, x in rounded.items()])
    rows = rows.withColumn("both", F.col("signal").isNotNull() & F.col("outcome").isNotNull())

    def place(name: str) -> Column:
        order = Window.partitionBy("indicator", "trading_date", "both").orderBy(name)
        equal = F.count("*").over(order.rangeBetween(Window.currentRow, Window.currentRow))
        return F.when(F.col("both"), F.rank().over(order) + (equal - 1) / 2)

    a, b = F.col("signal_place"), F.col("outcome_place")
    vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return rows.withColumns({"signal_place": place("signal"), "outcome_place": place("outcome")}).groupBy("indicator", "trading_date").agg(
        F.count_if("both").alias("symbols"), F.when(vary, F.round(F.corr(a, b), 9)).alias("rank_correlation")
    )


def drawdown_report(staged: DataFrame) -> DataFrame:
    """Each symbol's deepest fall from an earlier peak, and when it recovered.

    Bars without a positive close are left out.  A symbol that never fell has no dates.
    """
    until = _series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.partitionBy("symbol").orderBy(F.desc("trading_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = staged.where((F.col("close") > 0) & ~F.isnan("close")).withColumn("peak", F.max("close").over(until))
    at_peak = F.when(F.col("close") == F.col("peak"), F.col("trading_date"))
    rows = rows.withColumn("peak_date", F.max(at_peak).over(until)).withColumn("recovered_date", F.min(at_peak).over(since))
    depth = (1 - F.col("close") / F.col("peak")).alias("drawdown")
    deepest = F.max(F.struct(depth, (-F.unix_date("trading_date")).alias("earlier"), "peak_date", F.col("trading_date").alias("trough_date"), "recovered_date"))
    found = rows.groupBy("symbol").agg(deepest.alias("found")).select("symbol", "found.*")
    fell = F.col("drawdown") > 0
    return found.select("symbol", "drawdown", *[F.when(fell, F.col(c)).alias(c) for c in ("peak_date", "trough_date", "recovered_date")])


def fact_drift(before: DataFrame, after: DataFrame, apart: float = 0.000001) -> DataFrame:
    """Days on which an indicator differs between two publications of the fact.

    ``changed`` counts the indicators that do.  ``moved_by`` is the newest date, up to
    the day itself, that only ``after`` has or that has another close there.
    """
    old = before.select(*schemas.KEY, F.struct("close", *INDICATORS).alias("old"))
    rows = after.join(old, schemas.KEY, "left")
    moved = F.col("old").isNull() | ~F.col("close").eqNullSafe(F.col("old.close"))
    until = _series().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def differs(name: str) -> Column:
        a, b = F.col(name), F.col(f"old.{name}")
        far = (a != b) & (F.abs(a - b) > apart * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)))
        return F.coalesce(far, a.isNull() != b.isNull()).cast("long")

    return (
        rows.withColumn("moved_by", F.max(F.when(moved, F.col("trading_date"))).over(until))
        .where(F.col("old").isNotNull())
        .select(*schemas.KEY, sum(map(differs, INDICATORS), F.lit(0)).cast("long").alias("changed"), "moved_by")
        .where(F.col("changed") > 0)
    )


def landing_reconcile(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Symbol-days on which the daily landing objects and the raw table don't agree.

    An object's key is its path's.  Raw rows count between the first and the last date
    of the objects.  Both sides are counted by key and values first, so that a key with
    many repeats is reduced before it moves, and no row is paired with another.
    """
    read = landing.landing_read(lines).where((F.col("kind") == "daily") & F.col("path_date").isNotNull())
    first, last = loads.date_span(read.select(F.col("path_date").alias("trading_date")))
    values = schemas.VALUE_COLUMNS
    landed = read.select(
        F.col("path_symbol").alias("symbol"), F.col("path_date").alias("trading_date"), *values,
        F.lit(1).alias("line"), F.col("valid").cast("int").alias("valid"),
        (~F.col("valid") | landing.missing_required(read)).cast("int").alias("offending"), F.lit(0).alias("raw"),
    )
    stored = raw.where(F.col("trading_date").between(F.lit(first), F.lit(last))).select(
        *schemas.KEY, *values, *[F.lit(0).alias(c) for c in ("line", "valid", "offending")], F.lit(1).alias("raw")
    )
    counted = landed.unionByName(stored).groupBy(*schemas.KEY, *values).agg(
        *[F.sum(c).alias(c) for c in ("line", "valid", "offending", "raw")]
    )
    keys = counted.groupBy(*schemas.KEY).agg(
        F.sum("line").alias("lines"), F.sum("offending").alias("offending"), F.sum("raw").alias("raw_rows"),
        F.max((F.col("valid") > 0) & (F.col("raw") > 0)).alias("agree"),
    )
    state = F.when(F.col("raw_rows") == 0, "not_loaded").when(F.col("lines") == 0, "not_landed").otherwise("differs")
    return keys.where(~F.col("agree")).select(
        *schemas.KEY, state.alias("state"),
        F.when(F.col("lines") > 0, F.col("offending") == 0).alias("loadable"), "raw_rows",
    )


# Reference SQL (DuckDB) over the ``landed_lines`` and ``ohlcv_raw`` views.
LANDING_RECONCILE_SQL = landing.LANDING_READ_CTES + """
, lines AS (SELECT *, NOT valid OR symbol IS NULL OR trading_date IS NULL OR sector IS NULL AS offending
            FROM landing_read WHERE kind = 'daily' AND path_date IS NOT NULL),
objects AS (SELECT path_symbol AS symbol, path_date AS trading_date, NOT bool_or(offending) AS loadable FROM lines GROUP BY 1, 2),
stored AS (SELECT symbol, trading_date, count(*) AS raw_rows FROM ohlcv_raw
           WHERE trading_date BETWEEN (SELECT min(trading_date) FROM objects) AND (SELECT max(trading_date) FROM objects)
           GROUP BY 1, 2),
equal AS (SELECT DISTINCT r.symbol, r.trading_date FROM ohlcv_raw r JOIN lines l
          ON l.path_symbol = r.symbol AND l.path_date = r.trading_date AND l.valid
          AND l.open IS NOT DISTINCT FROM r.open AND l.high IS NOT DISTINCT FROM r.high AND l.low IS NOT DISTINCT FROM r.low
          AND l.close IS NOT DISTINCT FROM r.close AND l.volume IS NOT DISTINCT FROM r.volume)
SELECT symbol, trading_date,
       CASE WHEN raw_rows IS NULL THEN 'not_loaded' WHEN loadable IS NULL THEN 'not_landed' ELSE 'differs' END AS state,
       loadable, coalesce(raw_rows, 0) AS raw_rows
FROM objects FULL JOIN stored USING (symbol, trading_date) ANTI JOIN equal USING (symbol, trading_date)
"""

# Over the ``ohlcv_raw`` view.
TREND_BACKTEST_SQL = reference_sql("series") + """
, sided AS (SELECT trading_date, daily_return, lag(sma_20 - sma_50 > 0.000001) OVER (PARTITION BY symbol ORDER BY trading_date) AS rising FROM fact),
daily AS (SELECT trading_date, count(daily_return) FILTER (rising AND NOT isnan(daily_return)) AS held,
                 coalesce(avg(daily_return) FILTER (rising AND NOT isnan(daily_return)), 0) AS portfolio_return
          FROM sided GROUP BY 1),
valued AS (SELECT *, product(1 + portfolio_return) OVER (ORDER BY trading_date) AS value FROM daily)
SELECT *, 1 - value / greatest(1, max(value) OVER (ORDER BY trading_date)) AS drawdown FROM valued
"""

DRAWDOWN_REPORT_SQL = reference_sql("series") + """
, bars AS (SELECT symbol, trading_date, close, max(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS peak
           FROM staged WHERE close > 0 AND NOT isnan(close)),
troughs AS (SELECT symbol, trading_date AS trough, peak, 1 - close / peak AS depth FROM bars
            QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - close / peak DESC, trading_date) = 1)
SELECT symbol, depth AS drawdown,
       CASE WHEN depth > 0 THEN max(trading_date) FILTER (trading_date < trough AND close = t.peak) END AS peak_date,
       CASE WHEN depth > 0 THEN trough END AS trough_date,
       CASE WHEN depth > 0 THEN min(trading_date) FILTER (trading_date > trough AND close >= t.peak) END AS recovered_date
FROM troughs t JOIN bars b USING (symbol) GROUP BY symbol, depth, trough
"""

_SIGNALS = {c: c for c in ("daily_return", "volatility_20d", "rsi_14")} | {
    c: f"close / nullif({c}, 0)" for c in ("sma_20", "sma_50", "ema_20", "ema_50")
}
INDICATOR_POWER_SQL = reference_sql("series") + f"""
, following AS (SELECT *, lead(daily_return) OVER (PARTITION BY symbol ORDER BY trading_date) AS next_return FROM fact),
signals AS ({" UNION ALL ".join(f"SELECT '{n}' AS indicator, trading_date, {x} AS signal, next_return FROM following" for n, x in _SIGNALS.items())}),
rounded AS (SELECT indicator, trading_date, CASE WHEN NOT isnan(signal) THEN round(signal, 9) END AS a,
                   CASE WHEN NOT isnan(next_return) THEN round(next_return, 9) END AS b FROM signals),
pairs AS (SELECT * FROM rounded WHERE a IS NOT NULL AND b IS NOT NULL),
ranks AS (SELECT indicator, trading_date,
                 rank() OVER (PARTITION BY indicator, trading_date ORDER BY a) + (count(*) OVER (PARTITION BY indicator, trading_date, a) - 1) / 2 AS x,
                 rank() OVER (PARTITION BY indicator, trading_date ORDER BY b) + (count(*) OVER (PARTITION BY indicator, trading_date, b) - 1) / 2 AS y
          FROM pairs),
found AS (SELECT indicator, trading_date, count(*) AS symbols,
                 CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rank_correlation FROM ranks GROUP BY 1, 2)
SELECT indicator, trading_date, coalesce(symbols, 0) AS symbols, rank_correlation
FROM (SELECT DISTINCT indicator, trading_date FROM signals) LEFT JOIN found USING (indicator, trading_date)
"""
