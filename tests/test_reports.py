import datetime as dt
import math

from barwright import schemas
from barwright.operators import indicators, reports
from helpers import day, raw_rows, series_rows

D = dt.date
FACT = "symbol string, trading_date date, sector string, close double, daily_return double, sma_20 double, sma_50 double"


def bars(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def test_gaps_count_weekdays_between(spark):
    days = [D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 10), D(2024, 1, 13), D(2024, 1, 17), D(2024, 2, 1)]
    found = reports.gap_report(bars(spark, [("A", d, None, None, None, None, None, "x") for d in days])).collect()
    assert sorted(map(tuple, found)) == [
        ("A", D(2024, 1, 10), D(2024, 1, 13), 2), ("A", D(2024, 1, 13), D(2024, 1, 17), 2), ("A", D(2024, 1, 17), D(2024, 2, 1), 10),
    ]


def test_months_take_known_values(spark):
    rows = [
        ("A", D(2024, 1, 2), None, 9.0, 1.0, 5.0, 10, "x"), ("A", D(2024, 1, 3), 2.0, 7.0, math.nan, 6.0, None, "x"),
        ("A", D(2024, 1, 31), 3.0, None, 4.0, None, 5, "x"), ("A", D(2024, 3, 1), None, None, None, None, None, "x"),
    ]
    assert sorted(map(tuple, reports.monthly_bars(bars(spark, rows)).collect())) == [
        ("A", D(2024, 1, 1), 2.0, 9.0, 1.0, 6.0, 15, 3), ("A", D(2024, 3, 1), None, None, None, None, None, 1),
    ]


def test_implausible_bars_ignore_missing_values(spark):
    rows = [
        ("ok", D(2024, 1, 2), 2.0, 3.0, 1.0, 2.0, 0, "x"), ("gap", D(2024, 1, 2), 2.0, math.nan, None, 2.0, None, "x"),
        ("flip", D(2024, 1, 2), 2.0, 1.0, 3.0, 2.0, 1, "x"), ("low", D(2024, 1, 2), 1.0, None, 2.0, 2.0, -1, "x"),
        ("zero", D(2024, 1, 2), None, None, None, 0.0, 1, "x"),
    ]
    found = {r[0]: tuple(r[2:]) for r in reports.implausible_bars(bars(spark, rows)).collect()}
    assert found == {
        "flip": (True, True, False, False), "low": (False, True, False, True), "zero": (False, False, True, False),
    }


def test_sector_means_and_beta(spark):
    returns = {"ZZBM": [None, 0.1, 0.2, 0.3], "A": [0.5, 0.2, 0.4, 0.6], "B": [0.1, None, None, 0.1], "C": [0.3, 0.3, 0.3, 0.3]}
    rows = [(s, D(2024, 1, i + 1), "x", 1.0, r, None, None) for s, x in returns.items() for i, r in enumerate(x)]
    fact = spark.createDataFrame(rows, FACT)
    means = {r.trading_date.day: (round(r.mean_return, 9), r.symbols) for r in reports.sector_returns(fact).collect()}
    assert means == {1: (0.3, 3), 2: (0.2, 3), 3: (0.3, 3), 4: (0.325, 4)}
    found = {r.symbol: (r.days, r.beta and round(r.beta, 9), r.correlation and round(r.correlation, 9)) for r in reports.benchmark_beta(fact).collect()}
    assert found == {"ZZBM": (3, 1.0, 1.0), "A": (3, 2.0, 1.0), "B": (1, None, None), "C": (3, 0.0, None)}


def test_crossovers_skip_days_without_a_side(spark):
    sides = [None, 1, 0, 1, 0, None, -1, -1, 1]
    rows = [("A", D(2024, 1, i + 1), "x", 9.0, None, None if s is None else 5.0 + s, 5.0) for i, s in enumerate(sides)]
    found = reports.trend_crossovers(spark.createDataFrame(rows, FACT)).collect()
    assert [(r.trading_date.day, r.direction) for r in found] == [(7, "down"), (9, "up")]


def test_drift_names_the_bar_that_moved_a_day(spark):
    old = series_rows("A", [10.0, 11.0, 12.0, 13.0]) + series_rows("B", [5.0, 6.0])
    # A's third bar comes late with a smaller open, so it replaces the stored one; B's is an exact copy.
    late = [("A", day(2), 1.0, 12.5, 12.5, 12.5, 100, "tech"), ("A", day(9), 9.0, 9.0, 9.0, 9.0, 1, "tech"), series_rows("B", [5.0])[0]]
    before, after = (indicators.indicator_fact(raw_rows(spark, rows)) for rows in (old, old + late))
    found = {(r.symbol, r.trading_date): (r.changed, r.moved_by) for r in reports.fact_drift(before, after).collect()}
    # So short a series has no averages yet: only the two returns change.
    assert found == {("A", day(2)): (2, day(2)), ("A", day(3)): (2, day(2))}


def test_landing_and_raw_table_are_reconciled(spark):
    line = '{"symbol": "A", "trading_date": "%s", "close": 1.5, "sector": "x"}'
    objects = {1: line % day(1), 2: line % day(2), 3: line % day(3), 4: "{", 6: " "}
    lines = spark.createDataFrame(
        [(f"ticker=A/dt={day(i)}.json", 1, text, None) for i, text in objects.items()], schemas.LANDED_LINES
    )
    close = {0: 1.0, 1: 1.5, 2: 9.0, 4: None}
    raw = raw_rows(spark, [("A", day(i), None, None, None, c, None, "x") for i, c in close.items()] * 2 + [("B", day(3), *[None] * 5, "x")])
    found = {(r[0], r[1]): tuple(r[2:]) for r in reports.landing_reconcile(lines, raw).collect()}
    assert found == {
        ("A", day(2)): ("differs", True, 2), ("A", day(3)): ("not_loaded", True, 0),
        ("A", day(4)): ("differs", False, 2), ("B", day(3)): ("not_landed", None, 1),
    }
    assert reports.landing_reconcile(lines.limit(0), raw).count() == 0
