"""Mending jobs and portfolio reports on small tables with results written by hand."""

import datetime as dt
import json

import pytest

from barwright import schemas
from barwright.operators import reports
from helpers import day, raw_rows, series_rows


def response(no, run, symbol, start, end, closes=None, status=200):
    """A made-up vendor response; ``closes`` by day, None for a failed request."""
    values = [{"datetime": str(day(d)), **dict.fromkeys(("open", "high", "low", "close"), str(c)), "volume": "7"} for d, c in (closes or {}).items()]
    body = json.dumps({"status": "ok", "values": values} if closes is not None else {"status": "error", "message": f"no {no}"})
    return no, run, symbol, day(start), day(end), 1, dt.datetime(2024, 3, 1) + dt.timedelta(hours=no), status, body


@pytest.fixture
def tables(spark, tmp_path):
    def write(raw, universe, responses):
        for name, rows, schema in (
            ("ohlcv_raw", raw, schemas.RAW), ("universe", universe, schemas.UNIVERSE), ("vendor_responses", responses, schemas.VENDOR_RESPONSES),
        ):
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_deepest_fall_and_its_recovery(spark):
    closes = {"A": [4.0, 5.0, 5.0, 2.5, 3.0, 2.5, 5.0, 6.0, 5.0], "B": [1.0, 2.0, None, 2.0, -1.0], "C": [2.0, 1.0], "D": [0.0, None]}
    found = reports.drawdown_report(raw_rows(spark, [r for s, c in closes.items() for r in series_rows(s, c)])).collect()
    assert sorted(map(tuple, found)) == [("A", 0.5, day(2), day(3), day(6)), ("B", 0.0, None, None, None), ("C", 0.5, day(0), day(1), None)]


def test_backtest_holds_what_rose_the_day_before(spark):
    rows = [("A", day(0), 9.0, 2.0, 1.0), ("A", day(1), 0.5, 0.0, 1.0), ("A", day(2), 9.0, 2.0, 1.0), ("A", day(3), -0.2, None, 1.0), ("B", day(3), 9.0, 2.0, 1.0)]
    fact = spark.createDataFrame(rows, "symbol string, trading_date date, daily_return double, sma_20 double, sma_50 double")
    found = [(r.held, r.portfolio_return, round(r.value, 9), round(r.drawdown, 9)) for r in reports.trend_backtest(fact).orderBy("trading_date").collect()]
    assert found == [(0, 0.0, 1.0, 0.0), (1, 0.5, 1.5, 0.0), (0, 0.0, 1.5, 0.0), (1, -0.2, 1.2, 0.2)]
