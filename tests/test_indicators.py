import math

import numpy as np
import pytest

from barwright.functions import recurrence
from barwright.operators import indicators as ind
from helpers import by_key, day, raw_rows, series_rows

N = 60
SERIES = {
    "RAMP": [float(n) for n in range(1, N + 1)],
    "FLAT": [100.0] * N,
    "FALL": [100.0 - n for n in range(1, N + 1)],
    "ZIG": [100.0 if n % 2 else 110.0 for n in range(1, N + 1)],
}

# Expected cells, computed from the indicator definitions with exact fractions.
EXPECTED = [
    ("RAMP", 13, dict(daily_return=0.083333, log_return=0.080043, sma_20=None, sma_50=None, volatility_20d=None, ema_20=None, ema_50=None, rsi_14=None)),
    ("RAMP", 14, dict(daily_return=0.076923, log_return=0.074108, sma_20=None, rsi_14=100.0)),
    ("RAMP", 20, dict(daily_return=0.052632, log_return=0.051293, sma_20=10.5, sma_50=None, volatility_20d=0.227452, ema_20=11.918651, ema_50=None, rsi_14=100.0)),
    ("RAMP", 50, dict(daily_return=0.020408, log_return=0.020203, sma_20=40.5, sma_50=25.5, volatility_20d=0.003979, ema_20=40.570454, ema_50=28.950129, rsi_14=100.0)),
    ("FLAT", 50, dict(daily_return=0.0, log_return=0.0, sma_20=100.0, sma_50=100.0, volatility_20d=0.0, ema_20=100.0, ema_50=100.0, rsi_14=100.0)),
    ("FALL", 20, dict(daily_return=-0.012346, log_return=-0.012423, sma_20=89.5, sma_50=None, volatility_20d=0.000700, ema_20=88.081349, ema_50=None, rsi_14=0.0)),
    ("FALL", 50, dict(daily_return=-0.019608, log_return=-0.019803, sma_20=59.5, sma_50=74.5, volatility_20d=0.001649, ema_20=59.429546, ema_50=71.049871, rsi_14=0.0)),
    ("ZIG", 14, dict(daily_return=0.1, log_return=0.095310, rsi_14=73.534066)),
    ("ZIG", 20, dict(daily_return=0.1, log_return=0.095310, sma_20=105.0, volatility_20d=0.097934, ema_20=104.540675, rsi_14=66.685785)),
    ("ZIG", 50, dict(daily_return=0.1, log_return=0.095310, sma_20=105.0, sma_50=105.0, volatility_20d=0.097934, ema_20=105.214773, ema_50=104.409974, rsi_14=55.588779)),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [r for name, closes in SERIES.items() for r in series_rows(name, closes)]
    return by_key(ind.indicator_fact(raw_rows(spark, rows)))


@pytest.mark.parametrize("symbol,n,cells", EXPECTED)
def test_known_indicator_values(fact, symbol, n, cells):
    row = fact[(symbol, day(n - 1))]
    for column, want in cells.items():
        got = row[column]
        if want is None:
            assert got is None, (symbol, n, column, got)
        else:
            assert got is not None and abs(got - want) < 1e-6, (symbol, n, column, got, want)


def test_first_row_is_all_null(fact):
    for name in SERIES:
        row = fact[(name, day(0))]
        for c in ["daily_return", "log_return", "sma_20", "sma_50", "volatility_20d", "ema_20", "ema_50", "rsi_14"]:
            assert row[c] is None


def test_non_null_counts(fact):
    expected = {"daily_return": 59, "log_return": 59, "rsi_14": 47, "sma_20": 41, "volatility_20d": 41,
                "ema_20": 41, "sma_50": 11, "ema_50": 11}
    for name in ["RAMP", "ZIG"]:
        rows = [r for (s, _), r in fact.items() if s == name]
        for column, want in expected.items():
            assert sum(r[column] is not None for r in rows) == want, (name, column)


def test_smoothing_across_null_gaps():
    out = recurrence.smooth(np.array([np.nan, 10, np.nan, 20, 20]), 0.25)
    assert math.isnan(out[0])
    assert np.allclose(out[1:], [10, 10, 13.076923, 14.807692], atol=1e-6)


def test_ema_with_null_close_follows_gap_rule(spark):
    closes = [10.0, None, 20.0] + [20.0] * 20
    rows = series_rows("GAP", closes)
    fact = by_key(ind.indicator_fact(raw_rows(spark, rows)))
    a = 2 / 21
    y = 10.0
    d = (1 - a) ** 2
    y = (d * y + a * 20.0) / (d + a)
    for _ in range(3, 20):
        y = (1 - a) * y + a * 20.0
    assert abs(fact[("GAP", day(19))]["ema_20"] - y) < 1e-9


def test_rsi_stays_in_range(fact):
    for row in fact.values():
        if row["rsi_14"] is not None:
            assert 0.0 <= row["rsi_14"] <= 100.0


def test_symbols_do_not_affect_each_other(spark, fact):
    alone = by_key(ind.indicator_fact(raw_rows(spark, series_rows("ZIG", SERIES["ZIG"]))))
    for key, row in alone.items():
        assert row.asDict() == fact[key].asDict()


def test_later_bars_do_not_change_earlier_outputs(spark, fact):
    prefix = by_key(ind.indicator_fact(raw_rows(spark, series_rows("RAMP", SERIES["RAMP"][:30]))))
    for key, row in prefix.items():
        assert row.asDict() == fact[key].asDict()


def test_result_does_not_depend_on_partitioning(spark, fact):
    rows = [r for name, closes in SERIES.items() for r in series_rows(name, closes)]
    shuffled = raw_rows(spark, list(reversed(rows))).repartition(7)
    again = by_key(ind.indicator_fact(shuffled))
    assert again.keys() == fact.keys()
    for key in fact:
        assert again[key].asDict() == fact[key].asDict()


def test_layered_join_equals_single_pipeline(spark, fact):
    rows = [r for name, closes in SERIES.items() for r in series_rows(name, closes)]
    returns = ind.returns_layer(raw_rows(spark, rows))
    joined = by_key(ind.fact_join(returns, ind.sma_volatility_layer(returns), ind.recursive_indicators(returns)))
    assert joined.keys() == fact.keys()
    for key in fact:
        for c, v in fact[key].asDict().items():
            w = joined[key][c]
            assert (v is None and w is None) or (isinstance(v, float) and abs(v - w) < 1e-12) or v == w


def test_empty_input_gives_empty_fact_with_schema(spark):
    out = ind.indicator_fact(raw_rows(spark, []))
    assert out.count() == 0
    assert out.columns == [
        "symbol", "trading_date", "sector", "open", "high", "low", "close", "volume", "daily_return", "log_return",
        "sma_20", "sma_50", "volatility_20d", "ema_20", "ema_50", "rsi_14",
    ]


def test_cap_keeps_newest_bars(spark):
    bars = raw_rows(spark, series_rows("CAP", [float(i) for i in range(1, 11)]))
    kept = sorted(r["trading_date"] for r in ind.cap_bars_per_symbol(bars, 3).collect())
    assert kept == [day(7), day(8), day(9)]
