from barwright.operators import indicators as ind
from barwright.operators import staging
from helpers import by_key, day, raw_rows


def _one(spark, rows):
    out = staging.dedup_bars(raw_rows(spark, rows)).collect()
    assert len(out) == 1
    return tuple(out[0])


def test_identical_rows_collapse(spark):
    r = ("A", day(0), 1.0, 2.0, 0.5, 1.5, 10, "s")
    assert _one(spark, [r, r]) == r


def test_smaller_open_wins_whole_row(spark):
    a = ("A", day(0), 10.0, 12.0, 9.0, 11.0, 100, "s")
    b = ("A", day(0), 9.0, 13.0, 8.0, 12.0, 300, "s")
    assert _one(spark, [a, b]) == b


def test_volume_breaks_price_ties(spark):
    a = ("A", day(0), 1.0, 1.0, 1.0, 1.0, 200, "s")
    b = ("A", day(0), 1.0, 1.0, 1.0, 1.0, 100, "s")
    assert _one(spark, [a, b]) == b


def test_null_open_sorts_first(spark):
    a = ("A", day(0), None, 1.0, 1.0, 1.0, 1, "s")
    b = ("A", day(0), 9.0, 1.0, 1.0, 1.0, 1, "s")
    assert _one(spark, [b, a]) == a


def test_sector_is_last_tie_breaker(spark):
    a = ("A", day(0), 1.0, 1.0, 1.0, 1.0, 1, "tech")
    b = ("A", day(0), 1.0, 1.0, 1.0, 1.0, 1, "energy")
    assert _one(spark, [a, b]) == b


def test_surrogate_key_is_symbol_and_padded_date(spark):
    rows = [("ABCDE.B", day(4), 1.0, 1.0, 1.0, 1.0, 1, "s")]
    out = staging.staged_bars(raw_rows(spark, rows)).collect()
    assert out[0]["ohlcv_id"] == "ABCDE.B-2024-01-05"


def test_returns_across_calendar_gap(spark):
    rows = [("A", day(4), 1.0, 1.0, 1.0, 100.0, 1, "s"), ("A", day(7), 1.0, 1.0, 1.0, 110.0, 1, "s")]
    out = by_key(ind.returns_layer(raw_rows(spark, rows)))
    assert abs(out[("A", day(7))]["daily_return"] - 0.1) < 1e-12
    assert out[("A", day(7))]["ticker_row_num"] == 2


def test_zero_close_gives_null_returns(spark):
    rows = [("A", day(i), 1.0, 1.0, 1.0, c, 1, "s") for i, c in enumerate([10.0, 0.0, 5.0])]
    out = by_key(ind.returns_layer(raw_rows(spark, rows)))
    assert [out[("A", day(i))]["daily_return"] for i in range(3)] == [None, -1.0, None]
    assert [out[("A", day(i))]["log_return"] for i in range(3)] == [None, None, None]


def test_log_return_value(spark):
    rows = [("A", day(0), 1.0, 1.0, 1.0, 11.0, 1, "s"), ("A", day(1), 1.0, 1.0, 1.0, 12.0, 1, "s")]
    out = by_key(ind.returns_layer(raw_rows(spark, rows)))
    assert abs(out[("A", day(1))]["log_return"] - 0.0870114) < 1e-7


def test_empty_input_keeps_schema(spark):
    out = staging.staged_bars(raw_rows(spark, []))
    assert out.count() == 0
    assert out.columns[0] == "ohlcv_id"
