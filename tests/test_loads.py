import datetime as dt

from barwright import schemas
from barwright.operators import loads
from barwright.plans import pipeline
from barwright.sources.raw_store import RawTable, append_raw, read_stored_raw
from helpers import day, raw_rows

T0 = dt.datetime(2026, 9, 1)


def sourced(spark, rows):
    """rows: (symbol, date, close, sector) for one response each."""
    full = [(i + 1, 1, s, d, c, c, c, c, 100, sec) for i, (s, d, c, sec) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SOURCED_BARS)


def raw_of(spark, keys, close=1.0):
    return raw_rows(spark, [(s, d, close, close, close, close, 100, "t") for s, d in keys])


def no_lines(spark):
    return spark.createDataFrame([], schemas.LANDED_LINES)


def run(spark, tmp_path, batch, existing, lines=None):
    raw = RawTable(spark, str(tmp_path / "raw"), existing)
    out = pipeline.run_incremental(batch, lines if lines is not None else no_lines(spark), raw, str(tmp_path / "landing"))
    return raw, out


def keys(df):
    return sorted((r["symbol"], r["trading_date"]) for r in df.collect())


def test_incremental_appends_new_dates_and_rerun_adds_nothing(spark, tmp_path):
    batch = sourced(spark, [("A", day(2), 2.0, "t"), ("A", day(3), 3.0, "t")])
    raw, out = run(spark, tmp_path, batch, raw_of(spark, [("A", day(1)), ("A", day(2))]))
    assert keys(out.appended) == [("A", day(3))]
    report = out.report.collect()[0]
    assert (report["dates"], report["skipped"], report["loaded"], report["total_after"]) == (2, 1, 1, 3)
    again = pipeline.run_incremental(batch, no_lines(spark), raw, str(tmp_path / "landing"))
    assert again.appended.count() == 0


def test_repeats_inside_batch_are_both_appended(spark, tmp_path):
    batch = sourced(spark, [("A", day(2), 2.0, "t"), ("A", day(2), 2.5, "t")])
    _, out = run(spark, tmp_path, batch, raw_of(spark, [("A", day(1))]))
    assert sorted(r["close"] for r in out.appended.collect()) == [2.0, 2.5]


def test_first_landed_object_wins(spark, tmp_path):
    line = '{"symbol": "A", "trading_date": "2024-01-03", "open": 10, "high": 10, "low": 10, "close": 10, "volume": 1, "sector": "t"}'
    landed = spark.createDataFrame([("ticker=A/dt=2024-01-03.json", 1, line, T0)], schemas.LANDED_LINES)
    batch = sourced(spark, [("A", day(2), 11.0, "t")])
    _, out = run(spark, tmp_path, batch, raw_of(spark, [("A", day(0))]), landed)
    assert [r["close"] for r in out.appended.collect()] == [10.0]


def test_null_sector_symbol_appends_nothing(spark, tmp_path):
    batch = sourced(spark, [("A", day(2), 2.0, None), ("B", day(2), 2.0, "t")])
    _, out = run(spark, tmp_path, batch, raw_of(spark, [("A", day(0))]))
    assert keys(out.appended) == [("B", day(2))]


def test_backfill_gate_cases(spark):
    existing = raw_of(spark, [("A", day(3)), ("B", day(1))])
    batch = sourced(spark, [("A", day(1), 1.0, "t"), ("A", day(2), 1.0, "t"), ("A", day(3), 1.0, "t"),
                            ("B", day(2), 1.0, "t"), ("B", day(3), 1.0, "t"), ("B", day(4), 1.0, "t")])
    assert keys(loads.backfill_gate(batch, existing)) == [("B", day(2)), ("B", day(3)), ("B", day(4))]
    gaps = keys(loads.backfill_fill_gaps(batch, existing))
    assert gaps == [("A", day(1)), ("A", day(2)), ("B", day(2)), ("B", day(3)), ("B", day(4))]


def test_newest_dates_cap(spark):
    batch = sourced(spark, [("A", day(i), 1.0, "t") for i in range(6)] + [("A", day(5), 2.0, "t")])
    assert sorted(set(keys(loads.newest_dates(batch, 2)))) == [("A", day(4)), ("A", day(5))]
    assert loads.newest_dates(batch, 2).count() == 3


def test_existing_dates_once_per_key(spark):
    existing = raw_of(spark, [("A", day(1)), ("A", day(1)), ("a", day(2))])
    batch = sourced(spark, [("A", day(1), 1.0, "t"), ("A", day(1), 2.0, "t"), ("A", day(2), 1.0, "t")])
    assert keys(loads.existing_dates(batch, existing)) == [("A", day(1))]


def test_append_with_null_sector_fails_and_writes_nothing(spark, tmp_path):
    path = str(tmp_path / "raw")
    ok = append_raw(raw_of(spark, [("A", day(0))]), path)
    assert ok.ok and ok.rows == 1
    bad = raw_rows(spark, [("A", day(1), 1.0, 1.0, 1.0, 1.0, 1, "t"), ("B", day(1), 1.0, 1.0, 1.0, 1.0, 1, None)])
    result = append_raw(bad, path)
    assert not result.ok and "required field missing" in result.error
    assert read_stored_raw(spark, path).count() == 1


def test_union_keeps_every_row(spark):
    existing = raw_of(spark, [("A", day(0)), ("A", day(0))])
    batch = sourced(spark, [("A", day(0), 1.0, "t")])
    assert loads.union_batches(existing, batch).count() == 3


def test_resumed_run_appends_exactly_the_remainder(spark, tmp_path):
    existing = raw_of(spark, [("A", day(0)), ("B", day(0)), ("C", day(0))])
    batch = sourced(spark, [(s, day(d), float(d), "t") for s in "ABC" for d in (0, 1, 2)])
    whole_raw = RawTable(spark, str(tmp_path / "whole"), existing)
    whole = pipeline.run_incremental(batch, no_lines(spark), whole_raw, str(tmp_path / "whole_landing"))
    raw = RawTable(spark, str(tmp_path / "raw"), existing)
    first = pipeline.run_incremental(batch, no_lines(spark), raw, str(tmp_path / "landing"), symbols=["A", "B"])
    resumed = pipeline.run_incremental(batch, no_lines(spark), raw, str(tmp_path / "landing"))
    assert sorted(keys(first.appended) + keys(resumed.appended)) == keys(whole.appended)
    assert not set(keys(first.appended)) & set(keys(resumed.appended))
    assert pipeline.run_incremental(batch, no_lines(spark), raw, str(tmp_path / "landing")).appended.count() == 0
