"""Jobs on small tables made up for these tests, with results written by hand."""

import datetime as dt
import json
import math

import pytest

from barwright import schemas
from barwright.operators import payload
from barwright.plans import ingestion, publishing
from barwright.sources import published
from barwright.sources.raw_store import read_stored_raw
from helpers import day, series_rows

T0 = dt.datetime(2024, 1, 20)


def line(symbol, n, close, sector="x"):
    return json.dumps({"symbol": symbol, "trading_date": str(day(n)), "close": close, "sector": sector})


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture
def landed(spark, tmp_path):
    """A zone of two daily objects, one of them with two lines, and a history object; and an empty raw table."""
    root = str(tmp_path / "tables")
    rows = [
        (f"ticker=A/dt={day(1)}.json", 1, line("A", 1, 1.5), T0), (f"ticker=A/dt={day(2)}.json", 1, line("A", 2, 2.5), T0),
        (f"ticker=A/dt={day(2)}.json", 2, line("A", 2, 2.75), T0), ("ticker=B/full_history.json", 1, line("B", 1, 9.0), T0),
    ]
    write(spark, root, "landed_lines", rows, schemas.LANDED_LINES)
    write(spark, root, "ohlcv_raw", [], schemas.RAW)
    return root, rows


def closes(rows):
    return sorted((r.symbol, r.trading_date, r.close) for r in rows.collect())


def test_reloading_takes_all_daily_objects_every_time(spark, landed, tmp_path):
    root, _ = landed
    daily = [("A", day(1), 1.5), ("A", day(2), 2.5), ("A", day(2), 2.75)]
    for _ in range(2):
        assert closes(ingestion.landing_reload_all(spark, root, store=str(tmp_path / "store"))) == daily
    assert closes(read_stored_raw(spark, str(tmp_path / "store/raw_appended"))) == sorted(2 * daily)


def test_a_list_of_objects_is_appended_whole_or_not_at_all(spark, landed, tmp_path):
    root, rows = landed
    newest = [("A", day(2), 2.5), ("A", day(2), 2.75)]
    assert closes(ingestion.raw_append(spark, root)) == newest
    both = [rows[0][0], rows[3][0]]
    assert closes(ingestion.raw_append(spark, root, both)) == [("A", day(1), 1.5), ("B", day(1), 9.0)]
    assert closes(ingestion.raw_append(spark, root, [rows[0][0], "ticker=Z/full_history.json"])) == []
    write(spark, root, "landed_lines", [*rows[:3], (rows[3][0], 1, line("B", 1, 9.0, None), T0)], schemas.LANDED_LINES)
    assert closes(ingestion.raw_append(spark, root, both, str(tmp_path / "store"))) == []
    refused = spark.read.parquet(str(tmp_path / "store/offending_lines")).collect()
    assert [(r.object_path, r.reason) for r in refused] == [(rows[3][0], "missing symbol, trading_date or sector")]


def test_object_paths_keep_the_symbol(spark, tmp_path):
    write(spark, tmp_path, "ohlcv_raw", series_rows("EUR/USD", [1.0]) * 2, schemas.RAW)
    assert [tuple(r) for r in ingestion.landing_paths(spark, str(tmp_path)).collect()] == [
        ("EUR/USD", day(0), "ticker=EUR/USD/dt=2024-01-01.json", "ticker=EUR/USD/full_history.json")
    ]


def test_recursive_table_is_replaced_and_counted(spark, tmp_path):
    store = str(tmp_path / "store")
    write(spark, tmp_path, "ohlcv_raw", series_rows("A", [2.0] * 20) + series_rows("B", [3.0]), schemas.RAW)
    assert tuple(publishing.indicator_overwrite(spark, str(tmp_path), store).first()) == (21, 2)
    write(spark, tmp_path, "ohlcv_raw", series_rows("A", [2.0] * 20), schemas.RAW)
    table = publishing.recursive_indicator_table(spark, str(tmp_path), store).orderBy("trading_date").collect()
    assert len(table) == 20 and (table[-1].ema_20, table[-1].ema_50, table[-1].rsi_14) == (2.0, None, 100.0)
    assert table[12].rsi_14 is None and table[13].rsi_14 == 100.0


def test_layers_join_to_the_fact(spark, tmp_path):
    write(spark, tmp_path, "ohlcv_raw", series_rows("A", [1.0, 2.0] * 10), schemas.RAW)
    last = publishing.publish_layers(spark, str(tmp_path)).orderBy("trading_date").collect()[-1]
    assert (last.close, last.daily_return, last.sma_20, last.sma_50) == (2.0, 1.0, 1.5, None)
    assert last.log_return == pytest.approx(math.log(2))
    # Ten returns of 1 and nine of -0.5.
    assert last.volatility_20d == pytest.approx(math.sqrt((10 * (1 - 5.5 / 19) ** 2 + 9 * (0.5 + 5.5 / 19) ** 2) / 18))


def test_a_fact_that_fails_its_tests_is_not_published(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    write(spark, tmp_path, "ohlcv_raw", series_rows("A", [1.0, 2.0]), schemas.RAW)
    assert publishing.strict_fact_publish(spark, str(tmp_path), store).where("passed").count() == 7
    write(spark, tmp_path, "ohlcv_raw", series_rows("A", [1.0, 2.0, 3.0]), schemas.RAW)
    whole = publishing.ind.resumable_fact
    monkeypatch.setattr(publishing.ind, "resumable_fact", lambda raw: whole(raw).union(whole(raw)))
    failed = publishing.strict_fact_publish(spark, str(tmp_path), store).where("not passed").collect()
    assert [(r.relation, r.test, r.failures) for r in failed] == [("fact", "unique_combination", 3)]
    assert published.read_fact(spark, f"{store}/fact").count() == 2


def test_incomplete_entries_are_dropped_and_days_grouped(spark):
    entry = {"open": "1", "high": "2", "low": "1", "close": "1.5", "volume": "5"}
    values = [entry | {"datetime": "2024-01-02"}, entry | {"datetime": "2024-01-03", "close": None}, entry | {"datetime": "2024-01-04", "high": "?"}]
    responses = spark.createDataFrame(
        [(1, 1, "A", day(0), day(9), 1, T0, 200, json.dumps({"values": values}))], schemas.VENDOR_RESPONSES
    )
    assert [(r.entry_no, r.verdict) for r in payload.drop_incomplete_bars(responses).orderBy("entry_no").collect()] == [(1, "keep"), (3, "bad")]
    bars = spark.createDataFrame(series_rows("A/B", [1.0, 2.0]) + series_rows("A/B", [3.0]), schemas.RAW)
    grouped = ingestion.loads.group_bars_by_day(bars).orderBy("trading_date").collect()
    assert [tuple(r) for r in grouped] == [
        ("A/B", day(0), 2, "ticker=A/B/dt=2024-01-01.json"), ("A/B", day(1), 1, "ticker=A/B/dt=2024-01-02.json")
    ]
