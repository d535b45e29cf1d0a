"""All runs at once against the same runs one by one."""

import datetime as dt
import json

import pytest

from barwright import schemas
from barwright.operators import indicators, loads
from barwright.plans import catch_up, pipeline
from barwright.sources import published
from barwright.sources.raw_store import RawTable
from helpers import day, raw_rows

T0 = dt.datetime(2024, 3, 1)


def bar(n, close):
    return {"datetime": day(n).isoformat(), "open": "1", "high": "2", "low": "1", "close": str(close), "volume": "5"}


def line(symbol, n, close, sector='"x"'):
    text = f'{{"symbol": "{symbol}", "trading_date": "{day(n)}", "close": {close}, "sector": {sector}}}'
    return (f"ticker={symbol}/dt={day(n)}.json", 1, text, T0)


def made_tables(spark, root):
    """Invented runs: overlaps, revisions, a repeated bar, backfills before and after other runs, a symbol without a sector."""
    batches = [  # run, mode, bars by symbol
        (1, None, {"A": [bar(1, 1), bar(2, 2)], "B": [bar(1, 5), bar(1, 5)], "N": [bar(1, 1)]}),
        (2, "incremental", {"A": [bar(2, 99), bar(3, 3)], "E/U": [bar(3, 7)], "L": [bar(4, 1), bar(5, 1)]}),
        (3, "backfill", {"A": [bar(0, 1), bar(1, 1)], "C": [bar(0, 4), bar(9, 4)], "N": [bar(0, 1)]}),
        (4, "Backfill ", {"C": [bar(9, 1), bar(10, 1)], "L": [bar(5, 1), bar(6, 2)]}),
        (5, "backfill", {"C": [bar(11, 4)], "D": [bar(1, 1)]}),
        (99, "unknown", {"A": [bar(20, 1)]}),
    ]
    responses, runs = [], []
    for run, mode, symbols in batches:
        if run != 99:
            runs.append((run, mode, day(30), T0 + dt.timedelta(days=run), None, "failed", "manual"))
        for symbol, values in symbols.items():
            body = json.dumps({"values": values})
            responses.append((len(responses), run, symbol, day(0), day(50), 1, T0, 200, body))
    tables = {
        "ingest_runs": (runs, schemas.INGEST_RUNS), "vendor_responses": (responses, schemas.VENDOR_RESPONSES),
        "universe": ([(s, None if s == "N" else "x") for s in ("A", "B", "C", "D", "L", "N", "E/U")], schemas.UNIVERSE),
        "landed_lines": ([line("A", 3, 33), line("L", 4, 1, "null"), line("C", 10, 8)], schemas.LANDED_LINES),
        "ohlcv_raw": ([("D", day(1), 1.0, 1.0, 1.0, 1.0, 1, "x"), ("B", day(0), 1.0, 1.0, 1.0, 1.0, 1, "x")], schemas.RAW),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return {name: spark.read.schema(schema).parquet(f"{root}/{name}.parquet") for name, (_, schema) in tables.items()}


def one_by_one(spark, tables, folder):
    raw, found = RawTable(spark, f"{folder}/raw", tables["ohlcv_raw"]), []
    for run in tables["ingest_runs"].orderBy("started_at", "run_id").collect():
        batch = loads.run_batch(tables["vendor_responses"], tables["universe"], run.run_id)
        if run["mode"] == "backfill":
            outcome = pipeline.run_backfill(batch, raw, f"{folder}/landing")
        else:
            outcome = pipeline.run_incremental(batch, tables["landed_lines"], raw, f"{folder}/landing")
        found += [(run.run_id, *r) for r in outcome.appended.collect()]
    return sorted(found, key=str)


def test_all_runs_at_once_as_one_by_one(spark, tmp_path, monkeypatch):
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    tables = made_tables(spark, root)
    want = one_by_one(spark, tables, str(tmp_path / "single"))
    assert {r[0] for r in want} == {1, 2, 3, 4, 5} and len(want) > 8

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(catch_up.publishing, "refresh_fact", stopped)  # the rows are appended, the fact is not
        catch_up.catch_up_runs(spark, root, store)
    got = catch_up.catch_up_runs(spark, root, store)
    assert sorted(map(tuple, got.collect()), key=str) == want
    raw = RawTable(spark, f"{store}/raw_appended", tables["ohlcv_raw"]).read()
    assert raw.count() == len(want) + 2
    fact = published.read_fact(spark, f"{store}/fact")
    assert sorted(map(str, fact.collect())) == sorted(map(str, indicators.indicator_fact(raw).collect()))
    assert spark.read.parquet(f"{store}/quality_report").where("passed").count() == 7
    report = {(r.run_id, r.symbol): (r.skipped, r.refused, r.loaded) for r in spark.read.parquet(f"{store}/catch_up/0/load_report").collect()}
    assert report[2, "A"] == (1, 0, 1) and report[3, "A"] == (0, 2, 0) and report[2, "L"] == (0, 2, 0)
    assert catch_up.catch_up_runs(spark, root, store).count() == 0
