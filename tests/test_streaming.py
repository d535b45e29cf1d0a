import datetime as dt

from barwright import schemas
from barwright.operators import indicators as ind
from barwright.plans.workspace import Workspace
from barwright.sources import published
from barwright.streaming import fact_stream, landing_stream
from barwright.streaming.epochs import stream_files
from helpers import day, raw_rows, series_rows

T0 = dt.datetime(2026, 9, 1)


def line(symbol, d, close, sector="t"):
    sec = "null" if sector is None else f'"{sector}"'
    return (f'{{"symbol": "{symbol}", "trading_date": "{d.isoformat()}", "open": 1, "high": 1, "low": 1, '
            f'"close": {close}, "volume": 5, "sector": {sec}}}')


def write_files(spark, folder, frames, schema):
    for i, rows in enumerate(frames):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def landed(symbol, d, close, minute, sector="t", n=1):
    return (f"ticker={symbol}/dt={d.isoformat()}.json", n, line(symbol, d, close, sector), T0 + dt.timedelta(minutes=minute))


def stream_load(spark, tmp_path, frames, raw, name):
    src = str(tmp_path / f"{name}_src")
    write_files(spark, src, frames, schemas.LANDED_LINES)
    ws = Workspace(str(tmp_path / name))
    stream = stream_files(spark, src, schemas.LANDED_LINES, "*.parquet", max_files_per_trigger=1)
    sink = landing_stream.start_landing_load(stream, raw, ws)
    return sorted((r["symbol"], r["trading_date"], r["close"]) for r in sink.read().collect()), ws, stream


# Made-up landed objects; the last line is deliberately invalid (a NaN token).
ROWS = [
    landed("A", day(1), 1.0, 0), landed("A", day(1), 1.5, 0, n=2),
    landed("B", day(1), 2.0, 1),
    landed("C", day(1), 3.0, 2, sector=None),
    landed("A", day(2), 4.0, 3),
    ("ticker=A/dt=2024-01-04.json", 1, '{"symbol": "A", "trading_date": "2024-01-04", "close": NaN}', T0),
]


def test_stream_load_is_independent_of_batches_and_restarts(spark, tmp_path):
    raw = raw_rows(spark, [("A", day(2), 9.0, 9.0, 9.0, 9.0, 1, "t")])
    one, _, _ = stream_load(spark, tmp_path, [ROWS], raw, "one")
    many, ws, stream = stream_load(spark, tmp_path, [ROWS[:2], ROWS[2:4], ROWS[4:]], raw, "many")
    assert one == many == [("A", day(1), 1.0), ("A", day(1), 1.5), ("B", day(1), 2.0)]
    # Restarting from the same checkpoint appends nothing twice.
    again = landing_stream.start_landing_load(stream, raw, ws)
    assert sorted((r["symbol"], r["trading_date"], r["close"]) for r in again.read().collect()) == many
    quarantined = {r["object_path"] for r in spark.read.parquet(ws.path("quarantine")).collect()}
    assert quarantined == {"ticker=C/dt=2024-01-02.json", "ticker=A/dt=2024-01-04.json"}


def test_lines_may_be_spread_over_runs(spark, tmp_path):
    """The same lines in one run, or one by one in runs of their own: the same rows and the same quarantine."""
    late = [
        landed("A", day(1), 1.25, 0, n=3),  # a further line of a loaded object
        ("ticker=B/dt=2024-01-02.json", 2, '{"symbol": "B", ', T0),  # a broken one, made up for the test
    ]
    raw, found = raw_rows(spark, [("A", day(2), 9.0, 9.0, 9.0, 9.0, 1, "t")]), []
    for name, runs in (("whole", [ROWS + late]), ("parts", [[r] for r in ROWS + late])):
        src, ws = str(tmp_path / f"{name}_src"), Workspace(str(tmp_path / name))
        for rows in runs:
            spark.createDataFrame(rows, schemas.LANDED_LINES).coalesce(1).write.mode("append").parquet(src)
            load = landing_stream.start_landing_load(stream_files(spark, src, schemas.LANDED_LINES, "*.parquet"), raw, ws)
        quarantine = spark.read.parquet(ws.path("quarantine"))
        found.append((sorted((r.symbol, r.close) for r in load.read().collect()), sorted(map(tuple, quarantine.collect()))))
    assert found[0] == found[1]
    assert found[0][0] == [("A", 1.0), ("A", 1.25), ("A", 1.5)]
    assert [path for path, _ in found[0][1]] == sorted({p for p, *_ in (ROWS[3], ROWS[5], late[1])})


def test_stream_fact_refresh_handles_late_bars(spark, tmp_path):
    rows = series_rows("A", [float(i) for i in range(1, 31)]) + series_rows("B", [50.0 + (i % 3) for i in range(30)])
    late = [rows[5], rows[40]]
    early = [r for r in rows if r not in late]
    src = str(tmp_path / "raw_src")
    write_files(spark, src, [early[:20], early[20:], late], schemas.RAW)
    ws = Workspace(str(tmp_path / "fact_ws"))
    stream = stream_files(spark, src, schemas.RAW, "*.parquet", max_files_per_trigger=1)
    fact_path = fact_stream.start_fact_refresh(stream, ws)
    got = {(r["symbol"], r["trading_date"]): r.asDict() for r in published.read_fact(spark, fact_path).collect()}
    want = {(r["symbol"], r["trading_date"]): r.asDict() for r in ind.indicator_fact(raw_rows(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for key in want:
        for c, v in want[key].items():
            w = got[key][c]
            assert (v is None and w is None) or (isinstance(v, float) and abs(v - w) < 1e-12) or v == w, (key, c)


def test_payload_stream_is_independent_of_batches(spark, tmp_path):
    import json

    from barwright.operators import loads, payload
    from barwright.streaming import payload_stream

    def bar(d, c="1.0"):
        return {"datetime": d, "open": "1", "high": "1", "low": "1", "close": c, "volume": "5"}

    start, end = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

    def resp(rid, symbol, body, minute, http=200):
        text = body if isinstance(body, str) else json.dumps(body)
        return (rid, 7, symbol, start, end, 1, T0 + dt.timedelta(minutes=minute), http, text)

    # Made-up responses: a failed try then a success, a later retry after success, an empty pair.
    rows = [
        resp(1, "A", "<html>busy</html>", 0, http=502),
        resp(2, "A", {"values": [bar("2024-01-02")]}, 1),
        resp(3, "A", {"values": [bar("2024-01-03", "9")]}, 2),
        resp(4, "B", {"values": []}, 0),
        resp(5, "C", {"values": [bar("2024-01-02", None)] + [bar("2024-01-05")]}, 0),
        resp(6, "Z", {"values": [bar("2024-01-02")]}, 0),
    ]
    uni = spark.createDataFrame([("A", "t"), ("B", "t"), ("C", "t")], schemas.UNIVERSE)
    src = str(tmp_path / "responses")
    write_files(spark, src, [rows[:1], rows[1:3], rows[3:]], schemas.VENDOR_RESPONSES)
    ws = Workspace(str(tmp_path / "payload_ws"))
    stream = stream_files(spark, src, schemas.VENDOR_RESPONSES, "*.parquet", max_files_per_trigger=1)
    got = sorted((r["response_id"], r["entry_no"]) for r in payload_stream.start_payload_decode(stream, uni, ws).read().collect())
    batch = payload.sector_enrich(payload.fetch_window_filter(loads.final_ok_responses(
        spark.createDataFrame(rows, schemas.VENDOR_RESPONSES))), uni)
    assert got == sorted((r["response_id"], r["entry_no"]) for r in batch.collect()) == [(2, 1), (5, 2)]
