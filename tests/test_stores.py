"""Jobs on lasting stores: what a second run, a failed load or an empty table leaves."""

import pytest
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators import indicators, payload
from barwright.plans import ingestion, pipeline, publishing
from barwright.sources import published, raw_store
from barwright.sources.raw_store import RawTable
from barwright.streaming import arrivals_stream, fact_stream, landing_stream
from barwright.plans.workspace import Workspace
from barwright.streaming.epochs import stream_files, stream_table
from helpers import day, raw_rows, series_rows

SYMBOLS = ["A B", "A:B", "ÄB", "A%B", "OK", "^GSPC", "A=F", "A+B", "1E5", "EUR/USD"]


def empty_zone(spark):
    return spark.createDataFrame([], schemas.LANDED_LINES)


def test_every_spelling_of_a_symbol_is_loaded_once(spark, tmp_path):
    batch = raw_rows(spark, [(s, day(i), 1.0, 2.0, 0.5, 1.5, 10, "x") for s in SYMBOLS for i in range(2)])
    raw = RawTable(spark, str(tmp_path / "raw"))
    first = pipeline.run_incremental(batch, empty_zone(spark), raw, str(tmp_path / "landing"))
    assert sorted(r.symbol for r in first.appended.collect()) == sorted(SYMBOLS * 2)
    assert {(r.loaded, r.total_after) for r in first.report.collect()} == {(2, 2)} and first.result.rows == 2 * len(SYMBOLS)
    again = pipeline.run_incremental(batch, empty_zone(spark), raw, str(tmp_path / "landing"))
    assert again.appended.count() == 0
    assert {(r.skipped, r.loaded, r.total_after) for r in again.report.collect()} == {(2, 0, 2)}


def test_a_second_run_on_one_store_appends_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    assert ingestion.ingest_incremental(spark, sf001, store=store).count() > 0
    assert ingestion.ingest_incremental(spark, sf001, store=store).count() == 0


def test_only_missing_fields_are_a_refused_load(spark, tmp_path):
    bars = raw_rows(spark, series_rows("A", [1.0]))
    refused = raw_store.append_raw(raw_rows(spark, series_rows("A", [1.0], sector=None)), str(tmp_path / "raw"))
    assert not refused.ok and "required field" in refused.error
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception, match="(?i)not a directory|exist|mkdirs|parent"):
        raw_store.append_raw(bars, str(tmp_path / "file" / "raw"))


def test_an_empty_raw_table_gives_an_empty_fact(spark, tmp_path):
    raw_rows(spark, []).write.parquet(str(tmp_path / "ohlcv_raw.parquet"))
    for job in (publishing.indicator_fact, publishing.publish_layers, fact_stream.stream_fact_refresh):
        fact = job(spark, str(tmp_path))
        assert fact.columns == schemas.FACT_COLUMNS and fact.count() == 0


def test_streams_read_tables_of_many_files(spark, tmp_path):
    raw_rows(spark, series_rows("A", [1.0, 2.0, 3.0])).repartition(3).write.parquet(str(tmp_path / "ohlcv_raw.parquet"))
    assert fact_stream.stream_fact_refresh(spark, str(tmp_path)).count() == 3
    assert stream_table(spark, str(tmp_path), "ohlcv_raw", schemas.RAW).isStreaming


def test_an_object_split_over_batches_is_judged_whole(spark, tmp_path):
    """The lines are made up; the second line of object B is broken."""
    line = '{"symbol": "%s", "trading_date": "2024-01-02", "open": %d, "sector": "x"}'
    parts = [
        [("ticker=A/dt=2024-01-02.json", 1, line % ("A", 1)), ("ticker=B/dt=2024-01-02.json", 1, line % ("B", 1))],
        [("ticker=A/dt=2024-01-02.json", 2, line % ("A", 2)), ("ticker=B/dt=2024-01-02.json", 2, '{"symbol": ')],
    ]
    for i, rows in enumerate(parts):
        lines = spark.createDataFrame([(p, n, x) for p, n, x in rows], "object_path string, line_no int, line string")
        lines.selectExpr("*", "timestamp'2024-01-03' as written_at").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = stream_files(spark, str(tmp_path / "in"), schemas.LANDED_LINES, "*.parquet", max_files_per_trigger=1)
    sink = landing_stream.start_landing_load(stream, raw_rows(spark, []), Workspace(str(tmp_path / "ws")))
    assert sorted((r.symbol, r.open) for r in sink.read().collect()) == [("A", 1.0), ("A", 2.0)]


@pytest.mark.parametrize(
    "body, status",
    [
        ('{"values": [{"close": "1"}]}', "ok"), (' \n{"values": [{"close": "1"}]}\n', "ok"), ('{"values": []}', "empty"),
        ('{"values": [1]}],[{"a": 1}', "error"), ('{"values": [1]},1],[{"a": 1}', "error"),
        ('{"values": [1]}<html>', "error"), ('{"values": [1]}{"values": [1]}', "error"), ('{"a": 1},{"a": 1}', "error"),
        ("[1]", "error"), ("", "error"), (None, "error"),
    ],
)
def test_a_body_is_exactly_one_object(spark, body, status):
    rows = spark.createDataFrame([(1, 1, "A", 200, body)], "response_id long, run_id long, symbol string, http_status int, body string")
    assert payload.payload_status(rows).first().status == status


def test_a_failed_publication_leaves_the_fact_before_it(spark, tmp_path):
    path = str(tmp_path / "fact")
    assert published.read_fact(spark, path).count() == 0
    fact = indicators.indicator_fact(raw_rows(spark, series_rows("A", [1.0, 2.0, 3.0])))
    first = published.publish_fact(fact, path)
    with pytest.raises(Exception, match="stopped"):
        published.publish_fact(fact.withColumn("close", F.raise_error(F.lit("stopped")).cast("double")), path)
    assert published.read_fact(spark, path).count() == 3
    published.publish_fact(fact.limit(1), path)
    assert published.read_fact(spark, path).count() == 1 and published.read_version(spark, first).count() == 3


def test_arrivals_are_counted_once_in_any_order(spark, tmp_path):
    universe = spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "x"), ("C", "x")], schemas.UNIVERSE)
    found = []
    for round_trip in range(2):
        for path, hour in (("ticker=A/dt=2024-01-02.json", 3), ("ticker=Z/dt=2024-01-02.json", 1), ("ticker=A/dt=2024-01-02.json", 2)):
            lines = spark.createDataFrame([(path, 1, None)], "object_path string, line_no int, line string")
            lines = lines.withColumn("written_at", F.make_timestamp(*map(F.lit, (2024, 1, 3, hour, 0, 0))))
            lines.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = stream_files(spark, str(tmp_path / "in"), schemas.LANDED_LINES, "*.parquet", max_files_per_trigger=2)
        days = arrivals_stream.start_arrivals(stream, universe, Workspace(str(tmp_path / "ws"))).collect()
        found.append([(str(r[0]), r[1], r[2], r[3].hour, r[4].hour) for r in days])
    assert found == [[("2024-01-02", 2, 2, 1, 3)]] * 2
