"""Jobs over the ingestion tables: vendor responses, runs, landing zone and loads.

Per-run jobs take a ``run_id``; without one they process the run that
follows the snapshot of the store they write to: the first incremental run
dated after the raw table's newest bar (raw loads) or after the landing
zone's newest object (landing writes), and the latest backfill run for
backfills.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.functions.keys import daily_object_path, history_object_path
from barwright.operators import loads, payload, runs
from barwright.functions.parsing import round4
from barwright.plans import pipeline, publishing
from barwright.plans.workspace import Workspace
from barwright.sources import landing, landing_index, published
from barwright.sources.raw_store import RawTable
from barwright.sources.tables import (
    read_ingest_runs, read_landed_lines, read_raw, read_universe, read_vendor_responses,
)

log = logging.getLogger(__name__)


# -- run selection ----------------------------------------------------------

def next_raw_run(spark: SparkSession, root: str) -> int | None:
    """The first incremental run dated after the raw table's newest bar."""
    newest = read_raw(spark, root).agg(F.max("trading_date")).first()[0]
    return runs.first_run_after(read_ingest_runs(spark, root), read_vendor_responses(spark, root), newest, "incremental")


def next_landing_run(spark: SparkSession, root: str) -> int | None:
    """The first incremental run dated after the landing zone's newest object."""
    newest = read_landed_lines(spark, root).agg(F.to_date(F.max("written_at"))).first()[0]
    return runs.first_run_after(read_ingest_runs(spark, root), read_vendor_responses(spark, root), newest, "incremental")


def backfill_run(spark: SparkSession, root: str) -> int | None:
    return runs.latest_backfill_run(read_ingest_runs(spark, root), read_vendor_responses(spark, root))


def batch_of(spark: SparkSession, root: str, run_id: int | None) -> DataFrame:
    if run_id is None:
        return spark.createDataFrame([], schemas.SOURCED_BARS)
    return loads.run_batch(read_vendor_responses(spark, root), read_universe(spark, root), run_id)


# -- vendor responses ---------------------------------------------------------

def payload_status(spark: SparkSession, root: str) -> DataFrame:
    return payload.payload_status(read_vendor_responses(spark, root))


def typed_bars(spark: SparkSession, root: str) -> DataFrame:
    return payload.typed_bars(read_vendor_responses(spark, root))


def drop_incomplete_bars(spark: SparkSession, root: str) -> DataFrame:
    return payload.drop_incomplete_bars(read_vendor_responses(spark, root))


def reject_bad_batches(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per ok response; rejected ones are also logged."""
    return payload.reject_bad_batches(read_vendor_responses(spark, root))


def payload_decode(spark: SparkSession, root: str) -> DataFrame:
    return payload.payload_decode(read_vendor_responses(spark, root))


def fetch_window_filter(spark: SparkSession, root: str) -> DataFrame:
    return payload.fetch_window_filter(read_vendor_responses(spark, root))


def universe_scan(spark: SparkSession, root: str) -> DataFrame:
    return payload.universe_scan(read_universe(spark, root))


def sector_enrich(spark: SparkSession, root: str) -> DataFrame:
    bars = payload.fetch_window_filter(read_vendor_responses(spark, root))
    return payload.sector_enrich(bars, read_universe(spark, root)).select(schemas.SOURCED_BARS.fieldNames())


def attempt_resolution(spark: SparkSession, root: str) -> DataFrame:
    return payload.attempt_resolution(read_vendor_responses(spark, root))


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    return runs.request_plan(read_ingest_runs(spark, root))


def run_status_report(spark: SparkSession, root: str) -> DataFrame:
    responses = read_vendor_responses(spark, root)
    return runs.run_status_report(read_ingest_runs(spark, root), responses, payload.attempt_resolution(responses))


# -- lookups against the raw table ------------------------------------------------

def existing_dates(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id = run_id if run_id is not None else next_raw_run(spark, root)
    return loads.existing_dates(batch_of(spark, root, run_id), read_raw(spark, root))


def incremental_new_rows(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id = run_id if run_id is not None else next_raw_run(spark, root)
    return loads.incremental_new_rows(batch_of(spark, root, run_id), read_raw(spark, root))


def backfill_gate(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id = run_id if run_id is not None else backfill_run(spark, root)
    return loads.backfill_gate(batch_of(spark, root, run_id), read_raw(spark, root))


def union_batches(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id = run_id if run_id is not None else next_raw_run(spark, root)
    return loads.union_batches(read_raw(spark, root), batch_of(spark, root, run_id))


def group_bars_by_day(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id = run_id if run_id is not None else next_landing_run(spark, root)
    return loads.group_bars_by_day(batch_of(spark, root, run_id))


def landing_skip_existing(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    run_id = run_id if run_id is not None else next_landing_run(spark, root)
    return loads.landing_skip_existing(batch_of(spark, root, run_id), read_landed_lines(spark, root))


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bars that differ from every stored raw row of their key (revisions never load)."""
    fetched = payload.fetch_window_filter(read_vendor_responses(spark, root))
    lo, hi = loads.date_span(fetched)
    raw = read_raw(spark, root)
    if lo is None:
        raw = raw.limit(0)
    else:
        raw = raw.where((F.col("trading_date") >= F.lit(lo)) & (F.col("trading_date") <= F.lit(hi)))
    values = schemas.VALUE_COLUMNS
    rounded = raw.select(*schemas.KEY, *[round4(F.col(c)).alias(c) for c in schemas.PRICE_COLUMNS], "volume")
    per_key = rounded.groupBy(schemas.KEY).agg(F.count("*").alias("raw_rows"))
    same = rounded.select(*schemas.KEY, *values).distinct().withColumn("_same", F.lit(True))
    cond = [fetched[k] == same[k] for k in schemas.KEY] + [fetched[c].eqNullSafe(same[c]) for c in values]
    matched = fetched.join(same, cond, "left_semi")
    return (
        fetched.join(per_key, schemas.KEY, "inner")
        .join(matched.select("response_id", "entry_no"), ["response_id", "entry_no"], "left_anti")
        .select("response_id", "entry_no", "symbol", "trading_date", "close", "raw_rows")
    )


# -- landing zone ------------------------------------------------------------------

def landing_paths(spark: SparkSession, root: str) -> DataFrame:
    keys = read_raw(spark, root).select(schemas.KEY).distinct()
    return keys.select(*schemas.KEY, daily_object_path().alias("daily_path"), history_object_path().alias("history_path"))


def ndjson_export(spark: SparkSession, root: str) -> DataFrame:
    from barwright.operators.staging import dedup_bars
    return landing.bar_lines(dedup_bars(read_raw(spark, root)))


def landing_read(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed landed lines; invalid lines are also written to a quarantine folder."""
    ws = Workspace.at(spark, "landing_read", store)
    # Typed once and materialized: a filter on ``valid`` would otherwise be
    # pushed into the parse and repeat it for every field test.
    read = landing.landing_read(read_landed_lines(spark, root), keep=("line",)).checkpoint()
    read.where(~F.col("valid")).select("object_path", "line_no", "line").write.mode("overwrite").parquet(
        ws.path("quarantine")
    )
    return read.select(landing.LANDING_READ_COLUMNS)


def enforce_required(spark: SparkSession, root: str) -> DataFrame:
    return landing.enforce_required(landing.landing_read(read_landed_lines(spark, root)))


def _load_objects(spark: SparkSession, read: DataFrame, ws: Workspace, root: str) -> DataFrame:
    """All-or-nothing load of typed lines: any offending line fails the whole load.

    The offending lines are then all in the table ``offending_lines`` of the workspace.
    """
    raw = RawTable(spark, ws.path("raw_appended"), read_raw(spark, root))
    read = read.checkpoint()
    offending = landing.offending_lines(read)
    if offending.limit(1).count() > 0:
        offending.write.mode("overwrite").parquet(ws.path("offending_lines"))
        log.warning("load refused: the offending lines are in %s", ws.path("offending_lines"))
        return spark.createDataFrame([], schemas.RAW)
    rows = read.select(schemas.RAW_COLUMNS)
    result = raw.append(rows)
    return rows if result.ok else rows.limit(0)


def landing_reload_all(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Reload every daily object by wildcard (history objects ignored, no duplicate check)."""
    ws = Workspace.at(spark, "landing_reload_all", store)
    read = landing.landing_read(read_landed_lines(spark, root)).where(F.col("kind") == "daily")
    return _load_objects(spark, read, ws, root)


def newest_daily_paths(lines: DataFrame) -> DataFrame:
    """The daily object paths of the newest dt in the landing zone, as a DataFrame."""
    dates = lines.select("object_path", F.regexp_extract("object_path", landing.DAILY_PATH, 2).alias("dt")).where(
        F.col("dt") != ""
    )
    newest = dates.agg(F.max("dt").alias("dt"))
    return dates.join(newest, "dt", "left_semi").select("object_path").distinct()


def raw_append(spark: SparkSession, root: str, paths: list[str] | None = None, store: str | None = None) -> DataFrame:
    """Load the listed objects (default: every daily object of the newest dt) as one append."""
    ws = Workspace.at(spark, "raw_append", store)
    lines = read_landed_lines(spark, root)
    if paths is None:
        wanted = newest_daily_paths(lines)
    else:
        wanted = spark.createDataFrame([(p,) for p in paths], "object_path STRING")
    if wanted.limit(1).count() == 0:
        return spark.createDataFrame([], schemas.RAW)
    missing = wanted.join(lines.select("object_path").distinct(), "object_path", "left_anti")
    if missing.limit(1).count() > 0:
        log.warning("load refused: %d listed objects are not landed", missing.count())
        return spark.createDataFrame([], schemas.RAW)
    read = landing.landing_read(lines.join(wanted, "object_path", "left_semi"))
    return _load_objects(spark, read, ws, root)


def landing_write_daily(spark: SparkSession, root: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """Write the run's new daily objects (existing ones are kept) and read them back."""
    run_id = run_id if run_id is not None else next_landing_run(spark, root)
    ws = Workspace.at(spark, "landing_write_daily", store)
    zone = landing.LandingZone(read_landed_lines(spark, root), ws.path("landing"))
    # Captured before the write, after which none of these objects is new.
    to_land = zone.without_object(batch_of(spark, root, run_id)).checkpoint()
    version = landing.write_daily_objects(to_land, zone.root)
    entries = landing_index.entered(spark, zone.root).where(F.col("version") == version)
    return landing.landing_read(landing.read_daily_objects(spark, zone.root, entries)).select("object_path", *schemas.RAW_COLUMNS)


def landing_write_history(spark: SparkSession, root: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """Replace each backfilled symbol's history object and read the objects back."""
    run_id = run_id if run_id is not None else backfill_run(spark, root)
    ws = Workspace.at(spark, "landing_write_history", store)
    capped = loads.newest_dates(batch_of(spark, root, run_id))
    landing.write_history_objects(capped.select(schemas.RAW_COLUMNS), ws.path("landing"))
    written = landing.landing_read(landing.read_objects(spark, ws.path("landing")))
    return written.where(F.col("kind") == "history").select("object_path", "line_no", *schemas.RAW_COLUMNS)


# -- end-to-end ingestion -------------------------------------------------------------

def _incremental(spark: SparkSession, root: str, run_id: int | None, name: str, store: str | None):
    run_id = run_id if run_id is not None else next_raw_run(spark, root)
    ws = Workspace.at(spark, name, store)
    raw = RawTable(spark, ws.path("raw_appended"), read_raw(spark, root))
    outcome = pipeline.run_incremental(batch_of(spark, root, run_id), read_landed_lines(spark, root), raw, ws.path("landing"))
    return ws, raw, outcome


def ingest_incremental(spark: SparkSession, root: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """One incremental run: land new daily objects, append the symbol-days the raw table lacks."""
    ws, _, outcome = _incremental(spark, root, run_id, "ingest_incremental", store)
    outcome.report.write.mode("overwrite").parquet(ws.path("load_report"))
    return outcome.appended


def load_audit(spark: SparkSession, root: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """Per symbol of the run: dates, dates skipped, rows loaded, raw rows after the load."""
    _, _, outcome = _incremental(spark, root, run_id, "load_audit", store)
    return outcome.report


def ingest_backfill(spark: SparkSession, root: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """One backfill run: replace history objects, append each symbol only if none of its dates is loaded."""
    run_id = run_id if run_id is not None else backfill_run(spark, root)
    ws = Workspace.at(spark, "ingest_backfill", store)
    raw = RawTable(spark, ws.path("raw_appended"), read_raw(spark, root))
    outcome = pipeline.run_backfill(batch_of(spark, root, run_id), raw, ws.path("landing"))
    outcome.report.write.mode("overwrite").parquet(ws.path("load_report"))
    return outcome.appended


def backfill_fill_gaps(spark: SparkSession, root: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """Backfill that appends every batch date the raw table lacks instead of gating whole symbols."""
    run_id = run_id if run_id is not None else backfill_run(spark, root)
    ws = Workspace.at(spark, "backfill_fill_gaps", store)
    raw = RawTable(spark, ws.path("raw_appended"), read_raw(spark, root))
    return pipeline.run_backfill(batch_of(spark, root, run_id), raw, ws.path("landing"), fill_gaps=True).appended


def fact_refresh_touched(spark: SparkSession, root: str, run_id: int | None = None, store: str | None = None) -> DataFrame:
    """After an incremental run, bring the published fact up to date and return the symbols that the run touched."""
    run_id = run_id if run_id is not None else next_raw_run(spark, root)
    ws = Workspace.at(spark, "fact_refresh_touched", store)
    raw = RawTable(spark, ws.path("raw_appended"), read_raw(spark, root))
    outcome = pipeline.run_incremental(batch_of(spark, root, run_id), read_landed_lines(spark, root), raw, ws.path("landing"))
    version = publishing.refresh_fact(outcome.appended, raw.read(), ws.path("fact"))
    touched = outcome.appended.select("symbol").distinct()
    return published.read_version(spark, version).join(touched, "symbol", "left_semi").select(schemas.FACT_COLUMNS)


# -- Reference SQL (DuckDB) --

LANDING_PATHS_SQL = """
SELECT DISTINCT symbol, trading_date,
       'ticker=' || symbol || '/dt=' || strftime(trading_date, '%Y-%m-%d') || '.json' AS daily_path,
       'ticker=' || symbol || '/full_history.json' AS history_path
FROM ohlcv_raw
"""

RAW_TABLE_SCAN_SQL = """
SELECT symbol, trading_date, open, high, low, close, volume, sector FROM ohlcv_raw
WHERE trading_date BETWEEN (SELECT max(trading_date) FROM ohlcv_raw) - 89 AND (SELECT max(trading_date) FROM ohlcv_raw)
"""


def _fact_refresh_touched_sql() -> str:
    from barwright.operators.loads import AFTER_RAW, _picked_run
    from barwright.plans.pipeline import incremental_sql
    from barwright.operators import reference_sql

    series = reference_sql("series").replace(
        "FROM ohlcv_raw\n", "FROM (SELECT * FROM ohlcv_raw WHERE symbol IN (SELECT symbol FROM appended) "
        "UNION ALL SELECT symbol, trading_date, open, high, low, close, volume, sector FROM appended)\n", 1
    ).replace("WITH RECURSIVE staged AS (", ", staged AS (", 1)
    head = incremental_sql(_picked_run(AFTER_RAW), "").replace("\nWITH parsed AS (", "\nWITH RECURSIVE parsed AS (", 1)
    return head + series + "SELECT " + ", ".join(schemas.FACT_COLUMNS) + " FROM fact"


FACT_REFRESH_TOUCHED_SQL = _fact_refresh_touched_sql()
