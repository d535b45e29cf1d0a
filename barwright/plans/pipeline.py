"""Ingestion runs as Spark jobs: land, gate and append one run's batch.

Each step is idempotent per (symbol, trading_date): landing keeps the first
object written for a key, and the raw append skips keys already present.  A
run that stops part-way (or loses its driver) is therefore resumed by simply
running it again, which appends exactly what is still missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import schemas
from barwright.functions.keys import daily_object_path
from barwright.operators import loads
from barwright.sources import landing
from barwright.sources.raw_store import AppendResult, RawTable


@dataclass
class RunOutcome:
    appended: DataFrame          # the rows this run appended (materialized)
    report: DataFrame            # per symbol: what was skipped and loaded
    result: AppendResult


def restrict(batch: DataFrame, symbols: list[str] | None) -> DataFrame:
    return batch if symbols is None else batch.where(F.col("symbol").isin(list(symbols)))


def incremental_rows(batch: DataFrame, zone: landing.LandingZone, raw: DataFrame) -> DataFrame:
    """What an incremental run appends, computed against the current zone and raw table.

    Each batch key is loaded from its daily object's lines (so an object landed
    earlier wins over fresh values); keys already in the raw table are skipped;
    a symbol with any invalid or incomplete line to load appends nothing.
    """
    keys = batch.select(schemas.KEY).distinct().withColumn("object_path", daily_object_path())
    fresh = loads.incremental_new_rows(keys, raw).checkpoint()
    lines = landing.landing_read(zone.lines(fresh))
    rows = fresh.select("object_path", F.col("symbol").alias("_key_symbol")).join(lines, "object_path", "inner")
    offending = F.count_if(~F.col("valid") | landing.missing_required(rows)).alias("_offending")
    poisoned = rows.groupBy("_key_symbol").agg(offending).where(F.col("_offending") > 0).select("_key_symbol")
    return rows.join(poisoned, "_key_symbol", "left_anti").select(schemas.RAW_COLUMNS)


def run_incremental(batch: DataFrame, landed_lines: DataFrame, raw: RawTable, landing_root: str,
                    symbols: list[str] | None = None) -> RunOutcome:
    """Land the batch's new daily objects, then append the symbol-days the raw table lacks.

    The batch is materialized once: landing, lookups and the report all read it,
    and it must not change while the run's tables do.
    """
    batch = restrict(batch, symbols).checkpoint()
    zone = landing.LandingZone(landed_lines, landing_root)
    landing.write_daily_objects(zone.without_object(batch).checkpoint(), landing_root)
    before = raw.read()
    appended = incremental_rows(batch, zone, before).checkpoint()
    before = before.groupBy("symbol").agg(F.count("*").alias("before")).join(
        loads.existing_dates(batch, before).groupBy("symbol").agg(F.count("*").alias("skipped")), "symbol", "left"
    ).checkpoint()  # counted before the raw table changes
    result = raw.append(appended)
    if not result.ok:
        appended = appended.limit(0)
    return RunOutcome(appended, load_report(batch, before, appended).checkpoint(), result)


def load_report(batch: DataFrame, before: DataFrame, appended: DataFrame) -> DataFrame:
    """Per batch symbol: distinct dates, dates already loaded, rows loaded, raw rows after.

    ``before`` (symbol, before, skipped): raw rows, and dates of the batch among them, before the load.
    """
    dates = batch.groupBy("symbol").agg(F.count_distinct("trading_date").alias("dates"))
    loaded = appended.groupBy("symbol").agg(F.count("*").alias("loaded"))
    return (
        dates.join(loaded, "symbol", "left").join(before, "symbol", "left")
        .select(
            "symbol", F.col("dates").cast("long").alias("dates"),
            F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
            F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
            (F.coalesce("before", F.lit(0)) + F.coalesce("loaded", F.lit(0))).cast("long").alias("total_after"),
        )
    )


def backfill_rows(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """What a backfill appends: gated symbols' capped batches, NULL-sector symbols excluded."""
    return loads.without_null_sector_symbols(loads.backfill_gate(batch, raw)).select(schemas.RAW_COLUMNS)


def run_backfill(batch: DataFrame, raw: RawTable, landing_root: str, fill_gaps: bool = False) -> RunOutcome:
    """Replace each symbol's history object, then append gated (or gap-filling) rows."""
    batch = batch.checkpoint()
    capped = loads.newest_dates(batch)
    landing.write_history_objects(capped.select(schemas.RAW_COLUMNS), landing_root)
    before = raw.read()
    if fill_gaps:
        appended = loads.backfill_fill_gaps(batch, before).select(schemas.RAW_COLUMNS)
    else:
        appended = backfill_rows(batch, before)
    appended = appended.checkpoint()
    result = raw.append(appended)
    if not result.ok:
        appended = appended.limit(0)
    loaded = appended.groupBy("symbol").agg(F.count("*").alias("loaded"))
    report = capped.select("symbol").distinct().join(loaded, "symbol", "left").select(
        "symbol", F.col("loaded").isNull().alias("skipped"),
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
    ).checkpoint()
    return RunOutcome(appended, report, result)


# -- Reference SQL (DuckDB) of an incremental run ------------------------------------

def incremental_sql(run: str, select: str) -> str:
    """CTEs ``appended`` (rows the run appends) and ``batch`` for the run ``run`` picks."""
    from barwright.operators.loads import _BATCH, _DAILY_PATH
    from barwright.operators.payload import PAYLOAD_CTES
    from barwright.sources.landing import LANDING_READ_CTES

    return PAYLOAD_CTES + LANDING_READ_CTES.replace("WITH nonempty", ", nonempty", 1) + run + _BATCH + f"""
, keys AS (SELECT DISTINCT symbol, trading_date, {_DAILY_PATH} AS object_path FROM batch),
fresh AS (SELECT * FROM keys k WHERE NOT EXISTS (
    SELECT 1 FROM ohlcv_raw o WHERE o.symbol = k.symbol AND o.trading_date = k.trading_date)),
from_landing AS (
    SELECT f.symbol AS key_symbol, r.valid, r.symbol, r.trading_date, r.open, r.high, r.low, r.close, r.volume, r.sector
    FROM fresh f JOIN landing_read r ON r.object_path = f.object_path
),
from_batch AS (
    SELECT f.symbol AS key_symbol, true AS valid, b.symbol, b.trading_date, b.open, b.high, b.low, b.close, b.volume, b.sector
    FROM fresh f JOIN batch b ON b.symbol = f.symbol AND b.trading_date = f.trading_date
    WHERE f.object_path NOT IN (SELECT object_path FROM landed_lines)
),
load_rows AS (SELECT * FROM from_landing UNION ALL SELECT * FROM from_batch),
poisoned AS (SELECT DISTINCT key_symbol FROM load_rows
             WHERE NOT valid OR symbol IS NULL OR trading_date IS NULL OR sector IS NULL),
appended AS (
    SELECT key_symbol, symbol, trading_date, open, high, low, close, volume, sector FROM load_rows
    WHERE key_symbol NOT IN (SELECT key_symbol FROM poisoned)
)
""" + select


def _ingest_sqls():
    from barwright.operators.loads import AFTER_RAW, _picked_run, _RUNS

    raw_run = _picked_run(AFTER_RAW)
    stopped_run = _RUNS + """
, picked_run AS (SELECT (SELECT run_id FROM runs_used r WHERE mode_used = 'incremental'
                         AND (state IS NULL OR state <> 'success' OR finished_at IS NULL)
                         ORDER BY started_at DESC, run_id DESC LIMIT 1) AS run_id)
"""
    rows = "SELECT symbol, trading_date, open, high, low, close, volume, sector FROM appended"
    audit = """
SELECT d.symbol, d.dates, coalesce(s.skipped, 0) AS skipped, coalesce(l.loaded, 0) AS loaded,
       coalesce(t.n, 0) + coalesce(l.loaded, 0) AS total_after
FROM (SELECT symbol, count(DISTINCT trading_date) AS dates FROM batch GROUP BY 1) d
LEFT JOIN (SELECT symbol, count(*) AS skipped FROM keys k WHERE EXISTS (
    SELECT 1 FROM ohlcv_raw o WHERE o.symbol = k.symbol AND o.trading_date = k.trading_date) GROUP BY 1) s USING (symbol)
LEFT JOIN (SELECT key_symbol AS symbol, count(*) AS loaded FROM appended GROUP BY 1) l USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS n FROM ohlcv_raw GROUP BY 1) t USING (symbol)
"""
    return incremental_sql(raw_run, rows), incremental_sql(raw_run, audit), incremental_sql(stopped_run, rows)


INGEST_INCREMENTAL_SQL, LOAD_AUDIT_SQL, RESUME_STOPPED_RUN_SQL = _ingest_sqls()
