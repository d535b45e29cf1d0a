"""Set lookups between a run's batch and the stored raw bars.

A run's batch is small next to the raw table, and covers a short date range.
Every lookup therefore first restricts the raw side to the batch's date span
(pushed down to the Parquet scan, or pruning date partitions of a stored raw
table), and only then joins on (symbol, trading_date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright import schemas
from barwright.functions.keys import daily_object_path
from barwright.operators import payload, runs


def date_span(df: DataFrame):
    """(earliest, latest) trading_date of ``df`` as Python dates; (None, None) when empty."""
    row = df.agg(F.min("trading_date").alias("lo"), F.max("trading_date").alias("hi")).first()
    return row["lo"], row["hi"]


def raw_keys_in_span(raw: DataFrame, lo, hi) -> DataFrame:
    """Raw (symbol, trading_date) keys between two dates (inclusive), repeats collapsed map-side."""
    if lo is None:
        return raw.select(schemas.KEY).limit(0)
    inside = (F.col("trading_date") >= F.lit(lo)) & (F.col("trading_date") <= F.lit(hi))
    return raw.where(inside).select(schemas.KEY).distinct()


def final_ok_responses(responses: DataFrame) -> DataFrame:
    """Responses that count for their (run, symbol) with outcome 'ok'."""
    final = payload.attempt_resolution(responses).where(F.col("outcome") == "ok").select("response_id")
    return responses.join(final, "response_id", "left_semi")


def run_batch(responses: DataFrame, universe: DataFrame, run_id: int) -> DataFrame:
    """The batch of run ``run_id``: enriched, windowed bars of its final ok responses."""
    mine = responses.where(F.col("run_id") == F.lit(run_id))
    bars = payload.fetch_window_filter(final_ok_responses(mine))
    return payload.sector_enrich(bars, universe).select(schemas.SOURCED_BARS.fieldNames())


def existing_dates(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct batch keys that already have at least one raw row."""
    lo, hi = date_span(batch)
    candidates = batch.select(schemas.KEY).distinct()
    return candidates.join(raw_keys_in_span(raw, lo, hi), schemas.KEY, "left_semi")


def incremental_new_rows(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Batch rows whose key has no raw row; repeats inside the batch are kept."""
    lo, hi = date_span(batch)
    return batch.join(raw_keys_in_span(raw, lo, hi), schemas.KEY, "left_anti").select(batch.columns)


def newest_dates(batch: DataFrame, limit: int = runs.VENDOR_BAR_LIMIT) -> DataFrame:
    """Rows of each symbol's ``limit`` newest distinct dates (all rows of those dates)."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trading_date").desc())
    return batch.withColumn("_rank", F.dense_rank().over(newest_first)).where(F.col("_rank") <= limit).drop("_rank")


def backfill_gate(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """A symbol's whole batch, only when none of its batch dates is in the raw table.

    Raw rows of the symbol outside the batch's dates do not block it.
    """
    capped = newest_dates(batch)
    blocked = existing_dates(capped, raw).select("symbol").distinct()
    return capped.join(blocked, "symbol", "left_anti").select(batch.columns)


def without_null_sector_symbols(batch: DataFrame) -> DataFrame:
    """Drops every row of a symbol whose batch carries a NULL sector."""
    bad = batch.where(F.col("sector").isNull()).select("symbol").distinct()
    return batch.join(bad, "symbol", "left_anti").select(batch.columns)


def backfill_fill_gaps(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Every batch row whose key the raw table lacks (holes are filled, overlaps skipped)."""
    return incremental_new_rows(without_null_sector_symbols(newest_dates(batch)), raw)


def union_batches(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union of the raw rows and a batch: nothing is deduplicated."""
    return raw.select(schemas.RAW_COLUMNS).unionByName(batch.select(schemas.RAW_COLUMNS))


def group_bars_by_day(batch: DataFrame) -> DataFrame:
    """One row per batch key: its row count and daily landing object."""
    return batch.groupBy(schemas.KEY).agg(F.count("*").alias("bars")).select(
        *schemas.KEY, "bars", daily_object_path().alias("object_path")
    )


def landing_skip_existing(batch: DataFrame, landed: DataFrame) -> DataFrame:
    """Per batch key: its daily object path and whether that object already exists."""
    keys = batch.select(schemas.KEY).distinct().withColumn("object_path", daily_object_path())
    present = landed.select("object_path").distinct().withColumn("landed", F.lit(True))
    return keys.join(present, "object_path", "left").select(
        *schemas.KEY, "object_path", F.coalesce(F.col("landed"), F.lit(False)).alias("landed")
    )


# -- Reference SQL (DuckDB) --------------------------------------------------------
# The run is chosen as the jobs choose it: the first incremental run dated after
# the raw table's newest bar (or the landing zone's newest object), else the latest
# incremental run; for backfills the latest backfill run.  All need responses.

_RUNS = """
, runs_used AS (
    SELECT *, CASE WHEN mode = 'backfill' THEN 'backfill' ELSE 'incremental' END AS mode_used
    FROM ingest_runs WHERE run_id IN (SELECT run_id FROM vendor_responses)
)
"""


def _picked_run(after: str) -> str:
    return _RUNS + f"""
, picked_run AS (SELECT coalesce(
    (SELECT run_id FROM runs_used WHERE mode_used = 'incremental' AND as_of > ({after})
     ORDER BY started_at, run_id LIMIT 1),
    (SELECT run_id FROM runs_used WHERE mode_used = 'incremental' ORDER BY started_at DESC, run_id DESC LIMIT 1)) AS run_id)
"""


AFTER_RAW = "SELECT max(trading_date) FROM ohlcv_raw"
AFTER_LANDING = "SELECT CAST(max(written_at) AS DATE) FROM landed_lines"
BACKFILL_RUN = _RUNS + """
, picked_run AS (SELECT (SELECT run_id FROM runs_used WHERE mode_used = 'backfill'
                         ORDER BY started_at DESC, run_id DESC LIMIT 1) AS run_id)
"""

_BATCH = """
, batch AS (
    SELECT response_id, entry_no, symbol, trading_date, open, high, low, close, volume, sector
    FROM final_bars WHERE run_id = (SELECT run_id FROM picked_run)
),
capped AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS k FROM batch)
    WHERE k <= 5000
)
"""
_SOURCED = "response_id, entry_no, symbol, trading_date, open, high, low, close, volume, sector"
_RAW8 = "symbol, trading_date, open, high, low, close, volume, sector"
_IN_RAW = "EXISTS (SELECT 1 FROM ohlcv_raw o WHERE o.symbol = {t}.symbol AND o.trading_date = {t}.trading_date)"


def batch_sql(run: str) -> str:
    from barwright.operators.payload import PAYLOAD_CTES

    return PAYLOAD_CTES + run + _BATCH


EXISTING_DATES_SQL = batch_sql(_picked_run(AFTER_RAW)) + (
    f"SELECT DISTINCT symbol, trading_date FROM batch b WHERE {_IN_RAW.format(t='b')}"
)
INCREMENTAL_NEW_ROWS_SQL = batch_sql(_picked_run(AFTER_RAW)) + (
    f"SELECT {_SOURCED} FROM batch b WHERE NOT {_IN_RAW.format(t='b')}"
)
UNION_BATCHES_SQL = batch_sql(_picked_run(AFTER_RAW)) + (
    f"SELECT {_RAW8} FROM ohlcv_raw UNION ALL SELECT {_RAW8} FROM batch"
)
_DAILY_PATH = "'ticker=' || symbol || '/dt=' || strftime(trading_date, '%Y-%m-%d') || '.json'"
GROUP_BARS_BY_DAY_SQL = batch_sql(_picked_run(AFTER_LANDING)) + (
    f"SELECT symbol, trading_date, count(*) AS bars, {_DAILY_PATH} AS object_path FROM batch GROUP BY 1, 2"
)
LANDING_SKIP_EXISTING_SQL = batch_sql(_picked_run(AFTER_LANDING)) + f"""
SELECT symbol, trading_date, object_path, object_path IN (SELECT object_path FROM landed_lines) AS landed
FROM (SELECT DISTINCT symbol, trading_date, {_DAILY_PATH} AS object_path FROM batch)
"""
BACKFILL_GATE_SQL = batch_sql(BACKFILL_RUN) + f"""
SELECT {_SOURCED} FROM capped
WHERE symbol NOT IN (SELECT c.symbol FROM capped c WHERE {_IN_RAW.format(t='c')})
"""
BACKFILL_FILL_GAPS_SQL = batch_sql(BACKFILL_RUN) + f"""
SELECT {_RAW8} FROM capped c
WHERE c.symbol NOT IN (SELECT symbol FROM capped WHERE sector IS NULL) AND NOT {_IN_RAW.format(t='c')}
"""
INGEST_BACKFILL_SQL = batch_sql(BACKFILL_RUN) + f"""
SELECT {_RAW8} FROM capped
WHERE symbol NOT IN (SELECT c.symbol FROM capped c WHERE {_IN_RAW.format(t='c')})
  AND symbol NOT IN (SELECT symbol FROM capped WHERE sector IS NULL)
"""
LANDING_WRITE_HISTORY_SQL = batch_sql(BACKFILL_RUN) + f"""
SELECT 'ticker=' || symbol || '/full_history.json' AS object_path,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC, open NULLS FIRST, high NULLS FIRST,
            low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) AS INTEGER) AS line_no,
       {_RAW8}
FROM capped
"""
LANDING_WRITE_DAILY_SQL = batch_sql(_picked_run(AFTER_LANDING)) + f"""
SELECT {_DAILY_PATH} AS object_path, {_RAW8} FROM batch
WHERE {_DAILY_PATH} NOT IN (SELECT object_path FROM landed_lines)
"""
REVISION_AUDIT_SQL = batch_sql(_picked_run(AFTER_RAW)) + """
, raw_rounded AS (
    SELECT symbol, trading_date, CAST(printf('%.4f', open) AS DOUBLE) AS open, CAST(printf('%.4f', high) AS DOUBLE) AS high,
           CAST(printf('%.4f', low) AS DOUBLE) AS low, CAST(printf('%.4f', close) AS DOUBLE) AS close, volume
    FROM ohlcv_raw
)
SELECT w.response_id, w.entry_no, w.symbol, w.trading_date, w.close,
       (SELECT count(*) FROM ohlcv_raw o WHERE o.symbol = w.symbol AND o.trading_date = w.trading_date) AS raw_rows
FROM windowed_bars w
WHERE EXISTS (SELECT 1 FROM ohlcv_raw o WHERE o.symbol = w.symbol AND o.trading_date = w.trading_date)
  AND NOT EXISTS (SELECT 1 FROM raw_rounded r WHERE r.symbol = w.symbol AND r.trading_date = w.trading_date
                  AND r.open IS NOT DISTINCT FROM w.open AND r.high IS NOT DISTINCT FROM w.high
                  AND r.low IS NOT DISTINCT FROM w.low AND r.close IS NOT DISTINCT FROM w.close
                  AND r.volume IS NOT DISTINCT FROM w.volume)
"""
