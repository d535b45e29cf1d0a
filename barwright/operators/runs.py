"""Ingestion runs: the requested date ranges, run health, and which run a job processes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Look-back of each mode, in calendar days before the run's as_of date.
BACKFILL_DAYS = 365 * 5
INCREMENTAL_DAYS = 5
# The vendor returns at most this many bars per request.
VENDOR_BAR_LIMIT = 5000


def mode_used(mode: Column) -> Column:
    """'backfill' only for exactly 'backfill'; anything else, NULL included, is incremental."""
    return F.when(F.coalesce(mode == "backfill", F.lit(False)), "backfill").otherwise("incremental")


def stopped(runs: DataFrame) -> Column:
    return F.coalesce(F.col("state") != "success", F.lit(True)) | F.col("finished_at").isNull()


def request_plan(runs: DataFrame) -> DataFrame:
    """Each run's mode and its ``[start_date, end_date)`` request range."""
    used = mode_used(F.col("mode"))
    days = F.when(used == "backfill", BACKFILL_DAYS).otherwise(INCREMENTAL_DAYS)
    return runs.select(
        "run_id", "as_of", used.alias("mode_used"),
        F.date_sub("as_of", days).alias("start_date"),
        F.date_add("as_of", 1).alias("end_date"),
    )


def run_status_report(runs: DataFrame, responses: DataFrame, resolution: DataFrame) -> DataFrame:
    """Per run: stopped or not, request outcomes, and the run that restarted it.

    ``restarted_by`` is the earliest-starting later run with the same as_of and
    mode.  Runs are joined to each other only within their (as_of, mode)
    group, never all pairs.
    """
    base = runs.select("run_id", "as_of", "started_at", mode_used(F.col("mode")).alias("mode_used"),
                       stopped(runs).alias("stopped"))
    attempts = responses.groupBy("run_id").agg(
        F.count("*").alias("attempts"), F.count_distinct("symbol").alias("symbols")
    )
    outcomes = resolution.groupBy("run_id").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "empty", "failed")]
    )
    later = base.select(
        F.col("run_id").alias("_later_id"), F.col("as_of").alias("_as_of"),
        F.col("mode_used").alias("_mode"), F.col("started_at").alias("_later_start"),
    )
    cond = (
        (base["as_of"] == later["_as_of"]) & (base["mode_used"] == later["_mode"])
        & (later["_later_start"] > base["started_at"]) & (later["_later_id"] != base["run_id"])
    )
    restarts = (
        base.where("stopped").join(later, cond, "inner")
        .groupBy("run_id").agg(F.min(F.struct("_later_start", "_later_id"))["_later_id"].alias("restarted_by"))
    )
    return (
        base.join(attempts, "run_id", "left").join(outcomes, "run_id", "left").join(restarts, "run_id", "left")
        .select(
            "run_id", "as_of", "mode_used", "stopped",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("attempts", "symbols", "ok", "empty", "failed")],
            F.when(F.col("stopped"), F.col("restarted_by")).alias("restarted_by"),
        )
    )


def runs_with_responses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    return runs.join(responses.select("run_id").distinct(), "run_id", "left_semi")


def first_run_after(runs: DataFrame, responses: DataFrame, after: dt.date | None, mode: str) -> int | None:
    """The earliest run of ``mode`` (with responses) whose as_of is after ``after``.

    This is the run that follows a store's snapshot.  When every run is older,
    the latest run of the mode is taken.  Returns the run_id, or None.
    """
    candidates = runs_with_responses(runs, responses).where(mode_used(F.col("mode")) == mode)
    if after is not None:
        row = candidates.where(F.col("as_of") > F.lit(after)).orderBy("started_at", "run_id").select("run_id").first()
        if row is not None:
            return row["run_id"]
    row = candidates.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return None if row is None else row["run_id"]


def latest_backfill_run(runs: DataFrame, responses: DataFrame) -> int | None:
    """The latest run whose mode is exactly 'backfill' and that made requests."""
    row = (
        runs_with_responses(runs, responses).where(mode_used(F.col("mode")) == "backfill")
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("run_id").first()
    )
    return None if row is None else row["run_id"]


def latest_stopped_incremental_run(runs: DataFrame, responses: DataFrame) -> int | None:
    """The latest stopped (not successful, or unfinished) incremental run that made requests."""
    row = (
        runs_with_responses(runs, responses)
        .where((mode_used(F.col("mode")) == "incremental") & stopped(runs))
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("run_id").first()
    )
    return None if row is None else row["run_id"]


# -- Reference SQL (DuckDB) over ``ingest_runs`` and ``vendor_responses`` --

REQUEST_PLAN_SQL = """
SELECT run_id, as_of,
       CASE WHEN mode = 'backfill' THEN 'backfill' ELSE 'incremental' END AS mode_used,
       CAST(as_of - CASE WHEN mode = 'backfill' THEN 1825 ELSE 5 END AS DATE) AS start_date,
       CAST(as_of + 1 AS DATE) AS end_date
FROM ingest_runs
"""


def run_status_report_sql() -> str:
    from barwright.operators.payload import PAYLOAD_CTES

    return PAYLOAD_CTES + """
, base AS (
    SELECT run_id, as_of, started_at,
           CASE WHEN mode = 'backfill' THEN 'backfill' ELSE 'incremental' END AS mode_used,
           (state IS NULL OR state <> 'success' OR finished_at IS NULL) AS stopped
    FROM ingest_runs
),
attempts AS (SELECT run_id, count(*) AS attempts, count(DISTINCT symbol) AS symbols FROM vendor_responses GROUP BY 1),
outcomes AS (
    SELECT run_id, count_if(outcome = 'ok') AS ok, count_if(outcome = 'empty') AS empty,
           count_if(outcome = 'failed') AS failed
    FROM resolution GROUP BY 1
),
restarts AS (
    SELECT b.run_id, arg_min(l.run_id, (l.started_at, l.run_id)) AS restarted_by
    FROM base b JOIN base l ON l.as_of = b.as_of AND l.mode_used = b.mode_used
         AND l.started_at > b.started_at AND l.run_id <> b.run_id
    WHERE b.stopped GROUP BY 1
)
SELECT b.run_id, b.as_of, b.mode_used, b.stopped,
       coalesce(a.attempts, 0) AS attempts, coalesce(a.symbols, 0) AS symbols,
       coalesce(o.ok, 0) AS ok, coalesce(o.empty, 0) AS empty, coalesce(o.failed, 0) AS failed,
       CASE WHEN b.stopped THEN r.restarted_by END AS restarted_by
FROM base b LEFT JOIN attempts a USING (run_id) LEFT JOIN outcomes o USING (run_id) LEFT JOIN restarts r USING (run_id)
"""
