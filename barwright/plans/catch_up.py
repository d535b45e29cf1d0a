"""Catching up after an outage: all ingestion runs that a store has not seen yet, as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators import loads, quality, replay, staging
from barwright.plans import publishing
from barwright.plans.workspace import Workspace
from barwright.session import names_in, path_exists, write_text
from barwright.sources import landing, published
from barwright.sources.raw_store import RawTable
from barwright.sources.tables import (
    read_ingest_runs, read_landed_lines, read_raw, read_universe, read_vendor_responses,
)

DONE = "_DONE"


def _plan(bars: DataFrame, zone: landing.LandingZone, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that the runs append, with ``run_id``; outcome of each run, symbol and date)."""
    own = replay.first_objects(bars)
    keys = own.select(schemas.KEY).distinct()
    landed = landing.landing_read(zone.lines(keys)).checkpoint()
    landed = landed.withColumn("fine", F.col("valid") & ~landing.missing_required(landed))
    landed_keys = landed.select(F.col("path_symbol").alias("symbol"), F.col("path_date").alias("trading_date")).distinct()
    new = own.join(landed_keys, schemas.KEY, "left_anti")
    # What each daily object holds, by the symbol and date of its path.
    path = [F.col("path_symbol").alias("key_symbol"), F.col("path_date").alias("key_date")]
    content = landed.select(*path, "fine", *schemas.RAW_COLUMNS).union(
        new.select("symbol", "trading_date", F.col("sector").isNotNull(), *schemas.RAW_COLUMNS)
    )
    objects = content.groupBy(F.col("key_symbol").alias("symbol"), F.col("key_date").alias("trading_date")).agg(
        F.bool_and("fine").alias("fine"),
        F.collect_set(F.when(F.col("symbol") == F.col("key_symbol"), F.col("trading_date"))).alias("holds"),
    )
    outcomes = replay.decisions(bars, objects, raw).checkpoint()
    run_of = bars.select("no", "run_id", "is_backfill").distinct()
    loaded = outcomes.where(F.col("outcome") == replay.LOADED).join(run_of, "no")
    wanted = loaded.where(~F.col("is_backfill")).select("run_id", F.col("symbol").alias("key_symbol"), F.col("trading_date").alias("key_date"))
    daily = wanted.join(content, ["key_symbol", "key_date"]).select("run_id", *schemas.RAW_COLUMNS)
    whole = bars.join(loaded.where("is_backfill").select("run_id", *schemas.KEY), ["run_id", *schemas.KEY], "left_semi")
    return daily.union(whole.select("run_id", *schemas.RAW_COLUMNS)), outcomes.join(run_of.select("no", "run_id"), "no")


def _land(bars: DataFrame, zone: landing.LandingZone) -> None:
    """Write the runs' new daily objects, and of each symbol the history object of its last backfill."""
    landing.write_daily_objects(zone.without_object(replay.first_objects(bars).select(schemas.RAW_COLUMNS)).checkpoint(), zone.root)
    backfills = bars.where("is_backfill")
    last = backfills.groupBy("symbol").agg(F.max("no").alias("no"))
    landing.write_history_objects(loads.newest_dates(backfills.join(last, ["symbol", "no"], "left_semi")), zone.root)


def catch_up_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Work through all runs that ``store`` has not seen, as if one by one, then publish the fact once.

    Returns the rows that these runs append, each with its ``run_id``.  The store keeps
    landing objects, appended raw rows, the fact, its ``quality_report``, and a
    ``load_report`` of each catch-up.  A job that was stopped goes on with the rows
    it had decided on, and appends none of them twice.
    """
    ws = Workspace.at(spark, "catch_up_runs", store)
    raw = RawTable(spark, ws.path("raw_appended"), read_raw(spark, root))
    finished = [n for n in names_in(spark, ws.path("catch_up")) if path_exists(spark, ws.path(f"catch_up/{n}/{DONE}"))]
    here = ws.path(f"catch_up/{len(finished)}")
    if not path_exists(spark, f"{here}/rows/_SUCCESS"):
        pending = read_ingest_runs(spark, root)
        for name in finished:
            pending = pending.join(spark.read.parquet(ws.path(f"catch_up/{name}/runs")), "run_id", "left_anti")
        pending.select("run_id").write.mode("overwrite").parquet(f"{here}/runs")
        bars = replay.bars_of_runs(pending, read_vendor_responses(spark, root), read_universe(spark, root)).checkpoint()
        zone = landing.LandingZone(read_landed_lines(spark, root), ws.path("landing"))
        rows, outcomes = _plan(bars, zone, raw.read())
        report = outcomes.groupBy("run_id", "symbol").agg(
            F.count("*").alias("dates"), *[F.count_if(F.col("outcome") == o).alias(o) for o in (replay.SKIPPED, replay.REFUSED, replay.LOADED)]
        )
        report.write.mode("overwrite").parquet(f"{here}/load_report")
        _land(bars, zone)
        rows.write.mode("overwrite").parquet(f"{here}/rows")
    rows = spark.read.parquet(f"{here}/rows")
    # The append is all or nothing: after a stop, either all of the rows are there or none.
    missing = rows.join(raw.read().select(schemas.KEY).distinct(), schemas.KEY, "left_anti")
    result = raw.append(missing.checkpoint())
    if not result.ok:
        raise RuntimeError(f"the rows in {here}/rows were not appended: {result.error}")
    version = publishing.refresh_fact(rows.select(schemas.RAW_COLUMNS), raw.read(), ws.path("fact"))
    report = quality.quality_report(staging.staged_bars(raw.read()), published.read_version(spark, version))
    report.write.mode("overwrite").parquet(ws.path("quality_report"))
    write_text(spark, f"{here}/{DONE}", "")
    return rows
