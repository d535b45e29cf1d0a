"""What a sequence of ingestion runs loads, decided for all runs at once.

Run by run, each decision depends on what earlier runs left: an incremental run
skips dates that are loaded, a backfill is refused if any of its dates is, and the
first write of a daily object stands.  All of this stays within a symbol.  So
the runs' keys, far fewer and smaller than their bars, are gathered by symbol and
gone through in order; the decisions then pick the bars.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright import schemas
from barwright.operators import loads, payload, runs

#: Outcomes of a date in a run: its rows are loaded, it was there before, or the symbol's load is refused.
LOADED, SKIPPED, REFUSED = "loaded", "skipped", "refused"


def bars_of_runs(ingest_runs: DataFrame, responses: DataFrame, universe: DataFrame) -> DataFrame:
    """The bars that each run received, with ``no``, the run's place in the order of starting, and ``is_backfill``.

    Responses of unknown runs are left out.
    """
    order = Window.orderBy("started_at", "run_id")
    ordered = ingest_runs.select(
        "run_id", F.row_number().over(order).alias("no"), (runs.mode_used(F.col("mode")) == "backfill").alias("is_backfill")
    )
    known = responses.join(ordered.select("run_id"), "run_id", "left_semi")
    bars = payload.sector_enrich(payload.fetch_window_filter(loads.final_ok_responses(known), "run_id"), universe)
    return bars.join(ordered, "run_id").select("run_id", "no", "is_backfill", *schemas.RAW_COLUMNS)


def first_objects(bars: DataFrame) -> DataFrame:
    """The bars that make up each symbol and date's daily object: those of the first incremental run that has any."""
    daily = bars.where(~F.col("is_backfill"))
    first = daily.groupBy(*schemas.KEY).agg(F.min("no").alias("no"))
    return daily.join(first, [*schemas.KEY, "no"], "left_semi").select(bars.columns)


def _decide(rows: pa.Table) -> pa.Table:
    """One symbol's decisions.  Rows without ``no`` tell of a date before the first run: loaded, or what its object holds."""
    loaded, objects, batches = set(), {}, {}
    for row in rows.to_pylist():
        date = row["trading_date"]
        if row["no"] is not None:
            dates, complete = batches.setdefault((row["no"], row["is_backfill"]), (set(), []))
            dates.add(date)
            complete.append(row["fine"])
        elif row["holds"] is None:
            loaded.add(date)
        else:
            objects[date] = (row["fine"], row["holds"])
    found = []
    for (no, is_backfill), (dates, complete) in sorted(batches.items()):
        dates = sorted(dates)
        if is_backfill:
            dates = dates[-runs.VENDOR_BAR_LIMIT :]
            fresh = dates if all(complete) and not loaded.intersection(dates) else []
            new, otherwise = set(fresh), REFUSED
        else:
            fresh = [d for d in dates if d not in loaded]
            otherwise = SKIPPED
            if not all(objects[d][0] for d in fresh):
                found += [(no, d, REFUSED) for d in fresh]
                dates, fresh = [d for d in dates if d in loaded], []
            new = {held for d in fresh for held in objects[d][1]}
        found += [(no, d, LOADED if d in fresh else otherwise) for d in dates]
        loaded |= new
    no, dates, outcomes = zip(*found) if found else ((), (), ())
    symbols = pa.array([rows.column("symbol")[0].as_py()] * len(found), pa.string())
    columns = [pa.array(no, pa.int32()), symbols, pa.array(dates, pa.date32()), pa.array(outcomes, pa.string())]
    return pa.Table.from_arrays(columns, names=["no", *schemas.KEY, "outcome"])


def decisions(bars: DataFrame, objects: DataFrame, raw: DataFrame) -> DataFrame:
    """(no, symbol, trading_date, outcome) for every date of every run.

    ``objects``: (symbol, trading_date, fine, holds) of each daily object: whether all
    of its lines can be loaded, and the dates that they hold.
    """
    batches = bars.groupBy("no", "is_backfill", *schemas.KEY).agg(F.count_if(F.col("sector").isNull()).alias("missing"))
    first, last = loads.date_span(bars)
    rows = batches.select("symbol", "no", "is_backfill", "trading_date", (F.col("missing") == 0).alias("fine")).unionByName(
        objects, allowMissingColumns=True
    ).unionByName(loads.raw_keys_in_span(raw, first, last).join(bars.select("symbol").distinct(), "symbol", "left_semi"), allowMissingColumns=True)
    return rows.groupBy("symbol").applyInArrow(_decide, "no int, symbol string, trading_date date, outcome string")
