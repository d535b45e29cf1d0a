"""Keeping the published fact current while raw bars arrive as a stream.

Each micro-batch adds its rows to the accumulated raw table.  Symbols that only got
later bars go on from their stored state; those with a late bar, which shifts every
later row number and recursive value, are computed again from their history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.plans import publishing
from barwright.plans.workspace import Workspace
from barwright.sources import published
from barwright.streaming.epochs import EpochSink, run_available, stream_table


def start_fact_refresh(stream: DataFrame, ws: Workspace) -> str:
    spark = stream.sparkSession
    raw = EpochSink(spark, ws.path("raw"), schemas.RAW)
    fact_path = ws.path("fact")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        raw.write(batch, epoch_id)
        publishing.refresh_fact(raw.of(epoch_id), raw.earlier(epoch_id + 1), fact_path)

    run_available(stream, handle, ws.path("checkpoint"))
    return fact_path


def stream_fact_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the raw bars of ``root`` and return the fact as published after the last batch."""
    ws = Workspace.at(spark, "stream_fact_refresh", store)
    stream = stream_table(spark, root, "ohlcv_raw", schemas.RAW)
    fact_path = start_fact_refresh(stream, ws)
    return published.read_fact(spark, fact_path)
