"""Streaming decode of vendor responses into enriched bars.

Each (run_id, symbol) pair resolves once: at its first accepted-ok or empty
response.  The resolved pairs of earlier micro-batches are the stream's
state, kept as an epoch-partitioned table; later attempts of a resolved pair
are ignored, and pairs that have not succeeded yet are reported as failed so
far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from barwright import schemas
from barwright.operators import payload
from barwright.plans.workspace import Workspace
from barwright.sources.tables import read_universe
from barwright.streaming.epochs import EpochSink, run_available, stream_table

RESOLVED = StructType([
    StructField("run_id", LongType(), True), StructField("symbol", StringType(), True),
    StructField("response_id", LongType(), True), StructField("outcome", StringType(), True),
])
BARS = StructType([StructField("run_id", LongType(), True), *schemas.SOURCED_BARS.fields])


def decode_batch(responses: DataFrame, universe: DataFrame, resolved_before: DataFrame):
    """One micro-batch: (bars of newly resolved ok pairs, newly resolved pairs, pairs still failing)."""
    pending = responses.join(resolved_before.select("run_id", "symbol"), ["run_id", "symbol"], "left_anti")
    resolution = payload.attempt_resolution(pending)
    resolved = resolution.where(F.col("outcome") != "failed").select(RESOLVED.fieldNames())
    failing = resolution.where(F.col("outcome") == "failed").select("run_id", "symbol", "attempts")
    winners = resolved.where(F.col("outcome") == "ok").select("response_id")
    bars = payload.fetch_window_filter(pending.join(winners, "response_id", "left_semi"), "run_id")
    enriched = payload.sector_enrich(bars, universe).select(BARS.fieldNames())
    return enriched, resolved, failing


def start_payload_decode(stream: DataFrame, universe: DataFrame, ws: Workspace) -> EpochSink:
    spark = stream.sparkSession
    bars = EpochSink(spark, ws.path("bars"), BARS)
    resolved = EpochSink(spark, ws.path("resolved"), RESOLVED)
    failing = EpochSink(spark, ws.path("failed_attempts"), StructType([
        StructField("run_id", LongType(), True), StructField("symbol", StringType(), True),
        StructField("attempts", LongType(), True)]))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new_bars, new_resolved, still_failing = decode_batch(batch, universe, resolved.earlier(epoch_id))
        bars.write(new_bars, epoch_id)
        failing.write(still_failing, epoch_id)
        resolved.write(new_resolved, epoch_id)

    run_available(stream, handle, ws.path("checkpoint"))
    # A request that a later attempt answered has not failed.
    failed = failing.read().join(resolved.read().select("run_id", "symbol"), ["run_id", "symbol"], "left_anti")
    failed = failed.groupBy("run_id", "symbol").agg(F.sum("attempts").alias("attempts"))
    failed.write.mode("overwrite").parquet(ws.path("failed_requests"))
    return bars


def stream_payload_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the vendor responses of ``root``; returns the bars of every final ok response."""
    ws = Workspace.at(spark, "stream_payload_ingest", store)
    stream = stream_table(spark, root, "vendor_responses", schemas.VENDOR_RESPONSES)
    return start_payload_decode(stream, read_universe(spark, root), ws).read()
