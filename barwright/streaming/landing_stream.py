"""Streaming load of daily landing objects into the raw table.

Objects arrive as a stream of landed lines, and an object's lines may arrive in
different micro-batches or runs.  What an object amounts to so far is kept as state:
its lines, how many of them can't be loaded, and when it was first written.  A
micro-batch types its own lines only, adds the loadable ones to the rows and its
counts to the state.  An object counts as loaded while none of its lines is
offending; a broken line that comes later takes the object's rows back out.  So the
result is the same however the lines are spread over batches and runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from barwright import schemas
from barwright.operators import loads
from barwright.plans.workspace import Workspace
from barwright.sources import landing
from barwright.sources.tables import read_raw
from barwright.streaming.epochs import EpochSink, run_available, stream_table

ROWS = StructType([StructField("object_path", StringType()), *schemas.RAW.fields])
OBJECTS = StructType([
    StructField("object_path", StringType()), StructField("symbol", StringType()), StructField("trading_date", DateType()),
    StructField("lines", LongType()), StructField("offending", LongType()), StructField("written_at", TimestampType()),
])


class LandingLoad:
    """The rows and object states that a stream of landed lines has left in a store."""

    def __init__(self, spark: SparkSession, raw: DataFrame, ws: Workspace):
        self.raw = raw
        self.rows = EpochSink(spark, ws.path("raw_appended"), ROWS)
        self.states = EpochSink(spark, ws.path("objects"), OBJECTS)

    def take(self, lines: DataFrame, epoch_id: int) -> None:
        """Add one micro-batch; doing so again changes nothing."""
        read = landing.landing_read(lines, keep=("written_at",)).where(F.col("kind") == "daily")
        read = read.withColumn("offends", ~F.col("valid") | landing.missing_required(read)).persist()
        counts = read.groupBy("object_path", F.col("path_symbol").alias("symbol"), F.col("path_date").alias("trading_date")).agg(
            F.count("*").alias("lines"), F.count_if("offends").alias("offending"), F.min("written_at").alias("written_at")
        )
        first, last = loads.date_span(counts)
        loaded = loads.raw_keys_in_span(self.raw, first, last).toDF("path_symbol", "path_date")
        self.rows.write(read.where(~F.col("offends")).join(loaded, ["path_symbol", "path_date"], "left_anti"), epoch_id)
        self.states.write(counts, epoch_id)
        read.unpersist()

    def objects(self) -> DataFrame:
        """The state of each object that has arrived so far."""
        return self.states.read().groupBy("object_path", "symbol", "trading_date").agg(
            F.sum("lines").alias("lines"), F.sum("offending").alias("offending"), F.min("written_at").alias("written_at")
        )

    def read(self) -> DataFrame:
        """The loaded rows: those of each symbol and date's first written object without an offending line."""
        first = F.min(F.struct("written_at", "object_path"))["object_path"].alias("object_path")
        chosen = self.objects().where(F.col("offending") == 0).groupBy(*schemas.KEY).agg(first)
        return self.rows.read().join(chosen.select("object_path"), "object_path", "left_semi").select(schemas.RAW_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Objects with an offending line, once each, and how many lines they have."""
        return self.objects().where(F.col("offending") > 0).select("object_path", "lines")


def start_landing_load(stream: DataFrame, raw: DataFrame, ws: Workspace) -> LandingLoad:
    """Take in everything available; ``quarantine`` in the store then lists the objects that can't be loaded."""
    load = LandingLoad(stream.sparkSession, raw, ws)
    run_available(stream, load.take, ws.path("checkpoint"))
    load.quarantined().write.mode("overwrite").parquet(ws.path("quarantine"))
    return load


def incremental_stream_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the landed lines of ``root`` into the raw table; returns every row appended."""
    ws = Workspace.at(spark, "incremental_stream_load", store)
    stream = stream_table(spark, root, "landed_lines", schemas.LANDED_LINES)
    return start_landing_load(stream, read_raw(spark, root), ws).read()
