"""How complete each trading day is in the landing zone, watched as a stream.

Each micro-batch leaves one row for each daily object that it holds lines of.  A
day's figures are aggregates of these rows, so late objects still count, and the
order of arrival does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from barwright import schemas
from barwright.functions.parsing import iso_date
from barwright.operators.payload import universe_scan
from barwright.plans.workspace import Workspace
from barwright.sources.landing import DAILY_PATH
from barwright.sources.tables import read_universe
from barwright.streaming.epochs import EpochSink, run_available, stream_table

ARRIVED = StructType([
    StructField("symbol", StringType()), StructField("trading_date", DateType()),
    StructField("first_written", TimestampType()), StructField("last_written", TimestampType()),
])


def arrived_objects(lines: DataFrame) -> DataFrame:
    """The daily objects among landed lines, whatever the lines hold, and when they were written."""
    daily = lines.where(F.col("object_path").rlike(DAILY_PATH)).select(
        F.regexp_extract("object_path", DAILY_PATH, 1).alias("symbol"),
        iso_date(F.regexp_extract("object_path", DAILY_PATH, 2)).alias("trading_date"), "written_at",
    )
    return daily.where(F.col("trading_date").isNotNull()).groupBy(*schemas.KEY).agg(
        F.min("written_at").alias("first_written"), F.max("written_at").alias("last_written")
    )


def completeness(arrived: DataFrame, universe: DataFrame) -> DataFrame:
    """Per date: symbols landed, configured symbols missing, first and last time of writing."""
    configured = universe_scan(universe).select("symbol", F.lit(1).alias("configured"))
    expected = configured.count()
    objects = arrived.groupBy(*schemas.KEY).agg(
        F.min("first_written").alias("first_written"), F.max("last_written").alias("last_written")
    )
    return objects.join(configured, "symbol", "left").groupBy("trading_date").agg(
        F.count("*").alias("landed"), (F.lit(expected) - F.count("configured")).alias("missing"),
        F.min("first_written").alias("first_written"), F.max("last_written").alias("last_written"),
    )


def start_arrivals(stream: DataFrame, universe: DataFrame, ws: Workspace) -> DataFrame:
    """Take in everything available and return the figures of all that ever arrived."""
    sink = EpochSink(stream.sparkSession, ws.path("arrived"), ARRIVED)
    run_available(stream, lambda batch, epoch: sink.write(arrived_objects(batch), epoch), ws.path("checkpoint"))
    return completeness(sink.read(), universe)


def landing_arrivals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the landed lines of ``root``; a restart on the same ``store`` counts nothing twice."""
    ws = Workspace.at(spark, "landing_arrivals", store)
    days = start_arrivals(stream_table(spark, root, "landed_lines", schemas.LANDED_LINES), read_universe(spark, root), ws)
    days.write.mode("overwrite").parquet(ws.path("landing_arrivals"))
    return spark.read.schema(days.schema).parquet(ws.path("landing_arrivals"))


# Reference SQL (DuckDB) over the ``landed_lines`` and ``universe`` views.
LANDING_ARRIVALS_SQL = f"""
WITH daily AS (
    SELECT regexp_extract(object_path, '{DAILY_PATH}', 1) AS symbol,
           TRY_CAST(regexp_extract(object_path, '{DAILY_PATH}', 2) AS DATE) AS trading_date, written_at
    FROM landed_lines WHERE regexp_matches(object_path, '{DAILY_PATH}')
)
SELECT trading_date, count(DISTINCT symbol) AS landed,
       (SELECT count(*) FROM (SELECT DISTINCT symbol FROM universe))
           - count(DISTINCT symbol) FILTER (symbol IN (SELECT symbol FROM universe WHERE symbol IS NOT NULL)) AS missing,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM daily WHERE trading_date IS NOT NULL GROUP BY 1
"""
