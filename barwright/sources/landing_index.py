"""Which daily objects were written to the landing zone, and where they are.

The index is a small table of object keys, partitioned by date.  Objects are
written into a folder of their own version first and entered here afterwards.
Readers see entered objects only, so a write that fails midway leaves nothing
that could be loaded, or that could keep the next try from landing its objects.
A run looks up its own dates here and reads no text of other objects.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from barwright.functions.keys import daily_object_path
from barwright.session import path_exists

ENTRIES = StructType([
    StructField("object_path", StringType()), StructField("version", StringType()), StructField("dt", DateType()),
])


def new_version() -> str:
    """A folder name for one write; later writes have greater names."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def enter(keys: DataFrame, root: str, version: str) -> None:
    """Enter the objects of ``keys`` (symbol, trading_date), which were written as ``version``."""
    entries = keys.select(daily_object_path().alias("object_path"), F.lit(version).alias("version"), F.col("trading_date").alias("dt"))
    entries.distinct().repartition("dt").write.mode("append").partitionBy("dt").parquet(f"{root}/index")


def entered(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """The entered objects with dates from ``first`` to ``last``; of several writes of one object, the earliest."""
    if not path_exists(spark, f"{root}/index"):
        return spark.createDataFrame([], ENTRIES)
    entries = spark.read.schema(ENTRIES).parquet(f"{root}/index")
    if first is not None:
        entries = entries.where((F.col("dt") >= F.lit(first)) & (F.col("dt") <= F.lit(last)))
    return entries.groupBy("object_path", "dt").agg(F.min("version").alias("version"))
