"""Readers for the stored relations, each with its declared schema.

Every reader takes the folder that holds ``<name>.parquet`` tables; no path is
built in.  Parquet scans keep predicate pushdown and column pruning, so a
caller that selects two columns of ``ohlcv_raw`` reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read one table and cast it to ``schema`` (column order included)."""
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_universe(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "universe", schemas.UNIVERSE)


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ohlcv_raw", schemas.RAW)


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines", schemas.LANDED_LINES)


def read_vendor_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_responses", schemas.VENDOR_RESPONSES)


def read_ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_runs", schemas.INGEST_RUNS)
