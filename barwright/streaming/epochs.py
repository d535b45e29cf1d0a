"""Replay-safe micro-batch sinks and stream sources.

A ``foreachBatch`` handler writes its micro-batch's result into the folder
``epoch_id=N`` of an :class:`EpochSink`, replacing only that folder.  A batch
replayed after a restart therefore rewrites the same rows instead of adding
them twice, and handlers de-duplicate against ``earlier(N)``: the epochs
before their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barwright.session import path_exists


def stream_files(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``folder`` (files matching ``pattern``), with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Stream the stored table ``<root>/<name>.parquet`` (a file or a folder of files)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return stream_files(spark, path.toString(), schema, "*.parquet")
    return stream_files(spark, root, schema, f"{name}.parquet")


class EpochSink:
    """A Parquet table partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _all(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        schema = StructType(list(self.schema.fields) + [StructField("epoch_id", LongType(), True)])
        return self.spark.read.schema(schema).parquet(self.path)

    def earlier(self, epoch_id: int) -> DataFrame:
        rows = self._all()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.where(F.col("epoch_id") < epoch_id).select(self.schema.fieldNames())

    def of(self, epoch_id: int) -> DataFrame:
        rows = self._all()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.where(F.col("epoch_id") == epoch_id).select(self.schema.fieldNames())

    def read(self) -> DataFrame:
        rows = self._all()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.select(self.schema.fieldNames())

    def last(self) -> int | None:
        """The newest epoch that has rows."""
        rows = self._all()
        return None if rows is None else rows.agg(F.max("epoch_id")).first()[0]

    def write(self, rows: DataFrame, epoch_id: int) -> None:
        (
            rows.select(self.schema.fieldNames()).withColumn("epoch_id", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch_id").parquet(self.path)
        )


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch, epoch_id)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
