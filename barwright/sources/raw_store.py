"""The stored raw bar table: date-partitioned Parquet, clustered by symbol and sector.

Partitioning by ``trading_date`` lets a date-range scan read only the folders
it needs; sorting each file by symbol and sector gives tight Parquet
row-group statistics, so a symbol filter skips most row groups.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barwright import schemas
from barwright.session import names_in, path_exists


def _clustered(bars: DataFrame) -> DataFrame:
    # Hashing on (date, symbol) spreads one date over many tasks, so a date
    # that holds every symbol, or a symbol reloaded many times, is never one
    # task's work; each task then writes its rows sorted for clustering.
    return (
        bars.select(schemas.RAW_COLUMNS)
        .repartition("trading_date", "symbol")
        .sortWithinPartitions("trading_date", "symbol", "sector")
    )


def write_raw(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    _clustered(bars).write.mode(mode).partitionBy("trading_date").parquet(path)


def read_stored_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW).parquet(path).select(schemas.RAW_COLUMNS)


def scan_raw(raw: DataFrame, symbols: list[str] | None, date_from, date_to) -> DataFrame:
    """Rows of ``symbols`` (all when empty) with ``date_from <= trading_date <= date_to``."""
    out = raw.where((F.col("trading_date") >= F.lit(date_from)) & (F.col("trading_date") <= F.lit(date_to)))
    if symbols:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out


@dataclass
class AppendResult:
    rows: int
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.error is None


def append_raw(bars: DataFrame, path: str) -> AppendResult:
    """Append ``bars`` to the raw table as one all-or-nothing write.

    A row with a NULL symbol, trading_date or sector raises inside the write
    job itself, so the job aborts before its commit and nothing is appended;
    no separate validation pass reads the input twice.  The appended row count
    is observed during the same write.  Any other failure reaches the caller.
    """
    required = F.col("symbol").isNotNull() & F.col("trading_date").isNotNull() & F.col("sector").isNotNull()
    failure = F.raise_error(F.concat(
        F.lit("required field missing in bar "), F.coalesce(F.col("symbol"), F.lit("?")),
        F.lit(" "), F.coalesce(F.col("trading_date").cast("string"), F.lit("?")),
    ))
    # The check sits in a filter, so column pruning cannot drop it.
    checked = bars.select(schemas.RAW_COLUMNS).where(F.when(required, F.lit(True)).otherwise(failure.isNull()))
    observation = Observation("raw_append")
    observed = checked.observe(observation, F.count("*").alias("rows"))
    try:
        write_raw(observed, path, mode="append")
    except Exception as exc:
        message, marker = str(exc), "required field missing"
        if marker not in message:
            raise
        return AppendResult(0, message[message.index(marker):].splitlines()[0])
    return AppendResult(observed_count(observation))


def observed_count(observation: Observation, name: str = "rows") -> int:
    """The observed row count; an input with no partitions reports no metrics, which is 0."""
    try:
        return int(observation.get.get(name, 0))
    except Exception:
        return 0


class RawTable:
    """The raw table as a read-only snapshot plus the folder this package appends to.

    Reads see the union of both; appends only ever add files to
    ``appended``.  With no snapshot, the appended folder is the whole table.
    """

    def __init__(self, spark: SparkSession, appended: str, snapshot: DataFrame | None = None):
        self.spark = spark
        self.appended = appended
        self.snapshot = snapshot

    def _appended_rows(self) -> DataFrame | None:
        if not path_exists(self.spark, self.appended):
            return None
        return read_stored_raw(self.spark, self.appended)

    def read(self) -> DataFrame:
        parts = [p for p in (self.snapshot, self._appended_rows()) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schemas.RAW)
        out = parts[0].select(schemas.RAW_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(schemas.RAW_COLUMNS))
        return out

    def append(self, bars: DataFrame) -> AppendResult:
        return append_raw(bars, self.appended)


#: Marks corrections that the published fact already shows.
PUBLISHED = "_PUBLISHED"


class Corrections:
    """Bars that replace all raw rows of their symbol and date, stored beside the raw table.

    Each write is a folder of its own that counts once it is complete, so a failed one
    changes nothing, and correcting a few bars never rewrites the table.  Where several
    hold a key, the latest counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _complete(self) -> list[str]:
        paths = [f"{self.root}/{name}" for name in sorted(names_in(self.spark, self.root))]
        return [p for p in paths if path_exists(self.spark, f"{p}/_SUCCESS")]

    def write(self, bars: DataFrame) -> str:
        path = f"{self.root}/version={time.time_ns():020}"
        bars.write.parquet(path)
        return path

    def unpublished(self) -> list[str]:
        return [p for p in self._complete() if not path_exists(self.spark, f"{p}/{PUBLISHED}")]

    def applied(self, raw: DataFrame) -> DataFrame:
        """``raw`` with every corrected key's rows replaced."""
        paths = self._complete()
        if not paths:
            return raw
        stored = self.spark.read.option("basePath", self.root).parquet(*paths)
        newest = stored.groupBy(schemas.KEY).agg(F.max_by(F.struct(*schemas.RAW_COLUMNS), "version").alias("bar")).select("bar.*")
        return raw.join(newest, schemas.KEY, "left_anti").select(schemas.RAW_COLUMNS).unionByName(newest)
