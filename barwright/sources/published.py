"""Published tables: the recursive-indicator table and the indicator fact.

The fact is stored in hash buckets of the symbol and published in versions.  A
version's manifest names, for each bucket, the versions whose files make it up.  A
change writes only the buckets that it touches, as files of its own, and takes the
others over from the version before.  Readers see a version once its manifest is
there, and no published file is ever written again, so that a change that fails, or
a reader of an older version, never meets a half-changed fact.

Each version also keeps ``resume``: where the series of its symbols stand, in a
small table of its own.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barwright import schemas
from barwright.session import names_in, path_exists, read_text, write_text
from barwright.sources.raw_store import observed_count

FACT_BUCKETS = 32
#: The manifest, which marks a complete version of the fact.
PUBLISHED = "_PUBLISHED"
#: A bucket made up of more versions than this is written anew by the next change.
MOST_PARTS = 64
STATES = StructType([StructField("symbol", StringType()), schemas.FACT["trading_date"], schemas.RESUMABLE_FACT["resume"]])


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_recursive_table(rows: DataFrame, path: str) -> tuple[int, int]:
    """Replace the recursive-indicator table whole; returns (rows written, distinct symbols)."""
    observation = Observation("recursive_table")
    conformed = _conform(rows, schemas.RECURSIVE).observe(observation, F.count("*").alias("rows"))
    conformed.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    written = observed_count(observation)
    # Distinct symbols are counted on the written table: observed metrics allow no DISTINCT.
    symbols = read_recursive_table(rows.sparkSession, path).select("symbol").distinct().count() if written else 0
    return written, symbols


def read_recursive_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RECURSIVE).parquet(path)


def symbol_bucket(buckets: int = FACT_BUCKETS):
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Versions of the fact under ``path``, and whether each was written to its end."""
    names = [n for n in names_in(spark, path) if n[:1] == "v" and n[1:].isdigit()]
    return {int(n[1:]): path_exists(spark, f"{path}/{n}/{PUBLISHED}") for n in names}


def newest_fact(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the fact, if there is one."""
    complete = [number for number, done in _versions(spark, path).items() if done]
    return f"{path}/v{max(complete)}" if complete else None


def _write_version(rows: DataFrame, path: str, buckets: int, parts: dict[str, list[int]]) -> str:
    """Write ``rows`` as a new version; ``parts``: the versions that other rows of each bucket are from.

    Rows are written where they are: the fact comes by symbol, and moving it again would
    give as many files.
    """
    spark = rows.sparkSession
    number = max(_versions(spark, path), default=0) + 1
    version = f"{path}/v{number}"
    if "resume" not in rows.columns:
        rows = rows.withColumn("resume", F.lit(None))
    (
        _conform(rows, schemas.RESUMABLE_FACT).withColumn("bucket", symbol_bucket(buckets))
        .sortWithinPartitions("bucket", "symbol", "trading_date")
        .write.partitionBy("bucket").parquet(f"{version}/data")
    )
    written = [n.removeprefix("bucket=") for n in names_in(spark, f"{version}/data") if n.startswith("bucket=")]
    if written:
        states = spark.read.schema(STATES).parquet(*[f"{version}/data/bucket={b}" for b in written]).where("resume is not null")
        states.withColumn("bucket", symbol_bucket(buckets)).repartition("bucket").write.partitionBy("bucket").parquet(f"{version}/states")
    parts = parts | {b: [*parts.get(b, []), number] for b in written}
    write_text(spark, f"{version}/{PUBLISHED}", json.dumps({"buckets": buckets, "parts": parts}))
    return version


def publish_fact(fact: DataFrame, path: str, buckets: int = FACT_BUCKETS) -> str:
    """Publish ``fact`` whole, as a new version, and return its folder.

    Readers go over to it once it is complete, so a write that fails leaves the
    version before it in place.  Earlier versions stay readable.
    """
    return _write_version(fact, path, buckets, {})


def _manifest(spark: SparkSession, version: str) -> dict:
    return json.loads(read_text(spark, f"{version}/{PUBLISHED}"))


def _read(spark: SparkSession, version: str, table: str, schema: StructType, only: set[str] | None = None) -> DataFrame:
    """The files of ``table`` that make up a version, of all buckets or ``only`` some."""
    path = version.rpartition("/")[0]
    parts = _manifest(spark, version)["parts"]
    folders = [f"{path}/v{n}/{table}/bucket={b}" for b, numbers in parts.items() if only is None or b in only for n in numbers]
    if table == "states":  # a version without them was published by a job that keeps none
        folders = [f for f in folders if path_exists(spark, f)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, version: str) -> DataFrame:
    return _read(spark, version, "data", schemas.FACT)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The newest published fact; without one, no rows."""
    version = newest_fact(spark, path)
    return read_version(spark, version) if version else spark.createDataFrame([], schemas.FACT)


def read_states(spark: SparkSession, version: str) -> DataFrame:
    """(symbol, trading_date, resume): where each symbol's series stands after its last published row."""
    states = _read(spark, version, "states", STATES)
    latest = F.max_by(F.struct("trading_date", "resume"), "trading_date").alias("latest")
    return states.groupBy("symbol").agg(latest).select("symbol", "latest.*")


def change_fact(version: str, added: DataFrame, replaced: DataFrame | None = None) -> str:
    """Publish a version that differs from ``version`` in some symbols, and return its folder.

    ``added`` rows join those of their symbols.  The rows in ``replaced`` stand in for
    all rows of their symbols; only the buckets of these are read and written anew.
    """
    spark = added.sparkSession
    manifest = _manifest(spark, version)
    buckets, parts, rows = manifest["buckets"], manifest["parts"], _conform(added, schemas.RESUMABLE_FACT)
    anew = {b for b, numbers in parts.items() if len(numbers) > MOST_PARTS}
    gone = None
    if replaced is not None:
        gone = replaced.select("symbol").distinct()
        anew |= {str(r.bucket) for r in gone.select(symbol_bucket(buckets).alias("bucket")).distinct().collect()}
        rows = rows.unionByName(_conform(replaced, schemas.RESUMABLE_FACT))
    if anew:
        kept = _read(spark, version, "data", schemas.RESUMABLE_FACT, anew)
        rows = rows.unionByName(kept.join(gone, "symbol", "left_anti").select(kept.columns) if gone is not None else kept)
    # These rows are from several sources, each with its own partitions.
    return _write_version(rows.repartition("symbol"), version.rpartition("/")[0], buckets, {b: n for b, n in parts.items() if b not in anew})
