"""Session settings and the shared working folder for written intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces small shuffle partitions, skew handling splits hot join keys, and
# Arrow carries the per-symbol recurrence to Python in column batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "barwright", **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh folder of
    its own, since there the local disk is shared by every executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwright-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared directory for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """(file system, path) in the terms of the store that holds ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    files, hadoop_path = _file_system(spark, path)
    return bool(files.exists(hadoop_path))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of what is in ``folder``; none if it doesn't exist."""
    files, hadoop_path = _file_system(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all."""
    files, hadoop_path = _file_system(spark, path)
    _, beside = _file_system(spark, f"{path}.{uuid.uuid4().hex}")
    out = files.create(beside)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(beside, hadoop_path):
        raise RuntimeError(f"{path} could not be written")


def read_text(spark: SparkSession, path: str) -> str:
    files, hadoop_path = _file_system(spark, path)
    source = files.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
