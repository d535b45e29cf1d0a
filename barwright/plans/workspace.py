"""A job's own folder under the cluster's shared directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barwright.session import new_work_dir, shared_dir


@dataclass
class Workspace:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        shared_dir(spark)  # also sets the checkpoint folder of a bare local session
        return cls(new_work_dir(spark, name))

    @classmethod
    def at(cls, spark: SparkSession, name: str, store: str | None) -> "Workspace":
        """The lasting folder ``store``, where a job finds what its earlier runs left; a fresh one without it."""
        shared_dir(spark)
        return cls(store.rstrip("/")) if store else cls.fresh(spark, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
