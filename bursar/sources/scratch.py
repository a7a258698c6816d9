"""Intermediate tables in the cluster's shared folder.

Writing an intermediate result truncates its lineage, protects it from executor loss, and gives the
optimizer accurate size statistics, which a cached or checkpointed plan does not provide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bursar.sources.folders import Folder

_SCOPED_SCRATCHES: ContextVar[list[Scratch]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A local session without one uses `spark.sql.warehouse.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return folder or spark.conf.get("spark.sql.warehouse.dir")


class TemporaryFolder(Folder):
    """A unique subfolder of the shared folder, deleted when the Spark application exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._own = self._hadoop_path(self.root)
        self._files.mkdirs(self._own)
        self._files.deleteOnExit(self._own)

    def clear(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._own)
        self._files.delete(self._own, True)


class Scratch(TemporaryFolder):
    """A job's named intermediate tables, stored in a dedicated temporary folder.

    Reusing a name deletes the previous table, so an iterative job keeps only one copy of its state.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "scratch")
        self._spark = spark
        self._saved: dict[str, str] = {}
        _SCOPED_SCRATCHES.get([]).append(self)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame that reads the written files."""
        folder = f"{name}-{uuid.uuid4().hex}"
        df.write.parquet(self.path(folder))
        self.discard(name)
        self._saved[name] = folder
        return self._spark.read.schema(df.schema).parquet(self.path(folder))

    def save_measured(
        self, name: str, df: DataFrame, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Like `save`, but also return an aggregate `metric` observed during the write."""
        observation = Observation()
        saved_df = self.save(name, df.observe(observation, metric.alias("measure")))
        return saved_df, observation.get["measure"]

    def together(self, template_df: DataFrame, *names: str) -> DataFrame:
        """Read the named tables in a single scan. They must all have the schema of `template_df`."""
        return self._spark.read.schema(template_df.schema).parquet(
            *[self.path(self._saved[name]) for name in names]
        )

    def discard(self, *names: str) -> None:
        """Delete the named tables saved by this instance. They must not be read afterwards."""
        for name in names:
            if name in self._saved:
                self._files.delete(self._locate(self._saved.pop(name)), True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table so that downstream steps can reuse it without recomputing it."""
    return Scratch(df.sparkSession).save("rows", df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block or decorated job.

    A job's result may still depend on them, so it must be written or consumed inside the block.
    """
    scratches: list[Scratch] = []
    token = _SCOPED_SCRATCHES.set(scratches)
    try:
        yield
    finally:
        _SCOPED_SCRATCHES.reset(token)
        for scratch in scratches:
            scratch.clear()
