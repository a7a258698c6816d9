"""Warehouse tables: Parquet folders that a run stages and then publishes with a single commit marker.

    <root>/<table>/<random name>/      one staged write, with a subfolder per partition if partitioned
    <root>/_staged/<number>/<run>/     metadata for the writes that a named run has completed
    <root>/_commits/<number>.json      a commit marker listing every table's folders; the latest is current

A run's writes are invisible to readers until its commit marker exists, so they take effect
atomically. Reading a table is always a plain scan. A warehouse supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bursar.sources.folders import Folder
from bursar.sources.scratch import TemporaryFolder


@dataclass(frozen=True)
class _TableMetadata:
    """A table's DDL schema, SQL partition expression, folders by partition, and latest write path."""

    schema: str
    partition_by: str | None
    folders: dict[str, str]
    last_write: str


class Warehouse:
    """A snapshot of the tables under `root`, as of the latest commit when opened, refreshed or published to.

    Without a `root`, creates an empty temporary warehouse that lasts until the Spark application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = (
            Folder(spark, root) if root else TemporaryFolder(spark, "warehouse")
        )
        self.commits = 0
        self._tables: dict[str, _TableMetadata] = {}
        self._last_steps: dict[str, str] = {}
        if markers := self.folder.entries("_commits"):
            self._open(int(markers[-1].removesuffix(".json")))

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._tables)

    def refresh(self) -> None:
        """Advance the snapshot to the latest commit, picking up other jobs' changes."""
        while self.folder.exists(_commit_marker_path(self.commits + 1)):
            self._open(self.commits + 1)

    def read(self, table: str) -> DataFrame:
        """Read a table from the current snapshot."""
        metadata = self._table(table)
        return self._scan(metadata.schema, metadata.folders.values())

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if the table does not exist yet."""
        return self.read(table) if table in self._tables else self._scan(schema, [])

    def read_partitions(self, table: str, *values: object) -> DataFrame:
        """Read the given partitions of a table without listing or opening the others."""
        metadata = self._table(table)
        return self._scan(
            metadata.schema,
            [
                metadata.folders[name]
                for name in map(str, values)
                if name in metadata.folders
            ],
        )

    def partitioning(self, table: str) -> str | None:
        """Return a table's SQL partition expression, or None if it is unpartitioned or does not exist."""
        return self._tables[table].partition_by if table in self._tables else None

    def run(self, name: str | None = None, step: str = "") -> Run:
        """Start a run, or resume the interrupted run with this `name` and `step` (e.g. a batch or delivery id)."""
        return Run(self, name, step)

    def last_step(self, name: str) -> str | None:
        """Return the step of the latest published run with this name."""
        return self._last_steps.get(name)

    def stopped_runs(self) -> list[Run]:
        """Return the named runs that staged writes after the latest commit but did not publish them."""
        runs = [
            self.run(*entry.split("@"))
            for entry in self.folder.entries(f"_staged/{self.commits + 1}")
        ]
        return [run for run in runs if run.tables]

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own run and return the written rows."""
        with self.run() as run:
            return run.replace(table, df)

    def _open(self, commit_number: int) -> None:
        marker = json.loads(self.folder.read_text(_commit_marker_path(commit_number)))
        self._tables = {
            name: _TableMetadata(**metadata)
            for name, metadata in marker["tables"].items()
        }
        self.commits, self._last_steps = commit_number, marker["steps"]

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise KeyError(f"{self.folder.root} has no table {name!r}")
        return self._tables[name]

    def _scan(self, schema: StructType | str, folders: Iterable[str]) -> DataFrame:
        paths = [self.folder.path(folder) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class Run:
    """An atomic set of writes, one per table. As a context manager, it publishes unless the block raises.

    A named run records each completed write and reuses those writes when resumed after an interruption,
    provided that nothing else was published in between. Each write returns its rows as read back from storage.
    """

    def __init__(self, warehouse: Warehouse, name: str | None, step: str):
        self.warehouse = warehouse
        self.name = name
        self.step = step
        self._number = warehouse.commits + 1
        self._before = warehouse._tables
        self._notes = f"_staged/{self._number}/{name}@{step}"
        self._requested: set[str] = set()
        self._staged = {
            table: _TableMetadata(
                **json.loads(warehouse.folder.read_text(f"{self._notes}/{table}"))
            )
            for table in (warehouse.folder.entries(self._notes) if name else [])
        }

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.publish()

    @property
    def tables(self) -> list[str]:
        """The names of the tables that this run has staged."""
        return sorted(self._staged)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`. `partition_by` is a SQL expression yielding a non-null date or integer."""
        return self._stage(table, df, partition_by, {})

    def replace_counted(self, table: str, df: DataFrame) -> int:
        """Like `replace`, but return the row count, observed during the write unless the table is already staged."""
        if table in self._staged:
            return self.replace(table, df).count()
        observation = Observation()
        self.replace(table, df.observe(observation, F.count("*").alias("rows")))
        return observation.get["rows"]

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, values: Sequence[object]
    ) -> DataFrame:
        """Overwrite the partitions whose `partition_by` value is in `values`, leaving the others unchanged."""
        replaced = set(map(str, values))
        retained_folders = {
            name: folder
            for name, folder in self._folders(table, partition_by).items()
            if name not in replaced
        }
        return self._stage(
            table,
            df.filter(F.expr(partition_by).isin(list(values))),
            partition_by,
            retained_folders,
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to an unpartitioned table, conforming it to the table's schema."""
        if table in self._before:
            df = conform(df, self._before[table].schema)
        return self._stage(table, df, None, self._folders(table, None))

    def written(self, table: str) -> DataFrame:
        """Read the rows that this run wrote to a table."""
        return self.warehouse._scan(
            self._staged[table].schema, [self._staged[table].last_write]
        )

    def publish(self) -> None:
        """Commit the run's writes atomically. Fails if another job has published since the run started."""
        steps = self.warehouse._last_steps | (
            {self.name: self.step} if self.name else {}
        )
        marker = json.dumps(
            {"tables": self._before | self._staged, "steps": steps}, default=asdict
        )
        self.warehouse.folder.create_text(_commit_marker_path(self._number), marker)
        self.warehouse.refresh()

    def _folders(self, table: str, partition_by: str | None) -> Mapping[str, str]:
        if table not in self._before:
            return {}
        if self._before[table].partition_by != partition_by:
            raise ValueError(
                f"{table!r} is partitioned by {self._before[table].partition_by}, not by {partition_by}"
            )
        return self._before[table].folders

    def _stage(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        retained_folders: Mapping[str, str],
    ) -> DataFrame:
        if table in self._requested:
            raise ValueError(
                f"a run writes each table once, and this one has written {table!r}"
            )
        self._requested.add(table)
        if table not in self._staged:
            root = self.warehouse.folder
            write_path = f"{table}/{uuid.uuid4().hex}"
            if partition_by:
                rebalanced_df = df.withColumn("part", F.expr(partition_by)).hint(
                    "rebalance", "part"
                )
                rebalanced_df.write.parquet(root.path(write_path), partitionBy="part")
                folders = {
                    entry.removeprefix("part="): f"{write_path}/{entry}"
                    for entry in root.entries(write_path)
                }
            else:
                df.write.parquet(root.path(write_path))
                folders = {write_path: write_path}
            schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
            metadata = _TableMetadata(
                schema, partition_by, {**retained_folders, **folders}, write_path
            )
            if self.name:
                root.create_text(f"{self._notes}/{table}", json.dumps(asdict(metadata)))
            self._staged[table] = metadata
        return self.written(table)


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of `df` to match a DDL `schema`, in schema order."""
    return df.select(
        [F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


def _commit_marker_path(commit_number: int) -> str:
    return f"_commits/{commit_number:012d}.json"
