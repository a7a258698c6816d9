"""Warehouse tables that are updated incrementally by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bursar.scale.groups import aggregate_by_key
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join, sized_join
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import materialize
from bursar.sources.warehouse import Run, Warehouse, conform


def block_by_id(column: str, bits: int = 16) -> str:
    """Return SQL that groups ids into blocks of 2 ** `bits`. Larger blocks suit ids that arrive in long sequences."""
    return f"shiftright(CAST({column} AS bigint), {bits})"


def block_by_day(column: str, days: int = 1) -> str:
    """Return SQL that groups a date or timestamp column into blocks of `days` consecutive days."""
    return f"unix_date(CAST({column} AS date)) div {days}"


@dataclass(frozen=True)
class LiveTable:
    """A table clustered by the SQL expression `block`, so that rows ingested together are co-located.

    Blocks are assigned to partitions round-robin. The partition count is the session's shuffle
    partition count when the table is first written, so it is bounded regardless of the id
    distribution. A table without a `key` is append-only.
    """

    name: str
    schema: str
    block: str
    key: Sequence[str] = ()

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it has not been written yet."""
        return warehouse.read_or_empty(self.name, self.schema)

    def near(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to, or the full table if it is unpartitioned."""
        partition_by = warehouse.partitioning(self.name)
        return (
            warehouse.read_partitions(
                self.name, *_collect_partition_values(df, partition_by)
            )
            if partition_by
            else self.read(warehouse)
        )

    def matching(self, warehouse: Warehouse, df: DataFrame, *on: str) -> DataFrame:
        """Return stored rows that match `df` on the join keys, scanning only the partitions selected by `near`."""
        stored_df = self.near(warehouse, df)
        if self.name not in warehouse.tables:
            return stored_df
        return lookup_join(
            stored_df, _get_distinct_keys(df, on), on, "left_semi"
        ).select(stored_df.columns)

    def replace(self, run: Run, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        run.replace(
            self.name,
            conform(df, self.schema),
            f"coalesce(pmod({self.block}, {partition_count}), -1)",
        )

    def update(
        self,
        run: Run,
        df: DataFrame,
        removed: DataFrame | None = None,
        row_count: int | None = None,
    ) -> None:
        """Upsert `df` by key and delete the stored rows whose keys appear in `removed`.

        Both inputs are read more than once, so they should be materialized. A table that was loaded
        unpartitioned gets a one-time full rewrite. If the table's keys are unique, pass its approximate
        `row_count` to skip the scan that sizes the join and detects hot keys.
        """
        warehouse, df = run.warehouse, conform(df, self.schema)
        changes = (
            df if removed is None else df.unionByName(removed, allowMissingColumns=True)
        )

        def apply_changes(stored_df: DataFrame) -> DataFrame:
            if not self.key:
                return df.unionByName(stored_df)
            changed_keys = _get_distinct_keys(changes, self.key)
            if row_count is None:
                return df.unionByName(
                    lookup_join(stored_df, changed_keys, self.key, "left_anti")
                )
            return df.unionByName(
                sized_join(stored_df, changed_keys, self.key, "left_anti", row_count)
            )

        if partition_by := warehouse.partitioning(self.name):
            if affected_partitions := _collect_partition_values(changes, partition_by):
                merged_df = apply_changes(
                    warehouse.read_partitions(self.name, *affected_partitions)
                )
                run.replace_partitions(
                    self.name, merged_df, partition_by, affected_partitions
                )
        else:
            self.replace(
                run,
                (
                    apply_changes(warehouse.read(self.name))
                    if self.name in warehouse.tables
                    else df
                ),
            )

    def update_computed(self, run: Run, df: DataFrame) -> DataFrame:
        """Materialize `df`, apply it with `update` and return it. A new table is written directly, without a copy."""
        if self.name not in run.warehouse.tables:
            self.replace(run, df)
            return run.written(self.name)
        materialized_df = materialize(df)
        self.update(run, materialized_df)
        return materialized_df

    def seed(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Initialize the table with `df` unless it already exists in the warehouse."""
        if self.name not in warehouse.tables:
            with warehouse.run() as run:
                self.replace(run, df)


def _get_distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys = df.select(*columns)
    return aggregate_by_key(
        keys, HotKeys(keys, *columns), lambda subset_df: subset_df.distinct()
    )


def _collect_partition_values(df: DataFrame, partition_by: str) -> list[int]:
    return [value for (value,) in df.selectExpr(partition_by).distinct().collect()]


LEDGER = LiveTable(
    "bank_transactions",
    TABLES["bank_transactions"].schema,
    block_by_id("transaction_id", bits=24),
    ["transaction_id"],
)
CLAIMS = LiveTable(
    "claims", TABLES["claims"].schema, block_by_id("claim_id"), ["claim_id"]
)
PAYMENTS = LiveTable("payments", TABLES["payments"].schema, block_by_id("claim_id"))
FRAUD_CASES = LiveTable(
    "fraud_cases", TABLES["fraud_cases"].schema, block_by_id("claim_id")
)
