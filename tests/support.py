"""Shared test helpers for building small tables and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bursar.sources.schemas import BANK_TABLES, CLAIM_TABLES, TABLES
from bursar.sources.warehouse import Warehouse

INPUT_TABLES = (*BANK_TABLES, *CLAIM_TABLES, "transaction_feed", "claim_requests")

# Force small tables through the large-scale code paths by lowering the hot-key threshold and disabling auto-broadcast.
LARGE_SCALE_SETTINGS = {
    "bursar.hotKeys.sampleFraction": "1.0",
    "bursar.hotKeys.minRows": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,0)": pa.decimal128(3, 0),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Dates, timestamps and decimals may be given as strings. Omitted trailing columns are null.
    """
    columns = TABLES[name].columns
    records = [
        {
            column: typed(value, kind)
            for (column, kind), value in zip(columns.items(), row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[kind] for column, kind in columns.items()}),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the named table's schema. See `make_arrow_table` for the row format."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name].schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def read_stored_rows(
    spark: SparkSession, warehouse: str, *names: str
) -> dict[str, list[tuple]]:
    """Return the published rows of the named warehouse tables (all by default)."""
    store = Warehouse(spark, warehouse)
    return {
        name: collect_sorted_rows(store.read(name)) for name in names or store.tables
    }


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), _sort_rows(relation.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns and rows match the DuckDB result, allowing only floating-point rounding error."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_rows(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that the rows match `expected` in any order, allowing only floating-point rounding error."""
    actual = collect_sorted_rows(df)
    for got, wanted in zip(actual, _sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} should be {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def typed(value, kind: str):
    """Convert a value to match Spark type `kind`, parsing date, timestamp and decimal strings."""
    if value is None:
        return None
    if kind.startswith("decimal"):
        return Decimal(value)
    if isinstance(value, str) and kind in ("date", "timestamp_ntz"):
        return (date if kind == "date" else datetime).fromisoformat(value)
    return value
