"""Batch and streaming readers for the declared tables. Schemas are never inferred.

A data directory stores each table as `<name>.<format>`, either a single file or a directory of files.
A warehouse root can be used instead, so reports can run on the loaded and updated tables.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from bursar.sources.folders import Folder
from bursar.sources.schemas import TABLES
from bursar.sources.warehouse import Warehouse

# Reader options by file format, in format detection order.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}

# Maximum files per micro-batch, which limits the work lost if a stream stops while processing a backlog.
FILES_PER_BATCH = 10_000


def load_table(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at `path` with the table's declared schema. Missing columns are null, except in CSV."""
    return spark.read.load(
        path, file_format, TABLES[name].schema, **FORMATS[file_format]
    )


def read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables from a data directory or warehouse into a dict keyed by table name."""
    warehouse = Warehouse(spark, data_dir)
    return {
        name: (
            warehouse.read(name)
            if name in warehouse.tables
            else _read_extract(spark, warehouse.folder, name)
        )
        for name in names
    }


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a data directory or warehouse in the requested order."""
    return list(read_tables_by_name(spark, data_dir, names).values())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from a data directory or warehouse."""
    return read_tables_by_name(spark, data_dir, [name])[name]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register every table in a data directory or warehouse as a temporary view for Spark SQL queries."""
    warehouse = Warehouse(spark, data_dir)
    for name in TABLES:
        with suppress(FileNotFoundError):
            _read_extract(spark, warehouse.folder, name).createOrReplaceTempView(name)
    for name in warehouse.tables:
        warehouse.read(name).createOrReplaceTempView(name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table from a data directory as a file stream."""
    folder = Folder(spark, data_dir)
    file_format = _detect_format(folder, name)
    # By default, a file stream ignores files more than a week older than the latest file.
    options = {
        **FORMATS[file_format],
        "maxFilesPerTrigger": str(files_per_batch),
        "maxFileAge": "36500d",
    }
    # A file stream rejects a path to a single file, but accepts a glob that matches a file or a directory.
    escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder.path(name))
    return spark.readStream.load(
        f"{escaped_path}.{{{file_format}}}", file_format, TABLES[name].schema, **options
    )


def is_columnar(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an extract uses a columnar format, so it can be rescanned without parsing text."""
    return _detect_format(Folder(spark, data_dir), name) in ("parquet", "orc")


def fingerprint_extracts(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> str:
    """Return a short hash of the extracts' paths, sizes and modification times to identify a delivery."""
    folder = Folder(spark, data_dir)
    signatures = [
        folder.stamp(f"{name}.{_detect_format(folder, name)}") for name in names
    ]
    return hashlib.sha256("\n".join(signatures).encode()).hexdigest()[:16]


def _read_extract(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    file_format = _detect_format(folder, name)
    return load_table(spark, name, folder.path(f"{name}.{file_format}"), file_format)


def _detect_format(folder: Folder, name: str) -> str:
    for file_format in FORMATS:
        if folder.exists(f"{name}.{file_format}"):
            return file_format
    raise FileNotFoundError(
        f"{folder.root} has no table {name!r} in any of the formats {', '.join(FORMATS)}"
    )
