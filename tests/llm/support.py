"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int32(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Three synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "north": "th er an in ou st wh ing ed sh ly nd".split(),
    "south": "ci ón za do que ra mi ja ñe co lla ví".split(),
    "east": "ка ро ни ст ва ло жи де ть ой му ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 345 ?!",
    "one",
    "nul\x00inside \x1f a\u00a0b c\u2028d \x85",
    "𝒙 İ ǅ é e\u0301 \u0301 漢字 🙂\u200d🙂",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "w" * 70_000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate random text in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def is_held_out(doc_id: int) -> bool:
    """Return whether the jobs exclude this document from training."""
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a corpus table DataFrame coalesced to two partitions. Omitted trailing columns are null."""
    return spark.createDataFrame(_make_arrow_table(table_name, rows)).coalesce(2)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns with the given space-separated names, plus one whose name requires quoting."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*column_names.split(), "a.b `c`")}
    )


def assert_matches_corpus_sql(
    actual_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that the DataFrame matches a packaged SQL query run in DuckDB, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            (resources.files("bursar.llm") / "sql" / f"{query_name}.sql").read_text()
        )
        assert_rows(actual_df.select(expected.columns), expected.fetchall())


def _make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )
