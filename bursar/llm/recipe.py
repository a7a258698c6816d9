"""Configuration and helpers shared by the corpus jobs and pipeline. The operators do not depend on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.llm.packing import pack_documents
from bursar.llm.urls import ALLOW, BLOCK, SiteRule

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
CONTEXT_LENGTH = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled as good and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3 cyclically to the sources, sorted by code point with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_idx % 3 + 1)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` and add a CRC-32 of each segment's ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    segments = pack_documents(
        docs,
        os.path.join(resolved_dir, TOKENIZER_FILE),
        end_id=END_ID,
        window=CONTEXT_LENGTH,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "copy",
        "ids",
    )
