"""Turn raw documents into packed training sequences: `python corpus_pipeline.py <data folder> <output folder>`.

Each stage takes the Spark session, the previous stage's output, and the data folder. All but the
last preserve the input schema. Each result is written as Parquet to the cluster's shared folder and
read back, so losing an executor only requires recomputing part of one stage.

Every stage reads texts of any length without truncation and returns empty output for empty input.
Extra columns of any name are passed through until packing drops them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from bursar.llm import recipe
from bursar.llm.language import fit_language_model, filter_by_language_score
from bursar.llm.mixing import apply_mix, plan_mix
from bursar.llm.near_duplicates import drop_near_duplicates
from bursar.llm.quality_rules import fit_log_ratios, filter_by_quality
from bursar.session import build_session
from bursar.sources.scratch import Scratch, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as mostly written in one of the corpus's labelled languages.

    Null texts and texts without letters are dropped; a score of exactly 0.5 passes. A null `lang` only excludes
    a row from training, but if every `lang` is null the result is empty. Duplicate rows are treated identically.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled as good.

    Null and empty texts count as too short, and thresholds are inclusive. If no document is labelled
    as good, only the length and repetition rules apply. Duplicate rows are treated identically.
    """
    return filter_by_quality(
        docs, fit_log_ratios(docs, recipe.read_trusted_ids(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near-duplicates.

    The similarity threshold is 0.8, inclusive. Identical rows are duplicates, as are all texts with no words.
    A null id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their original id.

    Null is a valid source and id, texts with no words are dropped, and copy counts are rounded per row, even for duplicates.
    """
    return apply_mix(docs, plan_mix(docs, recipe.source_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids, packed into sequences that each reflect the full source mixture.

    A null or empty text yields only the end token. Duplicate rows are all packed, distinguished by `copy`.
    """
    return recipe.pack_with_checksums(docs)


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    scratch = Scratch(spark)
    df = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            df = scratch.save("stage", stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
