"""Corpus jobs. Each job runs one operator, with the configured settings, on a full table in a data directory.

The directory stores these tables as `<name>.parquet`:

    documents      doc_id, text, lang, source
    labels         doc_id, quality (1 is good), toxic (1 is toxic); covers a subset of the documents
    pages          page_id, url
    embeddings     vec_id, embedding
    conversations  conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm import recipe
from bursar.llm.chat import format_chats
from bursar.llm.language import fit_language_model, identify_languages
from bursar.llm.licenses import scan_licenses
from bursar.llm.mixing import plan_mix
from bursar.llm.near_duplicates import near_duplicate_clusters
from bursar.llm.packing import assemble_sequences
from bursar.llm.quality_classifier import fit_quality_model, score_quality
from bursar.llm.quality_rules import fit_log_ratios, apply_quality_rules
from bursar.llm.recipe import read_table
from bursar.llm.search import is_valid_vector, top_inner_products
from bursar.llm.text_counts import with_text_counts
from bursar.llm.urls import filter_urls
from bursar.sources.scratch import materialize


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. The holdout set is excluded from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(), "text", "lang"
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a model trained on those rules."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), recipe.SITE_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Holdout labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    features = materialize(with_text_counts(docs).drop("text"))
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "quality")
        .distinct()
    )
    model = fit_quality_model(features.join(labels, "doc_id"))
    return score_quality(features, model).select(
        "doc_id", _is_held_out(), "score", "predicted", "log_odds"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying counts and likelihood ratio."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    verdicts = apply_quality_rules(
        docs, fit_log_ratios(docs, recipe.read_trusted_ids(spark, data_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses found in each document by name (`base_labels`) and by name or notice (`labels`)."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a source-weighted mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, recipe.source_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return recipe.pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed training sequences as token ids."""
    pieces = recipe.pack_with_checksums(read_table(spark, data_dir, "documents"))
    return assemble_sequences(
        pieces, pad_id=recipe.END_ID, window=recipe.CONTEXT_LENGTH
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with the spans that contribute to the training loss."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th id, quantizing components in steps of 1/64."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    quantized = F.transform(
        "embedding", lambda component: F.floor(64 * component.cast("double"))
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("embedding"))
    neighbors = top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
    return neighbors.withColumn("score", F.col("score").try_cast("long"))


def _is_held_out() -> Column:
    """Flag the third of the documents held out from training for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
