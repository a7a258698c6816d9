"""Near-duplicate detection by the weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature per text and split it into LSH bands. Exact duplicates collapse into one *node*.
2. Nodes that match on a band share a *bucket*. Buckets with the same pivot node form a candidate *pool*.
3. Compare the members of each pool, block by block, using the exact overlap of their full shingle multisets.
4. An oversized pool, such as a huge group of near duplicates or pages sharing one passage, would need
   too many comparisons. Split it losslessly into finer buckets and repeat from step 2.
5. The clusters are the connected components of the resulting similarity graph.

Bucket sizes are not capped, so two similar texts that match on any band always end up in the same cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.bag_minhash import compute_band_keys
from bursar.llm.batches import map_texts, text_or_empty, with_struct_fields
from bursar.llm.pools import BlockLimits, build_candidate_pools, assign_block_pairs
from bursar.llm.rows import deduplicate_by_key
from bursar.llm.shingles import build_shingle_bags
from bursar.llm.tiles import examine_tiles, refine_buckets
from bursar.scale.components import connected_components
from bursar.scale.joins import lookup_join
from bursar.sources.scratch import Scratch

_SKETCH_SCHEMA = pa.schema({"size": pa.int64(), "buckets": pa.list_(pa.int64())})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_slots) ** bands, which by
    default is 6 in 100,000 at 0.8, and 3 in 10 million at 0.85. A pool that is still oversized after
    `max_splits` is compared exhaustively, so neither `max_splits` nor `blocks` can cause a missed match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    max_splits: int = 2
    blocks: BlockLimits = BlockLimits()


def near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `cluster_id` and `first_copy_id` for every row of `docs`.

    Texts whose similarity meets the threshold share an edge, and each connected component is a cluster.
    `cluster_id` is the smallest id in the cluster; `first_copy_id` is the smallest id with identical text.

    Texts are not truncated and words are not normalized. A text shorter than a shingle matches only
    texts with the same words, so null, empty and blank texts form one cluster. Rows are clustered by
    text alone: duplicate rows or ids produce duplicate results, and a cluster whose ids are all null
    has a null `cluster_id`. Other columns are ignored, and empty input returns no rows.
    """
    doc_digests, clusters = _cluster_texts(docs, similarity)
    cluster_ids = clusters.select(
        "text_key.digest",
        F.col("keeper.doc_id").alias("cluster_id"),
        F.col("text_key.doc_id").alias("first_copy_id"),
    )
    return lookup_join(doc_digests, cluster_ids, ["digest"], "inner").select(
        "doc_id", "cluster_id", "first_copy_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per cluster (see `near_duplicate_clusters`), preserving all columns."""
    representatives = _cluster_texts(docs, similarity)[1].filter(
        F.col("keeper") == F.col("text_key")
    )
    return _join_documents(representatives.select("text_key"), docs).select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty("text"))).alias("digest")


def _text_key(digest: Column) -> Column:
    """Build a key that sorts by id, nulls last. Including the id avoids join skew from many exact duplicates."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest)


def _join_documents(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    return keys_df.join(
        deduplicate_by_key(keys_df.schema["text_key"], _text_key(_text_digest()), docs),
        "text_key",
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `digest`, and each distinct text's `text_key` with its cluster representative (`keeper`)."""
    scratch = Scratch(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = with_struct_fields(
        docs, map_texts("text", partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    sketches = scratch.save(
        "rows", sketched.select("doc_id", _text_digest(), "size", "buckets")
    )
    deduplicated = sketches.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    text_key = _text_key(F.col("digest")).alias("text_key")
    nodes = scratch.save(
        "nodes", deduplicated.select(node_id, text_key, "size", "buckets")
    )

    edge_scratch = Scratch(docs.sparkSession)
    components = connected_components(
        _links(nodes, docs, similarity, edge_scratch)
    ).toDF("text_key", "keeper")
    edge_scratch.clear()
    clusters = nodes.join(components, "text_key", "left").select(
        "text_key", F.coalesce("keeper", "text_key").alias("keeper")
    )
    return sketches.select("doc_id", "digest"), clusters


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    band_keys = compute_band_keys(bags, similarity.bands, similarity.band_slots)
    offsets = np.arange(len(texts) + 1) * similarity.bands
    return {
        "size": bags.sizes,
        "buckets": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
    }


def _links(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return edges between the text keys of similar nodes, connecting every similar pair that shares a bucket."""
    pools = build_candidate_pools(nodes.withColumn("group", F.col("node")), scratch)
    texts = _join_documents(
        nodes.join(pools, "node", "left_semi").select("node", "text_key"), docs
    )
    texts = scratch.save(
        "texts",
        texts.select("node", "text_key", text_or_empty("row.text").alias("text")),
    )
    edge_dfs = []
    while True:
        block_pairs = assign_block_pairs(
            pools, similarity.blocks, may_split=len(edge_dfs) < similarity.max_splits
        )
        results = examine_tiles(
            block_pairs.join(texts, "node"),
            similarity.shingle_words,
            similarity.threshold,
        )
        results, split_count = scratch.save_measured(
            f"findings{len(edge_dfs)}", results, F.count("buckets")
        )
        edge_dfs.append(results.select("src", "dst").dropna())
        if not split_count:
            return reduce(DataFrame.unionByName, edge_dfs)
        pools = build_candidate_pools(refine_buckets(results), scratch)
