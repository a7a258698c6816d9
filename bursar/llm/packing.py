"""Pack documents into training sequences that each match the target source mixture.

Each source's documents form a queue in seeded random order, and `DeficitRoundRobin` allocates
the queues' tokens to context windows. Given a document's offset in its queue, any task can split it
into segments. Texts are tokenized once and never shuffled; the token ids are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from bursar.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
)
from bursar.llm.batches import iter_chunk_slices, text_or_empty
from bursar.llm.round_robin import DeficitRoundRobin, Routes
from bursar.llm.rows import document_key, with_copy_numbers
from bursar.llm.tokens import Encoder
from bursar.sources.scratch import Scratch

_ID_TYPE = np.dtype("<u4")
_DOCUMENT_COLUMNS = ("doc_id", "source", "copy", "doc_tokens")
_PIECE_COLUMNS = ("start", "length", "sequence_id", "offset")
_HALVES_TYPE = "array<struct<own: long, both: long, second: long>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Split each row of `docs` (`doc_id`, `source`, `text`) into segments packed into `window`-token sequences.

    A document is its token ids followed by `end_id`, `doc_tokens` in total. A segment holds `length`
    tokens from `start`, as little-endian 32-bit `ids`, and is placed at `offset` in sequence `sequence_id`.
    Sequences are numbered from 0, and all but the last are full. Each gives every source its share by
    `weights`, to within a few tokens, until the source is exhausted. Weights default to token counts, so
    all sources last to the end. Output is deterministic for a given seed, regardless of partitioning.

    Every source has its own queue and deficit, so one allocated less than a token per window emits one
    every few windows. `max_queues` only limits what is collected to the driver: beyond that many sources
    without an explicit weight, the smallest are scheduled hierarchically, with their shares joined to the rows.

    Null text is treated as empty, and null is a valid source or id. Duplicate rows are each packed
    at their own position, and `copy` numbers them from 0. Other columns are ignored.
    A long text spans as many sequences as it needs, and empty input returns no segments.
    `tokenizer_file` is read on the driver.
    """
    if window < 1 or max_queues < 1:
        raise ValueError("window and max_queues must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Store and shuffle token ids in the narrowest dtype that fits the vocabulary.
    stored_type = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    ids = _tokenize_text(docs.sparkSession, tokenizer_json, end_id, stored_type)
    tokenized = docs.select(
        document_key().alias("identity"), ids.alias("ids")
    ).withColumns(
        {
            "doc_tokens": F.expr(f"length(ids) div {stored_type.itemsize}"),
            "serial": F.monotonically_increasing_id(),
        }
    )
    metrics = F.array(F.count("*"), F.sum("doc_tokens"))
    scratch = Scratch(docs.sparkSession)
    materialized, (row_count, total_tokens) = scratch.save_measured(
        "ids", tokenized, metrics
    )

    # Wrap the source in a struct to make the join key null-safe.
    doc_lengths = materialized.drop("ids").withColumn(
        "queue", F.struct("identity.source")
    )
    schedule, routes = _build_schedule(
        doc_lengths, total_tokens or 0, weights, max_queues, window, scratch
    )
    queue_offsets = _assign_queue_offsets(doc_lengths, routes, row_count, seed)
    positioned = materialized.join(queue_offsets.hint("shuffle_hash"), "serial").select(
        "identity.doc_id",
        "identity.source",
        "copy",
        "doc_tokens",
        "turn",
        "halves",
        "place",
        "ids",
    )
    fields = [positioned.schema[name] for name in _DOCUMENT_COLUMNS] + [
        StructField(name, LongType()) for name in _PIECE_COLUMNS
    ]
    return positioned.mapInArrow(
        partial(_split_batches, schedule, stored_type),
        StructType(fields).add("ids", BinaryType()),
    )


def assemble_sequences(
    segments: DataFrame, *, pad_id: int, window: int = 1024
) -> DataFrame:
    """Concatenate segments into one row per `sequence_id`, with its unpadded `length` and its 32-bit `ids`.

    A sequence is padded to `window` tokens, unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded_bytes = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(window)
        * _ID_TYPE.itemsize
    )
    padding = F.lit(np.array([pad_id], _ID_TYPE).tobytes())
    return sequences.withColumn("ids", F.rpad("ids", padded_bytes.cast("int"), padding))


def _tokenize_text(
    spark: SparkSession, tokenizer_json: str, end_id: int, stored_type: np.dtype
) -> Column:
    # Cache the encoder in a broadcast value, which workers reuse across tasks: each tokenizer load leaks a cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_cache = broadcast_state.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                ids, offsets = worker_cache["encoder"].encode(texts[chunk])
                terminated_ids = np.insert(ids.astype(stored_type), offsets[1:], end_id)
                yield to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                ).cast(pa.binary())

    return F.arrow_udf(tokenize, "binary")(text_or_empty("text"))


def _build_schedule(
    doc_lengths: DataFrame,
    total_tokens: int,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
    window: int,
    scratch: Scratch,
) -> tuple[DeficitRoundRobin, DataFrame]:
    """Return the top-level schedule, and each `queue`'s slot in it (`turn`) and tree path below that slot (`halves`).

    A source with an explicit weight is exhausted at its own rate, so it always gets a dedicated slot. The
    others are all exhausted at the same time, and the smallest of them share a single slot.
    """
    spark = doc_lengths.sparkSession
    positive_weights = [
        {"named": source, "weight": float(weight)}
        for source, weight in (weights or {}).items()
        if weight > 0
    ]
    totals = doc_lengths.groupBy("queue").agg(F.sum("doc_tokens").alias("tokens"))
    if positive_weights:
        weights_df = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(positive_weights))
        )
        totals = totals.join(
            weights_df, F.col("queue.source").eqNullSafe(F.col("named")), "left"
        ).drop("named")
    else:
        totals = totals.withColumn("weight", F.lit(None).cast("double"))
    numbered = totals.withColumn("number", F.monotonically_increasing_id())
    sources, source_count = scratch.save_measured("sources", numbered, F.count("*"))

    by_size = (F.desc("tokens"), "queue")
    largest_unweighted = (
        sources.filter("weight IS NULL").orderBy(*by_size).limit(max_queues - 1)
    )
    top_sources = (
        sources.filter("weight IS NOT NULL")
        .union(largest_unweighted)
        .orderBy(*by_size)
        .collect()
    )
    token_counts = [source.tokens for source in top_sources]
    token_counts.append(total_tokens - sum(token_counts))
    queue_weights = (
        token_counts
        if weights is None
        else [*(source.weight or 0 for source in top_sources), 0]
    )
    schedule = DeficitRoundRobin(token_counts, queue_weights, window)

    slot_by_queue = {queue: slot for slot, queue in enumerate(schedule.order)}
    slots = pa.table(
        [
            [source.number for source in top_sources],
            [slot_by_queue[queue] for queue in range(len(top_sources))],
        ],
        pa.schema({"number": pa.int64(), "turn": pa.int32()}),
    )
    sources = sources.join(F.broadcast(spark.createDataFrame(slots)), "number", "left")
    routes = sources.filter("turn IS NOT NULL").select(
        "queue", "turn", F.array().cast(_HALVES_TYPE).alias("halves")
    )
    if source_count > len(top_sources):
        overflow_routes = scratch.save(
            "halves",
            _halves(
                sources.filter("turn IS NULL"), source_count - len(top_sources), scratch
            ),
        )
        routes = routes.unionByName(
            overflow_routes.withColumn("turn", F.lit(slot_by_queue[len(top_sources)]))
        )
    return schedule, routes


def _halves(sources: DataFrame, source_count: int, scratch: Scratch) -> DataFrame:
    """Arrange the sources as leaves of a binary tree and return each `queue`'s root-to-leaf path as `halves`."""
    entries = sources.select(
        "queue", "tokens", F.lit(1).alias("one"), F.xxhash64("queue").alias("ticket")
    )
    entries, bucket_offsets, rank = _bucketed_prefix_sum(
        entries, source_count, "one", [], ["queue"]
    )
    ranked = scratch.save(
        "ranks",
        entries.join(bucket_offsets, "stretch").select(
            "queue", "tokens", rank.alias("rank")
        ),
    )

    bits = F.sequence(F.lit(0), F.lit(max((source_count - 1).bit_length() - 1, 0)))
    members = ranked.withColumn("bit", F.explode(bits)).withColumns(
        {
            "pair": F.expr("shiftright(rank, bit + 1)"),
            "second": F.expr("shiftright(rank, bit) & 1"),
        }
    )
    pair_totals = members.groupBy("bit", "pair").agg(
        F.sum("tokens").alias("both"),
        F.sum(F.col("tokens") * F.col("second")).alias("in_second"),
    )
    subtree_tokens = F.when(F.col("second") == 1, F.col("in_second")).otherwise(
        F.col("both") - F.col("in_second")
    )
    level = F.struct(
        "bit", F.struct(subtree_tokens.alias("own"), "both", "second").alias("half")
    )
    tree_path = F.sort_array(F.collect_list(level), asc=False)["half"]
    return (
        members.join(pair_totals, ["bit", "pair"])
        .groupBy("queue")
        .agg(tree_path.alias("halves"))
    )


def _assign_queue_offsets(
    doc_lengths: DataFrame, routes: DataFrame, row_count: int, seed: int
) -> DataFrame:
    """Return each `serial`'s `copy` number, its queue's route and its token offset in that queue (`place`)."""
    queued = with_copy_numbers(doc_lengths).withColumn(
        "ticket", F.xxhash64(F.lit(seed), "identity", "copy")
    )
    queued, bucket_offsets, queue_offset = _bucketed_prefix_sum(
        queued, row_count, "doc_tokens", ["queue"], ["identity", "copy"]
    )
    routed = queued.join(bucket_offsets.join(routes, "queue"), ["queue", "stretch"])
    return routed.select(
        "serial", "copy", "turn", "halves", queue_offset.alias("place")
    )


def _bucketed_prefix_sum(
    df: DataFrame,
    row_count: int,
    value_col: str,
    partition_cols: list[str],
    tiebreak_cols: list[str],
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the bucketed rows, the bucket offsets, and the exclusive prefix sum of `value_col` over their join.

    Rows are ordered by the hash in `ticket` and bucketed by its leading bits (`stretch`). There are about as
    many buckets as rows per bucket, so no window partition holds much more than sqrt(`row_count`) rows.
    """
    bucket_bits = max(row_count.bit_length() // 2, 1)
    df = df.withColumn("stretch", F.shiftright("ticket", 64 - bucket_bits))

    def sum_preceding(group_cols: list[str], *order_cols: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*group_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0))

    buckets = df.groupBy(*partition_cols, "stretch").agg(
        F.sum(value_col).alias(value_col)
    )
    buckets = buckets.select(
        *partition_cols,
        "stretch",
        sum_preceding(partition_cols, "stretch").alias("base"),
    )
    return (
        df,
        buckets,
        F.col("base")
        + sum_preceding([*partition_cols, "stretch"], "ticket", *tiebreak_cols),
    )


def _split_batches(
    schedule: DeficitRoundRobin,
    stored_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["ids"]):
            yield _split_documents(schedule, stored_type, batch[chunk])


def _split_documents(
    schedule: DeficitRoundRobin, stored_type: np.dtype, docs: pa.RecordBatch
) -> pa.RecordBatch:
    queue_offsets, doc_tokens = (
        docs[name].to_numpy() for name in ("place", "doc_tokens")
    )
    routes = _build_routes(schedule, docs)
    doc_idx, windows = _windows_spanned(routes, queue_offsets, doc_tokens)
    slot_starts, slot_ends, window_offsets = routes.turns(doc_idx, windows)
    starts = np.maximum(slot_starts, queue_offsets[doc_idx])
    lengths = np.minimum(slot_ends, (queue_offsets + doc_tokens)[doc_idx]) - starts

    non_empty = lengths > 0
    segment_columns = [
        values[non_empty]
        for values in (
            starts - queue_offsets[doc_idx],
            lengths,
            windows,
            window_offsets + starts - slot_starts,
        )
    ]
    # Segments are contiguous and in document order, so the flattened ids only need new offsets.
    ids = to_binary_array(
        flatten(docs["ids"])[0].view(stored_type).astype(_ID_TYPE),
        lengths_to_offsets(lengths[non_empty]),
    )
    columns = [
        *docs.select(_DOCUMENT_COLUMNS).take(doc_idx[non_empty]).columns,
        *segment_columns,
        ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, names=[*_DOCUMENT_COLUMNS, *_PIECE_COLUMNS, "ids"])


def _build_routes(schedule: DeficitRoundRobin, docs: pa.RecordBatch) -> Routes:
    """Build the route to each document's queue, padding shorter paths with levels that pass on the full capacity."""
    depths = docs["halves"].value_lengths().to_numpy()
    subtree_tokens, parent_tokens, is_second = np.ones(
        (3, depths.max(), len(docs)), np.int64
    )
    for matrix, values in zip(
        (subtree_tokens, parent_tokens, is_second), docs["halves"].flatten().flatten()
    ):
        matrix[concat_ranges(0, depths), parent_indices(depths)] = values.to_numpy()
    return Routes(
        schedule, docs["turn"].to_numpy(), subtree_tokens, parent_tokens, is_second
    )


def _windows_spanned(
    routes: Routes, queue_offsets: np.ndarray, doc_tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered (document, window) pairs that cover every segment, with at most one pair per document token."""
    all_doc_idx = np.arange(len(queue_offsets))
    first_windows = routes.window_of(all_doc_idx, queue_offsets)
    window_counts = (
        routes.window_of(all_doc_idx, queue_offsets + doc_tokens - 1)
        - first_windows
        + 1
    )
    pair_counts = np.minimum(window_counts, doc_tokens)
    doc_idx = parent_indices(pair_counts)
    step = concat_ranges(0, pair_counts)
    windows = first_windows[doc_idx] + step
    # A source with less than one token per window skips windows, so look up its tokens individually.
    is_sparse = (window_counts > doc_tokens)[doc_idx]
    windows[is_sparse] = routes.window_of(
        doc_idx[is_sparse], queue_offsets[doc_idx[is_sparse]] + step[is_sparse]
    )
    is_distinct = (step == 0) | (np.diff(windows, prepend=0) != 0)
    return doc_idx[is_distinct], windows[is_distinct]
