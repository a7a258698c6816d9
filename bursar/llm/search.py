"""Exact top-k maximum inner product search.

Queries and data are each partitioned into blocks of bounded size. Each pair of blocks is searched in
one call, using a cover tree per side, and the per-block top matches are then ranked globally.
Neither side is broadcast or collected, so both can be arbitrarily large.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.cover_tree import CoverTree, DualTreeSearch
from bursar.sources.scratch import Scratch

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_rows: int = 16_384,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to `k` top-scoring `vectors` per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. Ties go to
    the smaller id. Scores are doubles, which are exact for integer vectors up to 2 ** 53.

    Rows with a null id or a vector that fails `is_valid_vector` are dropped. Shorter vectors are
    zero-padded. Duplicate data rows are separate candidates, and `exclude_own` excludes all rows with
    the query's id. Queries are deduplicated, and distinct queries with the same id share one ranking.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scratch = Scratch(vectors.sparkSession)
    query_df, n_query_blocks = _assign_blocks(
        _filter_valid_vectors(queries).distinct(), "query_block", block_rows, scratch
    )
    data_df, n_data_blocks = _assign_blocks(
        _filter_valid_vectors(vectors), "data_block", block_rows, scratch
    )
    query_df = query_df.withColumn(
        "data_block", F.explode(F.sequence(F.lit(0), F.lit(n_data_blocks - 1)))
    )
    data_df = data_df.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )
    keys = ("query_block", "data_block")
    search = partial(_search_blocks, k, exclude_own, leaf_size)
    matches = (
        query_df.groupBy(*keys)
        .cogroup(data_df.groupBy(*keys))
        .applyInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _assign_blocks(
    df: DataFrame, block_col: str, block_rows: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Hash-partition rows into blocks by a materialized row id, so duplicate rows also spread evenly."""
    indexed_df = df.withColumn("serial", F.monotonically_increasing_id())
    saved_df, n_rows = scratch.save_measured(block_col, indexed_df, F.count("*"))
    n_blocks = max(-(-n_rows // block_rows), 1)
    return (
        saved_df.withColumn(block_col, F.pmod(F.hash("serial"), F.lit(n_blocks))).drop(
            "serial"
        ),
        n_blocks,
    )


def _search_blocks(
    k: int, exclude_own: bool, leaf_size: int, asked: pa.Table, data: pa.Table
) -> pa.Table:
    if not len(asked) or not len(data):
        return _MATCH_SCHEMA.empty_table()
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (asked, data)
    )
    trees = [
        CoverTree(_to_matrix(table["embedding"], dim), leaf_size)
        for table in (asked, data)
    ]
    query_ids = asked["vec_id"].to_numpy()
    search = DualTreeSearch(
        *trees, data["vec_id"].to_numpy(), query_ids if exclude_own else None, k
    )
    hits = np.nonzero(search.scores > -np.inf)
    return pa.table(
        [query_ids[hits[0]], search.ids[hits], search.scores[hits]], _MATCH_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
