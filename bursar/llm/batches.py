"""Helpers for running vectorised text functions on small chunks inside Spark tasks.

Task memory usage scales with the chunk size (or the longest text, if that is larger) rather than
Spark's Arrow batch size. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 2**21
CHUNK_ROWS = 2**11


def text_or_empty(text: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 to the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a string or binary array, each at most `chunk_bytes` unless it holds a single value."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        end_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        end = min(max(end_by_bytes, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end
    # Workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], Mapping[str, Any]],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a struct column using `func`, which takes a chunk of texts and returns one array per `schema` field."""

    def apply_in_chunks(texts):
        batches = (
            pa.RecordBatch.from_pydict(func(texts[chunk]), schema)
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        )
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(schema)
        ).combine_chunks()

    return F.arrow_udf(apply_in_chunks, from_arrow_schema(schema))(text_or_empty(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row and replacing any columns with the same names."""
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)
