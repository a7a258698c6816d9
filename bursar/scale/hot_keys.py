"""Detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

import copy
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.scale.sizing import ROWS_PER_TASK, estimate_task_count

# Session config keys and defaults: the fraction of rows sampled to detect hot keys, and the row
# count below which processing a key in one task is faster than running extra stages to split it.
SAMPLE_FRACTION = ("bursar.hotKeys.sampleFraction", "0.01")
MIN_ROWS = ("bursar.hotKeys.minRows", "100000")

# The hash expression for a key prefix, and its hot values grouped by required salt bucket count.
_HotKeyEstimate = tuple[Column, dict[int, list[int]]]


class HotKeys:
    """The values of `keys` that each account for more than a quarter of an average shuffle partition.

    Regardless of table size, there are at most `limit` hot keys (four per partition), and splitting
    a key into `limit` buckets always removes its skew. Hot keys are estimated lazily and cached. The
    estimate only affects partitioning: every row is processed with the same logic either way. An
    instance is truthy if any key is hot. Pass `at_most`, a known upper bound on rows per key, to
    skip sampling when that bound is below the `MIN_ROWS` threshold.

    The partition count is the larger of the session's shuffle partitions and the estimated task
    count, so a non-hot key fits in one task at any scale.
    """

    def __init__(self, rows: DataFrame, *keys: str, at_most: float = math.inf):
        conf = rows.sparkSession.conf
        self.keys = keys
        self._spark = rows.sparkSession
        self._least_limit = limit = 4 * int(conf.get("spark.sql.shuffle.partitions"))
        self._sample = sample = cache(
            lambda: (
                _estimate(rows, keys, limit)
                if keys and at_most >= int(conf.get(*MIN_ROWS))
                else (0, [])
            )
        )
        self._estimates = lambda: sample()[1]

    def __bool__(self) -> bool:
        return not self.keys or len(self._estimates()) >= len(self.keys)

    @property
    def row_count(self) -> int:
        """The estimated total row count, used to size shuffles, or 0 if sampling was skipped."""
        return self._sample()[0]

    @property
    def limit(self) -> int:
        """The maximum possible number of hot keys."""
        return max(
            self._least_limit, 4 * estimate_task_count(self._spark, self.row_count)
        )

    @property
    def test(self) -> Column:
        """A predicate matching hot keys in any DataFrame with the key columns. Always true if `keys` is empty."""
        if not (self.keys and self):
            return F.lit(bool(self))
        key_hash, by_bucket_count = self._estimates()[len(self.keys) - 1]
        return key_hash.isin(sorted(chain.from_iterable(by_bucket_count.values())))

    @property
    def pieces(self) -> Column:
        """The number of salt buckets needed to remove a key's skew: a power of two, or 1 for non-hot keys."""
        if not (self.keys and self):
            return F.lit(self.limit if self else 1)
        key_hash, by_bucket_count = self._estimates()[len(self.keys) - 1]
        return F.coalesce(
            *[
                F.when(key_hash.isin(hashes), count)
                for count, hashes in by_bucket_count.items()
            ],
            F.lit(1),
        )

    def first(self, count: int) -> HotKeys:
        """Return the hot keys for the first `count` key columns, reusing the same estimate."""
        prefix = copy.copy(self)
        prefix.keys = self.keys[:count]
        return prefix

    def cold(self) -> HotKeys:
        """Return a copy for data known to have no hot keys, preserving the key columns and `row_count`."""
        non_hot = copy.copy(self)
        non_hot._estimates = list
        return non_hot


def _estimate(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[int, list[_HotKeyEstimate]]:
    """Estimate the row count and the hot values of each key prefix that has any, shortest prefix first.

    A key is never more frequent than its prefix, so every prefix of a hot key is also hot.
    """
    conf = rows.sparkSession.conf
    fraction = float(conf.get(*SAMPLE_FRACTION))
    # Equal values of different types hash differently, so cast other tables' key columns to these types.
    typed_keys = [
        F.col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys
    ]
    hashes = [F.xxhash64(typed_keys[0])]
    for column in typed_keys[1:]:
        hashes.append(F.xxhash64(hashes[-1], column))

    # Depth 0 is the empty prefix, which all rows share.
    sample = rows.sample(fraction, seed=0).select(
        F.posexplode(F.array(F.lit(0), *hashes)).alias("depth", "hash")
    )
    counts = sample.groupBy("depth", "hash").count()
    sample_size = F.sum("count") / (len(keys) + 1)
    task_count = F.floor(sample_size / fraction / int(conf.get(*ROWS_PER_TASK)))
    bucket_size = counts.select(
        sample_size / F.greatest(F.lit(limit), 4 * task_count)
    ).scalar()
    min_count = int(conf.get(*MIN_ROWS)) * fraction
    candidates = counts.filter((F.col("depth") == 0) | (F.col("count") >= min_count))
    bucket_counts = candidates.withColumn(
        "pieces", F.ceil(F.col("count") / bucket_size)
    )
    row_count = 0
    by_depth = [defaultdict(list) for _ in keys]
    for depth, key_hash, count, bucket_count in sorted(
        bucket_counts.filter("pieces > 1").collect()
    ):
        if depth == 0:
            row_count = round(count / fraction)
        else:
            by_depth[depth - 1][1 << (bucket_count - 1).bit_length()].append(key_hash)
    return row_count, [
        (key_hash, by_bucket_count)
        for key_hash, by_bucket_count in zip(hashes, by_depth)
        if by_bucket_count
    ]
