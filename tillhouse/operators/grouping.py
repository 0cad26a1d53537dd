"""Aggregation over high-cardinality keys with bounded task sizes."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sorting this many full-width sales rows takes about 300 MB.
ROWS_PER_TASK = 1_250_000

_SLOTS = 4096


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reducer`, which must process keys independently, without a task buffering its entire input split.

    Spark aggregates map-side before shuffling. With mostly unique keys, this saves nothing and
    exhausts task memory. Instead, this function eagerly counts rows per key hash bucket, then
    repartitions by key with a partition count based on the total. Only buckets skewed by a hot key
    are still reduced before the shuffle.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    if n_rows <= ROWS_PER_TASK:
        return reducer(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_rows / ROWS_PER_TASK / n_cores)
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * n_rows / _SLOTS + ROWS_PER_TASK / 2
    ]
    if not hot_buckets:
        return reducer(rows.repartition(n_partitions, *keys))
    is_hot = bucket.isin(hot_buckets)
    return reducer(rows.filter(~is_hot).repartition(n_partitions, *keys)).unionByName(
        reducer(rows.filter(is_hot))
    )
