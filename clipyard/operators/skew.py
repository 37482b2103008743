"""Handle data skew: groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.session import task_count

# Groups of up to this many rows never cause a straggler task, whatever their share of the table.
_MIN_SKEW_ROWS = 5000


def force_reshuffle(df: DataFrame) -> DataFrame:
    """Force the next join or aggregation to shuffle `df`, even if it is already partitioned by that key.

    Adaptive query execution splits a join's skewed partitions only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Apply this to a side that was aggregated or joined on the
    same key, and to a join result that will be. Coalescing makes Spark discard the known partitioning.
    """
    return df.coalesce(task_count(df.sparkSession))


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular groups and skewed groups that exceed one task's share (None if there are none).

    Only the skewed groups' key hashes are collected to the driver, and there can't be more of those than tasks. If
    `df` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as `sized_like`.
    """
    key_hash = F.xxhash64(*keys)
    sizes_df = (
        (df if sized_like is None else sized_like)
        .groupBy(key_hash.alias("group"))
        .agg(F.count("*").alias("size"))
    )
    rows_per_task = sizes_df.agg(F.sum("size")).scalar() / task_count(df.sparkSession)
    skewed_hashes = [
        row.group
        for row in sizes_df.filter(
            F.col("size") > F.greatest(rows_per_task, F.lit(_MIN_SKEW_ROWS))
        ).collect()
    ]
    if not skewed_hashes:
        return df, None
    return df.filter(~key_hash.isin(skewed_hashes)), df.filter(
        key_hash.isin(skewed_hashes)
    )


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return whether `key` belongs to a group of `df` that is too large to shuffle to a single task.

    The number of hot keys is capped at the task count, so no remaining group exceeds one task's share. Unlike
    `split_skewed_groups`, this is evaluated lazily, so it can be used in a view.
    """
    sizes_df = (
        df.groupBy(F.xxhash64(key).alias("group"))
        .count()
        .filter(F.col("count") > _MIN_SKEW_ROWS)
    )
    hot_keys_df = sizes_df.orderBy(F.desc("count"), "group").limit(
        task_count(df.sparkSession)
    )
    return F.array_contains(
        hot_keys_df.agg(F.collect_list("group")).scalar(), F.xxhash64(key)
    )


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id already appeared in the same Arrow batch.

    A batch `distinct` does similar map-side deduplication before its shuffle; a streaming `dropDuplicates` doesn't.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, value_set=ids), np.arange(len(ids)))

    return df.filter(is_first_occurrence.asNondeterministic()(id_column))
