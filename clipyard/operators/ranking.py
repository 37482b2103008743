"""Deduplication, top-k selection and row numbering that stay distributed on skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators.skew import split_skewed_groups
from clipyard.sources.folders import materialize

Columns = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Columns, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    Spark applies the group limit before the shuffle, so a skewed group shuffles only `limit` rows per input
    partition. That optimisation applies only to small limits; larger ones use `add_row_numbers`.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = add_row_numbers(df, keys, order_by)
    else:
        numbered_df = df.withColumn("position", _row_number(keys, order_by))
    return numbered_df.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("int")
    )


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Unlike `dropDuplicates`, this is deterministic.

    As in `top_per_group`, each input partition shuffles only its own first row for each key.
    """
    return (
        df.withColumn("_number", _row_number(keys, order_by))
        .filter(F.col("_number") == 1)
        .drop("_number")
    )


def top_n_rows(df: DataFrame, order_by: Columns, limit: int) -> DataFrame:
    """Return the first `limit` rows overall, with a 1-based `position`. Only those rows go to a single task."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", _row_number([], order_by))
    )


def top_fraction(
    df: DataFrame, order_by: Columns, fraction: float, total_rows: int
) -> DataFrame:
    """Return the first `fraction` of `total_rows` rows (rounded down, at least one), with a 1-based `position`."""
    limit = max(1, int(total_rows * Fraction(str(fraction))))
    return _add_distributed_row_numbers(df, [], order_by).filter(
        F.col("position") <= limit
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Columns,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based `position` within each group, for groups of any size.

    A window sorts a whole group in one task, so it is used only for non-skewed groups; see `split_skewed_groups`
    for `sized_like`. The result is range-partitioned and sorted by the keys, ready to be written.
    """
    regular_df, skewed_df = split_skewed_groups(df, keys, sized_like)
    numbered_df = regular_df.repartitionByRange(*keys).withColumn(
        "position", _row_number(keys, order_by).cast("bigint")
    )
    if skewed_df is None:
        return numbered_df
    return numbered_df.unionByName(
        _add_distributed_row_numbers(skewed_df, keys, order_by)
    ).sortWithinPartitions(*keys, "position")


def _add_distributed_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Columns
) -> DataFrame:
    """Number the rows of a few large groups.

    A global sort range-partitions the rows evenly, so a group spans many tasks. Each task assigns consecutive
    ids, which are then offset to follow the group's rows in earlier partitions. The sorted rows are materialized
    so that the sampled partition bounds stay the same across both passes and any retry.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(id_columns))
    join_key = F.struct("_range", *keys)
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy("_range", *keys)
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            join_key.alias("_part"), (cumulative_count - F.col("_last")).alias("_shift")
        )
    )
    # Safe to broadcast: one offset per partition plus one per group, and there are no more groups than tasks.
    joined_df = sorted_df.join(F.broadcast(offsets_df), join_key == F.col("_part"))
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("position")
    )


def _row_number(keys: Columns, order_by: Columns) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
