"""Writing to keyed tables: upserts by column, conditional inserts, deletes, counters and comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.numbers import counter_sum
from clipyard.operators.skew import shuffled_anew


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of several frames; a column that one of them lacks is null there."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def written(value: Column, condition: Column | None = None) -> Column:
    """A cell for `upsert_columns`: it sets the column to `value`, even to null, if the condition holds."""
    wrapped = F.struct(value.alias("value"))
    return wrapped if condition is None else F.when(condition, wrapped)


def upsert_columns(
    stored: DataFrame, writes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply writes so that the last one wins per column, and add `outcome`: inserted, updated or kept.

    Besides the keys and the `order` columns, `writes` holds one `written` cell per column that it may set.
    The log is reduced by an aggregate, so a key with millions of writes shrinks before the shuffle, and
    neither arrival order nor repeats matter.
    """
    columns = [name for name in writes.columns if name not in (*keys, *order)]
    stamp = F.struct(*order)
    last = [
        F.max_by(name, F.when(F.col(name).isNotNull(), stamp)).alias(f"_new_{name}")
        for name in columns
    ]
    latest = writes.groupBy(*keys).agg(F.lit(True).alias("_written"), *last)

    def merged(name: str) -> Column:
        old = F.col(name) if name in stored.columns else F.lit(None)
        new = F.col(f"_new_{name}")
        return (
            F.when(new.isNotNull(), new["value"]).otherwise(old)
            if name in columns
            else old
        ).alias(name)

    outcome = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(F.col("_written"), "updated")
        .otherwise("kept")
    )
    both = stored.withColumn("_stored", F.lit(True)).join(latest, list(keys), "full")
    return both.select(
        *map(merged, dict.fromkeys([*stored.columns, *columns])),
        outcome.alias("outcome"),
    )


def insert_if_absent(
    stored: DataFrame, inserts: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Add `applied` to each insert: its key is free, and no insert with a lower `sequence` claims it."""
    firsts = inserts.groupBy(*keys).agg(F.min(sequence).alias(sequence))
    winners = firsts.join(stored, list(keys), "left_anti").select(
        sequence, F.lit(True).alias("applied")
    )
    return inserts.join(winners, sequence, "left").fillna({"applied": False})


def with_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows that match a row of `wanted` in all of its columns; none if it is empty."""
    return rows.join(wanted, wanted.columns, "left_semi").select(rows.columns)


def without_keys(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows that match no row of `unwanted` in all of its columns: a delete, or what is new in a feed."""
    return rows.join(unwanted, unwanted.columns, "left_anti").select(rows.columns)


def mark_range_deletes(
    rows: DataFrame, deletes: DataFrame, key: str, column: str, up_to: str
) -> DataFrame:
    """Add `deleted`: some delete of the row's key reaches up to its `column`, where null sorts lowest."""
    reach = shuffled_anew(deletes.groupBy(key).agg(F.max(up_to).alias("_up_to")))
    covered = F.col("_up_to").isNotNull() & (
        F.col(column).isNull() | (F.col(column) <= F.col("_up_to"))
    )
    return rows.join(reach, key, "left").select(*rows.columns, covered.alias("deleted"))


def add_up(
    increments: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Counter values from their increments. Pass stored values as increments to carry on from them."""
    return increments.groupBy(*keys).agg(
        *[counter_sum(F.col(name)).alias(name) for name in counters]
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Replace nulls by their column's default, and add `defaulted`: whether any was replaced."""
    missing = F.array_contains(
        F.array(*[F.col(name).isNull() for name in defaults]), True
    )
    filled = {name: F.coalesce(name, default) for name, default in defaults.items()}
    return rows.withColumns({**filled, "defaulted": missing})


def differences(base: DataFrame, view: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys on which two copies of a table disagree, with `problem` and `changed_columns`.

    The problem is 'missing' from the view, 'extra' in it, or 'changed'. Null equals only null.
    """
    compared = sorted(name for name in base.columns if name not in keys)
    left = base.select(*keys, F.struct(*compared).alias("base"))
    right = view.select(*keys, F.struct(*compared).alias("view"))
    ours, theirs = F.col("base"), F.col("view")
    problem = (
        F.when(theirs.isNull(), "missing")
        .when(ours.isNull(), "extra")
        .otherwise("changed")
    )
    changed = [
        F.when((problem == "changed") & ~ours[name].eqNullSafe(theirs[name]), name)
        for name in compared
    ]
    return (
        left.join(right, list(keys), "full")
        .filter(~ours.eqNullSafe(theirs))
        .select(
            *keys,
            problem.alias("problem"),
            F.array_compact(F.array(*changed)).alias("changed_columns"),
        )
    )
