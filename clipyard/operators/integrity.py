"""Referential integrity checks that find rows violating foreign key constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators.ranking import top_per_group
from clipyard.operators.sieve import BitmapFilter
from clipyard.operators.skew import force_reshuffle
from clipyard.operators.upserts import union_all, anti_join
from clipyard.sources.folders import materialize


class DataQualityError(ValueError):
    """Raised when the data fails a quality check that the job enforces."""


class ForeignKey(NamedTuple):
    """A column whose values must exist in the column of the same name in the parent table."""

    table: str
    column: str
    parent: str


# The foreign keys of the published tables.
PUBLISHED_FOREIGN_KEYS = (
    ForeignKey("user_credentials", "email", "users"),
    ForeignKey("user_credentials", "userid", "users"),
    ForeignKey("user_preferences", "userid", "users"),
    ForeignKey("videos", "userid", "users"),
    ForeignKey("comments", "videoid", "videos"),
    ForeignKey("comments", "userid", "users"),
    ForeignKey("comments_by_user", "videoid", "videos"),
    ForeignKey("comments_by_user", "userid", "users"),
    ForeignKey("video_ratings_by_user", "videoid", "videos"),
    ForeignKey("video_ratings_by_user", "userid", "users"),
)


def violations(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per foreign key violation: `table_name`, `column_name`, `value` and the `keep` columns.

    Null values count as violations. All foreign keys that reference the same column are checked in one join.
    """

    def check_references(parent: str, column: str, children: list[str]) -> DataFrame:
        value = F.col(column).alias("value")
        child_keys = union_all(
            [
                tables[name].select(F.lit(name).alias("table_name"), value, *keep)
                for name in children
            ]
        )
        parent_keys = force_reshuffle(tables[parent].select(value).distinct())
        return anti_join(child_keys, parent_keys).withColumn(
            "column_name", F.lit(column)
        )

    return union_all(
        [
            check_references(*target, children)
            for target, children in _group_children_by_parent(foreign_keys).items()
        ]
    )


def find_orphan_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return each distinct orphan `value` by `table_name` and `column_name`, with its row count in `rows`.

    A parent column and all columns that reference it are counted in one aggregation instead of being joined. With
    partial aggregation, even a hot key on a third of all rows shuffles only one row per task.
    """

    def count_orphans(parent: str, column: str, children: list[str]) -> DataFrame:
        tables_by_index = dict(enumerate(tables[name] for name in (parent, *children)))
        value_dfs = [
            df.select(column, F.lit(index)).toDF("value", "origin")
            for index, df in tables_by_index.items()
        ]
        parent_count, *child_counts = [
            F.count_if(F.col("origin") == index) for index in tables_by_index
        ]
        return (
            union_all(value_dfs)
            .groupBy("value")
            .agg(parent_count.alias("parents"), F.array(*child_counts).alias("counts"))
            .filter(F.col("value").isNull() | (F.col("parents") == 0))
            .select(
                F.explode(F.map_from_arrays(F.lit(children), "counts")).alias(
                    "table_name", "rows"
                ),
                "value",
            )
            .filter(F.col("rows") > 0)
            .withColumn("column_name", F.lit(column))
        )

    return union_all(
        [
            count_orphans(*target, children)
            for target, children in _group_children_by_parent(foreign_keys).items()
        ]
    )


def summarize_violations(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    max_examples: int = 5,
) -> DataFrame:
    """Return one row per foreign key: `null_rows`, `orphan_rows`, the smallest orphan values as `examples`, and `passed`."""
    constraint_columns = ["table_name", "column_name"]
    orphans = materialize(find_orphan_values(tables, foreign_keys))
    value = F.col("value")
    examples = top_per_group(
        orphans.filter(value.isNotNull()), constraint_columns, [value], max_examples
    )
    all_constraints = create_settings_df(
        orphans.sparkSession,
        [dict(table_name=key.table, column_name=key.column) for key in foreign_keys],
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return (
        union_all(
            [
                all_constraints,
                orphans,
                examples.select(*constraint_columns, value.alias("example")),
            ]
        )
        .groupBy(*constraint_columns)
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value.isNotNull()).alias("orphan_rows"),
            F.sort_array(F.collect_list("example")).alias("examples"),
        )
        .withColumn("passed", F.col("null_rows") + F.col("orphan_rows") == 0)
    )


def mark_orphans(rows: DataFrame, **parents: DataFrame) -> DataFrame:
    """Add `reason`: `unknown_<column>` for the first column whose value is missing from its parent table, else null."""
    joined = rows
    for column, parent in parents.items():
        parent_keys = (
            parent.select(column).distinct().withColumn(f"_has_{column}", F.lit(True))
        )
        joined = joined.join(force_reshuffle(parent_keys), column, "left")
    reasons = [
        F.when(F.col(f"_has_{column}").isNull(), f"unknown_{column}")
        for column in parents
    ]
    return joined.select(*rows.columns, F.coalesce(*reasons).alias("reason"))


def split_possible_orphans(
    rows: DataFrame, **parents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and possible orphans: all orphans plus a few false positives for `mark_orphans` to resolve.

    Only the distinct key values are shuffled, not the rows. Rows with the same key values end up in the same output.
    """
    orphan_values = {
        column: find_orphan_values(
            dict(rows=rows, parent=parent), [ForeignKey("rows", column, "parent")]
        ).select("value")
        for column, parent in parents.items()
    }
    return BitmapFilter(**orphan_values).split(rows)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of every table, including empty ones."""
    spark = next(iter(tables.values())).sparkSession
    row_markers = [
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("row"))
        for name, df in tables.items()
    ]
    table_names = create_settings_df(spark, [dict(table_name=name) for name in tables])
    return (
        union_all([table_names, *row_markers])
        .groupBy("table_name")
        .agg(F.count("row").alias("row_count"))
    )


def create_settings_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal settings, so that reports include a row even for entries with no data."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return spark.tvf.inline(F.array(*structs))


def _group_children_by_parent(
    foreign_keys: Sequence[ForeignKey],
) -> dict[tuple[str, str], list[str]]:
    children = defaultdict(list)
    for key in foreign_keys:
        children[key.parent, key.column].append(key.table)
    return children
