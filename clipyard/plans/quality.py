"""Data quality checks and profiling for the site's tables and CSV deliveries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import integrity
from clipyard.operators.comments import distinct_comments
from clipyard.operators.integrity import (
    PUBLISHED_FOREIGN_KEYS,
    DataQualityError,
    ForeignKey,
)
from clipyard.operators.loading import type_error_reason
from clipyard.operators.profiling import profile_columns
from clipyard.operators.ranking import top_per_group
from clipyard.operators.tags import tag_counts
from clipyard.operators.upserts import union_all
from clipyard.plans.loading import load_csv_tables
from clipyard.session import run_concurrently
from clipyard.sources.delivery import cell, is_well_formed, read_records, parse_cells
from clipyard.sources.folders import materialize
from clipyard.sources.layouts import PUBLISHED_LAYOUTS
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

SITE_FOREIGN_KEYS = (
    ForeignKey("user_credentials", "email", "user_profiles"),
    ForeignKey("user_credentials", "userid", "user_profiles"),
    ForeignKey("videos", "userid", "user_profiles"),
    ForeignKey("video_comments", "userid", "user_profiles"),
    ForeignKey("video_comments", "videoid", "videos"),
    ForeignKey("user_ratings", "userid", "user_profiles"),
    ForeignKey("user_ratings", "videoid", "videos"),
)


def foreign_key_summary(
    spark: SparkSession, data_dir: str, examples: int = 5
) -> DataFrame:
    """Check the foreign keys between the site's tables and summarize the null and orphan rows for each."""
    table_names = {
        name for key in SITE_FOREIGN_KEYS for name in (key.table, key.parent)
    }
    return integrity.summarize_violations(
        {name: read_table(spark, data_dir, name) for name in table_names},
        SITE_FOREIGN_KEYS,
        examples,
    )


def validate_csv_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    examples: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Write every foreign key violation in a CSV delivery to `violations`, before anything is loaded.

    `violations_by_file` holds each file's violation count and first examples. `verdict` records whether the delivery
    passed, which also requires its users and videos files. With `strict`, a failed validation raises `DataQualityError`.
    """
    outputs = Outputs(spark, output_dir)
    parent_files = sorted({key.parent for key in PUBLISHED_FOREIGN_KEYS})
    file_names = sorted(
        {key.table for key in PUBLISHED_FOREIGN_KEYS}.union(parent_files)
    )
    key_columns = [
        cell(name).alias(name)
        for name in sorted({key.column for key in PUBLISHED_FOREIGN_KEYS})
    ]
    records = materialize(
        read_records(spark, data_dir, *file_names)
        .filter(is_well_formed())
        .select("file_name", "line_id", *key_columns)
    )

    tables = {name: records.filter(F.col("file_name") == name) for name in file_names}
    raw_violations = integrity.violations(
        tables, PUBLISHED_FOREIGN_KEYS, keep=["line_id"]
    )
    violations = outputs.publish(
        "violations",
        raw_violations.selectExpr(
            "line_id",
            "column_name",
            "table_name AS file_name",
            "value AS missing_value",
        ),
    )

    first_violations = top_per_group(
        violations, ["file_name"], ["line_id", "column_name"], examples
    )
    example = F.struct("line_id", "column_name", "missing_value")
    examples_by_file = first_violations.groupBy("file_name").agg(
        F.sort_array(F.collect_list(example)).alias("examples")
    )
    violations_by_file = (
        violations.groupBy("file_name")
        .agg(F.count("*").alias("violations"))
        .join(examples_by_file, "file_name")
    )
    missing_files = F.array_except(
        F.lit(parent_files), F.collect_set("file_name")
    ).alias("absent_files")
    verdict = records.agg(missing_files).withColumn(
        "violations", violations.agg(F.count("*")).scalar()
    )
    passed = (F.size("absent_files") == 0) & (F.col("violations") == 0)
    _, stored_verdict = run_concurrently(
        spark,
        lambda: outputs.report("violations_by_file", violations_by_file),
        lambda: outputs.report("verdict", verdict.withColumn("passed", passed)),
    )
    if strict and not stored_verdict.first().passed:
        raise DataQualityError(
            f"the delivery did not pass; see {outputs.path_of('verdict')}"
        )
    return violations


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every value in a CSV delivery without a schema, and find each column's most common type."""
    return profile_columns(read_records(spark, data_dir).filter(is_well_formed()))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dataset totals and the distributions of videos per uploader and comments per video."""
    videos = read_table(spark, data_dir, "videos")
    comments = distinct_comments(
        read_table(spark, data_dir, "video_comments"), "videoid"
    )
    upload_stats = _summarize_distribution(
        videos, "userid", "video_count", "videos_per_user"
    )
    comment_stats = _summarize_distribution(
        comments, "videoid", "comment_count", "comments_per_video"
    )
    user_stats = read_table(spark, data_dir, "user_profiles").agg(
        F.count("*").alias("user_count")
    )
    tag_stats = tag_counts(videos).agg(F.count("*").alias("tag_count"))
    metric_names = [
        "user_count",
        "video_count",
        "comment_count",
        "tag_count",
        *upload_stats.columns[1:],
        *comment_stats.columns[1:],
    ]
    return union_all([user_stats, tag_stats, upload_stats, comment_stats]).agg(
        *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in metric_names]
    )


def row_count_report(
    spark: SparkSession,
    data_dir: str,
    loaded_dir: str | None = None,
    expected: Mapping[str, Sequence[int]] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the row counts of the tables written by `load_csv_tables` against the CSV delivery.

    A table must have one row per distinct key in its valid records, unless `expected` gives a (min, max) range for it.
    A table that was never written has a null count and fails the check. Without `loaded_dir`, the delivery is first
    loaded into a new directory as a trial run. With `strict`, an unexpected count raises `DataQualityError`.
    """
    outputs = Outputs(spark, loaded_dir)
    if loaded_dir is None:
        load_csv_tables(spark, data_dir, outputs.path)
    key_exprs = [
        F.when(
            F.col("file_name") == name,
            F.to_json(F.struct(*parse_cells(layout, layout.key))),
        )
        for name, layout in PUBLISHED_LAYOUTS.items()
    ]
    valid_records = read_records(spark, data_dir, *PUBLISHED_LAYOUTS).filter(
        type_error_reason().isNull()
    )
    source_keys = valid_records.select(
        F.col("file_name").alias("table_name"), F.coalesce(*key_exprs).alias("key")
    ).distinct()
    existing_tables = [
        name for name in PUBLISHED_LAYOUTS if outputs.table(name).exists()
    ]
    loaded_dfs = [
        outputs.table(name).read().selectExpr(f"'{name}' AS table_name", "1 AS row")
        for name in existing_tables
    ]
    bounds = {
        name: (expected or {}).get(name, (None, None)) for name in PUBLISHED_LAYOUTS
    }
    expectations = [
        dict(
            table_name=name,
            written=name in existing_tables,
            least=min_rows,
            most=max_rows,
        )
        for name, (min_rows, max_rows) in bounds.items()
    ]
    bound_exprs = [
        F.coalesce(F.max(bound), F.count("key")).alias(bound)
        for bound in ("least", "most")
    ]
    grouped = union_all(
        [integrity.create_settings_df(spark, expectations), source_keys, *loaded_dfs]
    ).groupBy("table_name")
    counts = grouped.agg(
        F.when(F.max("written"), F.count("row")).alias("row_count"), *bound_exprs
    )
    as_expected = F.coalesce(
        F.col("row_count").between(F.col("least"), F.col("most")), F.lit(False)
    )
    report = outputs.report(
        "row_count_report", counts.withColumn("as_expected", as_expected)
    )
    if strict and (
        failed_tables := [
            row.table_name for row in report.filter(~F.col("as_expected")).collect()
        ]
    ):
        raise DataQualityError(
            f"unexpected numbers of rows in {', '.join(sorted(failed_tables))}"
        )
    return report


def _summarize_distribution(
    df: DataFrame, group_key: str, total_alias: str, stat_suffix: str
) -> DataFrame:
    """Return one row with the total row count and the min, max and mean row count per non-null `group_key` value."""
    group_size = F.when(F.col(group_key).isNotNull(), F.col("count"))
    stats = {
        "min": F.min(group_size),
        "max": F.max(group_size),
        "avg": F.avg(group_size),
    }
    stat_columns = [stat.alias(f"{name}_{stat_suffix}") for name, stat in stats.items()]
    return (
        df.groupBy(group_key)
        .count()
        .agg(F.sum("count").alias(total_alias), *stat_columns)
    )
