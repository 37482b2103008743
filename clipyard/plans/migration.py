"""Migrate data from legacy table schemas to the current ones, and reconcile denormalized copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators.catalog import newest_first
from clipyard.operators.comments import distinct_comments
from clipyard.operators.loading import merge_lines_by_key
from clipyard.operators.ranking import first_per_key
from clipyard.operators.tags import tag_counts
from clipyard.operators.upserts import (
    sum_counters,
    diff_tables,
    union_all,
    upsert_columns,
    written,
)
from clipyard.sources import layouts
from clipyard.sources.delivery import (
    accepted,
    cell,
    validate_records,
    select_quarantined,
    read_records,
)
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def migrate_latest_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy latest-videos table, keyed by a `yyyymmdd` string, to `latest_videos`, keyed by a date.

    The new table is visible to readers only once it is complete. The source is not modified, so rollback is trivial.
    """
    validated = validate_records(
        read_records(spark, data_dir), layouts.OLD_LATEST_VIDEOS
    )
    migrated = merge_lines_by_key(
        accepted(validated), layouts.OLD_LATEST_VIDEOS
    ).withColumnRenamed("yyyymmdd", "day")
    sorted_videos = migrated.orderBy("day", *newest_first())
    return Outputs(spark, output_dir).publish(
        "latest_videos", sorted_videos, quarantine=select_quarantined(validated)
    )


def migrate_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert legacy comments into `comments`. They have no sentiment scores, so existing scores are preserved."""
    key = layouts.OLD_COMMENTS.key
    existing = distinct_comments(read_table(spark, data_dir, "video_comments"))
    validated = validate_records(read_records(spark, data_dir), layouts.OLD_COMMENTS)
    update_columns = [
        written(F.col(name)).alias(name) for name in ("userid", "comment")
    ]
    updates = accepted(validated).select(*key, "line_id", *update_columns)
    merged = upsert_columns(
        existing.select(*key, "userid", "comment", "sentiment_score"),
        updates,
        key,
        ["line_id"],
    )
    comments = merged.replace("updated", "overwritten", "outcome")
    return Outputs(spark, output_dir).publish(
        "comments", comments, quarantine=select_quarantined(validated)
    )


def reconcile_comment_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List comments that are missing, extra or changed in the `comments_by_user` export relative to `comments`."""

    def read_latest_comments(file_name: str) -> DataFrame:
        id_columns = [
            F.lower(cell(name)).alias(name)
            for name in ("commentid", "videoid", "userid")
        ]
        value_columns = [
            cell(name).alias(name) for name in ("comment", "sentiment_score")
        ]
        lines = (
            read_records(spark, data_dir, file_name)
            .select("line_id", *id_columns, *value_columns)
            .dropna(subset="commentid")
        )
        return first_per_key(lines, ["commentid"], [F.desc("line_id")]).drop("line_id")

    return diff_tables(
        read_latest_comments("comments"),
        read_latest_comments("comments_by_user"),
        ["commentid"],
    )


def reconcile_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the videos per tag in a delivery and return a correction for each mismatched counter.

    Counters only support increments, so `correction` is the delta to add.
    """
    records = read_records(spark, data_dir)
    videos = merge_lines_by_key(
        accepted(validate_records(records, layouts.VIDEOS)), layouts.VIDEOS
    )
    increments = accepted(validate_records(records, layouts.TAG_COUNTS)).selectExpr(
        "tag", "count AS counter"
    )
    totals = sum_counters(
        union_all([increments, tag_counts(videos)]), ["tag"], ["counter", "video_count"]
    )
    mismatches = totals.filter(~F.col("counter").eqNullSafe(F.col("video_count")))
    return mismatches.withColumn("correction", F.try_subtract("video_count", "counter"))
