"""Streaming jobs that maintain the rating, comment, video and staged document tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.scores import average_rating
from clipyard.functions.times import DEFAULT_AS_OF, to_epoch_micros, parse_time, utc_day
from clipyard.operators import catalog
from clipyard.operators.comments import newest_comment_first, with_comment_time
from clipyard.operators.ratings import compute_counter_deltas, track_rating_revisions
from clipyard.session import run_concurrently
from clipyard.sources.merging import MergeRule
from clipyard.sources.staged import (
    STAGING_DIR,
    has_transcript,
    parse_documents,
    problem,
)
from clipyard.streaming.runner import StreamJob, deduplicate_stream


def stream_rating_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain `current_ratings` and per-video `rating_totals` as users add and update ratings.

    Ratings are held in streaming state keyed by (user, video), so a batch reads only its own keys and never scans a
    stored table. Totals are updated incrementally with the delta between each key's new and previous rating.
    """
    job = StreamJob(
        spark, "rating_totals", data_dir, "user_ratings", output_dir, state_partitions
    )
    totals_merge_rule = MergeRule(
        ["videoid"], aggregates={"rating_counter": "sum", "rating_total": "sum"}
    )
    ratings_table = job.outputs.table(
        "current_ratings", merge=MergeRule(["userid", "videoid"])
    )
    totals_table = job.outputs.table("rating_totals", merge=totals_merge_rule)

    def write_batch(revisions_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            lambda: totals_table.add(compute_counter_deltas(revisions_df), label),
            lambda: ratings_table.add(revisions_df.drop("previous_rating"), label),
        )

    job.catch_up(
        track_rating_revisions(job.feed.in_any_order(batches)), write_batch, "update"
    )
    return totals_table.read().withColumn(
        "avg_rating", average_rating(F.col("rating_counter"), F.col("rating_total"))
    )


def stream_comment_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Write each comment exactly once to `comments_by_video`, `comments_by_user` and `comment_activity`.

    Comments with no author or no timestamp in their ID go to `quarantine`. If the job stops between writes,
    the batch is replayed and only the uncommitted writes run. Returns the `comments_by_user` table.
    """
    job = StreamJob(
        spark, "comment_views", data_dir, "video_comments", output_dir, state_partitions
    )
    reason = F.when(F.col("commented_at").isNull(), "bad_commentid").when(
        F.col("userid").isNull(), "missing_userid"
    )
    comments_df = with_comment_time(
        deduplicate_stream(job.feed.in_any_order(batches), "commentid")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = batch_df.filter(F.col("reason").isNull()).select(
            "commentid",
            "userid",
            "videoid",
            "comment",
            "sentiment_score",
            "commented_at",
            utc_day(F.col("commented_at")).alias("day"),
        )
        tables = {
            "comments_by_video": valid_df.sortWithinPartitions(
                "videoid", *newest_comment_first()
            ),
            "comments_by_user": valid_df.sortWithinPartitions(
                "userid", *newest_comment_first()
            ),
            "comment_activity": valid_df.selectExpr(
                "userid",
                "day",
                "'comment' AS activity_type",
                "commentid AS activity_id",
                "commented_at AS activity_timestamp",
            ),
            "quarantine": batch_df.filter(F.col("reason").isNotNull()),
        }
        run_concurrently(
            spark,
            *[
                partial(job.outputs.table(name).add, df, label)
                for name, df in tables.items()
            ],
        )

    job.catch_up(comments_df.withColumn("reason", reason), write_batch)
    return job.outputs.table("comments_by_user").read()


def stream_video_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    as_of: str = DEFAULT_AS_OF,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain `live_videos`: videos whose latest change is not a delete and whose TTL has not expired.

    State retains the latest change for deleted and expired videos too, so a late, older change cannot restore them.
    """
    job = StreamJob(
        spark, "video_expiry", data_dir, "video_changes", output_dir, state_partitions
    )
    live_condition = f"NOT deleted AND (expires_at IS NULL OR unix_micros(expires_at) > {to_epoch_micros(as_of)})"
    live_table = job.outputs.table(
        "live_videos", merge=MergeRule(["videoid"], keep=live_condition)
    )
    change_struct = F.struct(
        "write_time",
        "change_id",
        catalog.ttl_expiry(F.col("write_time"), F.col("ttl_seconds")).alias(
            "expires_at"
        ),
        (F.col("change_type") == "delete").alias("deleted"),
    )
    changes_df = job.feed.in_any_order(batches).filter(
        F.col("change_type").isin(*catalog.ROW_CHANGE_TYPES)
    )
    latest_df = (
        changes_df.groupBy("videoid")
        .agg(F.max(change_struct).alias("latest"))
        .select("videoid", "latest.*")
    )
    job.catch_up(latest_df, live_table.add, "update")
    return live_table.read().select("videoid", "change_id", "write_time", "expires_at")


def stream_staged_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Ingest staged documents into `ingested_videos` as they arrive; invalid files go to `quarantine`.

    Each path is ingested once. For duplicate video IDs, the smallest path is kept regardless of arrival order.
    """
    job = StreamJob(
        spark, "staged_ingest", data_dir, "staged_files", output_dir, state_partitions
    )
    ingested_table = job.outputs.table(
        "ingested_videos", merge=MergeRule(["video_id"], earliest_by=["file_path"])
    )
    required_fields = ("video_id", "title", "published_at", "description")
    fields = (*required_fields, "transcript.available", "transcript.segments")
    documents_df = parse_documents(
        job.feed.in_any_order(batches), STAGING_DIR, fields
    ).select(
        "video_id",
        "file_path",
        "title",
        parse_time(F.col("published_at")).alias("published_at"),
        has_transcript().alias("has_transcript"),
        F.zeroifnull(F.array_size("transcript.segments")).alias("segment_count"),
        problem(*required_fields).alias("reason"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            lambda: ingested_table.add(
                batch_df.filter(F.col("reason").isNull()).drop("reason"), label
            ),
            lambda: job.outputs.table("quarantine").add(
                batch_df.select("file_path", "reason").dropna(), label
            ),
        )

    job.catch_up(deduplicate_stream(documents_df, "file_path"), write_batch)
    return ingested_table.read()
