"""Streaming aggregations over user activity events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.times import HOUR, MICROS_PER_SECOND, period_start, utc_day
from clipyard.operators import engagement
from clipyard.operators.engagement import has_activity_type, is_video_event
from clipyard.operators.upserts import union_all
from clipyard.session import cached, run_concurrently
from clipyard.sources.merging import MergeRule
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs
from clipyard.streaming.runner import StreamJob, deduplicate_stream

_DAILY_VIEWS_MERGE_RULE = MergeRule(
    ["day", "videoid"], aggregates={"views": "sum", "last_viewed_at": "max"}
)
_HOURLY_COUNTS_MERGE_RULE = MergeRule(
    ["videoid", "period_start"],
    aggregates=dict.fromkeys(["views", "watch_time", "likes", "complete_views"], "sum"),
)


def stream_playback_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain per-video views, play time and completions in `playback_counters`, including all late events."""
    job = StreamJob(
        spark,
        "playback_counters",
        data_dir,
        "user_activity",
        output_dir,
        state_partitions,
    )
    counters_table = job.outputs.table(
        "playback_counters", merge=MergeRule(["videoid"])
    )
    views_df = _read_deduplicated_events(
        job, batches, is_video_event("view"), "videoid", "watch_seconds", "completed"
    )
    job.catch_up(
        views_df.groupBy("videoid").agg(*engagement.playback_counters()),
        counters_table.add,
        "update",
    )
    return counters_table.read()


def stream_login_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Count failed logins per email address in `login_attempts` to identify accounts under attack.

    Failures are aggregated by user first, so only users updated in a batch are joined to the credentials table.
    """
    job = StreamJob(
        spark, "login_failures", data_dir, "user_activity", output_dir, state_partitions
    )
    attempts_table = job.outputs.table("login_attempts", merge=MergeRule(["email"]))
    credentials_df = read_table(spark, data_dir, "user_credentials")
    is_failure = has_activity_type("login_failed") & F.col("userid").isNotNull()
    failures_df = _read_deduplicated_events(
        job, batches, is_failure, "userid", "activity_timestamp"
    )
    agg_exprs = [
        F.count("*").alias("failed_attempts"),
        F.max("activity_timestamp").alias("last_failed_at"),
    ]

    def write_batch(batch_df: DataFrame, label: str) -> None:
        joined_df = credentials_df.join(batch_df, "userid")
        attempts_table.add(
            joined_df.select(
                "email", "failed_attempts", "last_failed_at", "account_locked"
            ),
            label,
        )

    job.catch_up(failures_df.groupBy("userid").agg(*agg_exprs), write_batch, "update")
    return attempts_table.read()


def stream_daily_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Append deduplicated views to `view_log`, partitioned by day, and maintain `daily_views`.

    Late views are counted toward the day on which they occurred.
    """
    job = StreamJob(
        spark, "daily_views", data_dir, "user_activity", output_dir, state_partitions
    )
    log_table = job.outputs.table("view_log", partition_by=["day"])
    daily_table = job.outputs.table("daily_views", merge=_DAILY_VIEWS_MERGE_RULE)
    views_df = _read_deduplicated_events(
        job, batches, is_video_event("view"), "videoid", "userid", "activity_timestamp"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        sorted_df = batch_df.orderBy("day", F.desc("activity_timestamp"), "activity_id")
        increments_df = batch_df.selectExpr(
            "day", "videoid", "1 AS views", "activity_timestamp AS last_viewed_at"
        )
        run_concurrently(
            spark,
            lambda: log_table.add(sorted_df, label),
            lambda: daily_table.add(
                _DAILY_VIEWS_MERGE_RULE.apply(increments_df), label
            ),
        )

    job.catch_up(
        views_df.withColumn("day", utc_day(F.col("activity_timestamp"))), write_batch
    )
    return daily_table.read()


def stream_hourly_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    tolerance_seconds: int = 2 * HOUR,
    state_partitions: int = 0,
) -> DataFrame:
    """Write each finalized hourly window per video to `finished_hours` once, and return all windows so far.

    Events whose event time differs from their arrival time by more than the tolerance go to `untimely_events`; all
    others are counted. A window stays in `open_hours` until the watermark (latest arrival time minus the tolerance)
    reaches its end. If an out-of-order file contains events for finalized windows, their counts go to
    `hour_corrections`. The result sums all three count tables, so it is independent of file arrival order.
    """
    job = StreamJob(
        spark,
        "hourly_engagement",
        data_dir,
        "user_activity",
        output_dir,
        state_partitions,
    )
    for events_df in job.feed.in_order_of("received_at", batches):
        deduplicated_df = deduplicate_stream(
            events_df.filter(is_video_event("view", "like")), "activity_id"
        )
        job.catch_up(
            deduplicated_df,
            lambda batch_df, label: _write_hourly_counts(
                batch_df, label, job.outputs, tolerance_seconds
            ),
        )

    count_dfs = [
        job.outputs.table(name).read()
        for name in ("finished_hours", "open_hours", "hour_corrections")
    ]
    hourly_df = engagement.with_rates(
        engagement.with_day_and_hour(
            _HOURLY_COUNTS_MERGE_RULE.apply(union_all(count_dfs))
        )
    )
    return hourly_df.select(
        "videoid", "day", "hour", "views", "watch_time", "likes", "completion_rate"
    )


def _read_deduplicated_events(
    job: StreamJob, batches: int, condition: Column, *columns: str
) -> DataFrame:
    """Stream the given columns of events matching `condition`, deduplicated by `activity_id` with no watermark."""
    return deduplicate_stream(
        job.feed.in_any_order(batches)
        .filter(condition)
        .select("activity_id", *columns),
        "activity_id",
    )


def _write_hourly_counts(
    events_df: DataFrame, label: str, outputs: Outputs, tolerance_seconds: int
) -> None:
    """Aggregate a batch of new events by hour and finalize the windows that the watermark has passed.

    The `open_hours` commit label holds the batch label and the watermark (the epoch second at which open windows
    begin). That table is written last, so a replayed batch either sees its previous state or is skipped entirely.
    """
    open_hours_table = outputs.table("open_hours")
    last_batch, _, stored_watermark = (
        open_hours_table.last_label() or f"_{-(2**62)}"
    ).partition("_")
    if last_batch == label:
        return
    (max_received_at,) = events_df.agg(F.max(F.unix_seconds("received_at"))).first()
    old_watermark = int(stored_watermark)
    new_watermark = (
        old_watermark
        if max_received_at is None
        else max(old_watermark, (max_received_at - tolerance_seconds) // HOUR * HOUR)
    )

    is_on_time = (
        F.abs(F.unix_micros("received_at") - F.unix_micros("activity_timestamp"))
        <= tolerance_seconds * MICROS_PER_SECOND
    )
    hour = period_start(F.col("activity_timestamp"), HOUR).alias("period_start")
    start_seconds = F.unix_seconds("period_start")
    counts_df = (
        events_df.filter(is_on_time)
        .groupBy("videoid", hour)
        .agg(*engagement.engagement_counters())
    )
    with cached(
        counts_df.select(
            *_HOURLY_COUNTS_MERGE_RULE.keys, *_HOURLY_COUNTS_MERGE_RULE.aggregates
        )
    ) as delta_df:
        previous_dfs = [open_hours_table.read()] if last_batch else []
        merged_df = _HOURLY_COUNTS_MERGE_RULE.apply(
            union_all([delta_df.filter(start_seconds >= old_watermark), *previous_dfs])
        )
        appends = {
            "untimely_events": events_df.filter(~is_on_time),
            "hour_corrections": delta_df.filter(start_seconds < old_watermark),
            "finished_hours": merged_df.filter(start_seconds < new_watermark),
        }
        writes = [
            partial(outputs.table(name).add, df, label) for name, df in appends.items()
        ]
        run_concurrently(outputs.spark, *writes)
        open_hours_table.replace(
            merged_df.filter(start_seconds >= new_watermark), f"{label}_{new_watermark}"
        )
