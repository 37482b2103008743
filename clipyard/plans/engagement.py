"""Video and user engagement metrics from the activity feed. Events are deduplicated before they are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.times import DAY, WEEK, period_start
from clipyard.operators import engagement
from clipyard.operators.ranking import add_row_numbers
from clipyard.sources.folders import materialize
from clipyard.sources.site import read_table
from clipyard.sources.tables import DailyPartitionedTable, Outputs


def playback_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each viewed video's counters and rates to `playback_stats`; flag above-average watch time in the result."""
    totals = engagement.aggregate_playback(read_table(spark, data_dir, "user_activity"))
    rates = {
        "completion_pct": F.col("complete_views") * 100 / F.col("views"),
        "avg_watch_seconds": F.col("total_play_time") / F.col("views"),
    }
    stats_df = Outputs(spark, output_dir).publish(
        "playback_stats", totals.withColumns(rates)
    )
    site_average = stats_df.agg(F.sum("total_play_time") / F.sum("views")).scalar()
    return stats_df.withColumn(
        "above_average", F.col("avg_watch_seconds") > site_average
    )


def engagement_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly engagement per video to `video_engagement`, and return it at hourly, daily and weekly grain.

    The daily and weekly rollups are summed from the exact hourly counters, not from the stored float vectors.
    """
    hourly_counts = engagement.hourly_engagement(
        read_table(spark, data_dir, "user_activity")
    )
    hourly_df = materialize(hourly_counts.orderBy("videoid", "period_start"))
    packed_df = engagement.pack_metrics(hourly_df).sortWithinPartitions(
        "videoid", "day", "hour"
    )
    Outputs(spark, output_dir).publish("video_engagement", packed_df)
    rollups_df = engagement.roll_up(hourly_df, {"day": DAY, "week": WEEK})
    return engagement.with_rates(
        rollups_df.unionByName(hourly_df.withColumn("grain", F.lit("hour")))
    ).drop("complete_views")


def unique_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's distinct viewers per day and overall, using sketches to avoid shuffling viewer IDs."""
    return engagement.estimate_viewers(
        engagement.build_viewer_sketches(read_table(spark, data_dir, "user_activity"))
    )


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and active day, with event counts by type and the account status."""
    daily_activity = engagement.aggregate_daily_user_activity(
        read_table(spark, data_dir, "user_activity")
    )
    return daily_activity.join(
        read_table(spark, data_dir, "user_profiles").select("userid", "account_status"),
        "userid",
        "left",
    )


def activity_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed to `activity_timeline`, numbering each user's events per day by type, then newest first.

    Only the day partitions present in the feed are overwritten. Returns the whole table.
    """
    activity = read_table(spark, data_dir, "user_activity")
    order_by = ["activity_type", F.desc("activity_timestamp"), "activity_id"]
    events = engagement.get_user_events(activity)
    numbered_events = add_row_numbers(
        events,
        ["day", "userid"],
        order_by,
        sized_like=engagement.filter_signed_in(activity),
    )
    timeline = DailyPartitionedTable(
        spark, Outputs(spark, output_dir).path_of("activity_timeline")
    )
    timeline.add(
        numbered_events.select(
            "activity_id",
            "userid",
            "day",
            "position",
            "activity_type",
            "activity_timestamp",
        )
    )
    return timeline.read()


def site_traffic(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Count events and active users per time bucket and activity type, for capacity planning and outage detection."""
    activity = read_table(spark, data_dir, "user_activity")
    events = engagement.deduplicate_events(
        activity, "userid", "activity_type", "activity_timestamp"
    )
    bucket = period_start(F.col("activity_timestamp"), minutes * 60).alias(
        "bucket_start"
    )
    return events.groupBy(bucket, "activity_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("userid").alias("user_count"),
    )
