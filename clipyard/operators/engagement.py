"""Activity feed aggregations shared by the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.times import HOUR, period_start, utc_day, utc_hour
from clipyard.operators.skew import is_hot_key

# Metric names, in the order of the stored `engagement_metrics` vector.
METRICS = (
    "views",
    "watch_time",
    "likes",
    "completion_rate",
    "comment_count",
    "shares",
    "avg_watch_time",
    "complete_views",
)

# Maps each daily user activity column to the activity type it counts.
DAILY_COUNT_TYPES = {
    "views": "view",
    "likes": "like",
    "ratings": "rate",
    "comment_count": "comment",
    "shares": "share",
}

_ADDITIVE_METRICS = (
    "views",
    "watch_time",
    "likes",
    "comment_count",
    "shares",
    "complete_views",
)


def has_activity_type(*activity_types: str) -> Column:
    """Check whether the event's type exactly matches one of the given types."""
    return F.col("activity_type").isin(*activity_types)


def is_video_event(*activity_types: str) -> Column:
    """Check whether the event has one of the given types and a non-null `videoid`."""
    return has_activity_type(*activity_types) & F.col("videoid").isNotNull()


def deduplicate_events(activity: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events, keeping the ID and given columns. Rows that share an `activity_id` are exact duplicates."""
    return activity.select("activity_id", *columns).distinct()


def get_video_events(
    activity: DataFrame, activity_types: Sequence[str], *columns: str
) -> DataFrame:
    """Return the deduplicated video events of the given types, with `videoid` and the given columns."""
    return deduplicate_events(
        activity.filter(is_video_event(*activity_types)), "videoid", *columns
    )


def count_views(activity: DataFrame) -> DataFrame:
    """Count the `views` of each viewed video."""
    return (
        get_video_events(activity, ["view"])
        .groupBy("videoid")
        .agg(F.count("*").alias("views"))
    )


def playback_counters() -> list[Column]:
    """Return aggregate expressions for view events: `views`, `total_play_time` and `complete_views`."""
    return [
        F.count("*").alias("views"),
        F.coalesce(F.sum("watch_seconds"), F.lit(0)).alias("total_play_time"),
        F.count_if("completed").alias("complete_views"),
    ]


def aggregate_playback(activity: DataFrame) -> DataFrame:
    """Compute the playback counters and exact `unique_viewers` count of each viewed video.

    Views are repartitioned by video, so deduplication and the distinct count share one shuffle. To avoid skew, hot
    keys (the most viewed videos) are instead distributed across all tasks for each of the two steps.
    """

    def aggregate_views(events: DataFrame) -> DataFrame:
        views = get_video_events(
            events, ["view"], "userid", "watch_seconds", "completed"
        )
        return views.groupBy("videoid").agg(
            *playback_counters(), F.count_distinct("userid").alias("unique_viewers")
        )

    view_events = activity.filter(is_video_event("view"))
    is_hot = is_hot_key(view_events, "videoid")
    return aggregate_views(view_events.filter(~is_hot).repartition("videoid")).union(
        aggregate_views(view_events.filter(is_hot))
    )


def engagement_counters() -> list[Column]:
    """Return additive aggregate expressions for events of any type, which can be rolled up from hours to longer periods."""
    is_view = has_activity_type("view")
    return [
        F.count_if(is_view).alias("views"),
        F.coalesce(F.sum(F.when(is_view, F.col("watch_seconds"))), F.lit(0)).alias(
            "watch_time"
        ),
        F.count_if(has_activity_type("like")).alias("likes"),
        F.count_if(has_activity_type("comment")).alias("comment_count"),
        F.count_if(has_activity_type("share")).alias("shares"),
        F.count_if(is_view & F.col("completed")).alias("complete_views"),
    ]


def with_rates(counters: DataFrame) -> DataFrame:
    """Add `avg_watch_time` and `completion_rate` to engagement counters; both are null when there are no views."""
    numerators = {"avg_watch_time": "watch_time", "completion_rate": "complete_views"}
    return counters.withColumns(
        {rate: F.try_divide(counter, "views") for rate, counter in numerators.items()}
    )


def hourly_engagement(activity: DataFrame) -> DataFrame:
    """Aggregate engagement counters per video and hourly `period_start`."""
    columns = ("activity_type", "activity_timestamp", "watch_seconds", "completed")
    events = get_video_events(activity, ["view", "like", "comment", "share"], *columns)
    hour = period_start(F.col("activity_timestamp"), HOUR)
    return events.groupBy("videoid", hour.alias("period_start")).agg(
        *engagement_counters()
    )


def roll_up(hourly: DataFrame, grains: Mapping[str, int]) -> DataFrame:
    """Roll up hourly counters to each `grain`. `grains` maps names to lengths in seconds, which must be whole hours."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("period_start"), seconds).alias("period_start"),
        )
        for grain, seconds in grains.items()
    ]
    exploded = hourly.select("videoid", F.inline(F.array(*periods)), *_ADDITIVE_METRICS)
    return exploded.groupBy("grain", "videoid", "period_start").agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_METRICS]
    )


def with_day_and_hour(hourly: DataFrame) -> DataFrame:
    """Add the UTC `day` and `hour` of `period_start`."""
    start = F.col("period_start")
    return hourly.withColumns({"day": utc_day(start), "hour": utc_hour(start)})


def pack_metrics(hourly: DataFrame) -> DataFrame:
    """Convert hourly counters to the storage format: one vector of `METRICS` per video, day and hour."""
    metrics = F.array(*[F.zeroifnull(name).cast("float") for name in METRICS])
    return with_rates(with_day_and_hour(hourly)).select(
        "videoid", "day", "hour", metrics.alias("engagement_metrics")
    )


def unpack_metrics(packed: DataFrame, names: Sequence[str] = METRICS) -> DataFrame:
    """Expand the stored `engagement_metrics` vector into one column per metric."""
    metric_columns = {
        name: F.get("engagement_metrics", index) for index, name in enumerate(names)
    }
    return packed.withColumns(metric_columns).drop("engagement_metrics")


def build_viewer_sketches(activity: DataFrame, precision: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of signed-in `viewers` per video and day; 14 bits give about 0.8% error.

    User IDs are hashed first because the sketch would ignore empty strings.
    """
    views = activity.filter(is_video_event("view") & F.col("userid").isNotNull())
    day = utc_day(F.col("activity_timestamp")).alias("day")
    return views.groupBy("videoid", day).agg(
        F.hll_sketch_agg(F.xxhash64("userid"), precision).alias("viewers")
    )


def estimate_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate `unique_viewers` per video and `period`: each day, plus 'all' for the union of the days.

    The estimate of an unmerged sketch depends on input order, so each sketch is first merged with itself
    to make the result deterministic.
    """
    period = F.explode(F.array(F.col("day").cast("string"), F.lit("all"))).alias(
        "period"
    )
    merged = F.hll_union_agg("viewers")
    return (
        sketches.select("videoid", period, "viewers")
        .groupBy("videoid", "period")
        .agg(F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("unique_viewers"))
    )


def filter_signed_in(activity: DataFrame) -> DataFrame:
    """Keep events from signed-in users and add the UTC `day` of each event."""
    return activity.filter(F.col("userid").isNotNull()).withColumn(
        "day", utc_day(F.col("activity_timestamp"))
    )


def get_user_events(activity: DataFrame) -> DataFrame:
    """Return the deduplicated events of signed-in users, with their `day`."""
    return deduplicate_events(
        filter_signed_in(activity),
        "userid",
        "activity_type",
        "activity_timestamp",
        "day",
    )


def aggregate_daily_user_activity(activity: DataFrame) -> DataFrame:
    """Compute total and per-type event counts, and the first and last event times, per user and day."""
    by_user_day = get_user_events(activity).groupBy("userid", "day")
    return by_user_day.agg(
        F.count("*").alias("event_count"),
        *[
            F.count_if(has_activity_type(activity_type)).alias(name)
            for name, activity_type in DAILY_COUNT_TYPES.items()
        ],
        F.count_if(~has_activity_type(*DAILY_COUNT_TYPES.values())).alias(
            "other_events"
        ),
        F.min("activity_timestamp").alias("first_at"),
        F.max("activity_timestamp").alias("last_at"),
    )
