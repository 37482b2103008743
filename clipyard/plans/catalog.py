"""Video catalogue jobs: listings, filters, change log merges and TTL expiry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.collections import intersect_ordered
from clipyard.functions.times import (
    DAY,
    DEFAULT_AS_OF,
    WEEK,
    add_seconds,
    timestamp_literal,
    utc_day,
)
from clipyard.operators import catalog
from clipyard.operators.catalog import filter_dated_videos, newest_first
from clipyard.operators.ranking import add_row_numbers, top_per_group, top_n_rows
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

# Filters used by the site's browse pages, as keyword arguments for `build_video_filter`.
STANDARD_FILTERS = {
    "tag": dict(tags=["database"]),
    "two_tags": dict(tags=["database", "tutorial"]),
    "tag_category": dict(tags=["tutorial"], category="Education"),
    "family_programming": dict(
        tags=["programming"], category="Education", content_rating="G"
    ),
    "language": dict(language="English"),
    "closed_range": dict(added_from="2023-06-01", added_through="2023-06-10"),
    "one_day": dict(added_from="2023-06-10", added_before="2023-06-11"),
}

_CARD_COLUMNS = ("added_date", "name", "preview_image_location")


def latest_videos(
    spark: SparkSession, data_dir: str, limit: int = catalog.FRONT_PAGE_SIZE
) -> DataFrame:
    """List the newest videos for the site's front page."""
    columns = ("day", *_CARD_COLUMNS, "userid", "content_rating", "category")
    videos = filter_dated_videos(read_table(spark, data_dir, "videos")).select(
        "videoid", *columns
    )
    return top_n_rows(videos, newest_first(), limit).select(
        "videoid", "position", *columns
    )


def latest_videos_per_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Write all dated videos to `videos_by_day`, newest first within a day, and return the newest `limit` per day."""
    columns = ("videoid", *_CARD_COLUMNS, "userid")
    videos = filter_dated_videos(read_table(spark, data_dir, "videos")).select(
        "day", *columns
    )
    published = Outputs(spark, output_dir).publish(
        "videos_by_day", videos.orderBy("day", *newest_first())
    )
    return top_per_group(published, ["day"], newest_first(), limit).select(
        "day", "position", *columns
    )


def user_videos_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `user_videos` with each user's uploads, ranked newest first, for their profile page."""
    uploads = read_table(spark, data_dir, "videos").select(
        "videoid", "userid", *_CARD_COLUMNS
    )
    ranked = add_row_numbers(
        uploads.dropna(subset=["userid", "added_date"]), ["userid"], newest_first()
    )
    return Outputs(spark, output_dir).publish(
        "user_videos", ranked.select("videoid", "userid", "position", *_CARD_COLUMNS)
    )


def filter_videos(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, Mapping] = STANDARD_FILTERS,
    highlighted: Sequence[str] = ("database", "programming", "tutorial"),
) -> DataFrame:
    """Evaluate several tag, column and date filters in one scan, returning each match with its highlighted tags."""
    conditions = {
        name: catalog.build_video_filter(**kwargs) for name, kwargs in filters.items()
    }
    matches = catalog.apply_filters(read_table(spark, data_dir, "videos"), conditions)
    shared_tags = intersect_ordered(F.col("tags"), highlighted).alias("shared_tags")
    return matches.select("filter_name", "videoid", "name", "added_date", shared_tags)


def recent_videos(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """List videos added within `days` days before `as_of`, or after it, with their age in calendar days."""
    as_of_ts = timestamp_literal(as_of)
    added_date = F.col("added_date")
    age_days = F.datediff(utc_day(as_of_ts), utc_day(added_date)).alias(
        "days_since_added"
    )
    recent = read_table(spark, data_dir, "videos").filter(
        added_date > add_seconds(as_of_ts, -days * DAY)
    )
    return recent.select("videoid", "name", added_date, age_days)


def apply_video_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log's inserts, partial updates and deletes into `videos`, using last-write-wins per column.

    Changes with a malformed payload or an unknown type are written to `quarantine`.
    """
    changes = read_table(spark, data_dir, "video_changes")
    merged = catalog.apply_changes(read_table(spark, data_dir, "videos"), changes)
    rejected = (
        catalog.validate_changes(changes).filter(F.col("reason").isNotNull()).distinct()
    )
    return Outputs(spark, output_dir).publish("videos", merged, quarantine=rejected)


def expire_videos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    soon_seconds: int = WEEK,
) -> DataFrame:
    """Write videos that have not expired under their TTL policy to `live_videos`, flagging those expiring soon."""
    expires_at = catalog.policy_expiry(F.col("added_date"), F.col("ttl_policy"))
    videos = read_table(spark, data_dir, "videos").withColumn("expires_at", expires_at)
    published = Outputs(spark, output_dir).publish(
        "live_videos", catalog.filter_unexpired(videos, as_of, soon_seconds)
    )
    return published.select("videoid", "expires_at", "seconds_left", "expiring_soon")
