"""Conversion of listings from an external video service into staging documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.collections import array_or_empty
from clipyard.functions.labels import TAG_KEYWORDS, keyword_tags
from clipyard.functions.reuse import bind_once
from clipyard.functions.text import null_if_empty, text_or_default
from clipyard.operators.ranking import first_per_key

TITLE_LIMIT = 255
DESCRIPTION_LIMIT = 2000
WATCH_URL = "https://tube.example/watch?v="

# Thumbnail sizes, in order of preference.
THUMBNAIL_SIZES = ("maxres", "high", "medium", "basic")

# Default catalog values for every imported video.
IMPORT_DEFAULTS = {"location_type": 1, "content_rating": "G", "language": "en"}


def filter_with_video_id(listings: DataFrame) -> DataFrame:
    """Keep listings with a non-empty `video_id`."""
    return listings.filter(F.col("video_id") != "")


def is_from_channel() -> Column:
    """Check whether the listing came from a channel rather than a search."""
    return F.col("source_kind") == "channel"


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep one listing per video, preferring channel listings and then the earliest fetched."""
    return first_per_key(
        filter_with_video_id(listings),
        ["video_id"],
        [is_from_channel().desc(), "listing_id"],
    )


def with_metadata(
    listings: DataFrame, keywords: Sequence[str] = TAG_KEYWORDS
) -> DataFrame:
    """Fill missing values, truncate text fields to the catalog's length limits, and add `thumbnail` and `tags`."""
    thumbnails = [null_if_empty(F.col("thumbnails")[size]) for size in THUMBNAIL_SIZES]
    cleaned = listings.withColumns(
        {
            "title": text_or_default(F.col("title"), "Untitled").substr(1, TITLE_LIMIT),
            "description": text_or_default(F.col("description")).substr(
                1, DESCRIPTION_LIMIT
            ),
            "published_at": text_or_default(F.col("published_at")),
            "thumbnail": F.coalesce(*thumbnails, F.lit("")),
            "channel_title": text_or_default(F.col("channel_title"), "Unknown"),
        }
    )
    return cleaned.withColumn(
        "tags", keyword_tags(F.concat_ws(" ", "title", "description"), keywords)
    )


def select_best_track(tracks: Column, languages: Sequence[str]) -> Column:
    """Select a manual caption track in `languages` order, falling back to a generated one, then to the first track."""

    def find_first_track(language: str, is_generated: bool) -> Column:
        def is_match(track: Column) -> Column:
            return (track["language_code"] == language) & (
                track["is_generated"].eqNullSafe(True) == is_generated
            )

        return F.get(F.filter(tracks, is_match), 0)

    preferred_tracks = [
        find_first_track(language, is_generated)
        for is_generated in (False, True)
        for language in languages
    ]
    return F.coalesce(*preferred_tracks, F.get(F.array_compact(tracks), 0))


def transcript(tracks: Column, error: Column, languages: Sequence[str]) -> Column:
    """Build a listing's transcript struct for staging: the best track and its text, or an `error_type` if unavailable."""

    def build_transcript_struct(track: Column) -> Column:
        segments = array_or_empty(track["segments"])
        return F.struct(
            track.isNotNull().alias("available"),
            track["language_code"].alias("language_code"),
            F.when(track.isNotNull(), track["is_generated"].eqNullSafe(True)).alias(
                "is_generated"
            ),
            F.array_join(segments["text"], " ").alias("text"),
            segments.alias("segments"),
            F.when(track.isNull(), text_or_default(error, "no_transcript")).alias(
                "error_type"
            ),
        )

    return bind_once(
        F.when(error.isNull(), select_best_track(tracks, languages)),
        build_transcript_struct,
    )


def to_documents(
    enriched_listings: DataFrame,
    languages: Sequence[str],
    collected_at: str,
    watch_url: str,
) -> DataFrame:
    """Convert channel listings enriched by `with_metadata` into documents with transcripts."""
    return enriched_listings.select(
        "video_id",
        "title",
        "description",
        "published_at",
        "thumbnail",
        "channel_title",
        F.col("sourceid").alias("channel_id"),
        "tags",
        F.concat(F.lit(watch_url), "video_id").alias("url"),
        transcript(F.col("caption_tracks"), F.col("caption_error"), languages).alias(
            "transcript"
        ),
        F.lit(collected_at).alias("collected_at"),
    )


def embed_url(watch_url: Column) -> Column:
    """Convert an external video's watch URL to the embed URL used by the site's player."""
    return F.replace(watch_url, F.lit("watch?v="), F.lit("embed/"))


def get_imported_ids(videos: DataFrame, *columns: str) -> DataFrame:
    """Extract the distinct external `video_id`s from the catalog's embed URLs, with any additional columns."""
    embedded_videos = videos.filter(F.col("location").contains("/embed/"))
    return embedded_videos.select(
        F.substring_index("location", "/embed/", -1).alias("video_id"), *columns
    ).distinct()
