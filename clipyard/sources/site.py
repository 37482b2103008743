"""The site's raw tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "user_profiles": """
        userid string, created_date timestamp, email string, firstname string, lastname string,
        account_status string, last_login_date timestamp, reputation int""",
    "user_credentials": "email string, password string, userid string, account_locked boolean",
    "videos": """
        videoid string, added_date timestamp, description string, location string, location_type int,
        name string, preview_image_location string, tags array<string>, content_features array<float>,
        userid string, content_rating string, category string, language string, ttl_policy string""",
    "tag_vectors": "tag string, tag_vector array<float>",
    "video_comments": "commentid string, videoid string, userid string, comment string, sentiment_score float",
    "user_ratings": "videoid string, userid string, rating int, rating_date timestamp",
    "user_activity": """
        activity_id string, userid string, activity_type string, activity_timestamp timestamp,
        videoid string, watch_seconds int, completed boolean, received_at timestamp""",
    "video_changes": """
        change_id bigint, videoid string, write_time timestamp, change_type string, payload string,
        tags array<string>, ttl_seconds int""",
    "content_moderation": """
        contentid string, flagid string, content_type string, status string, flagged_reason string,
        reviewer string, review_date timestamp""",
    "source_listings": """
        listing_id bigint, video_id string, source_kind string, sourceid string, channel_title string,
        title string, description string, published_at string,
        thumbnails struct<maxres: string, high: string, medium: string, basic: string>,
        caption_tracks array<struct<
            language_code: string, is_generated: boolean,
            segments: array<struct<start: double, duration: double, text: string>>>>,
        caption_error string""",
    "staged_files": "file_path string, body string",
    "csv_lines": "line_id bigint, file_name string, header_line string, line string",
    "listing_vectors": "vector_id bigint, video_id string, content_features array<float>",
    "unmask_events": """
        unmask_id bigint, actor string, unmasked_at timestamp, table_name string, column_name string, row_key string""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which is either a Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
