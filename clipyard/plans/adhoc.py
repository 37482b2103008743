"""Ad hoc Spark SQL queries over the site's data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clipyard.operators import catalog, engagement, ratings, tags
from clipyard.operators.comments import distinct_comments, with_comment_time
from clipyard.operators.masking import (
    STANDARD_POLICY,
    UNMASKED,
    Policy,
    apply_policy,
    mask_copied_columns,
)
from clipyard.sources.site import read_table
from clipyard.sources.tables import Table

# Spark inlines SQL UDFs into the query plan, so they add no overhead over the equivalent expressions.
SQL_FUNCTIONS = (
    """avg_rating(counter BIGINT, total BIGINT) RETURNS DOUBLE
       RETURN if(counter > 0, ((20 * total + counter) div (2 * counter)) / 10, 0)""",
    """popularity_score(views BIGINT, counter BIGINT, total BIGINT) RETURNS DOUBLE
       RETURN if(views > 0 AND counter > 0, log10(views) * try_divide(total, counter), 0)""",
    """redact_email_domain(email STRING) RETURNS STRING
       RETURN if(instr(email, '@') > 1, substring_index(email, '@', 1) || '@redacted.com', email)""",
    """similarity_dot_product(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (so_far, x) -> so_far + x)""",
    """similarity_cosine(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN try_divide(
           similarity_dot_product(a, b), sqrt(similarity_dot_product(a, a) * similarity_dot_product(b, b)))""",
    """similarity_euclidean(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN sqrt(aggregate(zip_with(a, b, (x, y) -> x - y), 0D, (so_far, x) -> so_far + x * x))""",
)


def create_views(
    spark: SparkSession, site_dir: str, policy: Policy = STANDARD_POLICY
) -> list[str]:
    """Register the SQL functions and one temporary view per table, masked by `policy`, and return the view names.

    Derived views are recomputed from the raw tables on every query.
    """
    read_raw = partial(read_table, spark, site_dir)
    videos = read_raw("videos")
    activity = read_raw("user_activity")
    latest_ratings = ratings.current_ratings(read_raw("user_ratings"))
    views = {
        "users": apply_policy(read_raw("user_profiles"), "user_profiles", policy),
        "user_credentials": apply_policy(
            read_raw("user_credentials"), "user_credentials", policy
        ),
        "content_moderation": apply_policy(
            read_raw("content_moderation"), "content_moderation", policy
        ),
        "videos": videos,
        "latest_videos": catalog.filter_dated_videos(videos),
        "videos_by_tag": tags.video_tags(
            videos, "added_date", "userid", "name", "preview_image_location"
        ),
        "tags": tags.describe_tags(videos).join(read_raw("tag_vectors"), "tag", "left"),
        "tag_counts": tags.tag_counts(videos),
        "comments": with_comment_time(distinct_comments(read_raw("video_comments"))),
        "video_ratings_by_user": latest_ratings,
        "video_ratings": ratings.aggregate_rating_counters(latest_ratings),
        "weighted_ratings": ratings.compute_reputation_weighted_ratings(
            latest_ratings, read_raw("user_profiles")
        ),
        "user_preferences": ratings.with_weight_maps(
            ratings.preferences(read_raw("user_profiles"), latest_ratings, videos)
        ),
        "video_playback_stats": engagement.aggregate_playback(activity),
        "video_engagement": engagement.pack_metrics(
            engagement.hourly_engagement(activity)
        ),
        "user_activity": engagement.get_user_events(activity),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    return list(views)


def query_site(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    unmasked: bool = False,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Run one SQL statement against views of the site's tables, masking personal data unless `unmasked` is set.

    `stored` lists the paths of Parquet tables written by jobs. Each is registered as a view named after its
    directory, replacing any derived view of that name, so a lookup reads only the files that can contain its key.
    Masking also applies to these tables, regardless of their names.
    """
    policy = UNMASKED if unmasked else STANDARD_POLICY
    create_views(spark, data_dir, policy)
    for table in (Table(spark, path) for path in stored):
        name = table.path.rpartition("/")[2]
        mask_copied_columns(table.read(), name, policy).createOrReplaceTempView(name)
    return spark.sql(statement)
