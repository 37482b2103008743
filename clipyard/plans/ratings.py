"""Jobs that aggregate ratings into video scores and user preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.scores import score_desc, popularity, raw_average_rating
from clipyard.operators import ratings
from clipyard.operators.engagement import count_views
from clipyard.operators.loading import sum_raw_counters
from clipyard.operators.ranking import top_fraction
from clipyard.sources import layouts
from clipyard.sources.delivery import read_records
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def video_rating_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `current_ratings`, then each video's rating count, total, star histogram and average to `video_ratings`."""
    outputs = Outputs(spark, output_dir)
    latest_ratings = outputs.publish(
        "current_ratings", _read_current_ratings(spark, data_dir)
    )
    return outputs.publish(
        "video_ratings",
        ratings.rating_totals(latest_ratings, read_table(spark, data_dir, "videos")),
    )


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's rating weighted by rater reputation, which limits how much new accounts can inflate it."""
    return ratings.compute_reputation_weighted_ratings(
        _read_current_ratings(spark, data_dir),
        read_table(spark, data_dir, "user_profiles"),
    )


def user_preferences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's tag and category weights to `user_preferences`, along with a text summary."""
    users = read_table(spark, data_dir, "user_profiles")
    videos = read_table(spark, data_dir, "videos")
    preferences = ratings.preferences(
        users, _read_current_ratings(spark, data_dir), videos
    )
    stored_preferences = Outputs(spark, output_dir).publish(
        "user_preferences", ratings.with_weight_maps(preferences)
    )
    return stored_preferences.withColumns(
        {
            name: ratings.weight_map_to_list(F.col(name))
            for name in ("tag_preferences", "category_preferences")
        }
    )


def popularity_leaderboard(
    spark: SparkSession, data_dir: str, share: float = 0.2
) -> DataFrame:
    """Score every video by its views and ratings, and rank the top fraction of the catalog given by `share`."""
    videos = read_table(spark, data_dir, "videos").select("videoid", "name")
    counter_columns = ["views", "rating_counter", "rating_total"]
    scored = (
        videos.join(
            count_views(read_table(spark, data_dir, "user_activity")), "videoid", "left"
        )
        .join(
            ratings.aggregate_rating_counters(_read_current_ratings(spark, data_dir)),
            "videoid",
            "left",
        )
        .fillna(0, counter_columns)
        .withColumn("popularity", popularity(*map(F.col, counter_columns)))
    )
    ranked = top_fraction(
        scored, [score_desc("popularity"), "videoid"], share, videos.count()
    )
    return ranked.select("videoid", "position", "name", *counter_columns, "popularity")


def popular_and_good(
    spark: SparkSession, data_dir: str, min_views: int = 1000, min_rating: float = 4.0
) -> DataFrame:
    """Find videos whose CSV counters show more than `min_views` views and an average rating above `min_rating`."""
    records = read_records(spark, data_dir)
    popular = sum_raw_counters(records, layouts.PLAYBACK_COUNTERS).filter(
        F.col("views") > min_views
    )
    avg_rating = raw_average_rating(F.col("rating_counter"), F.col("rating_total"))
    highly_rated = sum_raw_counters(records, layouts.RATING_COUNTERS).filter(
        avg_rating > min_rating
    )
    matching_videos = popular.join(highly_rated, "videoid").join(
        read_table(spark, data_dir, "videos"), "videoid"
    )
    return matching_videos.select(
        "videoid", "name", "views", "rating_counter", avg_rating.alias("avg_rating")
    )


def _read_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.current_ratings(read_table(spark, data_dir, "user_ratings"))
