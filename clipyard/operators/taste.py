"""Content-based video recommendations using tags or content vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.engagement import is_video_event
from clipyard.operators.skew import force_reshuffle
from clipyard.operators.tags import video_tags
from clipyard.operators.vectors.audit import Goal
from clipyard.operators.vectors.sparse_search import (
    search_sparse_vectors,
    rescale_vectors,
    build_sparse_vectors,
)
from clipyard.operators.vectors.sums import compute_weighted_sums
from clipyard.sources.folders import materialize

# Rating assigned to a video that a user watched but did not rate.
_IMPLICIT_VIEW_RATING = 3


def get_rated_pairs(current: DataFrame) -> DataFrame:
    """Return the already rated user-video pairs, to be excluded from recommendations."""
    return current.selectExpr("userid AS query_id", "videoid AS item_id")


def preference_vectors(current: DataFrame, video_vectors: DataFrame) -> DataFrame:
    """Return the rating-weighted sum of video vectors for each user, keyed by `id`."""
    return compute_weighted_sums(
        current.selectExpr("userid AS id", "videoid AS item_id", "rating AS weight"),
        video_vectors,
    )


def add_implicit_ratings(current: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the current ratings plus a neutral `rating` for each video that a user watched but did not rate."""
    views = activity.filter(
        is_video_event("view") & F.col("userid").isNotNull()
    ).select("userid", "videoid")
    combined = current.select("userid", "videoid", "rating").unionByName(
        views, allowMissingColumns=True
    )
    return combined.groupBy("userid", "videoid").agg(
        F.coalesce(F.max("rating"), F.lit(_IMPLICIT_VIEW_RATING)).alias("rating")
    )


def category_weights(current: DataFrame, videos: DataFrame) -> DataFrame:
    """Build a `category_weights` map per user: the rating sum per category, divided by the user's highest sum."""
    rated = force_reshuffle(current).join(
        videos.select("videoid", "category").dropna(), "videoid"
    )
    category_sums = rated.groupBy("userid", "category").agg(
        F.sum("rating").alias("interest")
    )
    sums_map = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("category", "interest")))
    )
    user_sums = category_sums.groupBy("userid").agg(
        sums_map.alias("sums"), F.max("interest").alias("highest")
    )
    weights = F.transform_values(
        "sums", lambda _, interest: interest / F.col("highest")
    )
    return user_sums.select("userid", weights.alias("category_weights"))


def search_by_tag_weights(
    current: DataFrame, videos: DataFrame, limit: int, quality_target: Goal
) -> DataFrame:
    """Return each user's top unrated videos, scored by summing the user's weights for each video's tags.

    A tag has the same weight in every video, so its champion list (its top candidates) is ordered by the total
    weight of each video's tags across all users.
    """
    tagged = video_tags(videos).withColumnRenamed("tag", "feature")
    ratings_by_tag = current.join(tagged, "videoid").groupBy(
        F.col("userid").alias("id"), "feature"
    )
    profiles = build_sparse_vectors(ratings_by_tag.agg(F.sum("rating").alias("weight")))
    profiles = materialize(rescale_vectors(profiles, F.col("vector")[0]["weight"]))

    # Sum as decimals so that the total doesn't depend on row order.
    total_weight = F.sum(F.col("weight").cast("decimal(7,4)")).alias("demand")
    tag_totals = (
        profiles.select(F.inline("vector"))
        .groupBy(F.col("feature").alias("hashed"))
        .agg(total_weight)
    )
    weighted_tags = tagged.join(
        force_reshuffle(tag_totals), F.xxhash64("feature") == F.col("hashed")
    )
    entries = weighted_tags.selectExpr(
        "videoid AS id", "feature", "1 AS weight", "demand"
    )
    items = materialize(build_sparse_vectors(entries, appeal=F.sum("demand")))
    return search_sparse_vectors(
        profiles, items, limit, quality_target, get_rated_pairs(current)
    )
