"""Recommendation jobs: videos for users, users for videos, and similar users. Already-rated videos are excluded per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.times import timestamp_literal
from clipyard.functions.vectors import DIMENSION, is_valid_nonzero_vector
from clipyard.operators import taste
from clipyard.operators.catalog import newest_first, get_video_vectors
from clipyard.operators.co_rating import co_rated
from clipyard.operators.ranking import top_per_group
from clipyard.operators.rating_model import RatingModel
from clipyard.operators.ratings import current_ratings
from clipyard.operators.upserts import semi_join
from clipyard.operators.vectors.audit import Goal, recall, score_share
from clipyard.operators.vectors.index import VectorIndex
from clipyard.operators.vectors.packing import pack, materialize_packed
from clipyard.operators.vectors.scoring import Ranking, boosted_cosine
from clipyard.operators.vectors.search import select_searchable_vectors, round_scores
from clipyard.operators.vectors.sparse_search import sparse_entry
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def recommend_for_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Write `video_recommendations`: the videos each user is predicted to rate highest, newest first."""
    outputs = Outputs(spark, output_dir)
    video_cards = _read_video_cards(spark, data_dir)
    predictions = _predict_top_ratings(
        _materialize_known_video_ratings(spark, data_dir), "userid", limit, outputs
    )
    ranked = top_per_group(
        predictions.join(video_cards, "videoid"), ["userid"], newest_first(), limit
    )
    recommendations = ranked.select(
        "userid", "position", "videoid", "rating", *video_cards.columns[1:]
    )
    return outputs.publish(
        "video_recommendations",
        recommendations.sortWithinPartitions("userid", "position"),
    )


def recommend_by_video(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Write `recommendations_by_video`: the users predicted to rate each video highest, in descending rating order.

    Video metadata is stored once, in `recommended_videos`, and joined back on read.
    """
    outputs = Outputs(spark, output_dir)
    training_ratings = _materialize_known_video_ratings(spark, data_dir)
    predictions = _predict_top_ratings(training_ratings, "videoid", limit, outputs)
    ranked = top_per_group(
        predictions, ["videoid"], [F.desc("rating"), "userid"], limit
    )
    recommendations = ranked.select(
        "videoid", "position", "userid", "rating"
    ).sortWithinPartitions("videoid", "position")
    video_cards = semi_join(
        _read_video_cards(spark, data_dir),
        training_ratings.select("videoid").distinct(),
    )
    stored_recommendations, stored_cards = run_concurrently(
        spark,
        lambda: outputs.publish("recommendations_by_video", recommendations),
        lambda: outputs.publish("recommended_videos", video_cards),
    )
    return stored_recommendations.join(stored_cards, "videoid")


def rating_model_holdout(
    spark: SparkSession, data_dir: str, held_out_from: str = "2024-12-01T00:00:00Z"
) -> DataFrame:
    """Evaluate the rating model on a time-based holdout: train on ratings before `held_out_from` and predict the rest."""
    latest_ratings = materialize(_read_current_ratings(spark, data_dir))
    is_holdout = F.coalesce(
        F.col("rating_date") >= timestamp_literal(held_out_from), F.lit(False)
    )
    return RatingModel.fit(latest_ratings.filter(~is_holdout)).predict(
        latest_ratings.filter(is_holdout).drop("rating_date")
    )


def co_rated_recommendations(
    spark: SparkSession, data_dir: str, limit: int = 10, guarantee: float = 0.9
) -> DataFrame:
    """Recommend to each user the videos liked by other users who liked the same videos.

    Path counts are exact, and their sum is guaranteed to be at least `guarantee` times the optimal sum.
    """
    return co_rated(_read_current_ratings(spark, data_dir), limit, guarantee)


def recommend_by_tags(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    target: float = 0.95,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend to each user the videos whose tags best match the tags of the videos they rated.

    The search expands until its scores reach `target` times the optimum; `search_quality` reports the achieved ratio.
    """
    quality_target = Goal(score_share, target, Outputs(spark, output_dir))
    hits = taste.search_by_tag_weights(
        _materialize_current_ratings(spark, data_dir),
        read_table(spark, data_dir, "videos"),
        limit,
        quality_target,
    )
    return hits.toDF("userid", "position", "videoid", "score")


def recommend_by_preference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = 10,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Compute each user's vector from their ratings, write it to `preference_vectors`, and recommend the nearest videos.

    The search uses the index stored under `vector_index`, which is shared with `similar_videos_ann`.
    """
    outputs = Outputs(spark, output_dir)
    video_vectors = get_video_vectors(read_table(spark, data_dir, "videos"), dimension)
    latest_ratings, index = run_concurrently(
        spark,
        lambda: _materialize_current_ratings(spark, data_dir),
        lambda: VectorIndex.of(video_vectors, outputs.path_of("vector_index")),
    )
    user_vectors = taste.preference_vectors(latest_ratings, index.members).toDF(
        "userid", "preference_vector"
    )
    queries = select_searchable_vectors(
        outputs.publish("preference_vectors", user_vectors),
        "userid",
        "preference_vector",
        dimension,
    )
    hits = index.search(queries, Ranking(limit), taste.get_rated_pairs(latest_ratings))
    return round_scores(hits).toDF("userid", "position", "videoid", "score")


def recommend_by_watch_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = 10,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Recommend unseen videos from each user's watch and rating history, which also covers users with no ratings.

    Writes each user's vector and category weights to `user_preferences`. A video's score is its cosine similarity to
    the user's vector, multiplied by (1 + the user's weight for its category). Only videos with a valid vector are
    considered, and the search uses the index stored under `vector_index`.
    """
    outputs = Outputs(spark, output_dir)
    videos = read_table(spark, data_dir, "videos")
    history = taste.add_implicit_ratings(
        _read_current_ratings(spark, data_dir),
        read_table(spark, data_dir, "user_activity"),
    )
    interactions, index = run_concurrently(
        spark,
        lambda: materialize(history),
        lambda: VectorIndex.of(
            get_video_vectors(videos, dimension), outputs.path_of("vector_index")
        ),
    )
    categories = semi_join(
        videos.select("videoid", "category"), index.members.selectExpr("id AS videoid")
    )
    user_vectors = taste.preference_vectors(interactions, index.members).toDF(
        "userid", "preference_vector"
    )
    weights = taste.category_weights(interactions, categories)
    preferences = outputs.publish(
        "user_preferences", user_vectors.join(weights, "userid", "left")
    )

    category_features = F.transform(
        F.map_entries("category_weights"),
        lambda entry: sparse_entry(entry["key"], entry["value"]),
    )
    user_features = preferences.select(
        "userid", "preference_vector", F.coalesce(category_features, F.array())
    )
    queries = pack(
        user_features.toDF("id", "vector", "features").filter(
            is_valid_nonzero_vector(F.col("vector"), dimension)
        ),
        "features",
    )
    video_features = categories.select(
        "videoid", F.array(sparse_entry(F.col("category"), F.lit(1)))
    ).toDF("id", "features")
    hits = index.with_features(video_features).search(
        materialize(
            queries.select("id", F.struct("vector", "features").alias("vector"))
        ),
        Ranking(limit, boosted_cosine),
        taste.get_rated_pairs(interactions),
    )
    recommendations = round_scores(hits).toDF("userid", "position", "videoid", "score")
    category_weight = F.zeroifnull(
        F.try_element_at("category_weights", "category")
    ).alias("category_weight")
    enriched = recommendations.join(categories, "videoid").join(preferences, "userid")
    return enriched.select("userid", "position", "videoid", category_weight, "score")


def similar_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = 5,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find each user's nearest neighbors by preference vector, to suggest users to follow.

    The search uses an approximate cosine index of the user vectors, stored under `user_index`.
    """
    video_vectors = materialize_packed(
        get_video_vectors(read_table(spark, data_dir, "videos"), dimension)
    )
    user_vectors = select_searchable_vectors(
        taste.preference_vectors(
            _materialize_current_ratings(spark, data_dir), video_vectors
        ),
        "id",
        "vector",
        dimension,
    )
    index = VectorIndex.of(
        materialize_packed(user_vectors),
        Outputs(spark, output_dir).path_of("user_index"),
    )
    hits = index.search(index.members, Ranking(limit, skip_self=True))
    return round_scores(hits).toDF("userid", "position", "similar_userid", "score")


def _materialize_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_current_ratings(spark, data_dir).drop("rating_date"))


def _read_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "user_ratings"))


def _materialize_known_video_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    video_ids = read_table(spark, data_dir, "videos").select("videoid")
    return materialize(
        semi_join(_read_current_ratings(spark, data_dir).drop("rating_date"), video_ids)
    )


def _predict_top_ratings(
    training_ratings: DataFrame, group_key: str, limit: int, outputs: Outputs
) -> DataFrame:
    top_predictions = RatingModel.fit(training_ratings).best_partners(
        group_key, training_ratings, limit, Goal(recall, 0.95, outputs)
    )
    return top_predictions.select(
        "userid", "videoid", F.col("predicted").cast("float").alias("rating")
    )


def _read_video_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the video metadata columns displayed in a recommendation list."""
    videos = read_table(spark, data_dir, "videos")
    return videos.select(
        "videoid",
        "added_date",
        F.col("userid").alias("authorid"),
        "name",
        "preview_image_location",
    )
