"""Test the recommenders against brute-force results and the trained models against holdout data."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from clipyard.operators.rating_model import RatingModel
from clipyard.operators.ratings import current_ratings
from clipyard.plans import recommendations
from clipyard.sources.site import read_table
from tests import brute_force
from tests.brute_force import RankingComparison, build_rating_matrix, normalize_rows
from tests.support import (
    parse_utc,
    read_raw_rows,
    collect_dicts,
    read_output_table,
    collect_sorted_tuples,
)

PARAMETRIZE_ALL_DATASETS = pytest.mark.parametrize(
    "data_dir", ["sample", "large", "awkward", "empty"], indirect=True
)


def compare_with_brute_force_paths(hits, data_dir) -> RankingComparison:
    users, videos, ratings = build_rating_matrix(data_dir)
    likes = (ratings >= 4).astype(float)
    paths = likes @ (likes.T @ likes)
    return RankingComparison(
        collect_sorted_tuples(hits),
        users,
        videos,
        np.where((paths > 0) & (ratings == 0), paths, np.nan),
        10,
    )


@PARAMETRIZE_ALL_DATASETS
def test_co_rated_counts_are_correct_and_meet_quality_thresholds(spark, data_dir):
    result = compare_with_brute_force_paths(
        recommendations.co_rated_recommendations(spark, data_dir), data_dir
    )
    assert result.score_share >= 0.9 and result.served >= 0.9


@PARAMETRIZE_ALL_DATASETS
def test_tag_recommendations_approximate_brute_force_scores(spark, data_dir):
    video_tags = {
        (video["videoid"], tag): 1
        for video in read_raw_rows(data_dir, "videos")
        for tag in brute_force.get_distinct_tags(video)
    }
    users, videos, ratings = build_rating_matrix(
        data_dir, sorted({video for video, _ in video_tags})
    )
    tags = brute_force.to_dense_matrix(
        video_tags, videos, sorted({tag for _, tag in video_tags})
    )
    tag_sums = ratings @ tags
    scores = tag_sums / tag_sums.max(axis=1, keepdims=True, initial=1) @ tags.T
    hits = collect_sorted_tuples(recommendations.recommend_by_tags(spark, data_dir))
    result = RankingComparison(
        hits, users, videos, np.where((scores > 0) & (ratings == 0), scores, np.nan), 10
    )
    assert result.score_share >= 0.93


@PARAMETRIZE_ALL_DATASETS
def test_preference_recommendations_return_nearest_unrated_videos(
    spark, data_dir, output_dir
):
    videos, embeddings = brute_force.load_valid_vectors(data_dir)
    users, _, ratings = build_rating_matrix(data_dir, videos)
    user_vectors = ratings @ embeddings
    cosines = np.where(
        (ratings == 0) & user_vectors.any(axis=1, keepdims=True),
        normalize_rows(user_vectors) @ normalize_rows(embeddings).T,
        np.nan,
    )
    hits = collect_sorted_tuples(
        recommendations.recommend_by_preference(spark, data_dir, output_dir)
    )
    result = RankingComparison(hits, users, videos, cosines, 10)
    assert result.lists_are_full and result.recall >= 0.93
    saved_vectors = dict(
        row.values()
        for row in collect_dicts(
            read_output_table(spark, output_dir, "preference_vectors")
        )
    )
    assert all(
        np.allclose(saved_vectors.get(user, 0), expected)
        for user, expected in zip(users, user_vectors)
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_watch_history_recommendations_rank_by_boosted_cosine_similarity(
    spark, data_dir, output_dir
):
    videos, embeddings = brute_force.load_valid_vectors(data_dir)
    views = [
        row
        for row in read_raw_rows(data_dir, "user_activity")
        if row["activity_type"] == "view"
    ]
    interaction_weights = {
        (row["userid"], row["videoid"]): 3 for row in views if row["userid"] is not None
    }
    interaction_weights |= {
        pair: row["rating"]
        for pair, row in brute_force.current_ratings(data_dir).items()
    }
    users = sorted({user for user, _ in interaction_weights})
    interactions = brute_force.to_dense_matrix(interaction_weights, users, videos)
    catalog = read_raw_rows(data_dir, "videos")
    video_categories = {
        (video["videoid"], video["category"]): 1
        for video in catalog
        if video["category"] is not None
    }
    categories = brute_force.to_dense_matrix(
        video_categories, videos, sorted({category for _, category in video_categories})
    )
    weights = (
        interactions
        @ categories
        / (interactions @ categories).max(axis=1, keepdims=True, initial=1)
        @ categories.T
    )
    scores = (
        normalize_rows(interactions @ embeddings)
        @ normalize_rows(embeddings).T
        * (1 + weights)
    )
    candidate_scores = np.where(
        (interactions == 0) & (interactions @ embeddings).any(axis=1, keepdims=True),
        scores,
        np.nan,
    )

    rows = collect_sorted_tuples(
        recommendations.recommend_by_watch_history(spark, data_dir, output_dir)
    )
    result = RankingComparison(
        [(*row[:3], row[4]) for row in rows], users, videos, candidate_scores, 10
    )
    assert result.lists_are_full and result.recall >= 0.93
    assert [row[3] for row in rows] == pytest.approx(
        [weights[users.index(u), videos.index(v)] for u, _, v, *_ in rows]
    )
    assert (
        read_output_table(spark, output_dir, "user_preferences").count()
        == interactions.any(axis=1).sum()
    )


def test_watched_category_ranks_first_for_user_without_ratings(spark, site):
    catalog = dict(
        seen=("talks", [1, 0]),
        same=("talks", [3, 4]),
        nearer=("demos", [4, 3]),
        unfiled=(None, [0, 1]),
    )
    videos = [
        dict(videoid=id, category=category, content_features=vector)
        for id, (category, vector) in catalog.items()
    ]
    events = [
        dict(userid="u", videoid=id, activity_type=kind)
        for id, kind in [("seen", "view"), ("same", "VIEW")] * 2
    ]
    result = recommendations.recommend_by_watch_history(
        spark, site(videos=videos, user_activity=events), dimension=2
    )
    assert collect_sorted_tuples(result) == [
        ("u", 1, "same", 1, 1.2),
        ("u", 2, "nearer", 0, 0.8),
        ("u", 3, "unfiled", 0, 0),
    ]


@PARAMETRIZE_ALL_DATASETS
def test_similar_users_have_nearest_preference_vectors(spark, data_dir):
    videos, embeddings = brute_force.load_valid_vectors(data_dir)
    users, _, ratings = build_rating_matrix(data_dir, videos)
    user_vectors = normalize_rows(ratings @ embeddings)
    has_vector = user_vectors.any(axis=1)
    cosines = np.where(
        np.outer(has_vector, has_vector), user_vectors @ user_vectors.T, np.nan
    )
    np.fill_diagonal(cosines, np.nan)
    result = RankingComparison(
        collect_sorted_tuples(recommendations.similar_users(spark, data_dir)),
        users,
        users,
        cosines,
        5,
    )
    assert result.lists_are_full and result.recall >= 0.93


@PARAMETRIZE_ALL_DATASETS
@pytest.mark.parametrize(
    "job", [recommendations.recommend_for_users, recommendations.recommend_by_video]
)
def test_model_recommendations_are_new_highly_rated_and_sorted(spark, data_dir, job):
    catalog = {video["videoid"]: video for video in read_raw_rows(data_dir, "videos")}
    for_users = job is recommendations.recommend_for_users
    query_col, candidate_col = (
        ("userid", "videoid") if for_users else ("videoid", "userid")
    )
    rated_by_query = defaultdict(set)
    ratings_by_candidate = defaultdict(list)
    for row in brute_force.current_ratings(data_dir).values():
        if row["videoid"] in catalog:
            rated_by_query[row[query_col]].add(row[candidate_col])
            ratings_by_candidate[row[candidate_col]].append(row["rating"])

    def sort_key(row):
        age = parse_utc("9999-01-01") - (row["added_date"] or parse_utc("0001-01-01"))
        return age if for_users else -row["rating"], row[candidate_col]

    rows = collect_dicts(job(spark, data_dir))
    rankings = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        video = catalog[row["videoid"]]
        assert row["authorid"] == video["userid"]
        assert (row["name"], row["added_date"]) == (video["name"], video["added_date"])
        assert (
            1 <= row["rating"] <= 5
            and row[candidate_col] in ratings_by_candidate
            and row[query_col] in rated_by_query
        )
        rankings[row[query_col]].append(row[candidate_col])
        assert row["position"] == len(rankings[row[query_col]])
    for key, seen in rated_by_query.items():
        assert (
            len(rankings[key])
            == len(set(rankings[key]) - seen)
            == min(10, len(ratings_by_candidate) - len(seen))
        )
    if len(rows) > 2000:
        mean_ratings = {
            candidate: np.mean(values)
            for candidate, values in ratings_by_candidate.items()
        }
        assert (
            np.mean([mean_ratings[row[candidate_col]] for row in rows])
            >= np.mean(list(mean_ratings.values())) + 0.3
        )


def test_recommendations_are_independent_of_input_order(spark, sample_dir, site):
    reversed_dir = site(
        videos=read_raw_rows(sample_dir, "videos"),
        user_ratings=read_raw_rows(sample_dir, "user_ratings")[::-1],
    )
    original_result, reversed_result = (
        collect_sorted_tuples(recommendations.recommend_for_users(spark, data_dir))
        for data_dir in (sample_dir, reversed_dir)
    )
    assert original_result == reversed_result


def test_model_separates_users_with_opposite_preferences(spark):
    rng = random.Random(1)
    rows = [
        (str(u), str(v), 5 if u % 2 == v % 2 else 1)
        for u in range(60)
        for v in rng.sample(range(60), 30)
    ]
    ratings = spark.createDataFrame(rows, "userid string, videoid string, rating int")
    top_k = collect_sorted_tuples(
        RatingModel.fit(ratings).best_partners("userid", ratings, 3),
        "userid",
        "videoid",
        "predicted",
    )
    assert len(top_k) == 180 and all(
        int(user) % 2 == int(video) % 2 and rating > 4 for user, video, rating in top_k
    )


@PARAMETRIZE_ALL_DATASETS
def test_holdout_predictions_beat_mean_baseline(spark, data_dir):
    current = brute_force.current_ratings(data_dir)
    holdout = {
        pair
        for pair, row in current.items()
        if row["rating_date"] and row["rating_date"] >= parse_utc("2024-12-01")
    }
    training = {
        pair: row["rating"] for pair, row in current.items() if pair not in holdout
    }
    users = {user for user, _ in training}
    videos = {video for _, video in training}
    rows = collect_sorted_tuples(recommendations.rating_model_holdout(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(holdout)
    for user, video, rating, predicted, cold_start in rows:
        assert rating == current[user, video]["rating"] and 1 <= predicted <= 5
        assert cold_start == (user not in users or video not in videos)
    if len(rows) > 500:
        actual, predicted = np.array([row[2:4] for row in rows]).T
        assert np.linalg.norm(actual - predicted) <= 0.93 * np.linalg.norm(
            actual - np.mean(list(training.values()))
        )


def test_holdout_ratings_do_not_leak_into_predictions(spark, site):
    rng = random.Random(2)
    training = [
        dict(userid=str(u), videoid=str(v), rating=rng.randint(1, 5))
        for u in range(9)
        for v in range(9)
        if u != v
    ]

    def predict_holdout(rating):
        holdout = [
            dict(
                userid=str(n),
                videoid=str(n),
                rating=rating,
                rating_date=parse_utc("2024-12-01"),
            )
            for n in range(10)
        ]
        predictions = recommendations.rating_model_holdout(
            spark, site(user_ratings=training + holdout)
        )
        return collect_sorted_tuples(predictions, "userid", "predicted")

    assert predict_holdout(1) == predict_holdout(5)
