"""Test the main jobs on a dataset small enough to compute every expected result by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest

from clipyard.plans import catalog, engagement, ratings, recommendations, search, tags
from tests.support import parse_utc, collect_dicts, collect_sorted_tuples, write_site

USERS = [
    dict(userid="ann", reputation=10),
    dict(userid="bo", reputation=5),
    dict(userid="cy"),
    dict(userid="di"),
]
VIDEOS = [
    dict(
        videoid="bread",
        name="Bread, more BREAD",
        tags=["food", "tutorial", "food"],
        added_date=parse_utc("2023-06-01"),
    ),
    dict(
        videoid="cafe",
        name="Café bread",
        tags=["food", "travel"],
        category="Travel",
        added_date=parse_utc("2023-06-10"),
    ),
    dict(
        videoid="sql",
        name="Joins",
        tags=["tutorial"],
        category="Education",
        added_date=parse_utc("2023-06-10T11:10"),
    ),
]
RATINGS = [
    ("ann", "bread", 1, "2024-01-01"),
    ("ann", "bread", 5, "2024-01-02"),
    ("ann", "bread", 9, "2024-01-03"),
    ("bo", "bread", 4, "2024-01-01"),
    ("cy", "bread", 2, "2024-01-01"),
    ("di", "bread", 2, "2024-01-01"),
    ("ann", "sql", 3, "2024-01-01"),
    ("bo", "cafe", 5, "2024-01-01"),
]
# The second view event is duplicated to simulate redelivery. 2024-12-01 is a Sunday.
VIEWS = [
    ("1", "ann", "bread", 30, True, "2024-12-01T23:10"),
    ("2", "ann", "bread", 60, False, "2024-12-01T23:50"),
    ("2", "ann", "bread", 60, False, "2024-12-01T23:50"),
    ("3", None, "bread", None, True, "2024-12-02T00:00"),
    ("4", "bo", "sql", 50, None, "2024-12-02T08:00"),
]


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    rating_rows = [
        dict(userid=user, videoid=video, rating=rating, rating_date=parse_utc(day))
        for user, video, rating, day in RATINGS
    ]
    view_columns = ("activity_id", "userid", "videoid", "watch_seconds", "completed")
    view_rows = [
        dict(
            zip(view_columns, view),
            activity_type="view",
            activity_timestamp=parse_utc(timestamp),
        )
        for *view, timestamp in VIEWS
    ]
    tables = dict(
        user_profiles=USERS,
        videos=VIDEOS,
        user_ratings=rating_rows,
        user_activity=view_rows,
    )
    return write_site(tmp_path_factory.mktemp("tiny"), **tables)


def test_rating_totals_use_latest_valid_rating_and_round_half_up(spark, tiny_dir):
    totals_df = ratings.video_rating_totals(spark, tiny_dir).filter("videoid = 'bread'")
    assert collect_sorted_tuples(totals_df) == [
        ("bread", 4, 13, 0, 2, 0, 1, 1, 3.3, 3.25)
    ]


def test_ratings_are_weighted_by_reputation_and_divided_by_count(spark, tiny_dir):
    assert collect_sorted_tuples(ratings.weighted_ratings(spark, tiny_dir)) == [
        ("bread", 2, 3.5),
        ("cafe", 1, 2.5),
        ("sql", 1, 3),
    ]


def test_leaderboard_has_one_entry_for_three_videos(spark, tiny_dir):
    leaderboard = collect_sorted_tuples(
        ratings.popularity_leaderboard(spark, tiny_dir),
        "videoid",
        "position",
        "popularity",
    )
    assert leaderboard == [("bread", 1, pytest.approx(math.log10(3) * 3.25))]


def test_preference_weights_are_normalized_by_max_score(spark, tiny_dir):
    (preferences,) = collect_dicts(
        ratings.user_preferences(spark, tiny_dir).filter("userid = 'ann'")
    )
    assert preferences["tag_preferences"] == [
        dict(name="food", weight=0.63),
        dict(name="tutorial", weight=1),
    ]
    assert preferences["category_preferences"] == [dict(name="Education", weight=1)]
    assert preferences["preference_text"] == "tutorial food"


def test_playback_stats_deduplicate_views(spark, tiny_dir):
    assert collect_sorted_tuples(engagement.playback_stats(spark, tiny_dir)) == [
        ("bread", 3, 90, 2, 1, pytest.approx(66.667, abs=1e-3), 30, False),
        ("sql", 1, 50, 0, 1, 0, 50, True),
    ]


def test_weeks_start_on_monday(spark, tiny_dir):
    weekly_df = engagement.engagement_rollup(spark, tiny_dir).filter(
        "grain = 'week' AND videoid = 'bread'"
    )
    assert collect_sorted_tuples(
        weekly_df, "period_start", "views", "avg_watch_time", "completion_rate"
    ) == [
        (parse_utc("2024-11-25"), 2, 45, 0.5),
        (parse_utc("2024-12-02"), 1, 0, 1),
    ]


def test_closed_date_range_ends_at_start_of_end_date(spark, tiny_dir):
    assert collect_sorted_tuples(
        catalog.filter_videos(spark, tiny_dir), "filter_name", "videoid"
    ) == [
        ("closed_range", "bread"),
        ("closed_range", "cafe"),
        ("one_day", "cafe"),
        ("one_day", "sql"),
        ("tag_category", "sql"),
    ]


def test_returns_latest_video_per_day(spark, tiny_dir):
    latest_df = catalog.latest_videos_per_day(spark, tiny_dir, limit=1)
    assert collect_sorted_tuples(latest_df, "day", "videoid") == [
        (date(2023, 6, 1), "bread"),
        (date(2023, 6, 10), "sql"),
    ]


def test_related_tags_are_derived_from_co_occurrence(spark, tiny_dir):
    assert collect_sorted_tuples(tags.tag_dimension(spark, tiny_dir)) == [
        ("food", ["travel", "tutorial"], "General"),
        ("travel", ["food"], "General"),
        ("tutorial", ["food"], "Tutorial"),
    ]


def test_tf_idf_ranks_rare_term_above_repeated_common_term(spark, tiny_dir):
    hits_df = search.search_videos(spark, tiny_dir, ["CAFE bread"])
    assert collect_sorted_tuples(hits_df, "position", "videoid", "score") == [
        (1, "cafe", pytest.approx(math.log(4 / 2) + math.log(4 / 3))),
        (2, "bread", pytest.approx(2 * math.log(4 / 3))),
    ]


def test_recommends_videos_liked_by_users_with_overlapping_likes(spark, tiny_dir):
    assert collect_sorted_tuples(
        recommendations.co_rated_recommendations(spark, tiny_dir)
    ) == [("ann", 1, "cafe", 1)]
