"""Tests for text similarity (against brute-force TF-IDF) and for querying the stored search index."""

from __future__ import annotations

import numpy as np
import pytest

from clipyard.plans import search
from tests.brute_force import (
    RankingComparison,
    count_terms,
    compute_tf_idf,
    count_video_terms,
)
from tests.support import (
    assert_same_rows,
    read_raw_rows,
    report,
    collect_dicts,
    collect_sorted_tuples,
)


def mask_non_positive(scores: np.ndarray) -> np.ndarray:
    return np.where(scores > 0, scores, np.nan)


def compare_similar_videos(spark, data_dir, **options) -> RankingComparison:
    video_terms = count_video_terms(data_dir)
    weights = compute_tf_idf(video_terms, video_terms)
    cosines = mask_non_positive(weights @ weights.T)
    np.fill_diagonal(cosines, np.nan)
    hits = collect_sorted_tuples(search.more_like_this(spark, data_dir, **options))
    return RankingComparison(hits, list(video_terms), list(video_terms), cosines, 5)


@pytest.mark.parametrize(
    "data_dir", ["sample", "large", "awkward", "empty"], indirect=True
)
def test_similar_videos_approximate_brute_force_scores(spark, data_dir, output_dir):
    score_share = compare_similar_videos(
        spark, data_dir, output_dir=output_dir
    ).score_share
    assert score_share >= 0.93 and report(spark, output_dir, "search_quality")[0][
        "reached"
    ] == pytest.approx(score_share, abs=0.02)


@pytest.mark.parametrize("data_dir", ["sample", "large"], indirect=True)
def test_target_of_one_returns_exact_nearest_neighbours(spark, data_dir):
    result = compare_similar_videos(spark, data_dir, target=1.0)
    assert result.lists_are_full and result.recall == 1


@pytest.mark.parametrize(
    "data_dir", ["sample", "large", "awkward", "empty"], indirect=True
)
def test_listings_are_matched_to_most_similar_videos(spark, data_dir):
    listings = sorted(
        read_raw_rows(data_dir, "source_listings"),
        key=lambda row: (row["source_kind"] == "channel", -row["listing_id"]),
    )
    listing_terms = {
        row["video_id"]: count_terms(row["title"], row["description"])
        for row in listings
        if row["video_id"]
    }
    video_terms = count_video_terms(data_dir)
    cosines = mask_non_positive(
        compute_tf_idf(listing_terms, video_terms)
        @ compute_tf_idf(video_terms, video_terms).T
    )
    hits = collect_sorted_tuples(search.match_listings_to_catalog(spark, data_dir))
    assert (
        RankingComparison(
            hits, list(listing_terms), list(video_terms), cosines, 3
        ).score_share
        >= 0.93
    )


def test_search_results_match_with_and_without_stored_index(
    spark, sample_dir, awkward_dir, output_dir
):
    search.build_search_index(spark, awkward_dir, output_dir)
    search.build_search_index(spark, sample_dir, output_dir)
    indexed_result = search.search_videos(spark, sample_dir, index_dir=output_dir)
    assert_same_rows(
        collect_dicts(indexed_result),
        collect_dicts(search.search_videos(spark, sample_dir)),
    )
