"""Test vector search requests and index updates against brute-force and hand-computed results."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from clipyard.operators.vectors.embedding import ModelEncoder
from clipyard.plans.vector_index import answer_search_requests, update_vector_index
from tests.brute_force import RankingComparison, normalize_rows, load_valid_vectors
from tests.support import read_raw_rows, read_output_table, collect_sorted_tuples

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data_dir", ["sample", "empty"], indirect=True
)
SAMPLE_VIDEOS = [
    dict(
        videoid="east",
        content_features=[1, 0],
        tags=["a"],
        category="talks",
        location="/embed/e",
    ),
    dict(
        videoid="between",
        content_features=[4, 3],
        tags=["a", "b"],
        category="demos",
        location="/embed/b",
    ),
    dict(
        videoid="north",
        content_features=[0, 1],
        tags=["b", None],
        category="talks",
        location="/embed/n",
    ),
    dict(videoid="west", content_features=[-1, 0], location="/embed/W"),
]


def is_valid(vector) -> bool:
    return len(vector or []) == 384 and np.isfinite(np.array(vector, dtype=float)).all()


def read_vector_log(data_dir) -> list[dict]:
    updates = [
        row for row in read_raw_rows(data_dir, "listing_vectors") if row["video_id"]
    ]
    return sorted(updates, key=lambda row: row["vector_id"])


@PARAMETRIZE_DATASETS
def test_logged_searches_return_nearest_videos_with_matching_tag(
    spark, data_dir, output_dir
):
    latest_vectors = {
        row["video_id"]: row["content_features"] for row in read_vector_log(data_dir)
    }
    searches = [
        row
        for row in read_raw_rows(data_dir, "source_listings")
        if row["source_kind"] == "search"
    ]
    valid_searches = [
        row
        for row in searches
        if is_valid(vector := latest_vectors.get(row["video_id"])) and any(vector)
    ]
    videos, embeddings = load_valid_vectors(data_dir)
    tags = {
        video["videoid"]: video["tags"] or []
        for video in read_raw_rows(data_dir, "videos")
    }
    tag_mask = np.array(
        [
            [row["sourceid"] in tags[video] for video in videos]
            for row in valid_searches
        ],
        bool,
    )
    cosines = (
        normalize_rows(
            np.reshape(
                [latest_vectors[row["video_id"]] for row in valid_searches], (-1, 384)
            )
        )
        @ normalize_rows(embeddings).T
    )
    hits = collect_sorted_tuples(
        answer_search_requests(spark, data_dir, output_dir),
        "listing_id",
        "position",
        "videoid",
        "score",
    )
    result = RankingComparison(
        hits,
        [row["listing_id"] for row in valid_searches],
        videos,
        np.where(tag_mask, cosines, np.nan),
        10,
    )
    assert result.lists_are_full and result.recall >= 0.93
    assert read_output_table(spark, output_dir, "refused_requests").count() == len(
        searches
    ) - len(valid_searches)


def test_query_filters_and_limit_apply_per_request(spark, site, output_dir):
    views = [dict(activity_id=id, activity_type="view", videoid="west") for id in "xyy"]
    queries = [
        dict(vector=[2, 0], limit=2),
        dict(vector=[2, 0], tags=["b"], equal={"category": "talks"}),
        dict(vector=[2, 0], min_views=2),
        dict(text="up", tags=["b", "a"]),
        dict(vector=[2, 0], min_views=3),
        dict(vector=[2, 0], equal={"colour": "red"}),
        dict(vector=[0, 0]),
        dict(vector=[1]),
        dict(text=" "),
    ]
    requests = [query | dict(request_id=i) for i, query in enumerate(queries)]
    encoder = ModelEncoder("northward", lambda: lambda texts: [[0, 1]] * len(texts), 2)
    data_dir = site(videos=SAMPLE_VIDEOS, user_activity=views)
    result = answer_search_requests(
        spark, data_dir, output_dir, requests, encoder, dimension=2
    )
    assert collect_sorted_tuples(
        result, "request_id", "position", "videoid", "score"
    ) == [
        (0, 1, "east", 1),
        (0, 2, "between", 0.8),
        (1, 1, "north", 0),
        (2, 1, "west", -1),
        (3, 1, "between", 0.6),
    ]
    expected_rejections = [(6, "all_zero"), (7, "wrong_dimension"), (8, "missing")]
    assert (
        collect_sorted_tuples(read_output_table(spark, output_dir, "refused_requests"))
        == expected_rejections
    )


@PARAMETRIZE_DATASETS
def test_neighbours_of_updated_videos_use_latest_vectors(spark, data_dir):
    catalog = read_raw_rows(data_dir, "videos")
    latest_vectors = {video["videoid"]: video["content_features"] for video in catalog}
    updated_ids = set()
    for row in read_vector_log(data_dir):
        for video in catalog:
            if (video["location"] or "").endswith(f"/embed/{row['video_id']}"):
                if row["content_features"] is None or is_valid(row["content_features"]):
                    latest_vectors[video["videoid"]] = row["content_features"]
                    updated_ids.add(video["videoid"])
    videos = [
        videoid
        for videoid, vector in latest_vectors.items()
        if is_valid(vector) and any(vector)
    ]
    unit_vectors = normalize_rows(
        np.reshape([latest_vectors[videoid] for videoid in videos], (-1, 384))
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, np.nan)
    query_indices = [i for i, videoid in enumerate(videos) if videoid in updated_ids]
    hits = collect_sorted_tuples(update_vector_index(spark, data_dir))
    result = RankingComparison(
        hits, [videos[i] for i in query_indices], videos, cosines[query_indices], 10
    )
    assert result.lists_are_full and result.recall >= 0.93


def test_index_update_resumes_after_interruption_and_is_idempotent(
    spark, site, output_dir, stopping_at
):
    updates = [
        ("e", [5, 0]),
        ("n", None),
        ("e", [0, 2]),
        ("e", [1]),
        ("w", [1, 1]),
        ("", [1, 1]),
        ("b", [1, None]),
    ]
    rows = [
        dict(vector_id=i, video_id=id, content_features=vector)
        for i, (id, vector) in enumerate(updates)
    ]
    data_dir = site(videos=SAMPLE_VIDEOS, listing_vectors=rows)

    def run_and_list_files():
        hits = collect_sorted_tuples(
            update_vector_index(spark, data_dir, output_dir, batches=2, dimension=2)
        )
        assert hits == [("east", 1, "between", 0.6), ("east", 2, "west", 0)]
        return set(Path(output_dir, "vector_index").rglob("part-*"))

    with stopping_at("changes", write=2):
        run_and_list_files()
    assert run_and_list_files() == run_and_list_files()
    expected_rejections = [
        (3, "wrong_dimension"),
        (5, "no_video_id"),
        (6, "not_finite"),
    ]
    assert (
        collect_sorted_tuples(
            read_output_table(spark, output_dir, "quarantine"), "vector_id", "reason"
        )
        == expected_rejections
    )
