"""Test the vector jobs that cannot be expressed in SQL against NumPy reference results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from clipyard.operators.vectors.embedding import ModelEncoder
from clipyard.operators.vectors.latent import LatentEncoder
from clipyard.plans import search, vectors
from tests import brute_force
from tests.brute_force import RankingComparison, normalize_rows, load_valid_vectors
from tests.support import (
    read_raw_rows,
    collect_dicts,
    read_output_table,
    collect_sorted_tuples,
    uid,
)

PARAMETRIZE_ALL_DATASETS = pytest.mark.parametrize(
    "data_dir", ["sample", "large", "awkward", "empty"], indirect=True
)


def make_video_rows(matrix) -> list[dict]:
    return [
        dict(videoid=uid(i), content_features=list(vector))
        for i, vector in enumerate(matrix)
    ]


@PARAMETRIZE_ALL_DATASETS
def test_ann_search_has_high_recall(spark, data_dir):
    ids, matrix = load_valid_vectors(data_dir)
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T
    np.fill_diagonal(cosines, np.nan)
    result = RankingComparison(
        collect_sorted_tuples(vectors.similar_videos_ann(spark, data_dir)),
        ids,
        ids,
        cosines,
        10,
    )
    assert result.lists_are_full and result.recall >= 0.93


def test_index_is_reused_until_vectors_change(spark, site, output_dir):
    matrix = np.random.default_rng(0).normal(size=(20, 384))

    def get_index_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(output_dir).rglob("part-*")
        }

    initial_hits = collect_sorted_tuples(
        vectors.similar_videos_ann(
            spark, site(videos=make_video_rows(matrix)), output_dir
        )
    )
    initial_mtimes = get_index_mtimes()
    assert (
        collect_sorted_tuples(
            vectors.similar_videos_ann(
                spark, site(videos=make_video_rows(matrix)[::-1]), output_dir
            )
        )
        == initial_hits
    )
    assert get_index_mtimes() == initial_mtimes
    assert (
        collect_sorted_tuples(
            vectors.similar_videos_ann(
                spark, site(videos=make_video_rows(matrix[::-1])), output_dir
            )
        )
        != initial_hits
    )


@PARAMETRIZE_ALL_DATASETS
def test_cell_training_converges_and_reports_correct_stats(spark, data_dir, output_dir):
    ids, matrix = load_valid_vectors(data_dir)
    rows = {
        row["videoid"]: row
        for row in collect_dicts(
            vectors.train_vector_cells(spark, data_dir, output_dir)
        )
    }
    assert set(rows) == set(ids)
    if not ids:
        return
    cell_ids, sizes, cosines = (
        np.array([rows[id][name] for id in ids])
        for name in ("cell", "cell_size", "centre_cosine")
    )
    target_cell_count = math.ceil(math.sqrt(len(ids)))
    assert (
        set(cell_ids) == set(range(cell_ids.max() + 1))
        and target_cell_count / 2 <= len(set(cell_ids)) <= target_cell_count
    )
    centroids = np.array(
        [
            normalize_rows(matrix)[cell_ids == cell_id].mean(axis=0)
            for cell_id in range(cell_ids.max() + 1)
        ]
    )
    centroid_cosines = normalize_rows(matrix) @ normalize_rows(centroids).T
    assert (sizes == np.bincount(cell_ids)[cell_ids]).all()
    assert np.allclose(
        cosines, centroid_cosines[np.arange(len(ids)), cell_ids], atol=1e-6
    )
    assert np.mean(centroid_cosines.max(axis=1) - cosines <= 1e-4) >= 0.96
    saved_centroids = collect_sorted_tuples(
        read_output_table(spark, output_dir, "centres"), "cell", "centre"
    )
    assert np.allclose(
        [centroid for _, centroid in saved_centroids], centroids, atol=1e-6
    )


def test_cell_training_is_robust_to_row_order_and_duplicate_vectors(spark, site):
    matrix = np.random.default_rng(1).normal(size=(300, 384))
    matrix[40:] = matrix[0] * 2
    videos = make_video_rows(matrix)
    assignments, reversed_assignments = (
        collect_sorted_tuples(
            vectors.train_vector_cells(spark, site(videos=rows)), "videoid", "cell"
        )
        for rows in (videos, videos[::-1])
    )
    assert (
        assignments == reversed_assignments
        and len({cell for _, cell in assignments}) >= 9
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_dimensionality_reduction_matches_svd(spark, data_dir):
    ids, matrix = load_valid_vectors(data_dir, zero_too=True)
    rows = {
        row["videoid"]: row
        for row in collect_dicts(vectors.reduce_vectors(spark, data_dir))
    }
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    expected = (left_vectors * singular_values)[:, :16]
    reduced = np.array([rows[id]["reduced"] for id in ids])
    assert len(rows) == len(ids)
    assert np.allclose(
        reduced * np.sign((reduced * expected).sum(axis=0)), expected, atol=1e-6
    )
    assert np.array_equal([rows[id]["truncated"] for id in ids], matrix[:, :16])
    assert rows[ids[0]]["variance_kept"] == pytest.approx(
        (singular_values[:16] ** 2).sum() / (singular_values**2).sum()
    )


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_zero_variance_components_project_to_zero(spark, site, distinct):
    matrix = np.repeat(
        1e4 + np.random.default_rng(2).normal(size=(distinct, 384)), 3, axis=0
    )
    rows = collect_dicts(
        vectors.reduce_vectors(spark, site(videos=make_video_rows(matrix)))
    )
    assert len(rows) == len(matrix)
    assert all(
        not any(row["reduced"][distinct - 1 :]) and row["variance_kept"] == 1
        for row in rows
    )


def test_saved_components_are_reused_for_different_input(spark, site, output_dir):
    videos = make_video_rows(np.random.default_rng(3).normal(size=(30, 384)))
    initial_rows = collect_sorted_tuples(
        vectors.reduce_vectors(spark, site(videos=videos), output_dir)
    )
    assert (
        collect_sorted_tuples(
            vectors.reduce_vectors(spark, site(videos=videos[:2]), output_dir)
        )
        == initial_rows[:2]
    )
    with pytest.raises(ValueError, match="axes of shape"):
        vectors.reduce_vectors(spark, site(videos=videos), output_dir, size=8)


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_embeddings_have_expected_dimension_and_match_for_identical_texts(
    spark, data_dir
):
    videos = {video["videoid"]: video for video in read_raw_rows(data_dir, "videos")}
    tags_by_user = {
        user["userid"]: set() for user in read_raw_rows(data_dir, "user_profiles")
    }
    for user, video in brute_force.current_ratings(data_dir):
        if user in tags_by_user and video in videos:
            tags_by_user[user] |= brute_force.get_distinct_tags(videos[video])
    texts = {("videos", id): video["description"] or "" for id, video in videos.items()}
    texts |= {
        ("tags", tag): tag
        for video in videos.values()
        for tag in brute_force.get_distinct_tags(video)
    }
    texts |= {
        ("user_preferences", user): " ".join(sorted(tags))
        for user, tags in tags_by_user.items()
    }

    rows = collect_sorted_tuples(vectors.load_with_embeddings(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(texts)
    embeddings_by_text = defaultdict(set)
    for table, key, dimension, embedding in rows:
        text = texts[table, key]
        assert (
            dimension
            == len(embedding or [])
            == (0 if not text.strip() else 8 if table == "tags" else 16)
        )
        assert (embedding is None) == (dimension == 0) and np.isfinite(
            embedding or []
        ).all()
        embeddings_by_text[table, text].add(tuple(embedding or []))
    assert all(len(embeddings) == 1 for embeddings in embeddings_by_text.values())


def test_nearest_neighbours_have_higher_word_overlap_than_random_pairs(
    spark, sample_dir, output_dir
):
    vectors.load_with_embeddings(spark, sample_dir, output_dir)
    embedding_by_text = dict(
        collect_sorted_tuples(
            read_output_table(spark, output_dir, "videos").dropna(subset="embedding"),
            "description",
            "embedding",
        )
    )
    word_sets = [set(text.lower().split()) for text in embedding_by_text]
    matrix = normalize_rows(np.array(list(embedding_by_text.values())))
    jaccard = np.array(
        [[len(a & b) / len(a | b) for b in word_sets] for a in word_sets]
    )
    nearest = (matrix @ matrix.T - 2 * np.eye(len(word_sets))).argmax(axis=1)
    assert (
        jaccard[np.arange(len(word_sets)), nearest].mean()
        > 1.5 * jaccard[~np.eye(len(word_sets), dtype=bool)].mean()
    )


def make_letter_count_encoder() -> ModelEncoder:
    """Return a stub for a language model that encodes each text as its letter counts."""
    return ModelEncoder(
        "letters",
        lambda: lambda texts: [
            [text.count(chr(97 + k)) for k in range(26)] for text in texts
        ],
        26,
    )


def test_custom_encoder_is_supported_and_reuses_saved_components(
    spark, site, output_dir
):
    videos = [
        dict(videoid=text, description=text, tags=[text])
        for text in ("listen", "silent", "zebra", "quick")
    ]
    embeddings_df = vectors.load_with_embeddings(
        spark, site(videos=videos), output_dir, make_letter_count_encoder()
    )
    initial_embeddings = dict(
        collect_sorted_tuples(
            embeddings_df.filter("table_name = 'videos'"), "row_key", "embedding"
        )
    )
    assert (
        initial_embeddings["listen"]
        == initial_embeddings["silent"]
        != initial_embeddings["zebra"]
    )
    vectors.load_with_embeddings(
        spark, site(videos=videos[2:3]), output_dir, make_letter_count_encoder()
    )
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "videos"), "embedding"
    ) == [(initial_embeddings["zebra"],)]


def test_semantic_search_finds_videos_without_term_overlap(spark, site):
    videos = [
        dict(videoid=str(text), description=text)
        for text in ("listen", "lists", "zoom", "123", " ", None)
    ]
    hits_df = search.search_videos_by_meaning(
        spark,
        site(videos=videos),
        ["silent", "", "9"],
        encoder=make_letter_count_encoder(),
    )
    assert collect_sorted_tuples(hits_df) == [
        ("silent", 1, "listen", pytest.approx(1)),
        ("silent", 2, "lists", pytest.approx(5 / math.sqrt(6 * 7))),
    ]


def test_fitted_encoder_finds_tagged_videos_and_ignores_unknown_terms(
    spark, sample_dir
):
    tags_by_video = {
        video["videoid"]: brute_force.get_distinct_tags(video)
        for video in read_raw_rows(sample_dir, "videos")
    }
    tag_counts = Counter(
        tag for video_tags in tags_by_video.values() for tag in video_tags
    )
    queries = [tag for tag, count in tag_counts.items() if 5 <= count <= 40]
    hits = collect_sorted_tuples(
        search.search_videos_by_meaning(
            spark, sample_dir, [*queries, "zzzqqqxxy"], limit=5
        )
    )
    assert {hit[0] for hit in hits} == set(queries)
    assert (
        np.mean([tag in tags_by_video[videoid] for tag, _, videoid, _ in hits]) >= 0.5
    )


def test_fitted_encoder_relates_words_with_similar_contexts(spark, site):
    texts = [
        "car engine wheel",
        "auto engine wheel",
        "car wheel road",
        "soup salt pot",
        "stew salt pot",
        "soup pot",
    ]
    encoder = LatentEncoder.fit(
        spark.createDataFrame(zip(texts, texts), "id string, text string"), dimension=2
    )
    data_dir = site(videos=[dict(videoid=text, description=text) for text in texts])
    hits_df = search.search_videos_by_meaning(
        spark, data_dir, ["auto"], above=0.7, encoder=encoder
    )
    assert collect_sorted_tuples(hits_df, "videoid") == [
        (text,) for text in sorted(texts[:3])
    ]


def test_default_query_video_skips_more_viewed_videos_without_vectors(spark, site):
    viewed_ids = [f"unknown {i}" for i in range(150)] * 2 + [uid(1)]
    events = [
        dict(activity_id=str(i), activity_type="view", videoid=id)
        for i, id in enumerate(viewed_ids)
    ]
    data_dir = site(videos=make_video_rows([[1, 0], [4, 3]]), user_activity=events)
    assert set(
        collect_sorted_tuples(
            vectors.similar_to_video(spark, data_dir, dimension=2), "query_videoid"
        )
    ) == {(uid(1),)}


def test_similar_to_video_handles_known_and_unknown_ids(spark, site):
    data_dir = site(videos=make_video_rows([[1, 0], [4, 3], [1, 0.5]]))
    hits_df = vectors.similar_to_video(spark, data_dir, uid(0), limit=1, dimension=2)
    assert collect_sorted_tuples(hits_df, "metric", "videoid", "score") == [
        ("cosine", uid(2), pytest.approx(1 / math.sqrt(1.25))),
        ("dot_product", uid(1), 4),
        ("euclidean", uid(2), 0.5),
    ]
    assert (
        vectors.similar_to_video(spark, data_dir, "unknown", dimension=2).count() == 0
    )
