"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clipyard.operators import text_index
from clipyard.operators.integrity import ForeignKey, mark_orphans, violations
from clipyard.operators.ratings import preferences, compute_reputation_weighted_ratings
from clipyard.operators.taste import category_weights, preference_vectors
from clipyard.operators.upserts import mark_range_deletes
from clipyard.plans import (
    catalog,
    comments,
    engagement,
    graph,
    quality,
    search,
    staging,
    vectors,
)
from clipyard.session import with_settings
from clipyard.sources.folders import materialize
from tests.support import get_physical_plan

# Makes a few thousand rows behave like tables that are too large to broadcast.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_scanned_columns(plan: str) -> list[str]:
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct(.*)", plan).group(1))


def test_date_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(catalog.recent_videos(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(added_date", plan)
    assert get_scanned_columns(plan) == ["videoid", "added_date", "name"]


def test_filters_use_single_scan_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(catalog.filter_videos(spark, sample_dir))
    assert plan.count("ReadSchema") == 1 and "Exchange" not in plan


def test_custom_date_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        catalog.filter_videos(
            spark, sample_dir, {"recent": {"added_from": "2024-06-01"}}
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(added_date", plan)


def test_search_terms_are_pushed_down_to_index_scan(
    spark, site, output_dir, monkeypatch
):
    data_dir = site(videos=[dict(videoid="v", name="Graph theory")])
    plans = []
    search.build_search_index(spark, data_dir, output_dir)
    monkeypatch.setattr(
        text_index, "materialize", lambda df: plans.append(get_physical_plan(df)) or df
    )
    search.search_videos(spark, data_dir, ["graph"], index_dir=output_dir)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(term,graph\)", plans[-1])


def test_latest_videos_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(catalog.latest_videos(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_metadata_scan_prunes_caption_column(spark, sample_dir):
    assert "caption_tracks" not in get_scanned_columns(
        get_physical_plan(staging.collect_video_metadata(spark, sample_dir))
    )


def test_folder_prefix_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(staging.transcript_stats(spark, sample_dir))
    assert re.search(r"PushedFilters: .*StringStartsWith\(file_path,staging/\)", plan)


def test_csv_lines_are_split_only_once(spark, sample_dir):
    assert (
        get_physical_plan(quality.infer_csv_column_types(spark, sample_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        catalog.latest_videos_per_day,
        comments.newest_comments_per_video,
        graph.top_rated_neighbours,
        staging.collect_video_metadata,
        vectors.nearest_videos_per_tag,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, sample_dir))
    )


def test_approx_unique_viewers_does_not_shuffle_by_user(spark, sample_dir):
    shuffles = re.findall(
        r"hashpartitioning\(.*",
        get_physical_plan(engagement.unique_viewers_approx(spark, sample_dir)),
    )
    assert shuffles and not any("userid" in keys for keys in shuffles)


@pytest.mark.parametrize(
    "joined",
    [
        lambda df, keys_df: mark_orphans(df, key=keys_df),
        lambda df, keys_df: mark_range_deletes(df, keys_df, "key", "id", "key"),
        lambda df, keys_df: violations(
            dict(rows=df, keys=keys_df),
            [ForeignKey("rows", "key", "keys")],
            keep=["id"],
        ),
        lambda df, keys_df: compute_reputation_weighted_ratings(
            df.selectExpr("key AS userid", "id AS videoid", "5 AS rating"),
            keys_df.selectExpr("key AS userid", "int(key % 10) AS reputation"),
        ),
    ],
    ids=["orphans", "range_deletes", "violations", "reputation"],
)
def test_skew_join_applies_when_other_side_is_aggregated(spark, joined):
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    with with_settings(spark, LARGE_TABLE_CONFIG):
        result = joined(
            df, spark.range(0, 9000, 2).select((F.col("id") % 8000).alias("key"))
        )
        result.collect()
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize(
    "derived",
    [
        lambda ratings, videos: preferences(ratings.select("userid"), ratings, videos),
        preference_vectors,
        category_weights,
    ],
    ids=["preferences", "preference_vectors", "category_weights"],
)
def test_skew_join_applies_to_heavily_rated_video(spark, derived):
    ratings = spark.range(9000, numPartitions=8).selectExpr(
        "id AS userid", "if(id % 3 > 0, id, 0) videoid", "5 rating"
    )
    videos = spark.range(9000).selectExpr(
        "id", "id AS videoid", "array('a') tags", "'b' category", "array(1D) vector"
    )
    with with_settings(spark, LARGE_TABLE_CONFIG):
        result = derived(ratings, videos)
        assert len(result.collect()) == 9000
    assert "skew=true" in get_physical_plan(result)
