"""Tests for the shared operators, including the code paths used only for skewed groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clipyard.operators import engagement, ranking, tags, upserts
from clipyard.operators.profiling import with_inferred_types
from clipyard.operators.skew import split_skewed_groups, deduplicate_within_batches
from clipyard.plans.graph import graph_hop_distances
from clipyard.plans.tags_sql import TAG_DIMENSION
from clipyard.session import with_settings
from clipyard.sources.delivery import read_records
from clipyard.sources.site import read_table
from tests.support import assert_matches_sql, parse_utc, delivery, collect_sorted_tuples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, (F.col("id") % 200).cast("string")
    )
    value = F.when(F.col("id") % 11 > 0, F.hash("id") % 50)
    return spark.range(30_000).select("id", key.alias("key"), value.alias("value"))


def test_only_groups_exceeding_per_task_row_share_are_skewed(lopsided):
    regular_df, skewed_df = split_skewed_groups(lopsided, ["key"])
    assert collect_sorted_tuples(skewed_df.groupBy("key").count()) == [
        (None, 10_000),
        ("hot", 10_000),
    ]
    assert regular_df.count() == 10_000
    assert split_skewed_groups(regular_df, ["key"])[1] is None
    assert split_skewed_groups(lopsided.limit(0), ["key"])[1] is None


def test_deduplicate_within_batches_avoids_shuffle_and_keeps_every_id(spark):
    df = spark.range(9000, numPartitions=4).selectExpr("if(id % 3 = 0, -1, id) AS id")
    assert collect_sorted_tuples(deduplicate_within_batches(df, "id")) == [
        (-1,)
    ] * 4 + [(id,) for id in range(9000) if id % 3]


def test_distributed_row_numbers_match_window_row_number(lopsided):
    order_by = [F.desc("value"), "id"]

    def rank_with_window(*keys):
        return collect_sorted_tuples(
            lopsided.withColumn(
                "position",
                F.row_number().over(Window.partitionBy(*keys).orderBy(order_by)),
            )
        )

    assert collect_sorted_tuples(
        ranking.add_row_numbers(lopsided, ["key"], order_by)
    ) == rank_with_window("key")
    assert (
        collect_sorted_tuples(ranking.top_fraction(lopsided, order_by, 1.0, 30_000))
        == rank_with_window()
    )


def test_add_row_numbers_spreads_skewed_group_across_partitions(spark, lopsided):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ranking.add_row_numbers(lopsided, ["key"], ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows = collect_sorted_tuples(
            numbered_df.filter("key = 'hot'"), "id", "position", "task"
        )
    assert [position for _, position, _ in rows] == list(range(1, 10_001))
    assert len({partition_id for _, _, partition_id in rows}) >= 4


def test_top_per_group_handles_limit_above_pushdown_threshold(lopsided):
    top_df = ranking.top_per_group(lopsided, ["key"], ["id"], 2000).filter(
        "key = 'hot'"
    )
    assert collect_sorted_tuples(top_df, "position", "id") == [
        (i + 1, 3 * i) for i in range(2000)
    ]


@pytest.mark.parametrize(
    ("total", "share", "kept"), [(4, 0.2, 1), (14, 0.2, 2), (100, 0.29, 29)]
)
def test_top_fraction_floors_exactly_and_keeps_at_least_one_row(
    spark, total, share, kept
):
    assert (
        ranking.top_fraction(spark.range(total), ["id"], share, total).count() == kept
    )


@pytest.mark.parametrize("short_list", [0, 4])
def test_related_tags_from_grouped_pairing_match_reference_sql(
    spark, sample_dir, short_list
):
    tags_df = tags.describe_tags(
        read_table(spark, sample_dir, "videos"), short_list=short_list
    )
    assert_matches_sql(tags_df, sample_dir, TAG_DIMENSION)


def test_describe_tags_avoids_pairwise_explosion_on_large_tag_lists(spark, site):
    names = [f"t{i:06d}" for i in range(60_000)]
    tag_lists = [
        names,
        random.Random(0).sample(names[20_000:], 40_000),
        ["t000007", "t059999"],
    ]
    videos_df = read_table(
        spark,
        site(
            videos=[
                dict(videoid=str(i), tags=tag_list)
                for i, tag_list in enumerate(tag_lists)
            ]
        ),
        "videos",
    )
    related_tags = dict(
        collect_sorted_tuples(tags.describe_tags(videos_df), "tag", "related_tags")
    )
    assert len(related_tags) == 60_000
    assert related_tags["t000007"] == [*names[:4], "t059999"]
    assert related_tags["t059999"] == ["t000007", *names[20_000:20_004]]


def test_hop_distances_traverse_long_chain_and_exclude_unreachable_vertices(
    spark, site
):
    chain = [dict(videoid=f"v{i}", tags=[f"t{i}", f"t{i + 1}"]) for i in range(9)]
    distances_df = graph_hop_distances(
        spark, site(videos=[*chain, dict(videoid="x", tags=["apart"])]), "v0"
    )
    assert collect_sorted_tuples(
        distances_df.filter("label = 'video'"), "vertex_id", "hops"
    ) == [(f"v{i}", 2 * i) for i in range(9)]


def test_semi_and_anti_join_on_composite_key(spark):
    df = spark.createDataFrame(
        [(1, "a", 10), (1, "b", 20), (2, "a", 30)], "x int, y string, z int"
    )
    keys_df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "y string, x int")
    assert collect_sorted_tuples(upserts.semi_join(df, keys_df)) == [(1, "a", 10)]
    assert collect_sorted_tuples(upserts.anti_join(df, keys_df)) == [
        (1, "b", 20),
        (2, "a", 30),
    ]
    assert upserts.semi_join(df, keys_df.limit(0)).count() == 0


def test_upsert_distinguishes_unset_column_from_explicit_null(spark):
    target_df = spark.createDataFrame(
        [(key, "old") for key in (1, 2, 3)], "key int, name string"
    )
    changes_df = spark.createDataFrame(
        [
            (1, 2, None, True),
            (1, 1, "new", True),
            (2, 1, None, False),
            (4, 1, "new", True),
        ],
        "key int, step int, name string, is_set boolean",
    )
    updates_df = changes_df.select(
        "key", "step", upserts.written(F.col("name"), F.col("is_set")).alias("name")
    )
    assert collect_sorted_tuples(
        upserts.upsert_columns(target_df, updates_df, ["key"], ["step"])
    ) == [
        (1, None, "updated"),
        (2, "old", "updated"),
        (3, "old", "kept"),
        (4, "new", "inserted"),
    ]


def test_engagement_metrics_round_trip_through_pack_and_unpack(spark, sample_dir):
    hourly_df = engagement.hourly_engagement(
        read_table(spark, sample_dir, "user_activity")
    )
    columns = (
        "videoid",
        "views",
        "watch_time",
        "likes",
        "comment_count",
        "shares",
        "complete_views",
    )
    unpacked_df = engagement.unpack_metrics(engagement.pack_metrics(hourly_df))
    assert collect_sorted_tuples(unpacked_df, *columns) == collect_sorted_tuples(
        hourly_df, *columns
    )
    assert engagement.METRICS[:4] == ("views", "watch_time", "likes", "completion_rate")
    assert len(engagement.METRICS) == 8


def test_schema_inference_uses_most_common_type_per_column(spark, site):
    lines = [
        "n,seen,tags,ok",
        '1,2024-05-01T08:00:00Z,"{""b"",""a""}",TRUE',
        "2,,{},false",
        "n/a,,,",
    ]
    typed_df = with_inferred_types(
        read_records(spark, site(csv_lines=delivery(odd=lines))), "odd"
    )
    assert collect_sorted_tuples(typed_df, "line_id", "n", "seen", "tags", "ok") == [
        (0, 1, parse_utc("2024-05-01T08:00"), ["a", "b"], True),
        (1, 2, None, [], False),
        (2, None, None, None, None),
    ]
