"""Jobs that build and traverse the graph of users, videos and tags."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import graph
from clipyard.operators.ratings import (
    MIN_LIKED_RATING,
    current_ratings,
    filter_valid_ratings,
)
from clipyard.operators.tags import video_tags
from clipyard.operators.upserts import union_all, semi_join
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def build_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write three vertex tables and three edge tables, and return all vertices and edges in one DataFrame.

    Edges with a missing source or target vertex are dropped and counted in `dropped_edges`.
    """
    outputs = Outputs(spark, output_dir)
    users = read_table(spark, data_dir, "user_profiles")
    videos = read_table(spark, data_dir, "videos")
    edge_tables = graph.build_edge_tables(
        users, videos, read_table(spark, data_dir, "user_ratings")
    )

    def write_vertices(label: str, df: DataFrame) -> DataFrame:
        stored_df = outputs.publish(f"{label}_vertices", df)
        return stored_df.withColumnRenamed("id", "source_id").withColumn(
            "label", F.lit(label)
        )

    def write_edges(label: str, df: DataFrame) -> DataFrame:
        valid_edges = df.filter(F.col("reason").isNull()).drop("reason")
        return outputs.publish(f"{label}_edges", valid_edges).withColumn(
            "label", F.lit(label)
        )

    dropped_counts = union_all(
        [
            df.agg(F.lit(label).alias("label"), F.count("reason").alias("dropped"))
            for label, df in edge_tables.items()
        ]
    )
    *graph_dfs, _ = run_concurrently(
        spark,
        *[
            partial(write_vertices, *table)
            for table in graph.build_vertex_tables(users, videos).items()
        ],
        *[partial(write_edges, *table) for table in edge_tables.items()],
        lambda: outputs.report("dropped_edges", dropped_counts),
    )
    return union_all(graph_dfs).select(
        "label", "source_id", "target_id", "rating", "added_date"
    )


def top_rated_neighbours(
    spark: SparkSession,
    data_dir: str,
    min_rating: int = MIN_LIKED_RATING,
    limit: int = 10,
) -> DataFrame:
    """Traverse rating edges one hop each way to find each user's top-rated videos and each video's highest raters."""
    likes = current_ratings(read_table(spark, data_dir, "user_ratings")).filter(
        F.col("rating") >= min_rating
    )
    columns = (
        "direction",
        "vertex_id",
        "position",
        "neighbour_id",
        "rating",
        "neighbour_count",
    )
    return graph.get_top_neighbours(likes, limit).select(*columns)


def graph_hop_distances(
    spark: SparkSession, data_dir: str, videoid: str | None = None
) -> DataFrame:
    """Compute the hop distance from a video (by default the most liked) to every reachable user, video and tag.

    A video is adjacent to its uploader, its tags and every user who ever liked it.
    """
    users = read_table(spark, data_dir, "user_profiles").select("userid")
    videos = read_table(spark, data_dir, "videos")
    likes = filter_valid_ratings(read_table(spark, data_dir, "user_ratings")).filter(
        F.col("rating") >= MIN_LIKED_RATING
    )
    like_edges = semi_join(
        likes.select("videoid", "userid", F.lit(1).alias("likes")).distinct(),
        videos.select("videoid"),
    )
    user_edges = semi_join(
        union_all([like_edges, videos.select("videoid", "userid")]), users
    )
    edges = materialize(
        union_all(
            [
                user_edges.withColumnRenamed("userid", "vertex_id").withColumn(
                    "label", F.lit("user")
                ),
                video_tags(videos)
                .withColumnRenamed("tag", "vertex_id")
                .withColumn("label", F.lit("tag")),
            ]
        )
    )
    if videoid is None:
        likes_by_video = union_all(
            [videos.select("videoid"), edges.select("videoid", "likes")]
        ).groupBy("videoid")
        start_video = (
            likes_by_video.agg(F.count("likes").alias("likes"))
            .orderBy(F.desc("likes"), "videoid")
            .limit(1)
        )
    else:
        start_video = videos.filter(F.col("videoid") == videoid)
    return graph.compute_hop_distances(edges, start_video)
