"""The graph of users, videos and tags, as vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.operators.integrity import mark_orphans
from clipyard.operators.ranking import top_per_group
from clipyard.operators.ratings import filter_valid_ratings
from clipyard.operators.tags import video_tags
from clipyard.sources.folders import materialize, new_scratch_path


def build_vertex_tables(users: DataFrame, videos: DataFrame) -> dict[str, DataFrame]:
    """Build one vertex table per label, each with `id`, `added_date` and other properties."""
    properties = ("added_date", "name", "description", "preview_image_location")
    video_tag_pairs = video_tags(videos, "added_date")
    return {
        "user": users.select(
            F.col("userid").alias("id"),
            F.col("created_date").alias("added_date"),
            "email",
        ),
        "video": videos.select(F.col("videoid").alias("id"), *properties),
        "tag": video_tag_pairs.groupBy(F.col("tag").alias("id")).agg(
            F.min("added_date").alias("added_date")
        ),
    }


def build_edge_tables(
    users: DataFrame, videos: DataFrame, ratings: DataFrame
) -> dict[str, DataFrame]:
    """Build one edge table per label, from `source_id` to `target_id`. Edges with a missing vertex have a `reason`.

    A user who rated a video several times has an edge for each rating.
    """
    endpoint_renames = {"userid": "source_id", "videoid": "target_id"}
    rating_edges = materialize(
        mark_orphans(
            filter_valid_ratings(ratings).distinct(), userid=users, videoid=videos
        )
    )
    upload_edges = mark_orphans(
        videos.select("userid", "videoid", "added_date"), userid=users
    )
    tag_edges = video_tags(videos).withColumn("reason", F.lit(None).cast("string"))
    return {
        "rated": rating_edges.withColumnsRenamed(endpoint_renames),
        "uploaded": upload_edges.withColumnsRenamed(endpoint_renames),
        "taggedWith": tag_edges.withColumnsRenamed(
            {"videoid": "source_id", "tag": "target_id"}
        ),
    }


def get_top_neighbours(ratings: DataFrame, limit: int) -> DataFrame:
    """Return each user's top-rated videos and each video's highest-rating users, with the total `neighbour_count`."""

    def build_edge(direction: str, source_column: str, target_column: str) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            F.col(source_column).alias("vertex_id"),
            F.col(target_column).alias("neighbour_id"),
        )

    vertex_key = ["direction", "vertex_id"]
    bidirectional_edges = F.array(
        build_edge("videos_of_user", "userid", "videoid"),
        build_edge("users_of_video", "videoid", "userid"),
    )
    edges = ratings.select(F.inline(bidirectional_edges), "rating", "rating_date")
    top_edges = top_per_group(
        edges,
        vertex_key,
        [F.desc("rating"), F.desc("rating_date"), "neighbour_id"],
        limit,
    )
    return top_edges.join(
        edges.groupBy(*vertex_key).agg(F.count("*").alias("neighbour_count")),
        vertex_key,
    )


def compute_hop_distances(edges: DataFrame, start_videos: DataFrame) -> DataFrame:
    """Run a breadth-first search from `start_videos`; return `label`, `vertex_id` and `hops` of each reachable vertex.

    `edges` connects a `videoid` to the `label` and `vertex_id` of a user or tag. The graph is bipartite, so
    levels alternate and a hop can only revisit the previous level. It is therefore enough to anti-join that
    level instead of all visited vertices. Each level is written to shared storage to truncate the lineage,
    which keeps the query plan the same size at any depth.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(spark)
    vertex_key = ["label", "vertex_id"]
    schema = "label string, vertex_id string"
    video_vertex_columns = [
        F.lit("video").alias("label"),
        F.col("videoid").alias("vertex_id"),
    ]

    hops = 0
    previous_frontier = None
    next_frontier = start_videos.select(video_vertex_columns)
    while True:
        next_frontier.write.parquet(f"{scratch_path}/hops={hops}")
        frontier = spark.read.schema(schema).parquet(f"{scratch_path}/hops={hops}")
        if frontier.isEmpty():
            return spark.read.schema(f"{schema}, hops int").parquet(scratch_path)
        if hops % 2:
            neighbours = edges.join(frontier, vertex_key, "left_semi").select(
                video_vertex_columns
            )
        else:
            neighbours = edges.join(
                frontier.selectExpr("vertex_id AS videoid"), "videoid", "left_semi"
            ).select(vertex_key)
        next_frontier = (
            neighbours.distinct()
            if previous_frontier is None
            else neighbours.distinct().join(previous_frontier, vertex_key, "left_anti")
        )
        hops, previous_frontier = hops + 1, frontier
