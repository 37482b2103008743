"""Jobs that validate, search, cluster and generate video, tag and user vectors."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clipyard.functions import vectors
from clipyard.functions.reuse import project_once
from clipyard.functions.vectors import SOURCE_DIMENSION, DIMENSION
from clipyard.operators.catalog import get_video_vectors
from clipyard.operators.engagement import count_views
from clipyard.operators.loading import sum_raw_counters
from clipyard.operators.ratings import filter_valid_ratings
from clipyard.operators.tags import video_tags
from clipyard.operators.upserts import union_all, semi_join
from clipyard.operators.vectors.cells import train_cells
from clipyard.operators.vectors.embedding import Encoder, HashingEncoder, embed_texts
from clipyard.operators.vectors.index import VectorIndex
from clipyard.operators.vectors.packing import materialize_packed
from clipyard.operators.vectors.reduction import (
    PcaModel,
    norm_and_unit_vector,
    load_or_fit_pca_models,
)
from clipyard.operators.vectors.scoring import Ranking
from clipyard.operators.vectors.search import (
    exact_search,
    find_nearest_to_vector,
    select_searchable_vectors,
    round_scores,
)
from clipyard.session import run_concurrently
from clipyard.sources import layouts
from clipyard.sources.delivery import cell, is_well_formed, read_records
from clipyard.sources.folders import materialize
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

# Stored embedding dimensions. Videos and preferences share a dimension and PCA basis so they are comparable.
EMBEDDING_SIZES = {"videos": 16, "user_preferences": 16, "tags": 8}


def validate_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Validate each video's vector against vector column constraints and L2-normalize the valid ones.

    Valid and missing vectors are written to `accepted_vectors`, and the rest to `quarantine` with their `verdict`.
    """
    outputs = Outputs(spark, output_dir)
    vector = F.col("content_features")
    verdict = F.col("verdict")
    validated = (
        read_table(spark, data_dir, "videos")
        .select(
            "videoid",
            vector,
            project_once(verdict=vectors.classify_vector(vector, dimension)),
        )
        .withColumns(
            {
                "accepted": verdict.isin("valid", "missing"),
                "vector_size": F.array_size(vector),
            }
        )
    )
    normalized = (
        validated.filter("accepted")
        .withColumn("scaled", norm_and_unit_vector(vector))
        .select("*", "scaled.*")
    )
    published = run_concurrently(
        spark,
        lambda: outputs.publish(
            "accepted_vectors", normalized.drop("content_features", "scaled")
        ),
        lambda: outputs.publish("quarantine", validated.filter(~F.col("accepted"))),
    )
    return union_all(published).drop("content_features")


def parse_csv_vectors(
    spark: SparkSession, data_dir: str, dimension: int = SOURCE_DIMENSION
) -> DataFrame:
    """Parse bracketed or space-separated vectors from the raw CSV files and report why any are rejected."""
    column_name = F.when(F.col("file_name") == "videos", "content_features").otherwise(
        "preference_vector"
    )
    records = read_records(spark, data_dir, "videos", "user_preferences").filter(
        is_well_formed()
    )
    raw_vectors = records.select(
        "line_id", "file_name", cell(column_name).alias("text")
    )
    parsed = raw_vectors.select(
        "*", project_once(vector=vectors.parse_vector(F.col("text")))
    )
    vector = F.col("vector")
    is_malformed = F.col("text").isNotNull() & vector.isNull()
    verdict = F.when(is_malformed, "malformed").otherwise(
        vectors.classify_vector(vector, dimension)
    )
    return parsed.select(
        "line_id",
        "file_name",
        verdict.alias("verdict"),
        F.when(verdict == "valid", vector).alias("parsed_vector"),
    )


def similar_to_video(
    spark: SparkSession,
    data_dir: str,
    videoid: str | None = None,
    limit: int = 5,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find the nearest neighbors of a video (default: the most viewed) by cosine, dot product and distance."""
    videos = get_video_vectors(read_table(spark, data_dir, "videos"), dimension)
    if videoid is None:
        query = _find_most_viewed_video(
            videos, read_table(spark, data_dir, "user_activity")
        )
    else:
        query = videos.filter(F.col("id") == videoid).first()
    query_id = F.lit(query and query.id).cast("string")
    neighbors = find_nearest_to_vector(
        videos.filter(F.col("id") != query_id), query.vector if query else [], limit
    )
    return neighbors.select(
        "metric",
        "position",
        query_id.alias("query_videoid"),
        F.col("id").alias("videoid"),
        "score",
    )


def nearest_videos_per_tag(
    spark: SparkSession, data_dir: str, limit: int = 10, dimension: int = DIMENSION
) -> DataFrame:
    """Find the nearest videos to each curated tag by exact cosine search, whether or not they have the tag."""
    tags = _read_tag_vectors(spark, data_dir, dimension)
    videos = get_video_vectors(read_table(spark, data_dir, "videos"), dimension)
    return exact_search(tags, videos, Ranking(limit)).toDF(
        "tag", "position", "videoid", "score"
    )


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    min_views: int = 1000,
    limit: int = 10,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find the nearest videos to each curated tag among those with at least `min_views` in the raw playback counters.

    Videos are pre-filtered, so excluded videos are never scored and never count toward the limit.
    """
    counters = sum_raw_counters(
        read_records(spark, data_dir), layouts.PLAYBACK_COUNTERS
    )
    popular_videos = materialize(
        counters.filter(F.col("views") >= min_views).select("videoid", "views")
    )
    videos = get_video_vectors(
        semi_join(
            read_table(spark, data_dir, "videos"), popular_videos.select("videoid")
        ),
        dimension,
    )
    hits = exact_search(
        _read_tag_vectors(spark, data_dir, dimension), videos, Ranking(limit)
    )
    results = hits.toDF("tag", "position", "videoid", "score").join(
        popular_videos, "videoid"
    )
    return results.select("tag", "position", "videoid", "views", "score")


def similar_tags(
    spark: SparkSession,
    data_dir: str,
    above: float = 0.7,
    limit: int = 10,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find near-synonyms of each curated tag: other tags with a cosine similarity greater than `above`."""
    tags = _read_tag_vectors(spark, data_dir, dimension)
    hits = exact_search(tags, tags, Ranking(limit, above=above, skip_self=True))
    return hits.toDF("tag", "position", "similar_tag", "score")


def similar_videos_ann(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = 10,
    recall: float = 0.96,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find each video's approximate nearest neighbors by cosine similarity, targeting the given `recall`.

    The index is persisted in `vector_index` and reused by later runs as long as the vectors are unchanged.
    """
    index_path = Outputs(spark, output_dir).path_of("vector_index")
    index = VectorIndex.of(
        get_video_vectors(read_table(spark, data_dir, "videos"), dimension), index_path
    )
    hits = index.search(index.members, Ranking(limit, skip_self=True), recall=recall)
    return round_scores(hits).toDF("videoid", "position", "similar_videoid", "score")


def train_vector_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    convergence_threshold: float = 0.96,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Cluster n video vectors into ceil(sqrt(n)) cells and write `centres` and `vectors_by_cell`.

    Training continues until the fraction of videos assigned to their nearest centroid reaches `convergence_threshold`.
    Vectors are stored packed; use `packing.unpack_vector` to convert them back to arrays.
    """
    videos = materialize_packed(
        get_video_vectors(read_table(spark, data_dir, "videos"), dimension)
    )
    cells = train_cells(
        videos, math.ceil(math.sqrt(videos.count())), convergence_threshold
    )
    assignments = cells.store(videos, Outputs(spark, output_dir))
    return assignments.select(
        F.col("id").alias("videoid"), "cell", "cell_size", "centre_cosine"
    )


def reduce_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 16,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Reduce the video vectors to `size` dimensions, both by PCA and by truncation.

    The fitted mean and principal components are saved to `reduction` and reused by later runs with the same output
    directory.
    """
    vector = F.col("vector")
    videos = read_table(spark, data_dir, "videos").selectExpr(
        "videoid", "content_features AS vector"
    )
    valid_videos = videos.filter(vectors.is_valid(vector, dimension))
    pca_model = PcaModel.stored_or_fitted(
        Outputs(spark, output_dir).table("reduction"), valid_videos, dimension, size
    )
    return valid_videos.select(
        "videoid",
        F.slice(vector, 1, size).alias("truncated"),
        pca_model.project(vector).alias("reduced"),
        F.lit(pca_model.variance_kept).alias("variance_kept"),
    )


def load_with_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Embed descriptions, tag names and each user's rated tags; write `videos`, `tags` and `user_preferences`.

    Encoder output is reduced to the dimensions in `EMBEDDING_SIZES`. One PCA model per encoder and dimension is
    fitted and saved on the first run and reused afterwards. Rows without text get a null embedding.
    """
    outputs = Outputs(spark, output_dir)
    videos = read_table(spark, data_dir, "videos").drop("content_features")
    tables = {
        "videos": videos.selectExpr("*", "videoid AS row_key", "description AS text"),
        "user_preferences": _build_rated_tag_texts(spark, data_dir).selectExpr(
            "*", "userid AS row_key"
        ),
        "tags": video_tags(videos)
        .select("tag")
        .distinct()
        .selectExpr("tag", "tag AS row_key", "tag AS text"),
    }
    encode_tasks = [
        partial(materialize, embed_texts(df, encoder)) for df in tables.values()
    ]
    encoded_tables = dict(zip(tables, run_concurrently(spark, *encode_tasks)))
    sizes = [EMBEDDING_SIZES[name] for name in tables]
    pca_models = load_or_fit_pca_models(
        list(encoded_tables.values()), sizes, encoder, outputs
    )

    def publish_table(name: str) -> DataFrame:
        embedding = (
            pca_models[EMBEDDING_SIZES[name]]
            .project(F.col("vector"))
            .cast("array<float>")
        )
        published = outputs.publish(
            name,
            encoded_tables[name]
            .withColumn("embedding", embedding)
            .drop("text", "vector"),
        )
        vector_size = F.zeroifnull(F.array_size("embedding")).alias("vector_size")
        return published.select(
            F.lit(name).alias("table_name"), "row_key", vector_size, "embedding"
        )

    return union_all(
        run_concurrently(spark, *[partial(publish_table, name) for name in tables])
    )


def _find_most_viewed_video(videos: DataFrame, activity: DataFrame) -> Row | None:
    """Return the `id` and `vector` of the most viewed video, or None if there are no videos."""
    view_counts = videos.select("id").join(
        count_views(activity).toDF("id", "views"), "id", "left"
    )
    top_video = view_counts.orderBy(F.desc("views"), "id").first()
    return top_video and videos.filter(F.col("id") == top_video.id).first()


def _build_rated_tag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user with the distinct tags of all videos they have rated, concatenated into `text`."""
    ratings = filter_valid_ratings(read_table(spark, data_dir, "user_ratings"))
    videos = read_table(spark, data_dir, "videos")
    user_tags = (
        video_tags(ratings.join(videos.drop("userid"), "videoid"), "userid")
        .select("userid", "tag")
        .distinct()
    )
    user_texts = user_tags.groupBy("userid").agg(
        F.array_join(F.sort_array(F.collect_list("tag")), " ").alias("text")
    )
    return (
        read_table(spark, data_dir, "user_profiles")
        .select("userid")
        .join(user_texts, "userid", "left")
    )


def _read_tag_vectors(spark: SparkSession, data_dir: str, dimension: int) -> DataFrame:
    return select_searchable_vectors(
        read_table(spark, data_dir, "tag_vectors"), "tag", "tag_vector", dimension
    )
