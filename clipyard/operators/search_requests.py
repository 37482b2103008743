"""Build and encode search requests, and find the videos that match their filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.collections import array_or_empty
from clipyard.functions.vectors import is_valid_nonzero_vector, classify_vector
from clipyard.operators.ranking import first_per_key
from clipyard.operators.skew import force_reshuffle
from clipyard.operators.vectors.embedding import Encoder, has_text
from clipyard.operators.vectors.packing import unpack_vector

# The fields allowed in a request. Only `request_id` is required.
REQUEST_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "vector": pa.list_(pa.float32()),
        "text": pa.string(),
        "limit": pa.int32(),
        "tags": pa.list_(pa.string()),
        "equal": pa.map_(pa.string(), pa.string()),
        "min_views": pa.int64(),
    }
)


def create_requests_df(
    spark: SparkSession, requests: Sequence[Mapping] | DataFrame, default_limit: int
) -> DataFrame:
    """Conform requests to `REQUEST_SCHEMA` and add a `group` key shared by requests with the same filter."""
    if not isinstance(requests, DataFrame):
        if unknown_fields := {name for request in requests for name in request} - set(
            REQUEST_SCHEMA.names
        ):
            raise ValueError(
                f"a request can't hold {sorted(unknown_fields)}; it may hold {REQUEST_SCHEMA.names}"
            )
        requests = spark.createDataFrame(
            pa.Table.from_pylist(list(requests), REQUEST_SCHEMA)
        )
    empty_df = spark.createDataFrame(REQUEST_SCHEMA.empty_table())
    conformed_df = (
        empty_df.unionByName(requests, allowMissingColumns=True)
        .select(empty_df.columns)
        .fillna({"limit": default_limit})
    )
    tag_facets = F.transform(
        array_or_empty(F.col("tags")), lambda tag: _facet_key(F.lit("tags"), tag)
    )
    column_facets = F.transform(
        F.map_entries("equal"), lambda entry: _facet_key(entry["key"], entry["value"])
    )
    faceted_df = conformed_df.withColumn(
        "facets", F.sort_array(F.array_union(tag_facets, array_or_empty(column_facets)))
    )
    return faceted_df.withColumn(
        "group", F.md5(F.to_json(F.struct("facets", "min_views")))
    )


def build_requests_from_listings(
    listings: DataFrame, listing_vectors: DataFrame
) -> DataFrame:
    """Convert each external search hit into a request for similar videos tagged with the search phrase."""
    valid_vectors_df = listing_vectors.filter(F.col("video_id") != "")
    latest_vectors_df = force_reshuffle(
        first_per_key(valid_vectors_df, ["video_id"], [F.desc("vector_id")])
    )
    hits = listings.filter(F.col("source_kind") == "search").join(
        latest_vectors_df, "video_id", "left"
    )
    return hits.selectExpr(
        "listing_id AS request_id",
        "content_features AS vector",
        "array(sourceid) AS tags",
    )


def encode_requests(
    requests: DataFrame, encoder: Encoder | None, dimension: int
) -> DataFrame:
    """Encode the text of requests that have no vector, and add a `reason` for those that can't be served."""
    vector = F.col("vector")
    needs_encoding = vector.isNull() & has_text()
    if encoder:
        encoded_df = encoder.encode(
            requests.filter(needs_encoding).drop("vector")
        ).withColumn("vector", unpack_vector(vector))
        requests = requests.filter(~needs_encoding).unionByName(encoded_df)
    error_reason = F.coalesce(
        F.when(needs_encoding, "no_encoder"),
        F.nullif(classify_vector(vector, dimension), F.lit("valid")),
    )
    is_valid = F.coalesce(is_valid_nonzero_vector(vector, dimension), F.lit(False))
    return requests.withColumn(
        "reason", F.when(~is_valid, F.coalesce(error_reason, F.lit("all_zero")))
    )


def match_request_filters(
    requests: DataFrame, videos: DataFrame, views: DataFrame
) -> DataFrame:
    """Return the `id` of every video that matches each request `group`'s filter. `views` has videoid and views.

    A video's facets are its tags and column values. A filter's first facet is the join key, and its remaining
    conditions are checked after the join. Only columns referenced by a request are read, and `views` only if needed.
    """
    column_names_df = requests.select(
        F.explode(F.map_keys("equal")).alias("name")
    ).filter(F.col("name").isin(videos.columns))
    column_facets = [
        _facet_key(F.lit(name), F.col(name).cast("string"))
        for (name,) in column_names_df.distinct().collect()
    ]
    tag_facets = F.transform(
        array_or_empty(F.col("tags")), lambda tag: _facet_key(F.lit("tags"), tag)
    )
    video_facets_df = videos.select(
        "videoid",
        F.array_union(tag_facets, F.array(F.lit(""), *column_facets)).alias("offered"),
    )
    filters_df = requests.select("group", "facets", "min_views").distinct()
    matches_filter = F.size(F.array_except("facets", "offered")) == 0
    if not filters_df.dropna().isEmpty():
        video_facets_df = video_facets_df.join(views, "videoid", "left")
        matches_filter &= F.zeroifnull("views") >= F.zeroifnull("min_views")
    keyed_filters_df = filters_df.withColumn(
        "facet", F.coalesce(F.get("facets", 0), F.lit(""))
    )
    candidates_df = video_facets_df.withColumn("facet", F.explode("offered")).join(
        keyed_filters_df, "facet"
    )
    return candidates_df.filter(matches_filter).select(
        "group", F.col("videoid").alias("id")
    )


def _facet_key(name: Column, value: Column) -> Column:
    return F.to_json(F.array(name, value))
