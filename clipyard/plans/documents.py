"""Jobs that load a CSV delivery into JSON document collections for a document store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.scores import raw_average_rating
from clipyard.operators.catalog import apply_filters
from clipyard.operators.documents import (
    OTHER_COLLECTIONS,
    VIDEO_COLLECTION,
    Collection,
    to_storage_format,
    build_documents,
    select_source_lines,
)
from clipyard.operators.upserts import union_all
from clipyard.session import run_concurrently
from clipyard.sources.delivery import select_quarantined, read_records
from clipyard.sources.formats import JSON_DOCUMENTS
from clipyard.sources.tables import Outputs


def load_video_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one document per delivered video to `videos`, with its counters nested as `stats` and `ratings`.

    Denormalizing lets a page render a video from a single document. Returns the main fields read back from storage.
    """
    lines = select_source_lines(read_records(spark, data_dir), [VIDEO_COLLECTION])
    documents = {VIDEO_COLLECTION.name: build_documents(lines, VIDEO_COLLECTION)}
    (stored_df,) = _write_collections(
        lines, [VIDEO_COLLECTION], documents, Outputs(spark, output_dir)
    )
    return stored_df.select(
        F.col("_id").alias("doc_id"), "name", "userid", "added_date", "stats", "ratings"
    )


def load_document_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Write the `users`, `comments`, `tags` and `video_ratings` collections, or only `collection` if given.

    Returns each document's ID, source line ID and populated field names, plus the usage count for tags.
    """
    collections = [
        spec for spec in OTHER_COLLECTIONS if collection in (None, spec.name)
    ]
    if not collections:
        raise ValueError(f"unknown collection {collection!r}")
    lines = select_source_lines(read_records(spark, data_dir), collections)
    documents = {spec.name: build_documents(lines, spec) for spec in collections}
    _write_collections(lines, collections, documents, Outputs(spark, output_dir))

    def summarize_documents(name: str, df: DataFrame) -> DataFrame:
        usage_count = (
            F.col("usage.count")
            if "usage" in df.columns
            else F.lit(None).cast("bigint")
        )
        key_columns = [
            F.lit(name).alias("collection_name"),
            F.col("_id").alias("doc_id"),
        ]
        return df.select(
            *key_columns, "line_id", "field_names", usage_count.alias("usage_count")
        )

    return union_all([summarize_documents(name, df) for name, df in documents.items()])


def filter_video_documents(
    spark: SparkSession,
    data_dir: str,
    min_views: int = 1000,
    min_rating: float = 4.0,
    tag: str = "tutorial",
) -> DataFrame:
    """Apply the standard view count, rating and tag filters to the nested fields of the video documents."""
    avg_rating = raw_average_rating(
        F.col("ratings.rating_counter"), F.col("ratings.rating_total")
    )
    is_popular = F.col("stats.views") > min_views
    is_well_rated = avg_rating > min_rating
    filters = {
        "popular": is_popular,
        "well_rated": is_well_rated,
        "popular_and_well_rated": is_popular & is_well_rated,
        "popular_with_tag": is_popular & F.array_contains("tags", tag),
    }
    lines = select_source_lines(read_records(spark, data_dir), [VIDEO_COLLECTION])
    matches = apply_filters(build_documents(lines, VIDEO_COLLECTION), filters)
    return matches.select(
        "filter_name",
        F.col("_id").alias("doc_id"),
        "name",
        "stats.views",
        avg_rating.alias("avg_rating"),
    )


def _write_collections(
    lines: DataFrame,
    collections: Sequence[Collection],
    documents: dict[str, DataFrame],
    outputs: Outputs,
) -> list[DataFrame]:
    """Overwrite the collections and return them as stored. Also write `quarantine` and the `document_report` counts."""
    file_names = [spec.layout.name for spec in collections]
    collection_names = [spec.name for spec in collections]
    collection_name = F.map_from_arrays(F.lit(file_names), F.lit(collection_names))[
        F.col("file_name")
    ]
    counts = (
        lines.filter(F.col("file_name").isin(file_names))
        .groupBy(collection_name.alias("collection_name"))
        .agg(
            F.count_if(F.col("reason").isNull()).alias("loaded"),
            F.count("reason").alias("failed"),
        )
    )
    write_tasks = [
        partial(
            outputs.table(spec.name, JSON_DOCUMENTS).replace,
            to_storage_format(documents[spec.name], spec),
        )
        for spec in collections
    ]
    *stored_dfs, _ = run_concurrently(
        outputs.spark,
        *write_tasks,
        lambda: outputs.publish(
            "quarantine", select_quarantined(lines), {"document_report": counts}
        ),
    )
    return stored_dfs
