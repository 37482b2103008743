"""Jobs that query and incrementally update the persisted video vector index."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.vectors import (
    DIMENSION,
    is_valid_nonzero_vector,
    classify_vector,
)
from clipyard.operators import search_requests
from clipyard.operators.catalog import get_video_vectors
from clipyard.operators.engagement import count_views
from clipyard.operators.listings import get_imported_ids
from clipyard.operators.upserts import semi_join
from clipyard.operators.vectors.audit import Goal, recall
from clipyard.operators.vectors.embedding import Encoder
from clipyard.operators.vectors.index import VectorIndex
from clipyard.operators.vectors.scoring import Ranking
from clipyard.operators.vectors.search import round_scores
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def answer_search_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Sequence[Mapping] | DataFrame | None = None,
    encoder: Encoder | None = None,
    limit: int = 10,
    target: float = 0.96,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Run a batch of search requests, each with its own vector and filter, against the index in `vector_index`.

    Each request has a unique `request_id` and either a `vector` or a `text`. Text requests need the `encoder` that
    produced the video vectors. A request may set its own `limit` and filter on `tags` (all must match), `equal`
    (column values, as strings) or `min_views`. Filters apply before ranking, so excluded videos never count toward
    the limit. Requests without a usable vector are written to `refused_requests`. The index includes any updates that
    `update_vector_index` has written to the same directory.

    By default, each external search listing becomes a request for similar videos tagged with its search phrase, and
    the results are keyed by `listing_id`.
    """
    outputs = Outputs(spark, output_dir)
    videos = read_table(spark, data_dir, "videos")
    id_column = "listing_id" if requests is None else "request_id"
    if requests is None:
        listing_tables = [
            read_table(spark, data_dir, name)
            for name in ("source_listings", "listing_vectors")
        ]
        requests = search_requests.build_requests_from_listings(*listing_tables)
    encoded_requests = search_requests.encode_requests(
        search_requests.create_requests_df(spark, requests, limit), encoder, dimension
    )
    all_requests, index = run_concurrently(
        spark,
        lambda: materialize(encoded_requests),
        lambda: _get_vector_index(videos, outputs, dimension),
    )
    valid_requests = all_requests.filter(F.col("reason").isNull()).withColumn(
        "id", F.col("request_id").cast("string")
    )
    view_counts = count_views(read_table(spark, data_dir, "user_activity")).toDF(
        "videoid", "views"
    )
    (max_limit,), filter_matches, _ = run_concurrently(
        spark,
        valid_requests.agg(F.greatest(F.max("limit"), F.lit(1))).first,
        lambda: search_requests.match_request_filters(
            valid_requests, videos, view_counts
        ),
        lambda: outputs.publish(
            "refused_requests", all_requests.select("request_id", "reason").dropna()
        ),
    )

    hits = index.updated().search_groups(
        valid_requests,
        filter_matches,
        Ranking(max_limit),
        Goal(recall, target, outputs),
    )
    rounded_hits = round_scores(hits).toDF("id", "position", "videoid", "score")
    top_hits = rounded_hits.join(
        valid_requests.select("id", "request_id", "limit"), "id"
    ).filter(F.col("position") <= F.col("limit"))
    results = top_hits.join(videos.select("videoid", "name"), "videoid")
    return results.select(
        F.col("request_id").alias(id_column), "position", "videoid", "name", "score"
    )


def update_vector_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    limit: int = 10,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Apply the `listing_vectors` change log to imported videos in `vector_index` and return their nearest neighbors.

    A null or zero vector deletes the video from the index. Other invalid vectors are written to `quarantine` and leave
    the index unchanged. The log is split into at most `batches` ranges of `vector_id`, each applied atomically, and
    the index is not retrained. Reruns skip updates that have already been applied.
    """
    outputs = Outputs(spark, output_dir)
    videos = read_table(spark, data_dir, "videos")
    vector = F.col("content_features")
    verdict = classify_vector(F.col("content_features"), dimension)
    vector_error = F.when(~verdict.isin("valid", "missing"), verdict)
    reject_reason = F.when(F.col("video_id") != "", vector_error).otherwise(
        "no_video_id"
    )
    change_log = read_table(spark, data_dir, "listing_vectors").withColumn(
        "reason", reject_reason
    )
    valid_changes = change_log.filter(F.col("reason").isNull()).join(
        get_imported_ids(videos, "videoid"), "video_id"
    )
    vector_changes = valid_changes.select(
        "videoid",
        "vector_id",
        F.when(is_valid_nonzero_vector(vector, dimension), vector),
    )
    updates, index, _ = run_concurrently(
        spark,
        lambda: materialize(vector_changes.toDF("id", "sequence", "vector")),
        lambda: _get_vector_index(videos, outputs, dimension),
        lambda: outputs.publish(
            "quarantine", change_log.filter(F.col("reason").isNotNull())
        ),
    )

    min_sequence, max_sequence = updates.agg(
        F.zeroifnull(F.min("sequence")), F.zeroifnull(F.max("sequence"))
    ).first()
    step = (max_sequence - min_sequence) // batches + 1
    for start in range(min_sequence, max_sequence + 1, step):
        index.write(
            updates.filter(
                F.col("sequence").between(start, min(start + step - 1, max_sequence))
            )
        )

    updated_index = index.updated()
    hits = updated_index.search(
        materialize(semi_join(updated_index.members, updates.select("id"))),
        Ranking(limit, skip_self=True),
    )
    return round_scores(hits).toDF("videoid", "position", "similar_videoid", "score")


def _get_vector_index(
    videos: DataFrame, outputs: Outputs, dimension: int
) -> VectorIndex:
    return VectorIndex.of(
        get_video_vectors(videos, dimension), outputs.path_of("vector_index")
    )
