"""Full-text search over the names, descriptions and tags of videos."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import text_index
from clipyard.operators.listings import deduplicate_listings
from clipyard.operators.tags import build_prefix_completions
from clipyard.operators.vectors.audit import Goal, score_share
from clipyard.operators.vectors.embedding import Encoder, has_text
from clipyard.operators.vectors.latent import LatentEncoder
from clipyard.operators.vectors.scoring import Ranking
from clipyard.operators.vectors.search import exact_search
from clipyard.operators.vectors.sparse_search import search_sparse_vectors
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

DEFAULT_SEARCHES = (
    "distributed database tutorial",
    "database performance optimization",
)


def build_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the case- and accent-insensitive `search_index`, sorted by term so that lookups can skip data."""
    index = text_index.build_inverted_index(read_table(spark, data_dir, "videos"))
    return Outputs(spark, output_dir).publish(
        "search_index", index.orderBy("term", "videoid", "field_name")
    )


def search_videos(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] | None = None,
    limit: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the most relevant videos for each query, defaulting to `DEFAULT_SEARCHES` and every curated tag.

    If `index_dir` (the output directory of `build_search_index`) is set, read the stored index instead of the
    video text, scanning only the parts that may contain the query terms.
    """
    if index_dir:
        term_counts = text_index.term_counts_from_index(
            Outputs(spark, index_dir).table("search_index").read()
        )
    else:
        term_counts = _count_video_terms(spark, data_dir)
    return text_index.search(
        term_counts,
        _count_videos(spark, data_dir),
        _build_queries(spark, data_dir, searches),
        limit,
    )


def search_videos_by_meaning(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] | None = None,
    limit: int = 10,
    above: float = 0.2,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run a semantic search: embed queries and video text with the same encoder and return the nearest videos.

    The default encoder is fitted on the catalog, so it matches videos that use different words for the same topic,
    but finds nothing for out-of-vocabulary words. Only hits with a cosine similarity greater than `above` are
    returned. The queries default to `DEFAULT_SEARCHES` and every curated tag.
    """
    video_texts = (
        read_table(spark, data_dir, "videos")
        .select("videoid", text_index.video_full_text())
        .toDF("id", "text")
    )
    encoder = encoder or LatentEncoder.fit(video_texts)

    def embed(df: DataFrame) -> DataFrame:
        return encoder.encode(df.toDF("id", "text").filter(has_text()))

    queries = embed(
        _build_queries(spark, data_dir, searches)
        .distinct()
        .select("query_text", "query_text")
    )
    hits = exact_search(queries, embed(video_texts), Ranking(limit, above=above))
    return hits.toDF("query_text", "position", "videoid", "score")


def suggest_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_share: float = 0.1,
    limit: int = 5,
) -> DataFrame:
    """Write autocomplete `suggestions`: the most frequent terms per prefix found in at least `min_share` of videos."""
    videos = read_table(spark, data_dir, "videos")
    min_video_count = math.ceil(
        _count_videos(spark, data_dir) * Fraction(str(min_share))
    )
    frequent_terms = text_index.suggestion_counts(videos).filter(
        F.col("video_count") >= min_video_count
    )
    suggestions = build_prefix_completions(frequent_terms, "term", limit).orderBy(
        "prefix", "position"
    )
    return Outputs(spark, output_dir).publish("suggestions", suggestions)


def more_like_this(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5,
    target: float = 0.95,
    output_dir: str | None = None,
) -> DataFrame:
    """For each video, find others that share its significant terms, ranked by TF-IDF cosine similarity.

    The search expands until it reaches the `target` fraction of the best possible scores. The achieved quality is
    reported in `search_quality`.
    """
    term_counts = materialize(_count_video_terms(spark, data_dir))
    video_vectors = text_index.build_tfidf_vectors(
        term_counts, text_index.compute_idf(term_counts, _count_videos(spark, data_dir))
    )
    hits = search_sparse_vectors(
        video_vectors,
        video_vectors,
        limit,
        Goal(score_share, target, Outputs(spark, output_dir)),
        skip_self=True,
    )
    return hits.toDF("videoid", "position", "similar_videoid", "score")


def match_listings_to_catalog(
    spark: SparkSession,
    data_dir: str,
    limit: int = 3,
    target: float = 0.95,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the most similar catalog videos for each external video, to assess what importing it would add.

    Title and description terms are weighted by the catalog's IDF and compared as in `more_like_this`.
    """
    video_term_counts = materialize(_count_video_terms(spark, data_dir))
    idf = text_index.compute_idf(video_term_counts, _count_videos(spark, data_dir))
    listings = deduplicate_listings(read_table(spark, data_dir, "source_listings"))
    listing_term_counts = text_index.term_counts(
        listings, "video_id", F.concat_ws(" ", "title", "description")
    )
    listing_vectors, video_vectors = run_concurrently(
        spark,
        lambda: text_index.build_tfidf_vectors(listing_term_counts, idf),
        lambda: text_index.build_tfidf_vectors(video_term_counts, idf),
    )
    hits = search_sparse_vectors(
        listing_vectors,
        video_vectors,
        limit,
        Goal(score_share, target, Outputs(spark, output_dir)),
    )
    return hits.toDF("video_id", "position", "videoid", "score")


def _count_video_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_index.term_counts(
        read_table(spark, data_dir, "videos"), "videoid", text_index.video_full_text()
    )


def _count_videos(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "videos").count()


def _build_queries(
    spark: SparkSession, data_dir: str, searches: Sequence[str] | None
) -> DataFrame:
    """Return the searches as a `query_text` column, defaulting to `DEFAULT_SEARCHES` and every curated tag."""
    queries = spark.tvf.explode(
        F.lit(list(DEFAULT_SEARCHES if searches is None else searches)).cast(
            "array<string>"
        )
    )
    if searches is None:
        queries = queries.union(
            read_table(spark, data_dir, "tag_vectors").select("tag")
        )
    return queries.toDF("query_text")
