"""Inverted index and TF-IDF relevance scoring for the catalogue's text fields."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.collections import normalize_tags, count_occurrences
from clipyard.functions.scores import score_desc
from clipyard.functions.text import tokenize_with_accents, text_or_default, search_terms
from clipyard.functions.vectors import norm
from clipyard.operators.ranking import top_per_group
from clipyard.operators.skew import force_reshuffle
from clipyard.operators.vectors.sparse_search import (
    rescale_vectors,
    build_sparse_vectors,
)
from clipyard.sources.folders import materialize

_TERM_RANGES = 32


def build_inverted_index(videos: DataFrame) -> DataFrame:
    """Return `term_count` per term, video and `field_name`, with the term's `video_count` across all three fields."""
    fields = {
        "name": F.col("name"),
        "description": F.col("description"),
        "tags": _tag_text(),
    }
    counts = materialize(
        videos.select(
            "videoid",
            *[_count_terms(text).alias(name) for name, text in fields.items()],
        )
    )
    distinct_terms = F.array_distinct(
        F.concat(*[F.col(name)["term"] for name in fields])
    )
    doc_freq = (
        counts.select(F.explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("video_count"))
    )
    postings = counts.unpivot("videoid", list(fields), "field_name", "terms").select(
        "*", F.inline("terms")
    )
    joined = postings.join(force_reshuffle(doc_freq), "term")
    return joined.select("term", "videoid", "field_name", "term_count", "video_count")


def video_full_text() -> Column:
    """Concatenate a video's name, description and tags."""
    return F.concat_ws(" ", "name", "description", _tag_text())


def term_counts(rows: DataFrame, id_column: str, text: Column) -> DataFrame:
    """Return `term_count` per `id` and `term`. Terms are counted within each row, which avoids a shuffle."""
    return rows.select(F.col(id_column).alias("id"), F.inline(_count_terms(text)))


def term_counts_from_index(index: DataFrame) -> DataFrame:
    """Derive the `term_counts` of each video's full text from the inverted index."""
    return index.groupBy(F.col("videoid").alias("id"), "term").agg(
        F.sum("term_count").alias("term_count")
    )


def compute_idf(counts: DataFrame, total: int) -> DataFrame:
    """Compute each term's inverse document frequency over `total` documents, as `rarity`."""
    return counts.groupBy("term").agg(
        F.log((total + 1) / (F.count("*") + 1)).alias("rarity")
    )


def build_tfidf_vectors(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Materialize an L2-normalized sparse TF-IDF vector per document, so that dot products are cosine similarities."""
    positive_idf = force_reshuffle(idf.filter(F.col("rarity") > 0))
    weights = counts.join(positive_idf, "term").select(
        "id", F.col("term").alias("feature"), _tf_idf().alias("weight")
    )
    return materialize(
        rescale_vectors(build_sparse_vectors(weights), norm(F.col("vector.weight")))
    )


def search(
    counts: DataFrame, total_videos: int, queries: DataFrame, limit: int
) -> DataFrame:
    """Return the top videos for each `query_text`, ranked by the summed TF-IDF weights of the query's terms.

    Counts are filtered to the query terms before weighting.
    """
    terms = F.explode(F.array_distinct(search_terms(F.col("query_text")))).alias("term")
    query_terms = materialize(
        queries.select("query_text").distinct().select("query_text", terms)
    )
    postings = materialize(
        counts.filter(_term_pushdown_filter(query_terms)).join(
            query_terms, "term", "left_semi"
        )
    )
    matches = postings.join(
        force_reshuffle(query_terms.join(compute_idf(postings, total_videos), "term")),
        "term",
    )
    scored = matches.groupBy("query_text", F.col("id").alias("videoid")).agg(
        F.sum(_tf_idf()).alias("score")
    )
    top_hits = top_per_group(scored, ["query_text"], [score_desc(), "videoid"], limit)
    return top_hits.select("query_text", "position", "videoid", "score")


def suggestion_counts(videos: DataFrame) -> DataFrame:
    """Return the `video_count` of each `term` in names and tags, preserving accents for display."""
    terms = F.array_distinct(tokenize_with_accents(F.concat_ws(" ", "name", "tags")))
    return (
        videos.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("video_count"))
    )


def _term_pushdown_filter(terms: DataFrame) -> Column:
    """Build a pushdown predicate covering all the terms, so that scans of a sorted index skip files and row groups.

    The number of ranges is bounded: each term gets its own range until there are more terms than ranges.
    """
    buckets = (
        terms.select("term")
        .distinct()
        .withColumn("part", F.ntile(_TERM_RANGES).over(Window.orderBy("term")))
    )
    ranges = buckets.groupBy("part").agg(F.min("term"), F.max("term")).collect()
    return reduce(
        operator.or_,
        [F.col("term").between(lower, upper) for _, lower, upper in ranges],
        F.lit(False),
    )


def _tf_idf() -> Column:
    return F.col("term_count") * F.col("rarity")


def _count_terms(text: Column) -> Column:
    return count_occurrences(search_terms(text_or_default(text)), "term", "term_count")


def _tag_text() -> Column:
    return F.array_join(normalize_tags(F.col("tags")), " ")
