"""Comment deduplication, ordering and sentiment aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.identifiers import timeuuid_time

# Sentiment scores range from 0 (hostile) to 1 (friendly); comments below this threshold need moderator review.
HOSTILE_THRESHOLD = 0.25


def distinct_comments(comments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate comments, keeping the given columns (default: all). Rows that share a `commentid` are exact duplicates."""
    return (comments.select("commentid", *columns) if columns else comments).distinct()


def with_comment_time(comments: DataFrame) -> DataFrame:
    """Add `commented_at`, the timestamp encoded in the comment's TimeUUID."""
    return comments.withColumn("commented_at", timeuuid_time(F.col("commentid")))


def newest_comment_first() -> list[Column]:
    """Return the standard sort order for comments: newest first, null timestamps last."""
    return [F.desc("commented_at"), F.asc("commentid")]


def given_score() -> Column:
    """Return the comment's sentiment score if it is in [0, 1], otherwise null."""
    return F.when(F.col("sentiment_score").between(0, 1), F.col("sentiment_score"))


def aggregate_sentiment(
    comments: DataFrame, hostile_threshold: float = HOSTILE_THRESHOLD
) -> DataFrame:
    """Compute comment counts, mean score and share of hostile comments per video and per author in a single pass."""
    subjects = F.create_map(F.lit("video"), "videoid", F.lit("user"), "userid")
    return (
        distinct_comments(comments, "videoid", "userid", "sentiment_score")
        .select(
            F.explode(subjects).alias("subject_kind", "subject_id"),
            given_score().alias("score"),
        )
        .filter(F.col("subject_id").isNotNull())
        .groupBy("subject_kind", "subject_id")
        .agg(
            F.count("*").alias("comment_count"),
            F.count("score").alias("scored_count"),
            F.avg("score").alias("avg_sentiment"),
            F.avg((F.col("score") < hostile_threshold).cast("int")).alias(
                "toxic_share"
            ),
        )
    )
