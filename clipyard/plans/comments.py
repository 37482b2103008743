"""Jobs that list, score and delete comments. All of them deduplicate comments that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators.comments import (
    HOSTILE_THRESHOLD,
    distinct_comments,
    given_score,
    newest_comment_first,
    aggregate_sentiment,
    with_comment_time,
)
from clipyard.operators.ranking import add_row_numbers, top_per_group
from clipyard.operators.sentiment import SentimentModel
from clipyard.operators.upserts import mark_range_deletes, anti_join
from clipyard.sources.folders import materialize
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

# The first hex digit of a comment id is effectively random, so these hold out 3/16 of the scored comments.
_HOLDOUT_DIGITS = ("0", "1", "2")


def newest_comments_per_video(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each video's newest comments with their authors' names, as shown on the video page."""
    comments = distinct_comments(
        read_table(spark, data_dir, "video_comments"), "videoid", "comment", "userid"
    )
    latest_comments = top_per_group(
        with_comment_time(comments), ["videoid"], newest_comment_first(), limit
    )
    return latest_comments.join(
        read_table(spark, data_dir, "user_profiles"), "userid", "left"
    ).select(
        "videoid",
        "position",
        "commentid",
        "commented_at",
        "comment",
        "userid",
        "firstname",
        "lastname",
    )


def user_comments_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `user_comments` with each user's comments, ranked newest first, for their profile page."""
    with_author = read_table(spark, data_dir, "video_comments").filter(
        F.col("userid").isNotNull()
    )
    comments = with_comment_time(distinct_comments(with_author))
    ranked = add_row_numbers(
        comments, ["userid"], newest_comment_first(), sized_like=with_author
    )
    columns = (
        "userid",
        "position",
        "commentid",
        "commented_at",
        "videoid",
        "comment",
        "sentiment_score",
    )
    return Outputs(spark, output_dir).publish("user_comments", ranked.select(*columns))


def comment_sentiment_summary(
    spark: SparkSession, data_dir: str, hostile_below: float = HOSTILE_THRESHOLD
) -> DataFrame:
    """Report the mean sentiment and the share of hostile comments per video and per author."""
    return aggregate_sentiment(
        read_table(spark, data_dir, "video_comments"), hostile_below
    )


def negative_comments(
    spark: SparkSession, data_dir: str, hostile_below: float = HOSTILE_THRESHOLD
) -> DataFrame:
    """Return unflagged hostile comments with their video's name and uploader, for moderator review."""
    comments = read_table(spark, data_dir, "video_comments")
    score = F.col("sentiment_score")
    hostile = distinct_comments(comments.filter((score >= 0) & (score < hostile_below)))
    flagged = (
        read_table(spark, data_dir, "content_moderation")
        .selectExpr("contentid AS commentid")
        .distinct()
    )
    videos = read_table(spark, data_dir, "videos").selectExpr(
        "videoid", "name AS video_name", "userid AS uploaderid"
    )
    unflagged = anti_join(hostile, flagged).join(videos, "videoid", "left")
    return unflagged.select(*hostile.columns, "video_name", "uploaderid")


def delete_comment_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `comments`, dropping those posted at or before their video's deletion; later ones belong to a re-upload."""
    comments = with_comment_time(read_table(spark, data_dir, "video_comments"))
    video_deletes = read_table(spark, data_dir, "video_changes").filter(
        F.col("change_type") == "delete"
    )
    marked = mark_range_deletes(
        comments, video_deletes, "videoid", "commented_at", "write_time"
    )
    remaining = distinct_comments(marked.filter(~F.col("deleted")).drop("deleted"))
    deleted_count = marked.filter("deleted").agg(
        F.count_distinct("commentid").alias("deleted")
    )
    outputs = Outputs(spark, output_dir)
    published = outputs.publish("comments", remaining)
    outputs.report(
        "deletion_report",
        deleted_count.withColumn("kept", published.agg(F.count("*")).scalar()),
    )
    return published.select("commentid", "videoid", "userid", "commented_at")


def backfill_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on the scored comments, and write `comments` with the missing scores backfilled.

    Some scored comments are held out as a test set, and `sentiment_accuracy` compares the model's mean absolute error
    on them with a baseline that predicts the mean. Returns each comment's split, original score and prediction.
    """
    sample_role = (
        F.when(given_score().isNull(), "unscored")
        .when(F.col("commentid").substr(1, 1).isin(*_HOLDOUT_DIGITS), "test")
        .otherwise("train")
    )
    raw = read_table(spark, data_dir, "video_comments")
    comments = materialize(
        distinct_comments(raw).withColumns(
            {"sample_role": sample_role, "given_score": given_score()}
        )
    )
    train_df = comments.filter(F.col("sample_role") == "train").selectExpr(
        "comment", "given_score AS score"
    )
    model = SentimentModel.fit(train_df)
    predictions = materialize(model.predict(comments))

    label = F.col("given_score")
    metrics = predictions.filter(F.col("sample_role") == "test").agg(
        F.count("*").alias("test_comments"),
        F.avg(F.abs(label - F.col("predicted"))).alias("model_error"),
        F.avg(F.abs(label - model.mean)).alias("error_of_mean"),
    )
    backfilled = predictions.withColumn(
        "sentiment_score", F.coalesce(label, F.col("predicted").cast("float"))
    )
    output_df = backfilled.select(*raw.columns, label.isNull().alias("is_predicted"))
    Outputs(spark, output_dir).publish(
        "comments", output_df, reports={"sentiment_accuracy": metrics}
    )
    return predictions.select("commentid", "sample_role", "given_score", "predicted")
