"""Derive current ratings, per-video totals and per-user preferences from submitted ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.collections import array_or_empty, normalize_tags
from clipyard.functions.numbers import rounded_ratio
from clipyard.functions.reuse import bind_once
from clipyard.functions.scores import average_rating, raw_average_rating
from clipyard.operators.skew import is_hot_key

STAR_RANGE = range(1, 6)
MIN_LIKED_RATING = 4

_RATING_BITS = 3
_NULL_DATE_SENTINEL = -(2**59)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows whose rating is within `STAR_RANGE`."""
    return ratings.filter(F.col("rating").between(STAR_RANGE[0], STAR_RANGE[-1]))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and video. Null dates sort oldest, and ties go to the higher rating."""
    latest_df = (
        filter_valid_ratings(ratings)
        .groupBy("userid", "videoid")
        .agg(F.max(_pack_rating()).alias("stamped"))
    )
    return latest_df.select("userid", "videoid", *_unpack_rating(F.col("stamped")))


def track_rating_revisions(ratings_stream: DataFrame) -> DataFrame:
    """Emit the current rating and `previous_rating` of each updated user-video pair in a stream, in update mode.

    A streaming aggregate can't return its value from before a batch, so the state stores each pair's submissions
    with their batch timestamp, which stays the same when a batch is replayed.
    """
    timestamped_df = filter_valid_ratings(ratings_stream).withColumn(
        "batch_time", F.current_timestamp()
    )
    entry = F.struct(_pack_rating().alias("stamped"), "batch_time")
    history_df = timestamped_df.groupBy("userid", "videoid").agg(
        F.collect_set(entry).alias("history")
    )
    prior_submissions = F.filter(
        "history", lambda submission: submission["batch_time"] != F.current_timestamp()
    )
    previous_rating = _extract_stars(F.array_max(prior_submissions["stamped"])).alias(
        "previous_rating"
    )
    return history_df.select(
        "userid",
        "videoid",
        *_unpack_rating(F.array_max("history.stamped")),
        previous_rating,
    )


def aggregate_rating_counters(current_df: DataFrame) -> DataFrame:
    """Compute `rating_counter` and `rating_total` for each rated video."""
    return current_df.groupBy("videoid").agg(*_counter_aggregates())


def compute_counter_deltas(revisions: DataFrame) -> DataFrame:
    """Compute the change to each video's counters for a batch from `track_rating_revisions`."""
    return revisions.groupBy("videoid").agg(
        F.count_if(F.col("previous_rating").isNull()).alias("rating_counter"),
        F.sum(F.col("rating") - F.zeroifnull("previous_rating")).alias("rating_total"),
    )


def rating_totals(current_df: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute counters, star distribution and averages for every video that is in `videos` or has a rating."""
    combined_df = current_df.unionByName(
        videos.select("videoid"), allowMissingColumns=True
    )
    star_counts = [
        F.count_if(F.col("rating") == value).alias(f"stars_{value}")
        for value in STAR_RANGE
    ]
    counter = F.col("rating_counter")
    total = F.col("rating_total")
    averages = {
        "avg_rating": average_rating(counter, total),
        "avg_rating_raw": raw_average_rating(counter, total),
    }
    return (
        combined_df.groupBy("videoid")
        .agg(*_counter_aggregates(), *star_counts)
        .withColumns(averages)
    )


def compute_reputation_weighted_ratings(
    current_df: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the mean of rating * reputation / 10 for each rated video, ignoring raters with no reputation."""
    weighted_rating = F.col("rating").cast("bigint") * F.col("reputation")
    mean = F.coalesce(
        rounded_ratio(F.sum(weighted_rating), F.count(weighted_rating) * 10, 1),
        F.lit(0.0),
    )
    return (
        current_df.join(users.select("userid", "reputation"), "userid", "left")
        .groupBy("videoid")
        .agg(
            F.count(weighted_rating).alias("counted_ratings"),
            mean.alias("weighted_rating"),
        )
    )


def preferences(
    users: DataFrame,
    current_df: DataFrame,
    videos: DataFrame,
    max_summary_tags: int = 10,
) -> DataFrame:
    """Compute each user's tag and category weights, with the top tags as `preference_text`.

    The score of a tag or category is the sum of the user's ratings of videos that have it. Its weight is that score
    divided by the user's highest score, to two decimals. Scores are summed before being collected, so a user's row
    holds each item once however many videos they rated. Ratings are shuffled by user before their items are
    exploded. Only hot users' ratings are pre-aggregated per item, so that no single task receives them all.
    """

    def build_item(is_tag: bool, name: Column) -> Column:
        return F.struct(F.lit(is_tag).alias("is_tag"), name.alias("name"))

    def collect_scores(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("name", "score")))
        )

    def compute_scores(raters_df: DataFrame, rated_videos_df: DataFrame) -> DataFrame:
        tags = F.transform("tags", lambda tag: build_item(True, tag))
        scores_df = (
            rated_videos_df.select(
                "userid",
                "rating",
                F.inline(F.array_append(tags, build_item(False, F.col("category")))),
            )
            .filter(F.col("name").isNotNull())
            .groupBy("userid", "is_tag", "name")
            .agg(F.sum("rating").alias("score"))
            .groupBy("userid")
            .agg(
                collect_scores(F.col("is_tag")).alias("tags"),
                collect_scores(~F.col("is_tag")).alias("categories"),
            )
        )
        return raters_df.select("userid").join(scores_df, "userid", "left")

    topics_df = videos.select(
        "videoid", normalize_tags(F.col("tags")).alias("tags"), "category"
    )
    is_hot = is_hot_key(current_df, "userid")
    regular_df = compute_scores(
        users.filter(~is_hot),
        current_df.filter(~is_hot).join(topics_df, "videoid").repartition("userid"),
    )
    all_scores_df = regular_df.union(
        compute_scores(
            users.filter(is_hot), current_df.filter(is_hot).join(topics_df, "videoid")
        )
    )
    weights_df = all_scores_df.select(
        "userid",
        _normalize_weights(array_or_empty(F.col("tags"))).alias("tag_preferences"),
        _normalize_weights(array_or_empty(F.col("categories"))).alias(
            "category_preferences"
        ),
    )
    return weights_df.withColumn(
        "preference_text", _join_top_names(F.col("tag_preferences"), max_summary_tags)
    )


def with_weight_maps(preferences_df: DataFrame) -> DataFrame:
    """Convert the two weight arrays from `preferences` to maps, matching the stored table's schema."""
    return preferences_df.withColumns(
        {
            name: F.map_from_entries(name)
            for name in ("tag_preferences", "category_preferences")
        }
    )


def weight_map_to_list(weights: Column) -> Column:
    """Convert a stored weight map to an array of `name` and `weight` structs, sorted by name."""
    return F.sort_array(F.map_entries(weights)).cast(
        "array<struct<name:string,weight:double>>"
    )


def _pack_rating() -> Column:
    """Pack the date and rating into one integer that sorts by date, then rating.

    The max of an integer uses a hash aggregate, whereas the max of a struct would sort the whole table twice.
    """
    return F.shiftleft(
        F.coalesce(F.unix_micros("rating_date"), F.lit(_NULL_DATE_SENTINEL)),
        _RATING_BITS,
    ) + F.col("rating")


def _unpack_rating(packed: Column) -> list[Column]:
    micros = F.shiftright(packed, _RATING_BITS)
    return [
        _extract_stars(packed).alias("rating"),
        F.when(micros != _NULL_DATE_SENTINEL, F.timestamp_micros(micros)).alias(
            "rating_date"
        ),
    ]


def _extract_stars(packed: Column) -> Column:
    return packed.bitwiseAND(2**_RATING_BITS - 1).cast("int")


def _counter_aggregates() -> list[Column]:
    return [
        F.count("rating").alias("rating_counter"),
        F.coalesce(F.sum("rating"), F.lit(0)).alias("rating_total"),
    ]


def _normalize_weights(scores: Column) -> Column:
    def divide_by_max(max_score: Column) -> Column:
        return F.transform(
            scores,
            lambda item: F.struct(
                item["name"].alias("name"),
                rounded_ratio(item["score"], max_score, 2).alias("weight"),
            ),
        )

    return bind_once(F.array_max(scores["score"]), divide_by_max)


def _join_top_names(weights: Column, limit: int) -> Column:
    sort_keys = F.transform(
        weights,
        lambda item: F.struct(
            (-item["weight"]).alias("rank"), item["name"].alias("name")
        ),
    )
    return F.array_join(F.slice(F.sort_array(sort_keys), 1, limit)["name"], " ")
