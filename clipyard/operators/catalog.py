"""Video catalog filtering, change log processing and TTL expiration."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clipyard.functions.json_text import (
    is_json_object,
    cast_variant_field,
    parse_variant_fields,
)
from clipyard.functions.reuse import project_once
from clipyard.functions.times import (
    DAY,
    add_seconds,
    timestamp_literal,
    seconds_between,
    utc_day,
)
from clipyard.operators.upserts import upsert_columns, written
from clipyard.operators.vectors.search import select_searchable_vectors

# Video TTL in seconds for each policy; None means no expiration.
TTL_POLICIES = {"premium": 365 * DAY, "test": 7 * DAY, "none": None}
DEFAULT_TTL = 180 * DAY

FRONT_PAGE_SIZE = 100

ROW_CHANGE_TYPES = ("insert", "update", "delete")
TAG_CHANGE_TYPES = ("add_tags", "remove_tags")
EDITABLE_COLUMNS = ("name", "description", "category", "content_rating")


def newest_first() -> list[Column]:
    """Return the standard sort order for videos: newest first, null dates last."""
    return [F.desc("added_date"), F.asc("videoid")]


def filter_dated_videos(videos: DataFrame) -> DataFrame:
    """Keep videos with a non-null `added_date` and add its UTC `day`."""
    return videos.filter(F.col("added_date").isNotNull()).withColumn(
        "day", utc_day(F.col("added_date"))
    )


def get_video_vectors(
    videos: DataFrame, dimension: int, *extra_columns: str
) -> DataFrame:
    """Return the `id`, content `vector` and any `extra_columns` of the videos eligible for vector search."""
    return select_searchable_vectors(
        videos, "videoid", "content_features", dimension, *extra_columns
    )


def build_video_filter(
    tags: Sequence[str] = (),
    added_from: str | datetime | None = None,
    added_through: str | datetime | None = None,
    added_before: str | datetime | None = None,
    **equal: object,
) -> Column:
    """Build a predicate for videos that have all the tags, fall in the date range and match the given column values."""
    conditions = [F.array_contains("tags", tag) for tag in tags]
    conditions += [F.col(name) == value for name, value in equal.items()]
    if added_from is not None:
        conditions.append(F.col("added_date") >= timestamp_literal(added_from))
    if added_through is not None:
        conditions.append(F.col("added_date") <= timestamp_literal(added_through))
    if added_before is not None:
        conditions.append(F.col("added_date") < timestamp_literal(added_before))
    predicate = F.lit(True)
    for condition in conditions:
        predicate = predicate & condition
    return predicate


def apply_filters(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Return each row once per matching `filter_name`, using a single scan that skips rows matching no filter."""
    candidates = df.filter(reduce(operator.or_, filters.values(), F.lit(False)))
    matched_filters = F.array(
        *[F.when(condition, name) for name, condition in filters.items()]
    )
    return candidates.select(
        F.explode(matched_filters).alias("filter_name"), "*"
    ).filter(F.col("filter_name").isNotNull())


def policy_expiry(start: Column, policy: Column) -> Column:
    """Return the expiration time of a row written at `start` under the named policy, or null if it never expires."""
    ttl_seconds = F.lit(DEFAULT_TTL)
    for name, ttl in TTL_POLICIES.items():
        ttl_seconds = F.when(policy == name, F.lit(ttl)).otherwise(ttl_seconds)
    return add_seconds(start, ttl_seconds)


def ttl_expiry(start: Column, ttl_seconds: Column) -> Column:
    """Return the expiration time of a row written at `start`, or null unless its TTL is positive."""
    return F.when(ttl_seconds > 0, add_seconds(start, ttl_seconds))


def is_unexpired(as_of: str | datetime) -> Column:
    """Check whether a row's `expires_at` is null or later than `as_of`."""
    return F.col("expires_at").isNull() | (
        F.col("expires_at") > timestamp_literal(as_of)
    )


def filter_unexpired(
    df: DataFrame, as_of: str | datetime, expiring_soon_seconds: int
) -> DataFrame:
    """Keep unexpired rows and add `seconds_left` and `expiring_soon`."""
    seconds_left = seconds_between(timestamp_literal(as_of), F.col("expires_at"))
    expiring_soon = F.coalesce(seconds_left < expiring_soon_seconds, F.lit(False))
    return df.filter(is_unexpired(as_of)).withColumns(
        {"seconds_left": seconds_left, "expiring_soon": expiring_soon}
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a rejection `reason` to the change log; it is null for valid changes."""
    change_type = F.col("change_type")
    reason = F.when(
        ~change_type.isin(*ROW_CHANGE_TYPES, *TAG_CHANGE_TYPES), "unknown_type"
    ).when(
        change_type.isin("insert", "update") & ~is_json_object(F.col("payload")),
        "bad_payload",
    )
    return changes.withColumn("reason", reason)


def apply_changes(videos: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log and return the editable columns and `last_write` of the resulting videos.

    Inserts and deletes write every column, using null for missing values; an update writes only the keys
    in its payload. This reduces the whole log to a single upsert, with no need to replay it in order.
    """
    change_type = F.col("change_type")
    is_upsert = change_type != "delete"
    schema = StructType([StructField(name, StringType()) for name in EDITABLE_COLUMNS])
    valid_changes = validate_changes(
        changes.filter(change_type.isin(*ROW_CHANGE_TYPES))
    ).filter(F.col("reason").isNull())
    parsed = valid_changes.select(
        "*",
        project_once(
            fields=F.when(is_upsert, parse_variant_fields(F.col("payload"), schema))
        ),
    )

    def build_column_write(name: str) -> Column:
        field = F.col("fields")[name]
        value = cast_variant_field(field, StringType())
        return written(
            value,
            (change_type != "update") | value.isNotNull() | F.is_variant_null(field),
        ).alias(name)

    last_write = written(F.when(is_upsert, F.col("write_time"))).alias("last_write")
    writes = parsed.select(
        "videoid",
        "write_time",
        "change_id",
        *map(build_column_write, EDITABLE_COLUMNS),
        last_write,
    )
    merged = upsert_columns(
        videos.select("videoid", *EDITABLE_COLUMNS),
        writes,
        ["videoid"],
        ["write_time", "change_id"],
    )
    return merged.filter(
        (F.col("outcome") == "kept") | F.col("last_write").isNotNull()
    ).drop("outcome")
