"""Content moderation jobs: status counts, the review queue and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.identifiers import name_uuid
from clipyard.functions.times import DEFAULT_AS_OF, timestamp_literal, utc_day
from clipyard.operators import moderation
from clipyard.operators.masking import STANDARD_POLICY, Policy, apply_policy
from clipyard.operators.ranking import add_row_numbers
from clipyard.operators.skew import force_reshuffle
from clipyard.operators.upserts import fill_defaults, semi_join
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def fill_moderation_defaults(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Fill null flag IDs and review dates with defaults so that every row has a complete key.

    The default flag ID is derived from the content ID, so keys are stable across reruns.
    """
    history = read_table(spark, data_dir, "content_moderation").drop("flagged_reason")
    return fill_defaults(
        history,
        {
            "flagid": name_uuid(F.col("contentid")),
            "review_date": timestamp_literal(as_of),
        },
    )


def moderation_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged items by content type and latest status."""
    latest_states = moderation.get_latest_states(
        read_table(spark, data_dir, "content_moderation")
    )
    return latest_states.groupBy("content_type", "status").agg(
        F.count("*").alias("content_count"), F.max("review_date").alias("last_review")
    )


def moderation_queue(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """List open flags joined to the flagged video or comment, with the reason masked according to `policy`."""
    history = read_table(spark, data_dir, "content_moderation")
    join_keys = ["contentid", "content_type"]
    columns = ["contentid", "content_type", "content_text", "authorid"]
    videos = read_table(spark, data_dir, "videos").select(
        "videoid", F.lit("video"), "name", "userid"
    )
    comments = read_table(spark, data_dir, "video_comments").select(
        "commentid", F.lit("comment"), "comment", "userid"
    )
    # Few items are ever flagged, so filter to them before shuffling the text for deduplication.
    flagged_keys = force_reshuffle(
        history.filter(F.col("status") == moderation.PENDING)
        .select(join_keys)
        .distinct()
    )
    content = force_reshuffle(
        semi_join(videos.union(comments).toDF(*columns), flagged_keys)
    ).distinct()

    flags = apply_policy(
        moderation.get_open_flags(history), "content_moderation", policy
    )
    return flags.join(content, join_keys, "left").select(
        "contentid",
        "flagid",
        "content_type",
        "flagged_at",
        F.col("flagged_reason").alias("masked_reason"),
        "content_text",
        "authorid",
    )


def moderation_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Write `moderation_audit`: the full moderation history of each item, numbered from newest to oldest.

    Records who decided what and when, for use in appeals. Duplicate rows are dropped and reasons are masked.
    """
    history = read_table(spark, data_dir, "content_moderation").distinct()
    audit_columns = (
        "review_date",
        "status",
        "content_type",
        "flagid",
        "reviewer",
        "flagged_reason",
    )
    audit_trail = add_row_numbers(
        apply_policy(history, "content_moderation", policy),
        ["contentid"],
        [*map(F.desc, audit_columns)],
    )
    return Outputs(spark, output_dir).publish(
        "moderation_audit", audit_trail.select("contentid", "position", *audit_columns)
    )


def unmask_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `unmask_audit`: counts of unmask events and distinct rows accessed per actor, day, table and column.

    `unflagged_looks` counts accesses to the moderation record of an item that was not flagged at the time, which no
    review can justify. A flag with a null date is treated as preceding every access. Duplicate events are dropped.
    """
    flags_by_item = read_table(spark, data_dir, "content_moderation").groupBy(
        F.col("contentid").alias("row_key")
    )
    first_flag_times = flags_by_item.agg(
        F.min(F.coalesce("review_date", timestamp_literal("1970-01-01"))).alias(
            "flagged_at"
        )
    )
    events = (
        read_table(spark, data_dir, "unmask_events")
        .distinct()
        .withColumn("table_name", F.lower("table_name"))
    )
    is_unflagged = F.col("flagged_at").isNull() | (
        F.col("unmasked_at") < F.col("flagged_at")
    )
    access_counts = (
        events.join(force_reshuffle(first_flag_times), "row_key", "left")
        .groupBy(
            "actor",
            utc_day(F.col("unmasked_at")).alias("day"),
            "table_name",
            "column_name",
        )
        .agg(
            F.count("*").alias("looks"),
            F.count_distinct("row_key").alias("rows_seen"),
            F.count_if(
                (F.col("table_name") == "content_moderation") & is_unflagged
            ).alias("unflagged_looks"),
        )
    )
    return Outputs(spark, output_dir).publish("unmask_audit", access_counts)
