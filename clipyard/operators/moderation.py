"""Derive the current state of moderation flags from their history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.ranking import first_per_key

PENDING = "pending"
RESOLVED_STATUSES = ("approved", "rejected")


def get_latest_states(history: DataFrame) -> DataFrame:
    """Return the latest row for each flagged item across all its flags. A null type or status becomes 'unknown'."""
    filled_df = history.fillna("unknown", ["content_type", "status"])
    return first_per_key(
        filled_df,
        ["contentid"],
        [F.desc("review_date"), F.desc("status"), F.desc("content_type")],
    )


def get_open_flags(history: DataFrame) -> DataFrame:
    """Return pending flags that were never resolved, with `flagged_at` and the longest `flagged_reason`."""
    status = F.col("status")
    longest_reason = F.max_by(
        "flagged_reason", F.struct(F.length("flagged_reason"), "flagged_reason")
    )
    flags = history.groupBy("contentid", "flagid", "content_type").agg(
        F.min("review_date").alias("flagged_at"),
        longest_reason.alias("flagged_reason"),
        (
            (F.count_if(status == PENDING) > 0)
            & (F.count_if(status.isin(*RESOLVED_STATUSES)) == 0)
        ).alias("is_open"),
    )
    return flags.filter("is_open").drop("is_open")
