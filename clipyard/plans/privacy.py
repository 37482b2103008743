"""Jobs that publish personal data under a masking policy and look it up by account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators.comments import distinct_comments, with_comment_time
from clipyard.operators.loading import merge_lines_by_key
from clipyard.operators.masking import (
    STANDARD_POLICY,
    SUPPORT_POLICY,
    UNMASKED,
    apply_policy,
    get_mask,
)
from clipyard.operators.ratings import current_ratings
from clipyard.operators.skew import force_reshuffle
from clipyard.operators.upserts import union_all, semi_join
from clipyard.sources import layouts
from clipyard.sources.delivery import (
    accepted,
    validate_records,
    select_quarantined,
    split_lines,
)
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def masked_accounts(
    spark: SparkSession, data_dir: str, status: str = "active", unmasked: bool = False
) -> DataFrame:
    """List accounts with masked credentials: the email under the standard and support policies, and a password hash.

    With `unmasked`, the same columns hold the raw values.
    """
    standard_policy, support_policy = (
        (UNMASKED, UNMASKED) if unmasked else (STANDARD_POLICY, SUPPORT_POLICY)
    )
    users = read_table(spark, data_dir, "user_profiles").filter(
        F.col("account_status") == status
    )
    credentials = read_table(spark, data_dir, "user_credentials").drop("userid")
    return users.join(credentials, "email", "left").select(
        "userid",
        "firstname",
        "lastname",
        get_mask(standard_policy, "user_profiles", "email")(F.col("email")).alias(
            "email_masked"
        ),
        get_mask(support_policy, "user_profiles", "email")(F.col("email")).alias(
            "email_redacted"
        ),
        get_mask(standard_policy, "user_credentials", "password")(
            F.col("password")
        ).alias("password_hash"),
        "account_locked",
    )


def masked_payment_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payment methods from CSV into `payment_info` with the card numbers masked.

    Card numbers are masked on read, so raw values never reach shuffle files, output tables or the quarantine.
    """
    validated = validate_records(
        split_lines(read_table(spark, data_dir, "csv_lines")), layouts.PAYMENT_INFO
    )
    masked = merge_lines_by_key(
        apply_policy(accepted(validated), "payment_info"), layouts.PAYMENT_INFO
    )
    return Outputs(spark, output_dir).publish(
        "payment_info", masked, quarantine=select_quarantined(validated)
    )


def account_contributions(
    spark: SparkSession,
    data_dir: str,
    status: str = "suspended",
    emails: Sequence[str] | None = None,
) -> DataFrame:
    """Return all uploads, comments and current ratings of the accounts matching `status`, or `emails` if given.

    Used by moderators to review content from suspended accounts, and by support for data subject access requests.
    """
    account_filter = (
        F.col("account_status") == status
        if emails is None
        else F.col("email").isin(list(emails))
    )
    accounts = (
        read_table(spark, data_dir, "user_profiles")
        .filter(account_filter)
        .select("userid")
    )

    def read_account_rows(table: str) -> DataFrame:
        return force_reshuffle(semi_join(read_table(spark, data_dir, table), accounts))

    comments = with_comment_time(distinct_comments(read_account_rows("video_comments")))
    return union_all(
        [
            read_account_rows("videos").selectExpr(
                "userid",
                "'upload' AS kind",
                "videoid",
                "added_date AS made_at",
                "name AS content",
            ),
            comments.selectExpr(
                "userid",
                "'comment' AS kind",
                "videoid",
                "commented_at AS made_at",
                "comment AS content",
                "commentid",
            ),
            current_ratings(read_account_rows("user_ratings")).selectExpr(
                "userid",
                "'rating' AS kind",
                "videoid",
                "rating_date AS made_at",
                "rating",
            ),
        ]
    )
