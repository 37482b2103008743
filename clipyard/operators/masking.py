"""Masking policies that map table columns to mask functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.masks import (
    Mask,
    constant_mask,
    digest,
    partial_mask,
    redact_domain,
)

Policy = Mapping[str, Mapping[str, Mask]]

STANDARD_POLICY: Policy = {
    "user_profiles": {"email": partial_mask(1, 1)},
    "user_credentials": {"email": partial_mask(1, 1), "password": digest},
    "payment_info": {"card_number": constant_mask("**** **** **** 1234")},
    "content_moderation": {"flagged_reason": partial_mask(0, 0)},
}

# For support staff, who need to recognise an account by its email address but must not be able to contact it.
SUPPORT_POLICY: Policy = {**STANDARD_POLICY, "user_profiles": {"email": redact_domain}}

# For readers with full access.
UNMASKED: Policy = {}


def get_mask(policy: Policy, table: str, column: str) -> Mask:
    """Return the policy's mask for a column, or the identity function if it has none."""
    return policy.get(table, {}).get(column, lambda value: value)


def apply_policy(
    df: DataFrame, table: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Mask the columns of `df` that the policy lists for the table. Apply filters and joins before masking."""
    masks = policy.get(table, {})
    return df.withColumns(
        {name: mask(F.col(name)) for name, mask in masks.items() if name in df.columns}
    )


def mask_copied_columns(
    df: DataFrame, table: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Mask a table that may contain copies of other tables' columns.

    Every column that the policy masks in any table is masked. This table's own masks take precedence.
    """
    all_masks = {
        name: mask for masks in policy.values() for name, mask in masks.items()
    }
    return apply_policy(df, table, {table: {**all_masks, **policy.get(table, {})}})
