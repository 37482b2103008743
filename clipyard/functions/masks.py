"""Masking functions for PII. All masks preserve nulls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Mask = Callable[[Column], Column]


def partial_mask(leading: int, trailing: int, mask_char: str = "*") -> Mask:
    """Build a mask that hides all but the leading and trailing code points. Strings too short to mask are unchanged."""

    def mask(text: Column) -> Column:
        mask_len = F.length(text) - leading - trailing
        return F.when(
            mask_len > 0,
            F.overlay(text, F.repeat(F.lit(mask_char), mask_len), leading + 1),
        ).otherwise(text)

    return mask


def constant_mask(replacement: str) -> Mask:
    """Build a mask that replaces every non-null value with a constant."""
    return lambda text: F.when(text.isNotNull(), F.lit(replacement))


def digest(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 bytes as lowercase hex, so masked values can still be joined."""
    return F.sha2(text, 256)


def redact_domain(email: Column) -> Column:
    """Redact everything after the first '@'. Strings with no '@' or an empty local part are unchanged."""
    redacted = F.concat(F.substring_index(email, "@", 1), F.lit("@redacted.com"))
    return F.when(F.instr(email, "@") > 1, redacted).otherwise(email)
