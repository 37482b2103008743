"""Text column functions that use ASCII-only rules for case folding and word splitting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Pure ASCII text uses `lower`, which is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " "))


def count_words(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x09-\x0D ]+")), F.lit(0)).cast(
        "bigint"
    )
