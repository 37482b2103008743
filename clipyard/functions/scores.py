"""Rating and popularity scores computed from a video's counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.functions.numbers import rounded_ratio


def average_rating(counter: Column, total: Column) -> Column:
    """Return the user-facing average rating, rounded half up to one decimal; 0.0 if there are no ratings."""
    return F.coalesce(rounded_ratio(total, counter, 1), F.lit(0.0))


def raw_average_rating(counter: Column, total: Column) -> Column:
    """Return the unrounded average rating; null if there are no ratings."""
    return F.when(counter > 0, F.try_divide(total, counter))


def popularity(views: Column, counter: Column, total: Column) -> Column:
    """Return the average rating times log10(views); 0 if there are no views or no ratings."""
    return F.when(
        (views > 0) & (counter > 0), F.log10(views) * F.try_divide(total, counter)
    ).otherwise(0.0)


def quantize_score(score_col: str) -> Column:
    """Scale a score by 1e6 and round it for ranking, so floating-point noise doesn't break ties."""
    return F.rint(F.col(score_col) * 1e6)


def score_desc(score_col: str = "score") -> Column:
    """Return a descending sort expression for a score quantized to six decimals."""
    return quantize_score(score_col).desc()
