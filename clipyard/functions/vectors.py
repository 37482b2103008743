"""Validation, parsing and similarity functions for vectors stored as float arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.functions.collections import is_bracket_enclosed, strip_delimiters
from clipyard.functions.json_text import NUMBER_PATTERN
from clipyard.functions.reuse import bind_once

# Vector dimensions in the site's tables and in the source CSV files, respectively.
DIMENSION = 384
SOURCE_DIMENSION = 16

_ELEMENT_PATTERN = f"(?:{NUMBER_PATTERN}|NaN|-?Infinity)"
_VECTOR_PATTERN = rf"\A(?:\[ *+{_ELEMENT_PATTERN} *+(?:, *+{_ELEMENT_PATTERN} *+)*+\]| *+{_ELEMENT_PATTERN}(?: ++{_ELEMENT_PATTERN})*+ *+)\z"


def all_finite(vector: Column) -> Column:
    """Check that no element is null, NaN or infinite.

    Uses built-ins that support codegen; a higher-order function would be interpreted.
    `array_contains` returns null, not false, when there is no match and the array contains nulls.
    """
    no_nan_or_null = F.array_contains(
        vector, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    return (
        no_nan_or_null
        & (F.array_max(vector) < float("inf"))
        & (F.array_min(vector) > float("-inf"))
    )


def is_valid(vector: Column, dimension: int = DIMENSION) -> Column:
    """Check whether the vector has exactly `dimension` elements, all finite."""
    return (F.array_size(vector) == dimension) & all_finite(vector)


def is_valid_nonzero_vector(vector: Column, dimension: int = DIMENSION) -> Column:
    """Check whether the vector is valid and nonzero, so that cosine similarity is defined for it."""
    return is_valid(vector, dimension) & (
        (F.array_max(vector) != 0) | (F.array_min(vector) != 0)
    )


def classify_vector(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return the first matching status: 'missing', 'empty', 'wrong_dimension', 'not_finite' or 'valid'."""
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) == 0, "empty")
        .when(F.size(vector) != dimension, "wrong_dimension")
        .when(~all_finite(vector), "not_finite")
        .otherwise("valid")
    )


def parse_vector(text: Column) -> Column:
    """Parse `[1, 2.5e3]` or `1 2.5e3` into a float array of any length, finite or not; null if malformed."""
    tokens = F.regexp_extract_all(
        F.when(is_bracket_enclosed(text), strip_delimiters(text)).otherwise(text),
        F.lit("[^ ,]+"),
        0,
    )
    is_well_formed = text.rlike(_VECTOR_PATTERN) | text.rlike(r"\A(?: *+|\[ *+\])\z")
    return F.when(is_well_formed, tokens.try_cast("array<float>"))


def parse_json_vector(text: Column, dimension: int) -> Column:
    """Parse a JSON array of exactly `dimension` numbers that are finite as floats; null for any other input."""
    normalized = F.trim(F.translate(text, "\t\r\n", "   "))
    parsed = bind_once(
        normalized,
        lambda array_text: F.when(
            is_bracket_enclosed(array_text), parse_vector(array_text)
        ),
    )
    return bind_once(parsed, lambda vector: F.when(is_valid(vector, dimension), vector))


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors in double precision."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity, from -1 to 1; null if either vector is all zeros."""
    return F.try_divide(dot_product(left, right), norm(left) * norm(right))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two vectors in double precision."""
    return norm(F.zip_with(left, right, lambda a, b: a.cast("double") - b))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
