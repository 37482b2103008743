"""Text cleaning and tokenization into words, search terms and edge n-grams."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null. Whitespace-only strings are unchanged."""
    return F.when(text != "", text)


def text_or_default(text: Column, default: str = "") -> Column:
    """Replace a null string with `default`."""
    return F.coalesce(text, F.lit(default))


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def single_line(text: Column) -> Column:
    """Sanitize text for a CSV field: replace double quotes, collapse spaces, tabs and line breaks, and trim."""
    return trim_white_space(
        F.regexp_replace(F.replace(text, F.lit('"'), F.lit("'")), r"[ \t\r\n]+", " ")
    )


def contains_term(term: str, *texts: Column) -> Column:
    """Check whether any of the columns contains the term as a literal substring, ignoring case."""
    lowered_term = F.lower(F.lit(term))
    has_match = F.lit(False)
    for text in texts:
        has_match = has_match | F.lower(text_or_default(text)).contains(lowered_term)
    return has_match


def split_words(text: Column) -> Column:
    """Split text into non-empty words on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}++"), 0)


def truncate_words(text: Column, limit: int, suffix: str) -> Column:
    """Truncate text to `limit` single-spaced words and append `suffix`. Text within the limit is unchanged."""
    words = split_words(text)
    truncated = F.concat(F.array_join(F.slice(words, 1, limit), " "), F.lit(suffix))
    return F.when(F.size(words) > limit, truncated).otherwise(text)


def tokenize_with_accents(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving accents."""
    return _extract_alphanumeric_tokens(F.lower(text))


def search_terms(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, stripping accents.

    Spark has no built-in Unicode decomposition, so that step runs in an Arrow UDF. ASCII strings aren't sent to it.
    """
    lowered = F.lower(text)
    decomposed = _normalize_nfd(F.when(F.octet_length(text) > F.length(text), lowered))
    return _extract_alphanumeric_tokens(
        F.coalesce(F.regexp_replace(decomposed, r"\p{M}", ""), lowered)
    )


def edge_ngrams(text: Column) -> Column:
    """Return every prefix of a non-empty string, from one code point to its full length."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda length: F.left(text, length)
    )


def _extract_alphanumeric_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++"), 0)


@F.arrow_udf(StringType())
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")
