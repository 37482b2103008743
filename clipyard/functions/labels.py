"""Keyword rules for tagging videos and for categorizing videos and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.functions.collections import sorted_distinct
from clipyard.functions.reuse import bind_once
from clipyard.functions.text import tokenize_with_accents, contains_term

# Keywords used to tag collected videos.
TAG_KEYWORDS = (
    "nosql",
    "database",
    "cql",
    "distributed",
    "scalable",
    "nosql database",
    "tutorial",
    "demo",
    "introduction",
    "getting started",
    "workshop",
    "conference",
    "talk",
    "vector",
    "search",
    "data modeling",
    "query",
    "performance",
    "architecture",
)
FALLBACK_TAG = "database"

# Title keywords by video category. The first matching category takes precedence.
VIDEO_CATEGORIES = {
    "Tutorial": ("tutorial", "how to", "guide", "learn"),
    "Demo": ("demo", "example", "walkthrough"),
    "Conference": ("conference", "talk", "keynote", "presentation"),
}
FALLBACK_VIDEO_CATEGORY = "Education"

# Tags by tag category.
TAG_CATEGORIES = {
    "Technology": ("nosql", "database"),
    "Tutorial": ("tutorial", "demo", "introduction", "getting_started"),
    "Event": ("conference", "talk", "workshop"),
}
FALLBACK_TAG_CATEGORY = "General"


def keyword_tags(
    text: Column, keywords: Sequence[str] = TAG_KEYWORDS, whole_words: bool = False
) -> Column:
    """Return the lowercase keywords found in the text as sorted snake_case tags, or the fallback tag if none match.

    Keywords match as substrings ('talk' in 'stalker') unless `whole_words` is set.
    """
    padding = " " if whole_words else ""
    search_text = (
        F.concat_ws(" ", F.lit(""), tokenize_with_accents(text), F.lit(""))
        if whole_words
        else F.lower(text)
    )
    candidates = F.lit([padding + keyword + padding for keyword in keywords]).cast(
        "array<string>"
    )
    matches = bind_once(
        search_text,
        lambda lowered: F.filter(candidates, lambda keyword: lowered.contains(keyword)),
    )
    tags = sorted_distinct(
        F.transform(matches, lambda keyword: F.translate(F.trim(keyword), " ", "_"))
    )
    return bind_once(
        tags,
        lambda arr: F.when(F.size(arr) > 0, arr).otherwise(
            F.array(F.lit(FALLBACK_TAG))
        ),
    )


def video_category(title: Column) -> Column:
    """Categorize a video by the keywords in its title, or return the fallback category."""
    matches = [
        F.when(contains_term(keyword, title), category)
        for category, keywords in VIDEO_CATEGORIES.items()
        for keyword in keywords
    ]
    return F.coalesce(*matches, F.lit(FALLBACK_VIDEO_CATEGORY))


def tag_category(tag: Column) -> Column:
    """Look up a tag's category by exact match, or return the fallback category."""
    matches = [
        F.when(tag.isin(*tags), category) for category, tags in TAG_CATEGORIES.items()
    ]
    return F.coalesce(*matches, F.lit(FALLBACK_TAG_CATEGORY))
