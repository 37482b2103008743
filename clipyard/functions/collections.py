"""Parsing and aggregation helpers for tag sets and weight maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.functions.json_text import (
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    STRING_PATTERN,
    build_list_pattern,
)
from clipyard.functions.reuse import bind_once

_SET_PATTERN = "|".join(
    [
        build_list_pattern(r"\[", STRING_PATTERN, r"\]"),
        build_list_pattern(r"\{", STRING_PATTERN, r"\}"),
    ]
)
_WEIGHTS_PATTERN = build_list_pattern(
    r"\{",
    f"{STRING_PATTERN}{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{NUMBER_PATTERN}",
    r"\}",
)


def array_or_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def sorted_distinct(items: Column) -> Column:
    """Return the distinct non-null elements, sorted. A null array stays null."""
    return F.sort_array(F.array_distinct(F.array_compact(items)))


def normalize_tags(tags: Column) -> Column:
    """Deduplicate tags by exact match and drop null and empty ones. Never returns null."""
    return F.array_except(
        array_or_empty(tags), F.array(F.lit(""), F.lit(None).cast("string"))
    )


def intersect_ordered(items: Column, candidates: Sequence[str]) -> Column:
    """Return the distinct `candidates` present in the array, preserving the order of `candidates`."""
    return F.array_intersect(
        F.lit(list(candidates)).cast("array<string>"), array_or_empty(items)
    )


def count_occurrences(items: Column, item_field: str, count_field: str) -> Column:
    """Return an (item, count) struct per distinct element, sorted by item. The array must not contain nulls."""

    def run_length_encode(sorted_items: Column) -> Column:
        def encode_run(ends: Column, run_index: Column) -> Column:
            run_length = ends[run_index] - F.coalesce(
                F.get(ends, run_index - 1), F.lit(-1)
            )
            return F.struct(
                sorted_items[ends[run_index]].alias(item_field),
                run_length.alias(count_field),
            )

        run_ends = F.transform(
            sorted_items,
            lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
        )
        return bind_once(
            F.array_compact(run_ends),
            lambda ends: F.transform(ends, lambda _, i: encode_run(ends, i)),
        )

    return bind_once(F.sort_array(items), run_length_encode)


def is_brace_enclosed(text: Column) -> Column:
    """Check whether the string starts with '{' and ends with '}'."""
    return text.startswith("{") & text.endswith("}")


def is_bracket_enclosed(text: Column) -> Column:
    """Check whether the string starts with '[' and ends with ']'."""
    return text.startswith("[") & text.endswith("]")


def strip_delimiters(text: Column) -> Column:
    """Remove the first and last character of the string."""
    return text.substr(F.lit(2), F.length(text) - 2)


def braces_to_brackets(text: Column) -> Column:
    """Rewrite a set literal `{...}` as `[...]` without validating its contents. Other strings are unchanged."""
    return F.when(
        is_brace_enclosed(text),
        F.concat(F.lit("["), strip_delimiters(text), F.lit("]")),
    ).otherwise(text)


def parse_set(text: Column) -> Column:
    """Parse a JSON string array, or its brace-delimited form, into a sorted distinct array; null if malformed."""
    items = F.from_json(
        braces_to_brackets(F.btrim(text, F.lit(" \t\r\n"))), "array<string>"
    )
    return F.when(text.rlike(_SET_PATTERN), sorted_distinct(items))


def parse_weights(text: Column) -> Column:
    """Parse a JSON object of numbers into a map, keeping the last value of a duplicate key; null if malformed."""
    entries = F.map_entries(F.from_json(text, "map<string,double>"))
    return F.when(
        text.rlike(_WEIGHTS_PATTERN),
        bind_once(F.reverse(entries), _map_from_first_entries),
    )


def weight_statistics(weights: Column) -> dict[str, Column]:
    """Return the sorted keys, size, min, max, sum and mean of a numeric map. All are null for a null map."""
    values = F.map_values(weights)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return {
        "entry_keys": F.sort_array(F.map_keys(weights)),
        "entry_count": F.array_size(values),
        "min_weight": F.array_min(values),
        "max_weight": F.array_max(values),
        "sum_weight": total,
        "avg_weight": F.try_divide(total, F.array_size(values)),
    }


def _map_from_first_entries(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries, lambda entry, index: F.array_position(keys, entry["key"]) == index + 1
    )
    return F.map_from_entries(
        F.when(F.array_distinct(keys) == keys, entries).otherwise(deduplicated)
    )
