"""Infer column types for CSV files that have no schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.collections import (
    is_brace_enclosed,
    is_bracket_enclosed,
    parse_set,
    parse_weights,
)
from clipyard.functions.identifiers import is_uuid, parse_uuid
from clipyard.functions.numbers import INTEGER_PATTERN, parse_integer
from clipyard.functions.reuse import bind_once
from clipyard.functions.times import parse_time
from clipyard.sources.delivery import cell

ABSENT = "absent"

_PARSERS = {
    "uuid": parse_uuid,
    "timestamp": parse_time,
    "integer": parse_integer,
    "array": lambda text: F.from_json(text, "array<string>"),
    "float": lambda text: text.try_cast("double"),
    "map": parse_weights,
    "set": parse_set,
    "boolean": lambda text: text.try_cast("boolean"),
    "text": lambda text: text,
}


def value_type(text: Column) -> Column:
    """Return the first type that matches the entire cell."""
    return (
        F.when(text == "", ABSENT)
        .when(is_uuid(text), "uuid")
        .when(parse_time(text).isNotNull(), "timestamp")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(is_bracket_enclosed(text), "array")
        .when(text.rlike(r"\A-?[0-9]+\.[0-9]+\z"), "float")
        .when(is_brace_enclosed(text) & text.contains('":'), "map")
        .when(is_brace_enclosed(text), "set")
        .when(text.rlike(r"\A(?i:true|false)\z"), "boolean")
        .otherwise("text")
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute `cell_count` per file, column and `value_type`. `prevailing` marks a column's most frequent type."""
    counts_df = (
        records.select(
            "file_name",
            F.inline(F.arrays_zip("header", "cells")).alias("column_name", "text"),
        )
        .groupBy(
            "file_name", "column_name", value_type(F.col("text")).alias("value_type")
        )
        .agg(F.count("*").alias("cell_count"))
    )
    is_absent = F.col("value_type") == ABSENT
    frequency_window = Window.partitionBy("file_name", "column_name").orderBy(
        is_absent, F.desc("cell_count"), "value_type"
    )
    return counts_df.withColumn(
        "prevailing", ~is_absent & (F.row_number().over(frequency_window) == 1)
    )


def with_inferred_types(records: DataFrame, file_name: str) -> DataFrame:
    """Return the well-formed lines of one file, parsing each non-empty column as its most frequent type."""
    file_df = records.filter(
        (F.col("file_name") == file_name) & F.col("cells").isNotNull()
    )
    types = (
        profile_columns(file_df)
        .filter("prevailing")
        .select("column_name", "value_type")
        .collect()
    )
    return file_df.select(
        "line_id",
        *[
            bind_once(cell(name), _PARSERS[type_name]).alias(name)
            for name, type_name in sorted(types)
        ],
    )
