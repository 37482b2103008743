"""Validate the lines of a delivery and load them into table rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.identifiers import is_uuid
from clipyard.functions.numbers import parse_integer
from clipyard.functions.reuse import bind_once
from clipyard.functions.times import parse_time
from clipyard.operators.ranking import first_per_key
from clipyard.operators.upserts import sum_counters, union_all
from clipyard.sources import layouts
from clipyard.sources.delivery import (
    MALFORMED,
    cell,
    cell_value,
    is_well_formed,
    raw_cell,
)
from clipyard.sources.layouts import TableLayout


def merge_lines_by_key(
    lines: DataFrame, layout: TableLayout, *extra_columns: str
) -> DataFrame:
    """Merge typed lines into one row per key: sum the increments for counter tables, otherwise keep the last line."""
    if layout.counters:
        return sum_counters(lines, layout.key, layout.counters)
    return first_per_key(lines, layout.key, [F.desc("line_id")]).select(
        *layout.columns, *extra_columns
    )


def sum_raw_counters(records: DataFrame, layout: TableLayout) -> DataFrame:
    """Sum a counter file per video without loading it. An unparseable cell is skipped without rejecting its line."""
    lines = records.filter((F.col("file_name") == layout.name) & is_well_formed())
    counters = [parse_integer(raw_cell(name)).alias(name) for name in layout.counters]
    return sum_counters(
        lines.select(F.lower(cell("videoid")).alias("videoid"), *counters),
        ["videoid"],
        layout.counters,
    )


def count_load_results(
    validated_df: DataFrame, expected_tables_df: DataFrame, max_errors: int
) -> DataFrame:
    """Count `loaded` and `failed` lines for each expected `table_name` and `load_level`, and flag `over_limit`."""
    lines = validated_df.select(
        F.col("file_name").alias("table_name"), F.col("reason").isNull().alias("good")
    )
    counts = [
        F.count_if("good").alias("loaded"),
        F.count_if(~F.col("good")).alias("failed"),
    ]
    return (
        union_all([expected_tables_df, lines])
        .groupBy("table_name")
        .agg(F.max("load_level").alias("load_level"), *counts)
        .withColumn("over_limit", F.col("failed") > max_errors)
    )


def infer_vector_dimensions(records: DataFrame) -> dict[str, int]:
    """Infer the source installation's vector dimension for each file with vectors, as their most common length."""
    vector_columns = {
        layout.name: name
        for layout in layouts.PUBLISHED_LAYOUTS.values()
        for name in layout.vectors
    }
    text = cell(
        F.map_from_arrays(
            F.lit(list(vector_columns)), F.lit(list(vector_columns.values()))
        )[F.col("file_name")]
    )
    vectors_df = records.filter(
        F.col("file_name").isin(*vector_columns) & text.rlike("[0-9]")
    )
    lengths_df = vectors_df.select(
        "file_name", (F.regexp_count(text, F.lit(",")) + 1).alias("length")
    )
    return dict(
        lengths_df.groupBy("file_name")
        .agg(F.mode("length", deterministic=True))
        .collect()
    )


def nulled_cells(lines: DataFrame, tables: Sequence[TableLayout]) -> DataFrame:
    """Count the unparseable cells of loaded lines that were stored as null, per table and column."""
    exempt_types = (
        layouts.TEXT,
        layouts.UUID,
        layouts.INT,
        layouts.COUNTER,
        layouts.BOOLEAN,
    )
    columns_to_check = [
        (layout.name, name, kind)
        for layout in tables
        for name, kind in layout.columns.items()
        if kind not in exempt_types and not name.endswith("_date")
    ]
    parse_failures = [
        F.when(
            (F.col("file_name") == table)
            & bind_once(cell(name), partial(_is_unparseable, kind)),
            name,
        )
        for table, name, kind in columns_to_check
    ]
    relevant_df = lines.filter(
        F.col("file_name").isin([table for table, _, _ in columns_to_check])
    )
    nulled_df = relevant_df.select(
        "file_name", F.explode(F.array(F.lit(None).cast("string"), *parse_failures))
    ).dropna()
    return (
        nulled_df.groupBy(*nulled_df.columns)
        .count()
        .toDF("table_name", "column_name", "nulled")
    )


def type_error_reason() -> Column:
    """Return why a line fails validation. Types are resolved by column name, so one pass checks the whole delivery."""
    column_types = [
        column
        for layout in layouts.PUBLISHED_LAYOUTS.values()
        for column in layout.columns.items()
    ]
    int_columns = [name for name, kind in column_types if kind is layouts.INT]
    counter_columns = [name for name, kind in column_types if kind is layouts.COUNTER]

    def validate_cell(name: Column, text: Column) -> Column:
        is_valid = (
            F.when(cell_value(text).isNull(), True)
            .when(name.endswith("id"), is_uuid(text))
            .when(name.endswith("_date"), parse_time(text).isNotNull())
            .when(name.isin(int_columns), layouts.INT.parse(text).isNotNull())
            .when(name.isin(counter_columns), parse_integer(text).isNotNull())
        )
        return F.when(~is_valid, F.concat(F.lit("bad_"), name))

    return (
        F.when(~is_well_formed(), MALFORMED)
        .when(
            cell_value(F.get("cells", 0)).isNull(),
            F.concat(F.lit("missing_"), F.get("header", 0)),
        )
        .otherwise(
            F.get(F.array_compact(F.zip_with("header", "cells", validate_cell)), 0)
        )
    )


def _is_unparseable(kind: layouts.CellType, text: Column) -> Column:
    return text.isNotNull() & kind.parse(text).isNull()
