"""Parsing and validation of CSV deliveries, in which each line is stored with its own header.

Headers can change within a file, and lines with unbalanced or misplaced quotes must be rejected. Spark's CSV
reader handles neither case, so lines are split with an RFC 4180 regex and cells are looked up by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.functions.collections import is_brace_enclosed, strip_delimiters
from clipyard.functions.numbers import floor_div
from clipyard.functions.reuse import project_once, bind_once
from clipyard.sources.layouts import CREDENTIALS, PAYMENT_INFO, TableLayout
from clipyard.sources.site import read_table

MALFORMED = "malformed_record"

# These files contain sensitive data, so their quarantined records omit the raw line and are traced by line_id.
SENSITIVE_FILES = (CREDENTIALS.name, PAYMENT_INFO.name)

_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def read_records(spark: SparkSession, data_dir: str, *file_names: str) -> DataFrame:
    """Read the given files of a delivery (all files by default) and split each line into cells."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return split_lines(
        lines_df.filter(F.col("file_name").isin(*file_names))
        if file_names
        else lines_df
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Add `header` and `cells` arrays. `cells` is null unless the line is valid CSV with one cell per header column."""
    line = F.col("line")
    header = F.split("header_line", ",")
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    cells = bind_once(
        tokens,
        lambda arr: F.when(
            F.size(arr) == F.size(header), F.transform(arr, _unquote_cell)
        ),
    )
    return lines_df.select(
        "*",
        project_once(header=header, cells=F.when(line.rlike(_RECORD_PATTERN), cells)),
    )


def repair_unquoted_sets(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Repair three-cell lines such as `a,{"b","c"},d`, whose middle cell is an unquoted set literal.

    Adds a `repaired` flag. Cells are mapped to the given header by position.
    """
    line = F.col("line")
    first = F.substring_index(line, ",", 1)
    last = F.substring_index(line, ",", -1)
    middle = line.substr(
        F.length(first) + 2, F.length(line) - F.length(first) - F.length(last) - 2
    )
    is_repairable = (
        is_brace_enclosed(middle) & ~first.contains('"') & ~last.contains('"')
    )
    reparsed_df = split_lines(
        records_df.drop("header", "cells").withColumn(
            "header_line", F.lit(",".join(header))
        )
    )
    cells = F.when(is_repairable, F.array(first, middle, last)).otherwise(
        F.col("cells")
    )
    return reparsed_df.withColumns({"cells": cells, "repaired": is_repairable})


def is_well_formed() -> Column:
    """Return whether the line was successfully split into cells."""
    return F.col("cells").isNotNull()


def has_column(name: str) -> Column:
    """Return whether the line's header contains the column."""
    return F.array_contains("header", name)


def raw_cell(name: str | Column) -> Column:
    """Return the raw text of the named column, or null if the column is not in the header."""
    return F.get("cells", (F.array_position("header", name) - 1).cast("int"))


def cell_value(text: Column) -> Column:
    """Return a cell's text, or null if it is empty or the literal 'null' (case-insensitive)."""
    return F.when(~text.rlike(r"\A(?i:null)?\z"), text)


def cell(name: str | Column) -> Column:
    """Return the text of the named column, or null if it is missing, empty or 'null'."""
    return cell_value(raw_cell(name))


def parse_cells(layout: TableLayout, names: Sequence[str] = ()) -> list[Column]:
    """Parse the given layout columns (all by default). Missing and unparseable cells become null."""
    return [
        bind_once(cell(name), layout.columns[name].parse).alias(name)
        for name in names or layout.columns
    ]


def validate_records(
    records_df: DataFrame, layout: TableLayout, strict: Sequence[str] = ()
) -> DataFrame:
    """Add the layout's typed columns and a rejection `reason`, which is null for valid records.

    A record is rejected if it is malformed, is missing a key column, or has an unparseable value in a key or
    `strict` column. Other unparseable values become null.
    """
    checks = [F.when(~is_well_formed(), MALFORMED)]
    checks += [F.when(cell(name).isNull(), f"missing_{name}") for name in layout.key]
    checks += [
        F.when(cell(name).isNotNull() & F.col(name).isNull(), f"bad_{name}")
        for name in (*layout.key, *strict)
    ]
    table_df = records_df.filter(F.col("file_name") == layout.name)
    return table_df.select("*", *parse_cells(layout)).withColumn(
        "reason", F.coalesce(*checks)
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the records that have no rejection `reason`."""
    return validated_df.filter(F.col("reason").isNull())


def select_quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their reason and the context needed to fix the delivery manually."""
    redacted_line = F.when(~F.col("file_name").isin(*SENSITIVE_FILES), F.col("line"))
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "line_id", "file_name", "reason", "header_line", redacted_line.alias("line")
    )


def to_csv_record(cells: Column) -> Column:
    """Serialize a string array as an RFC 4180 record, writing nulls as empty cells."""
    return F.array_join(F.transform(cells, _quote_cell), ",", null_replacement="")


def as_csv_text(records_df: DataFrame, lines_per_part: int = 1_000_000) -> DataFrame:
    """Serialize records to CSV text in `value`, to be written partitioned by `file_name` and `part`.

    Each part starts with its header, followed by a bounded, ordered range of lines that share that header.
    """
    line = to_csv_record(F.col("cells"))
    part = F.concat_ws(
        "-", F.md5("header_line"), floor_div(F.col("line_id"), lines_per_part)
    )
    is_first_line = (
        F.row_number().over(Window.partitionBy("file_name", "part").orderBy("line_id"))
        == 1
    )
    return (
        records_df.select(
            "file_name",
            part.alias("part"),
            "line_id",
            "header_line",
            line.alias("line"),
        )
        .withColumn(
            "value",
            F.concat_ws("\n", F.when(is_first_line, F.col("header_line")), "line"),
        )
        .sortWithinPartitions("file_name", "part", "line_id")
        .select("value", "file_name", "part")
    )


def _quote_cell(text: Column) -> Column:
    escaped = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), escaped).otherwise(text)


def _unquote_cell(piece: Column) -> Column:
    return F.when(
        piece.startswith('"'),
        F.replace(strip_delimiters(piece), F.lit('""'), F.lit('"')),
    ).otherwise(piece)
