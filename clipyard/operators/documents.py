"""Conversion of delivered tables into collections of nested documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.reuse import bind_once
from clipyard.functions.text import text_or_default
from clipyard.operators.ranking import first_per_key
from clipyard.sources import layouts
from clipyard.sources.delivery import (
    MALFORMED,
    accepted,
    cell,
    cell_value,
    is_well_formed,
)
from clipyard.sources.folders import materialize
from clipyard.sources.layouts import TableLayout


@dataclass(frozen=True)
class NestedField:
    """A document field populated from the last line with the document's key in a side table."""

    field: str
    layout: TableLayout


@dataclass(frozen=True)
class Collection:
    """A document collection's source file, ID columns and nested fields."""

    name: str
    layout: TableLayout
    id_columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    nested: tuple[NestedField, ...] = ()
    vector_column: str | None = None


VIDEO_COLLECTION = Collection(
    "videos",
    layouts.VIDEOS,
    ("videoid",),
    required=("added_date",),
    nested=(
        NestedField("stats", layouts.PLAYBACK_COUNTERS),
        NestedField("ratings", layouts.RATING_COUNTERS),
    ),
    vector_column="content_features",
)
OTHER_COLLECTIONS = (
    Collection("users", layouts.USERS, ("userid",)),
    Collection("comments", layouts.COMMENTS, ("commentid",)),
    Collection(
        "tags",
        layouts.TAGS,
        ("tag",),
        nested=(NestedField("usage", layouts.TAG_COUNTS),),
        vector_column="tag_vector",
    ),
    Collection("video_ratings", layouts.RATINGS_BY_USER, ("userid", "videoid")),
)


def select_source_lines(
    records: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return the collections' source lines, each with its `_id`, plus all rejected lines with a `reason`.

    Deduplication keeps the first valid line for a document and the last for a nested field. All files are
    processed with one scan of the delivery and one shuffle.
    """
    nested_ids = {
        nested.layout.name: cell(*nested.layout.key)
        for collection in collections
        for nested in collection.nested
    }
    ids_by_file = {
        **nested_ids,
        **{
            collection.layout.name: _document_id(collection)
            for collection in collections
        },
    }
    required_field_errors = [
        F.when(
            _is_from_file(collection.layout)
            & _parse_cell(collection.layout, name).isNull(),
            f"bad_{name}",
        )
        for collection in collections
        for name in collection.required
    ]
    reason = F.coalesce(
        F.when(~is_well_formed(), MALFORMED),
        F.when(F.col("_id").isNull(), "missing_id"),
        *required_field_errors,
    )
    lines = (
        records.filter(F.col("file_name").isin(*ids_by_file))
        .withColumn("_id", _value_by_file(ids_by_file))
        .withColumn("reason", reason)
    )

    line_id = F.col("line_id")
    rejected_line_id = F.when(F.col("reason").isNotNull(), line_id)
    nested_line_id_desc = F.when(F.col("file_name").isin(*nested_ids), line_id).desc()
    deduplicated = first_per_key(
        lines, ["file_name", "_id", rejected_line_id], [nested_line_id_desc, line_id]
    )
    return materialize(deduplicated, partition_by=["file_name"])


def build_documents(lines: DataFrame, collection: Collection) -> DataFrame:
    """Build one row per document from `select_source_lines`: `_id`, typed and nested fields, `line_id` and `field_names`."""
    populated_names = F.zip_with(
        "header", "cells", lambda name, text: F.when(cell_value(text).isNotNull(), name)
    )
    field_names = F.sort_array(F.array_compact(populated_names)).alias("field_names")
    collection_lines = accepted(lines).filter(_is_from_file(collection.layout))
    documents = collection_lines.select(
        "_id", "line_id", field_names, *_values(collection.layout)
    )
    for nested in collection.nested:
        field = F.struct(*_values(nested.layout, without=nested.layout.key)).alias(
            nested.field
        )
        documents = documents.join(
            accepted(lines).filter(_is_from_file(nested.layout)).select("_id", field),
            "_id",
            "left",
        )
    return documents


def to_storage_format(documents: DataFrame, collection: Collection) -> DataFrame:
    """Drop the metadata columns and rename the vector column to `$vector`, the field that document stores search."""
    output_df = documents.drop("line_id", "field_names")
    return (
        output_df.withColumnRenamed(collection.vector_column, "$vector")
        if collection.vector_column
        else output_df
    )


def _parse_cell(layout: TableLayout, name: str) -> Column:
    """Parse a cell to its declared type. UUIDs are kept as delivered so that they match `_id`."""
    cell_type = layout.columns[name]
    return (
        cell(name)
        if cell_type is layouts.UUID
        else bind_once(cell(name), cell_type.parse)
    )


def _values(layout: TableLayout, without: Sequence[str] = ()) -> list[Column]:
    return [
        _parse_cell(layout, name).alias(name)
        for name in layout.columns
        if name not in without
    ]


def _document_id(collection: Collection) -> Column:
    parts = [cell(name) for name in collection.id_columns]
    return (
        parts[0]
        if len(parts) == 1
        else F.concat_ws("_", *[text_or_default(part, "unknown") for part in parts])
    )


def _is_from_file(layout: TableLayout) -> Column:
    return F.col("file_name") == layout.name


def _value_by_file(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("file_name") == name, value) for name, value in values.items()]
    )
