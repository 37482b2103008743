"""Staged JSON documents: one per collected video, stored as rows of `file_path` and `body`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructType

from clipyard.functions.json_text import (
    is_json_object,
    cast_variant_field,
    parse_variant_fields,
)
from clipyard.functions.reuse import project_once
from clipyard.functions.text import null_if_empty
from clipyard.sources.formats import JSON_LINES
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

STAGING_DIR = "staging"
ENHANCED_DIR = "enhanced"
MANIFEST_FILE = "_manifest.json"
UNREADABLE = "unreadable"

SEGMENT_SCHEMA = (
    StructType()
    .add("start", DoubleType())
    .add("duration", DoubleType())
    .add("text", StringType())
)
TRANSCRIPT_SCHEMA = (
    StructType()
    .add("available", BooleanType())
    .add("language_code", StringType())
    .add("is_generated", BooleanType())
    .add("text", StringType())
    .add("segments", ArrayType(SEGMENT_SCHEMA))
    .add("error_type", StringType())
)
DOCUMENT_SCHEMA = (
    StructType()
    .add("video_id", StringType())
    .add("title", StringType())
    .add("description", StringType())
    .add("published_at", StringType())
    .add("thumbnail", StringType())
    .add("channel_title", StringType())
    .add("channel_id", StringType())
    .add("tags", ArrayType(StringType()))
    .add("url", StringType())
    .add("transcript", TRANSCRIPT_SCHEMA)
    .add("collected_at", StringType())
    .add("enhanced_description", StringType())
)


def document_path(folder: str, video_id: Column) -> Column:
    """Return the path of a video's JSON document in `folder`."""
    return F.concat(F.lit(f"{folder}/"), video_id, F.lit(".json"))


def read_staged_files(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Read the site's staged files, plus any documents with new paths that jobs have written to the output store.

    Jobs write each document as one line of a table to avoid the small files problem.
    """
    files_df = source_df = read_table(spark, data_dir, "staged_files")
    for folder in (STAGING_DIR, ENHANCED_DIR):
        table = outputs.table(folder, JSON_LINES)
        if table.exists():
            output_df = table.read().select(
                document_path(folder, F.col("video_id")), F.to_json(F.struct("*"))
            )
            files_df = files_df.union(
                output_df.toDF("file_path", "body").join(
                    source_df, "file_path", "left_anti"
                )
            )
    return files_df


def parse_documents(
    files_df: DataFrame, folder: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each document in `folder` into a row of `file_path`, `readable` and the given fields (all by default).

    Only the requested fields are extracted, so request `transcript.available` rather than `transcript` to skip
    the segments. The fields of an unparseable file are null. Also supports streaming DataFrames.
    """
    path, body = F.col("file_path"), F.col("body")
    schema = _prune_schema(DOCUMENT_SCHEMA, fields or DOCUMENT_SCHEMA.names)
    docs_df = files_df.filter(
        path.startswith(f"{folder}/")
        & path.endswith(".json")
        & (path != f"{folder}/{MANIFEST_FILE}")
    )
    parsed_df = docs_df.select(
        path,
        project_once(
            document=F.when(is_json_object(body), parse_variant_fields(body, schema))
        ),
    )
    document = F.col("document")
    columns = {
        field.name: cast_variant_field(document[field.name], field.dataType)
        for field in schema
    }
    return parsed_df.select(
        path, document.isNotNull().alias("readable"), project_once(**columns)
    )


def problem(*required_fields: str) -> Column:
    """Return a parsed document's rejection reason (unreadable or missing a required field), or null if it is valid."""
    missing_checks = [
        F.when(null_if_empty(F.col(name)).isNull(), f"missing_{name}")
        for name in required_fields
    ]
    return F.coalesce(F.when(~F.col("readable"), UNREADABLE), *missing_checks)


def has_transcript() -> Column:
    """Return whether the document's transcript is marked as available. Never null."""
    return F.col("transcript.available").eqNullSafe(True)


def _prune_schema(schema: StructType, fields: Sequence[str]) -> StructType:
    pruned_schema = StructType()
    for field in schema:
        nested_fields = [
            name.partition(".")[2]
            for name in fields
            if name.startswith(f"{field.name}.")
        ]
        if field.name in fields:
            pruned_schema.add(field)
        elif nested_fields:
            pruned_schema.add(field.name, _prune_schema(field.dataType, nested_fields))
    return pruned_schema
