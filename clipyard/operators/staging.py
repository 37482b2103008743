"""Reduce staged files, which may be duplicated or corrupt, to one document or manifest entry per video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.operators.ranking import first_per_key
from clipyard.sources.staged import STAGING_DIR, UNREADABLE, parse_documents, problem


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one parsed document per valid `video_id`, keeping the one with the smallest file path."""
    return first_per_key(
        documents.filter(problem("video_id").isNull()), ["video_id"], ["file_path"]
    )


def get_staged_videos(files: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields (all by default) of each video in the staging folder."""
    return deduplicate_documents(parse_documents(files, STAGING_DIR, fields))


def get_ids_from_file_names(files: DataFrame, folder: str) -> DataFrame:
    """Extract `video_id` from the name of each JSON file in the folder, regardless of the file's contents."""
    video_id = F.regexp_extract("file_path", rf"(?s)\A{folder}/(.+)\.json\z", 1)
    matching_files = files.filter(
        F.col("file_path").startswith(f"{folder}/") & (video_id != "")
    )
    return matching_files.select(video_id.alias("video_id"))


def build_manifest_entries(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Build one manifest entry per video, with its id, title, any extra columns and its file name."""
    file_name = F.concat("video_id", F.lit(".json")).alias("file_name")
    return deduplicate_documents(documents).select(
        "video_id", "title", *extra_columns, file_name
    )


def skipped_file_counts() -> list[Column]:
    """Return aggregates that count `unreadable_files` and `invalid_files` (any other non-null `reason`)."""
    reason = F.col("reason")
    return [
        F.count_if(reason == UNREADABLE).alias("unreadable_files"),
        F.count_if(reason != UNREADABLE).alias("invalid_files"),
    ]
