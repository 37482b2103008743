"""Jobs that generate enhanced descriptions for staged videos and convert them to catalog rows.

Each job also reads the documents that earlier jobs wrote to the same output folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.collections import sorted_distinct, array_or_empty
from clipyard.functions.identifiers import name_uuid
from clipyard.functions.labels import video_category
from clipyard.functions.text import null_if_empty, text_or_default, split_words
from clipyard.functions.times import DEFAULT_AS_OF, parse_time
from clipyard.operators import listings, staging
from clipyard.operators.rewriting import (
    MAX_PROMPT_WORDS,
    ExtractiveModel,
    TextModel,
    prompt_text,
)
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize
from clipyard.sources.formats import JSON_LINES
from clipyard.sources.merging import MergeRule
from clipyard.sources.staged import (
    ENHANCED_DIR,
    document_path,
    has_transcript,
    parse_documents,
    problem,
    read_staged_files,
)
from clipyard.sources.tables import Outputs

_PENDING = "pending"


def enhancement_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_words: int = MAX_PROMPT_WORDS,
) -> DataFrame:
    """List the staged videos that still need a description, with transcripts truncated to the prompt word limit.

    Writes `worklist`, plus per-state counts in `worklist_summary` that show why other videos were excluded.
    """
    outputs = Outputs(spark, output_dir)
    fields = ("video_id", "title", "transcript.available", "transcript.text")
    videos = materialize(
        _videos_with_state(read_staged_files(spark, data_dir, outputs), *fields)
    )
    text = F.col("transcript.text")
    state = F.col("state")
    worklist = videos.filter(state == _PENDING).select(
        "video_id",
        "title",
        prompt_text(text, max_words).alias("prompt_text"),
        F.least(F.size(split_words(text)), F.lit(max_words)).alias("words_used"),
    )
    state_counts = videos.agg(
        *[F.count_if(state == name).alias(name) for name in _state_conditions()]
    )
    return outputs.publish(
        "worklist", worklist, reports={"worklist_summary": state_counts}
    )


def enhance_descriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TextModel | None = None,
    videos_per_commit: int = 1_000_000,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate a description for each staged video from its title and transcript. The job is resumable.

    Appends the documents to `enhanced` in batches of up to about `videos_per_commit`, so an interruption loses at
    most one batch; use smaller batches for a slow model. Videos that the model fails on go to `failures` and are
    retried on the next run. Writes an `enhanced_manifest` of existing and new documents, and returns the enhanced
    videos in the output folder. The default model is extractive; pass a `PromptedModel` to use a generative one.
    """
    outputs = Outputs(spark, output_dir)
    files = read_staged_files(spark, data_dir, outputs)
    num_batches = files.count() // videos_per_commit + 1
    batch_column = F.when(
        F.col("state") == _PENDING, F.pmod(F.xxhash64("video_id"), num_batches)
    )
    videos = materialize(
        _videos_with_state(files).withColumn("instalment", batch_column),
        partition_by=["instalment"],
    )
    model = model or ExtractiveModel.fit(
        videos.filter(has_transcript()).select("transcript.text")
    )
    for batch_id in range(num_batches):
        _enhance_batch(
            videos.filter(F.col("instalment") == batch_id), model, outputs, as_of
        )

    fields = ("video_id", "title", "enhanced_description")
    documents = parse_documents(
        read_staged_files(spark, data_dir, outputs), ENHANCED_DIR, fields
    )
    entries = staging.build_manifest_entries(
        documents,
        (text_or_default(F.col("enhanced_description")) != "").alias("enhanced"),
    )
    manifest = outputs.table("enhanced_manifest", JSON_LINES).replace(entries)
    summary = manifest.agg(
        F.lit(as_of).alias("generated_at"), F.count("*").alias("total_videos")
    )
    outputs.report("enhanced_manifest_summary", summary)

    file_path = document_path(ENHANCED_DIR, F.col("video_id")).alias("file_path")
    enhanced_df = outputs.table(ENHANCED_DIR, JSON_LINES).read()
    return enhanced_df.select(
        "video_id",
        file_path,
        "title",
        "enhanced_description",
        "enhancement_metadata.model",
    )


def build_video_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid enhanced documents to `videos` as categorized rows, and count the skipped ones.

    Each video ID is derived from the file path, so IDs are stable across reruns.
    """
    outputs = Outputs(spark, output_dir)
    fields = (
        "video_id",
        "title",
        "published_at",
        "description",
        "enhanced_description",
        "url",
        "thumbnail",
        "tags",
    )
    validated_df = materialize(
        parse_documents(
            read_staged_files(spark, data_dir, outputs), ENHANCED_DIR, fields
        )
        .withColumn(
            "description",
            F.coalesce(null_if_empty(F.col("enhanced_description")), "description"),
        )
        .withColumn(
            "reason", problem("video_id", "title", "published_at", "description")
        )
        .drop("enhanced_description")
    )
    videos = validated_df.filter(F.col("reason").isNull()).select(
        "file_path",
        name_uuid(F.col("file_path")).alias("videoid"),
        F.col("title").substr(1, listings.TITLE_LIMIT).alias("name"),
        F.col("description").substr(1, listings.DESCRIPTION_LIMIT).alias("description"),
        parse_time(F.col("published_at")).alias("added_date"),
        listings.embed_url(text_or_default(F.col("url"))).alias("location"),
        text_or_default(F.col("thumbnail")).alias("preview_image_location"),
        sorted_distinct(array_or_empty(F.col("tags"))).alias("tags"),
        video_category(F.col("title")).alias("category"),
        *[F.lit(value).alias(name) for name, value in listings.IMPORT_DEFAULTS.items()],
    )
    summary = validated_df.agg(
        F.count_if(F.col("reason").isNull()).alias("videos"),
        *staging.skipped_file_counts(),
    )
    return outputs.publish("videos", videos, reports={"catalog_summary": summary})


def _state_conditions() -> dict[str, Column]:
    """Return the condition for each staged video state, in priority order. The first match applies."""
    return {
        "without_transcript": ~has_transcript(),
        "empty_transcript": null_if_empty(F.col("transcript.text")).isNull(),
        "already_enhanced": F.col("is_enhanced"),
        _PENDING: F.lit(True),
    }


def _videos_with_state(files: DataFrame, *fields: str) -> DataFrame:
    enhanced_ids = staging.get_ids_from_file_names(files, ENHANCED_DIR).withColumn(
        "is_enhanced", F.lit(True)
    )
    state = F.coalesce(
        *[F.when(condition, name) for name, condition in _state_conditions().items()]
    )
    videos = (
        staging.get_staged_videos(files, *fields)
        .join(enhanced_ids, "video_id", "left")
        .withColumn("state", state)
    )
    return videos.drop("file_path", "readable", "is_enhanced", "enhanced_description")


def _enhance_batch(
    videos: DataFrame, model: TextModel, outputs: Outputs, as_of: str
) -> None:
    """Run inference exactly once on a batch, then append its documents and upsert its failures."""
    responses = materialize(
        model.describe(videos.select("video_id", "title", "transcript.text"))
    )
    metadata = F.struct(
        F.lit(model.name).alias("model"), F.lit(as_of).alias("generated_at")
    )
    descriptions = (
        responses.filter(F.col("error").isNull())
        .drop("error")
        .withColumn("enhancement_metadata", metadata)
    )
    documents = videos.drop("state", "instalment").join(descriptions, "video_id")
    failures_table = outputs.table(
        "failures", merge=MergeRule(["video_id"], keep="error IS NOT NULL")
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.table(ENHANCED_DIR, JSON_LINES).add(documents),
        lambda: failures_table.add(responses.select("video_id", "error")),
    )
