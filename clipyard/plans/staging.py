"""Jobs that ingest external videos: collect listings, stage them as JSON documents and report on the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.labels import TAG_KEYWORDS
from clipyard.functions.text import contains_term
from clipyard.functions.times import DEFAULT_AS_OF, parse_time
from clipyard.operators import listings, staging
from clipyard.operators.ranking import first_per_key, add_row_numbers
from clipyard.operators.upserts import anti_join
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize
from clipyard.sources.formats import JSON_LINES
from clipyard.sources.site import read_table
from clipyard.sources.staged import (
    STAGING_DIR,
    document_path,
    has_transcript,
    parse_documents,
    problem,
    read_staged_files,
)
from clipyard.sources.tables import Outputs


def collect_video_metadata(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = TAG_KEYWORDS
) -> DataFrame:
    """Merge channel and search listings into one cleaned, keyword-tagged record per external video."""
    unique_listings = listings.deduplicate_listings(
        read_table(spark, data_dir, "source_listings")
    )
    columns = (
        "video_id",
        "title",
        "description",
        "published_at",
        "thumbnail",
        "channel_title",
        "tags",
    )
    return listings.with_metadata(unique_listings, keywords).select(*columns)


def stage_videos_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    term: str = "database",
    languages: Sequence[str] = ("en",),
    as_of: str = DEFAULT_AS_OF,
    watch_url: str = listings.WATCH_URL,
) -> DataFrame:
    """Incrementally stage the channel videos that mention `term`, each with its best transcript.

    Appends one JSON document per new video to `staging` and writes a `manifest` of existing and new videos. Reruns
    with the same output directory skip videos that are already staged. Returns the videos staged in that directory.
    """
    outputs = Outputs(spark, output_dir)
    channel_listings = read_table(spark, data_dir, "source_listings").filter(
        listings.is_from_channel()
    )
    text_columns = F.substring("title", 1, listings.TITLE_LIMIT), F.substring(
        "description", 1, listings.DESCRIPTION_LIMIT
    )
    matching_videos = listings.with_metadata(
        listings.deduplicate_listings(channel_listings).filter(
            contains_term(term, *text_columns)
        )
    )
    new_videos = anti_join(
        matching_videos,
        staging.get_ids_from_file_names(
            read_staged_files(spark, data_dir, outputs), STAGING_DIR
        ),
    )

    staging_table = outputs.table(STAGING_DIR, JSON_LINES)
    staging_table.add(listings.to_documents(new_videos, languages, as_of, watch_url))
    _write_manifest(
        read_staged_files(spark, data_dir, outputs),
        outputs,
        generated_at=as_of,
        filter_term=term,
    )
    return staging_table.read().select(
        "video_id",
        document_path(STAGING_DIR, F.col("video_id")).alias("file_path"),
        "transcript.available",
        "transcript.language_code",
        "transcript.is_generated",
        F.col("transcript.text").alias("transcript_text"),
        "transcript.error_type",
    )


def staging_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the staging manifest from the staged documents, since the stored manifest can become stale.

    Writes one JSON line per video to `manifest`, and the video and skipped-file counts to `manifest_summary`.
    """
    outputs = Outputs(spark, output_dir)
    return _write_manifest(read_staged_files(spark, data_dir, outputs), outputs)


def transcript_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged files by transcript status: manual, auto-generated, missing or IP-blocked."""
    fields = (
        "transcript.available",
        "transcript.is_generated",
        "transcript.error_type",
    )
    is_generated = F.col("transcript.is_generated").eqNullSafe(True)
    missing_transcript = F.col("readable") & ~has_transcript()
    return parse_documents(
        read_table(spark, data_dir, "staged_files"), STAGING_DIR, fields
    ).agg(
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if("readable").alias("total"),
        F.count_if(has_transcript()).alias("with_transcript"),
        F.count_if(missing_transcript).alias("without_transcript"),
        F.count_if(has_transcript() & is_generated).alias("auto_generated"),
        F.count_if(has_transcript() & ~is_generated).alias("manual"),
        F.count_if(
            missing_transcript & (F.col("transcript.error_type") == "ip_blocked")
        ).alias("ip_blocked"),
    )


def transcript_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode staged transcripts into timestamped segments for passage search and playback."""
    videos = staging.get_staged_videos(
        read_table(spark, data_dir, "staged_files"), "video_id", "transcript.segments"
    )
    return videos.select(
        "video_id", F.posexplode("transcript.segments").alias("index", "segment")
    ).select(
        "video_id",
        (F.col("index") + 1).alias("segment_no"),
        F.col("segment.start").alias("start_seconds"),
        (F.col("segment.start") + F.col("segment.duration")).alias("end_seconds"),
        F.col("segment.text").alias("segment_text"),
    )


def mark_imported_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each source's `import_queue`: flag videos already in the catalog and rank the rest newest first."""
    valid_listings = listings.filter_with_video_id(
        read_table(spark, data_dir, "source_listings")
    )
    imported_ids = listings.get_imported_ids(
        read_table(spark, data_dir, "videos")
    ).withColumn("used", F.lit(True))
    flagged = (
        first_per_key(valid_listings, ["sourceid", "video_id"], ["listing_id"])
        .select("sourceid", "video_id", F.col("title").alias("name"), "published_at")
        .withColumn("published_at", parse_time(F.col("published_at")))
        .join(imported_ids, "video_id", "left")
        .fillna({"used": False})
    )
    newest_first = [F.desc("published_at"), "video_id"]
    ranked = add_row_numbers(materialize(flagged), ["sourceid", "used"], newest_first)
    queue_position = F.when(~F.col("used"), F.col("position")).alias("queue_position")
    queue = ranked.select(
        "sourceid", "video_id", "name", "published_at", "used", queue_position
    )
    return Outputs(spark, output_dir).publish(
        "import_queue", queue.sortWithinPartitions("sourceid", *newest_first)
    )


def _write_manifest(files: DataFrame, outputs: Outputs, **metadata: str) -> DataFrame:
    """Write and return the staging `manifest`, and write the metadata and totals to `manifest_summary`."""
    parsed = parse_documents(
        files,
        STAGING_DIR,
        ("video_id", "title", "published_at", "transcript.available"),
    )
    validated = materialize(parsed.withColumn("reason", problem("video_id")))
    entries = staging.build_manifest_entries(
        validated, "published_at", has_transcript().alias("has_transcript")
    )
    total_videos = F.count_distinct(
        F.when(F.col("reason").isNull(), F.col("video_id"))
    ).alias("total_videos")
    summary = validated.agg(
        *[F.lit(value).alias(name) for name, value in metadata.items()],
        total_videos,
        *staging.skipped_file_counts(),
    )
    manifest, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table("manifest", JSON_LINES).replace(entries),
        lambda: outputs.report("manifest_summary", summary),
    )
    return manifest
