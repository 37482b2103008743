"""Jobs that build the tables for browsing videos by tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import tags
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs


def tag_counts_by_letter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the video count per tag to `tag_counts` and an alphabetical tag index to `tags_by_letter`."""
    outputs = Outputs(spark, output_dir)
    counts = outputs.publish(
        "tag_counts", tags.tag_counts(read_table(spark, data_dir, "videos"))
    )
    counts_with_letter = counts.select(
        "tag", F.lower(F.col("tag").substr(1, 1)).alias("first_letter"), "video_count"
    )
    outputs.publish(
        "tags_by_letter",
        counts_with_letter.select("first_letter", "tag").orderBy("first_letter", "tag"),
    )
    return counts_with_letter


def tag_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_related_tags: int = 5,
) -> DataFrame:
    """Write the `tags` dimension table with each tag's category and most frequently co-occurring tags."""
    dim_tags = tags.describe_tags(
        read_table(spark, data_dir, "videos"), max_related_tags
    )
    return Outputs(spark, output_dir).publish("tags", dim_tags)


def videos_by_tag_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `videos_by_tag`, sorted by tag so that lookups skip files that an array filter would have to scan."""
    videos = read_table(spark, data_dir, "videos").withColumn(
        "tagged_date", F.col("added_date")
    )
    videos_by_tag = tags.video_tags(
        videos, "added_date", "tagged_date", "userid", "name", "preview_image_location"
    )
    return Outputs(spark, output_dir).publish(
        "videos_by_tag", videos_by_tag.orderBy("tag", "videoid")
    )


def apply_tag_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply tag additions and removals from the change log and write each video's final tag set to `video_tags`."""
    updated_tags = tags.edit_tag_sets(
        read_table(spark, data_dir, "videos"),
        read_table(spark, data_dir, "video_changes"),
    )
    return Outputs(spark, output_dir).publish(
        "video_tags", updated_tags.withColumn("tag_count", F.size("tags"))
    )


def tag_autocomplete(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most frequently used tags for every tag prefix."""
    return tags.build_prefix_completions(
        tags.tag_counts(read_table(spark, data_dir, "videos")), "tag", limit
    )
