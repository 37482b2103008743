"""Video tag operators: counts, co-occurrence, edits and autocomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.collections import normalize_tags
from clipyard.functions.labels import tag_category
from clipyard.functions.text import edge_ngrams
from clipyard.operators.ranking import top_per_group
from clipyard.operators.tiling import count_shared_cells
from clipyard.operators.upserts import union_all
from clipyard.sources.folders import materialize

# Only tag lists up to this length are exploded into all pairs, which bounds the number of pairs per input row.
MAX_SHORT_LIST_SIZE = 64


def video_tags(videos: DataFrame, *columns: str) -> DataFrame:
    """Explode videos to one row per video and tag, with `tag`, `videoid` and the given columns."""
    return videos.select(
        F.explode(normalize_tags(F.col("tags"))).alias("tag"), "videoid", *columns
    )


def tag_counts(videos: DataFrame) -> DataFrame:
    """Return the `video_count` of each tag."""
    return video_tags(videos).groupBy("tag").agg(F.count("*").alias("video_count"))


def describe_tags(
    videos: DataFrame, max_related: int = 5, short_list: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """Return each tag with its category and its most frequently co-occurring tags as sorted `related_tags`."""
    tag_lists = videos.select("videoid", normalize_tags(F.col("tags")).alias("tags"))
    long_lists = tag_lists.filter(F.size("tags") > short_list)
    pair_counts = (
        tag_lists.filter(F.size("tags") <= short_list)
        .select("tags", F.explode("tags").alias("tag"))
        .select("tag", F.explode("tags").alias("other"))
        .groupBy("tag", "other")
        .agg(F.count("*").alias("shared"))
    )
    if not long_lists.isEmpty():
        pair_counts = _add_long_list_pair_counts(
            pair_counts, long_lists, max_related + 1
        )

    # Self-pairs are kept and ranked last, so that a tag with no related tags still gets a row.
    is_self_pair = F.col("tag") == F.col("other")
    top_pairs = top_per_group(
        pair_counts, ["tag"], [is_self_pair, F.desc("shared"), "other"], max_related
    )
    related = F.sort_array(F.collect_list(F.when(~is_self_pair, F.col("other"))))
    return (
        top_pairs.groupBy("tag")
        .agg(related.alias("related_tags"))
        .withColumn("category", tag_category(F.col("tag")))
    )


def edit_tag_sets(videos: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the logged 'add_tags' and 'remove_tags' changes and return each video's sorted `tags`.

    Only the latest change per video and tag matters, so the log never needs to be replayed in order.
    Grouping by both keys also spreads a heavily edited video across partitions.
    """
    tag = F.explode_outer(normalize_tags(F.col("tags"))).alias("tag")
    is_add = F.col("change_type") == "add_tags"
    edits = changes.filter(is_add | (F.col("change_type") == "remove_tags")).select(
        "videoid",
        tag,
        F.struct("write_time", "change_id", is_add.alias("present")).alias("edit"),
    )
    latest = (
        union_all([videos.select("videoid", tag), edits])
        .groupBy("videoid", "tag")
        .agg(F.max("edit").alias("edit"))
    )
    retained_tag = F.when(F.coalesce("edit.present", F.lit(True)), F.col("tag"))
    return latest.groupBy("videoid").agg(
        F.sort_array(F.collect_list(retained_tag)).alias("tags")
    )


def build_prefix_completions(
    word_counts: DataFrame, word_column: str, limit: int
) -> DataFrame:
    """Return the top `limit` words by `video_count` for each `prefix`."""
    prefixes = word_counts.select(
        F.explode(edge_ngrams(F.col(word_column))).alias("prefix"),
        word_column,
        "video_count",
    )
    top_words = top_per_group(
        prefixes, ["prefix"], [F.desc("video_count"), word_column], limit
    )
    return top_words.select("prefix", "position", word_column, "video_count")


def _add_long_list_pair_counts(
    pair_counts: DataFrame, long_lists: DataFrame, top_k: int
) -> DataFrame:
    """Add co-occurrence counts from very long tag lists without generating all of their tag pairs.

    Tags that occur in exactly the same long lists are grouped into a `family`, and families are paired instead.
    Members of a family have identical long-list counts, so a pair found in no short list can reach the
    `top_k` only if its `other` tag is among the first of its family in sort order. The result is still exact.
    """
    long_list_tags = video_tags(long_lists)
    digests = [F.bit_xor(F.xxhash64("videoid", F.lit(seed))) for seed in (1, 2)]
    families = materialize(
        long_list_tags.groupBy("tag").agg(F.concat_ws(":", *digests).alias("family"))
    )
    occurrences = (
        long_list_tags.join(families, "tag")
        .selectExpr("videoid AS cell", "family AS id")
        .distinct()
    )
    family_pairs = materialize(
        count_shared_cells(occurrences, occurrences).toDF(
            "family", "other_family", "lists"
        )
    )

    other_families = families.toDF("other", "other_family")
    first_tags = top_per_group(other_families, ["other_family"], ["other"], top_k).drop(
        "position"
    )
    top_tags = top_per_group(
        family_pairs.join(first_tags, "other_family"),
        ["family"],
        [F.desc("lists"), "other"],
        top_k,
    )
    candidates = union_all(
        [pair_counts, families.join(top_tags, "family").select("tag", "other")]
    )
    return (
        candidates.groupBy("tag", "other")
        .agg(F.max("shared").alias("shared"))
        .join(families, "tag", "left")
        .join(other_families, "other", "left")
        .join(family_pairs, ["family", "other_family"], "left")
        .select(
            "tag",
            "other",
            (F.zeroifnull("shared") + F.zeroifnull("lists")).alias("shared"),
        )
    )
