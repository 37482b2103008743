"""Export jobs that write the site's data for bulk loaders and other installations."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.identifiers import packed_id, unpacked_id
from clipyard.functions.text import single_line
from clipyard.functions.times import DEFAULT_AS_OF, timestamp_literal
from clipyard.functions.vectors import DIMENSION, is_valid
from clipyard.operators import catalog, engagement, ratings, tags
from clipyard.operators.comments import distinct_comments
from clipyard.operators.integrity import (
    PUBLISHED_FOREIGN_KEYS,
    DataQualityError,
    ForeignKey,
    find_orphan_values,
    mark_orphans,
    row_counts,
    split_possible_orphans,
)
from clipyard.operators.ranking import top_n_rows
from clipyard.operators.sieve import BitmapFilter
from clipyard.operators.upserts import union_all, semi_join
from clipyard.operators.vectors.packing import materialize_packed
from clipyard.operators.vectors.reduction import norm_and_unit_vector
from clipyard.operators.vectors.sums import compute_weighted_sums
from clipyard.session import run_concurrently, with_settings
from clipyard.sources import layouts
from clipyard.sources.folders import materialize
from clipyard.sources.formats import BULK_CSV, JSON_LINES
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

_DERIVED_KEYS = (
    ForeignKey("latest_videos", "videoid", "videos"),
    ForeignKey("video_ratings", "videoid", "videos"),
    ForeignKey("video_playback_stats", "videoid", "videos"),
)

# Large columns that only the videos export needs; they are dropped before validation and table derivation.
_BULKY = ("description", "content_features")

# Key columns make up most of the data shuffled in validation and derivation, so they stay packed from read to export.
_KEYS = ("userid", "videoid", "commentid", "activity_id", "email")
_SMALL_INTERMEDIATES = {"spark.sql.parquet.compression.codec": "zstd"}


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Derive the twelve published tables from the raw tables and write each as bulk-load CSV.

    Rows that reference a missing user or video are excluded and listed in `set_aside`. Nothing is published if any
    foreign key violations remain. Returns each table's row count, computed from the written files.

    A tag's vector is the normalized sum of its videos' vectors, and a user's is the normalized rating-weighted sum of
    the vectors of the videos they rated; the cell is empty if there are no such videos. All text is normalized,
    including primary and foreign keys. Keys that collide after normalization are still written, and are listed in
    `coinciding_keys` because a loader will keep only one row per key.
    """
    outputs = Outputs(spark, output_dir)
    users = _read_packed(spark, data_dir, "user_profiles")
    all_videos = _read_packed(spark, data_dir, "videos")
    with with_settings(spark, _SMALL_INTERMEDIATES):
        vectors, checked_tables, playback = run_concurrently(
            spark,
            lambda: materialize_packed(
                catalog.get_video_vectors(all_videos, dimension, "tags"), "tags"
            ),
            lambda: _check_foreign_keys(spark, data_dir, users),
            lambda: materialize(
                engagement.aggregate_playback(
                    _read_packed(spark, data_dir, "user_activity")
                )
            ),
        )
        tables = {
            "users": users,
            **{name: _select_valid_rows(rows) for name, rows in checked_tables.items()},
        }
        tables.update(_build_derived_tables(tables, playback, as_of))
    orphan_values = find_orphan_values(
        tables, PUBLISHED_FOREIGN_KEYS + _DERIVED_KEYS
    ).withColumn("value", unpacked_id(F.col("value")))
    if top_violations := orphan_values.orderBy(F.desc("rows")).take(5):
        raise DataQualityError(
            f"nothing was published, because foreign keys are broken, such as {top_violations}"
        )
    irregular_filter = _build_irregular_video_filter(checked_tables["videos"])
    rating_weights = tables["video_ratings_by_user"].selectExpr(
        "userid AS id", "videoid AS item_id", "rating AS weight"
    )
    sum_inputs = {
        "tags": _build_tag_sum_inputs(tables["videos"], vectors, irregular_filter),
        "user_preferences": (rating_weights, vectors),
    }
    regular_videos, flagged_videos = irregular_filter.split(all_videos)
    tables["videos"] = _normalize_tag_list(
        regular_videos.union(
            semi_join(flagged_videos, tables["videos"].select("videoid"))
        ),
        "tags",
    )

    def export_table(name: str) -> DataFrame:
        layout = layouts.PUBLISHED_LAYOUTS[name]
        rows = tables[name]
        if name in sum_inputs:
            vector_sums = compute_weighted_sums(
                *sum_inputs[name], onto=rows.withColumn("id", F.col(*layout.key))
            )
            rows = vector_sums.withColumn(
                *layout.vectors, norm_and_unit_vector(F.col("vector"))["unit_vector"]
            )
        return outputs.table(name, BULK_CSV).replace(
            layout.rendered(_convert_keys(unpacked_id, rows))
        )

    orphan_rows = union_all(
        [
            _select_orphan_rows(name, _convert_keys(unpacked_id, rows))
            for name, rows in checked_tables.items()
        ]
    )
    export_tasks = [partial(export_table, name) for name in tables]
    duplicate_keys = union_all(
        [
            _find_duplicate_keys(name, tables[name])
            for name in ("user_credentials", "tag_counts")
        ]
    )
    publish_quality_reports = partial(
        outputs.publish, "set_aside", orphan_rows, coinciding_keys=duplicate_keys
    )
    *exported_dfs, _ = run_concurrently(spark, *export_tasks, publish_quality_reports)
    return outputs.report("row_counts", row_counts(dict(zip(tables, exported_dfs))))


def export_videos_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `videos` as bulk-load CSV, one line per video, and return the values as a loader would read them."""
    csv_df = layouts.VIDEOS.rendered(read_table(spark, data_dir, "videos"))
    return (
        Outputs(spark, output_dir).table("videos", BULK_CSV).replace(csv_df).fillna("")
    )


def export_videos_json_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Write `videos` as JSON Lines and return the rows read back from the output.

    Values are written losslessly, except that vectors that are invalid for a vector column are written as null.
    """
    vector = F.when(
        is_valid(F.col("content_features"), dimension), F.col("content_features")
    )
    videos = read_table(spark, data_dir, "videos").select(
        "videoid",
        "added_date",
        "name",
        "description",
        "tags",
        vector.alias("content_features"),
        "userid",
    )
    return Outputs(spark, output_dir).table("videos", JSON_LINES).replace(videos)


def _read_packed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _convert_keys(packed_id, read_table(spark, data_dir, name))


def _convert_keys(convert: Callable[[Column], Column], rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: convert(F.col(name)) for name in _KEYS if name in rows.columns}
    )


def _check_foreign_keys(
    spark: SparkSession, data_dir: str, users: DataFrame
) -> dict[str, DataFrame]:
    """Materialize the tables that reference users or videos, with a `reason` set on every orphan row."""

    def check_table(
        source_table: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        **parents: DataFrame,
    ) -> DataFrame:
        valid_df, possible_orphans = map(
            deduplicate,
            split_possible_orphans(
                _read_packed(spark, data_dir, source_table), **parents
            ),
        )
        return materialize(
            union_all([valid_df, mark_orphans(possible_orphans, **parents)])
        )

    read_raw = partial(_read_packed, spark, data_dir)
    videos = materialize(mark_orphans(read_raw("videos").drop(*_BULKY), userid=users))
    parents = dict(videoid=_select_valid_rows(videos), userid=users)
    check_tasks = {
        "user_credentials": partial(
            materialize,
            mark_orphans(read_raw("user_credentials"), email=users, userid=users),
        ),
        "comments": partial(
            check_table, "video_comments", distinct_comments, **parents
        ),
        "video_ratings_by_user": partial(
            check_table, "user_ratings", ratings.current_ratings, **parents
        ),
    }
    return {
        "videos": videos,
        **dict(zip(check_tasks, run_concurrently(spark, *check_tasks.values()))),
    }


def _build_irregular_video_filter(checked_videos: DataFrame) -> BitmapFilter:
    """Build a filter matching every null, duplicated or orphaned video ID. Unmatched videos are published without a join."""
    id_counts = checked_videos.groupBy("videoid").agg(
        F.count("videoid").alias("rows"), F.count("reason").alias("orphans")
    )
    return BitmapFilter(
        videoid=id_counts.filter((F.col("rows") != 1) | (F.col("orphans") > 0)).select(
            "videoid"
        )
    )


def _build_tag_sum_inputs(
    videos: DataFrame, vectors: DataFrame, irregular_filter: BitmapFilter
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the weights, item vectors and pre-joined terms for the per-tag vector sums.

    A regular video's vector is stored with its tags, so it needs no join.
    """

    def explode_tag_weights(rows: DataFrame, *extra_columns: str) -> DataFrame:
        return tags.video_tags(rows, *extra_columns).selectExpr(
            "tag AS id", "videoid AS item_id", "1 AS weight", *extra_columns
        )

    _, flagged_videos = irregular_filter.split(videos)
    regular_vectors, flagged_vectors = irregular_filter.split(
        vectors.withColumn("videoid", F.col("id"))
    )
    return (
        explode_tag_weights(flagged_videos),
        flagged_vectors,
        explode_tag_weights(regular_vectors, "vector"),
    )


def _build_derived_tables(
    tables: dict[str, DataFrame], playback: DataFrame, as_of: str
) -> dict[str, DataFrame]:
    videos = tables["videos"]
    latest_ratings = tables["video_ratings_by_user"]
    preferences = ratings.with_weight_maps(
        ratings.preferences(
            tables["users"], latest_ratings, _normalize_tag_list(videos, "tags")
        )
    )
    # Unpack the IDs first: ties are broken by their string order, which packing doesn't preserve.
    dated_videos = catalog.filter_dated_videos(_convert_keys(unpacked_id, videos))
    reused_tables = {
        "latest_videos": top_n_rows(
            dated_videos, catalog.newest_first(), catalog.FRONT_PAGE_SIZE
        ),
        "tags": _normalize_tag_list(
            tags.describe_tags(_convert_keys(unpacked_id, videos)), "related_tags"
        ),
        "video_ratings": ratings.aggregate_rating_counters(latest_ratings),
        "user_preferences": preferences.drop("preference_text").withColumn(
            "last_updated", timestamp_literal(as_of)
        ),
    }
    write_tasks = [partial(materialize, rows) for rows in reused_tables.values()]
    materialized = dict(
        zip(reused_tables, run_concurrently(videos.sparkSession, *write_tasks))
    )
    return materialized | {
        "latest_videos": _convert_keys(packed_id, materialized["latest_videos"]),
        "tag_counts": tags.tag_counts(videos).withColumnRenamed("video_count", "count"),
        "comments_by_user": tables["comments"],
        "video_playback_stats": semi_join(playback, videos.select("videoid")),
    }


def _normalize_tag_list(rows: DataFrame, tags_column: str) -> DataFrame:
    return rows.withColumn(tags_column, F.transform(tags_column, single_line))


def _find_duplicate_keys(name: str, rows: DataFrame) -> DataFrame:
    (key,) = layouts.PUBLISHED_LAYOUTS[name].key
    unpacked_df = _convert_keys(unpacked_id, rows)
    key_counts = unpacked_df.groupBy(
        F.lit(key).alias("column_name"), single_line(F.col(key)).alias("written_as")
    ).count()
    return key_counts.filter(F.col("count") > 1)


def _select_valid_rows(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(F.col("reason").isNull()).drop("reason")


def _select_orphan_rows(name: str, checked_df: DataFrame) -> DataFrame:
    key = F.to_json(F.struct(*layouts.PUBLISHED_LAYOUTS[name].key)).alias("row_key")
    return checked_df.filter(F.col("reason").isNotNull()).select(
        F.lit(name).alias("table_name"), key, "reason"
    )
