"""Load a CSV export from another installation into typed tables.

Invalid lines do not abort a load: they are written to the `quarantine` table with a rejection reason.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.collections import (
    braces_to_brackets,
    is_brace_enclosed,
    weight_statistics,
)
from clipyard.functions.text import text_or_default
from clipyard.functions.vectors import SOURCE_DIMENSION
from clipyard.operators.integrity import DataQualityError, create_settings_df
from clipyard.operators.loading import (
    infer_vector_dimensions,
    count_load_results,
    nulled_cells,
    merge_lines_by_key,
    type_error_reason,
)
from clipyard.operators.ranking import add_row_numbers
from clipyard.operators.upserts import (
    sum_counters,
    insert_if_absent,
    union_all,
    upsert_columns,
    anti_join,
    written,
)
from clipyard.session import run_concurrently
from clipyard.sources import delivery, layouts
from clipyard.sources.delivery import (
    accepted,
    validate_records,
    is_well_formed,
    select_quarantined,
    read_records,
)
from clipyard.sources.folders import materialize
from clipyard.sources.formats import TEXT_LINES
from clipyard.sources.layouts import TableLayout
from clipyard.sources.site import read_table
from clipyard.sources.tables import Outputs

COUNTER_TABLES = (
    layouts.PLAYBACK_COUNTERS,
    layouts.RATING_COUNTERS,
    layouts.TAG_COUNTS,
)
SET_COLUMNS = {"videos": "tags", "tags": "related_tags"}


def load_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    max_errors: int = 100,
    dimension: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all twelve published tables, or only `table`, in dependency order (parent tables first).

    Later lines overwrite earlier ones with the same key, and counter increments are summed. Returns `load_report`:
    the loaded and failed line counts per table, and whether more than `max_errors` failed. `load_status` flags a run
    in which any line failed. With `strict`, a table over the limit fails the job after all outputs are written. Every
    table is rebuilt from the delivery, so the job is idempotent.

    Vectors must have `dimension` values, which defaults to the most common vector length in each file. Unparseable
    cells that do not invalidate their line are stored as null and counted per column in `nulled_cells`.
    """
    if table is not None and table not in layouts.PUBLISHED_LAYOUTS:
        raise ValueError(
            f"unknown table {table!r}; choose from {', '.join(layouts.PUBLISHED_LAYOUTS)}"
        )
    outputs = Outputs(spark, output_dir)
    layouts_by_level = {
        level: [layout for layout in tables if table in (None, layout.name)]
        for level, tables in layouts.LOAD_LEVELS.items()
    }
    expected_tables = [
        dict(table_name=layout.name, load_level=level)
        for level in layouts_by_level
        for layout in layouts_by_level[level]
    ]
    records = read_records(
        spark, data_dir, *[row["table_name"] for row in expected_tables]
    )
    type_checked = records.withColumn("reason", type_error_reason())
    line_if_rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
    validated = materialize(
        type_checked.withColumn("line", line_if_rejected), partition_by=["file_name"]
    )
    inferred_dimensions = (
        {} if dimension else infer_vector_dimensions(accepted(validated))
    )

    def resolve_layout(layout: TableLayout) -> TableLayout:
        return layout.with_dimension(
            dimension or inferred_dimensions.get(layout.name, SOURCE_DIMENSION)
        )

    def load_table(layout: TableLayout) -> None:
        lines = accepted(validated).filter(F.col("file_name") == layout.name)
        outputs.publish(
            layout.name,
            merge_lines_by_key(
                lines.select("line_id", *delivery.parse_cells(layout)), layout
            ),
        )

    for tables in layouts_by_level.values():
        run_concurrently(
            spark, *[partial(load_table, resolve_layout(layout)) for layout in tables]
        )

    report = outputs.report(
        "load_report",
        count_load_results(
            validated, create_settings_df(spark, expected_tables), max_errors
        ),
    )
    status = report.agg(
        (F.sum("failed") > 0).alias("has_failures"),
        F.bool_or("over_limit").alias("over_limit"),
    )
    nulled_counts = nulled_cells(
        accepted(validated),
        [
            resolve_layout(layout)
            for tables in layouts_by_level.values()
            for layout in tables
        ],
    )
    outputs.publish(
        "quarantine",
        select_quarantined(validated),
        reports={"load_status": status, "nulled_cells": nulled_counts},
    )
    if strict and status.first().over_limit:
        raise DataQualityError(
            f"more than {max_errors} lines of a table failed; see {outputs.path_of('quarantine')}"
        )
    return report


def load_videos_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = SOURCE_DIMENSION,
) -> DataFrame:
    """Load `videos` with typed sets and vectors. Columns missing from older exports are null."""
    layout = layouts.VIDEOS.with_dimension(dimension)
    validated = validate_records(
        read_records(spark, data_dir), layout, strict=["location_type"]
    )
    videos = merge_lines_by_key(accepted(validated), layout)
    return Outputs(spark, output_dir).publish(
        "videos", videos, quarantine=select_quarantined(validated)
    )


def merge_users_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert users from CSV into `user_profiles`. Columns missing from a line's header are left unchanged."""
    validated = validate_records(read_records(spark, data_dir), layouts.USERS)
    update_columns = [
        written(F.col(name), delivery.has_column(name)).alias(name)
        for name in layouts.USERS.columns
        if name != "userid"
    ]
    updates = accepted(validated).select("userid", "line_id", *update_columns)
    merged = upsert_columns(
        read_table(spark, data_dir, "user_profiles"), updates, ["userid"], ["line_id"]
    )
    return Outputs(spark, output_dir).publish(
        "user_profiles", merged, quarantine=select_quarantined(validated)
    )


def load_counters_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Apply the CSV increments to the three counter tables and return each counter's total.

    Increments are not idempotent, so each applied line is first recorded in the `counter_increments` ledger, keyed by
    delivery, file and position in the file, and the tables are aggregated from that ledger. The delivery ID defaults
    to a hash of the file's content: an identical file is never applied twice, and any other file is applied in full.
    To reload a delivery after appending to or correcting it, use a `delivery_id`; only unrecorded lines are then added.
    """
    outputs = Outputs(spark, output_dir)
    table_names = [layout.name for layout in COUNTER_TABLES]
    counter_lines = read_table(spark, data_dir, "csv_lines").filter(
        F.col("file_name").isin(table_names)
    )
    content_hash = F.concat_ws(
        "-",
        F.count("*"),
        F.sum(F.xxhash64("header_line", "line").cast("decimal(28,0)")),
    )
    deliveries = counter_lines.groupBy("file_name").agg(
        F.coalesce(F.lit(delivery_id), content_hash).alias("delivery")
    )
    # `deliveries` is safe to broadcast: it has one row for each of the three files.
    numbered_lines = add_row_numbers(counter_lines, ["file_name"], ["line_id"]).join(
        F.broadcast(deliveries), "file_name"
    )
    records = delivery.split_lines(materialize(numbered_lines))
    validated = {
        layout.name: validate_records(records, layout, strict=layout.counters)
        for layout in COUNTER_TABLES
    }
    ledger_key = ["delivery", "file_name", "position"]
    increments = union_all(
        [
            accepted(validated[layout.name]).select(*ledger_key, *layout.columns)
            for layout in COUNTER_TABLES
        ]
    )

    ledger = outputs.table("counter_increments", partition_by=["file_name"])
    if ledger.exists():
        increments = anti_join(increments, ledger.read().select(*ledger_key))
    rejected = union_all([select_quarantined(lines) for lines in validated.values()])
    run_concurrently(
        spark,
        lambda: ledger.add(increments),
        lambda: outputs.publish("quarantine", rejected),
    )
    applied_increments = ledger.read()

    def publish_totals(layout: TableLayout) -> DataFrame:
        table_increments = applied_increments.filter(F.col("file_name") == layout.name)
        counters = outputs.publish(
            layout.name, sum_counters(table_increments, layout.key, layout.counters)
        )
        id_columns = [
            F.lit(layout.name).alias("table_name"),
            F.col(layout.key[0]).alias("counter_key"),
        ]
        return counters.unpivot(id_columns, layout.counters, "counter_name", "total")

    return union_all(
        run_concurrently(
            spark, *[partial(publish_totals, layout) for layout in COUNTER_TABLES]
        )
    )


def load_preferences_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = SOURCE_DIMENSION,
) -> DataFrame:
    """Load `user_preferences` with typed maps, and return the keys and weight statistics of each map."""
    validated = validate_records(
        read_records(spark, data_dir), layouts.PREFERENCES.with_dimension(dimension)
    )
    preferences = merge_lines_by_key(accepted(validated), layouts.PREFERENCES)
    published = Outputs(spark, output_dir).publish(
        "user_preferences", preferences, quarantine=select_quarantined(validated)
    )
    weight_maps = published.unpivot(
        "userid", ["tag_preferences", "category_preferences"], "map_name", "weights"
    )
    return weight_maps.withColumns(weight_statistics(F.col("weights"))).drop("weights")


def repair_tags_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load `tags`, repairing lines whose `related_tags` set literal is unquoted."""
    header = ("tag", "related_tags", "category")
    validated = validate_records(
        delivery.repair_unquoted_sets(read_records(spark, data_dir, "tags"), header),
        layouts.TAGS,
    )
    tags = merge_lines_by_key(accepted(validated), layouts.TAGS, "repaired")
    return (
        Outputs(spark, output_dir)
        .publish("tags", tags, quarantine=select_quarantined(validated))
        .drop("tag_vector")
    )


def convert_set_literals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite `{...}` set literals as `[...]`, which bulk loaders accept, leaving all other cells unchanged.

    Writes the files, each with its header, to `converted`. Returns the set cell of every well-formed line.
    """
    outputs = Outputs(spark, output_dir)
    set_column = F.map_from_arrays(
        F.lit(list(SET_COLUMNS)), F.lit(list(SET_COLUMNS.values()))
    )[F.col("file_name")]
    raw_literal = text_or_default(delivery.raw_cell(set_column))
    cells = F.zip_with(
        "header",
        "cells",
        lambda name, text: F.when(
            name == set_column, braces_to_brackets(text)
        ).otherwise(text),
    )
    records = read_records(spark, data_dir, *SET_COLUMNS).withColumns(
        {
            "cells": cells,
            "set_text": braces_to_brackets(raw_literal),
            "changed": is_brace_enclosed(raw_literal),
        }
    )
    converted = records.filter(is_well_formed())
    counts = records.groupBy("file_name").agg(
        F.count_if(is_well_formed()).alias("written"),
        F.count_if("changed").alias("converted"),
        F.count_if(~is_well_formed()).alias("skipped"),
    )
    output_table = outputs.table(
        "converted", TEXT_LINES, partition_by=["file_name", "part"]
    )
    run_concurrently(
        spark,
        lambda: output_table.replace(delivery.as_csv_text(converted)),
        lambda: outputs.report("conversion_report", counts),
    )
    return converted.select("line_id", "file_name", "set_text", "changed")


def register_credentials_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert CSV credentials into `user_credentials` unless the email already exists; report each line's outcome."""
    existing = read_table(spark, data_dir, "user_credentials")
    validated = validate_records(read_records(spark, data_dir), layouts.CREDENTIALS)
    inserts = insert_if_absent(
        existing,
        accepted(validated).select("line_id", *existing.columns),
        ["email"],
        "line_id",
    )
    credentials = existing.unionByName(
        inserts.filter("applied").select(existing.columns)
    )
    return Outputs(spark, output_dir).publish(
        "credential_inserts",
        inserts.drop("password"),
        user_credentials=credentials,
        quarantine=select_quarantined(validated),
    )
