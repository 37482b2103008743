"""Job that loads a CSV delivery and generates embeddings from its text columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.json_text import is_json_object
from clipyard.operators.integrity import create_settings_df
from clipyard.operators.loading import merge_lines_by_key
from clipyard.operators.upserts import union_all
from clipyard.operators.vectors.embedding import Encoder, HashingEncoder, embed_texts
from clipyard.operators.vectors.reduction import load_or_fit_pca_models
from clipyard.session import run_concurrently
from clipyard.sources import layouts
from clipyard.sources.delivery import (
    accepted,
    cell,
    validate_records,
    select_quarantined,
    read_records,
)
from clipyard.sources.folders import materialize
from clipyard.sources.tables import Outputs

STANDARD_MAPPING = {
    "videos": dict(text="description", vector_column="content_features", size=16),
    "tags": dict(text="tag", vector_column="tag_vector", size=8),
    "user_preferences": dict(
        text="tag_preferences", vector_column="preference_vector", size=16
    ),
}


def embed_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping: Mapping[str, Mapping] = STANDARD_MAPPING,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Load the mapped tables of a delivery and populate each table's vector column by embedding a text column.

    `mapping` sets each table's `text`, `vector_column` and `size`. A table without a published layout also needs a
    `key`, and may list extra text `columns`. For a weight map, the keys are embedded. Vectors in the input are ignored,
    and rows without text get a null vector. Tables with the same `size` share a PCA model, which later loads into the
    same folder reuse. Skipped lines go to `quarantine`, and `embedding_report` counts rows, skipped lines and vectors.
    """
    outputs = Outputs(spark, output_dir)
    records = read_records(spark, data_dir, *mapping)
    table_layouts = {
        name: _resolve_layout(name, config) for name, config in mapping.items()
    }
    validated_dfs = {
        name: validate_records(records, layout)
        for name, layout in table_layouts.items()
    }

    def encode_table(name: str) -> DataFrame:
        layout = table_layouts[name]
        lines = accepted(validated_dfs[name]).withColumn(
            "_text", _source_text(layout, mapping[name]["text"])
        )
        merged_df = (
            merge_lines_by_key(lines, layout, "_text")
            .select(F.struct(*layout.columns), "_text")
            .toDF("row", "text")
        )
        return materialize(embed_texts(merged_df, encoder))

    write_quarantine = partial(
        outputs.publish,
        "quarantine",
        union_all([select_quarantined(lines) for lines in validated_dfs.values()]),
    )
    quarantined_df, *encoded_dfs = run_concurrently(
        spark, write_quarantine, *[partial(encode_table, name) for name in mapping]
    )
    pca_models = load_or_fit_pca_models(
        encoded_dfs, [config["size"] for config in mapping.values()], encoder, outputs
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        vector_column = mapping[name]["vector_column"]
        pca_model = pca_models[mapping[name]["size"]]
        embedding = pca_model.project(F.col("vector")).cast("array<float>")
        outputs.publish(
            name,
            df.select(
                F.col("row").withField(vector_column, embedding).alias("row")
            ).select("row.*"),
        )
        row_key = F.concat_ws(
            " ", *[F.col("row")[key_column] for key_column in table_layouts[name].key]
        )
        embeddings_df = df.select(
            F.lit(name), row_key, F.lit(vector_column), "text", embedding
        )
        return embeddings_df.toDF(
            "table_name", "row_key", "vector_column", "source_text", "embedding"
        )

    result = union_all(
        run_concurrently(
            spark,
            *[partial(write_table, *table) for table in zip(mapping, encoded_dfs)],
        )
    )
    table_names_df = create_settings_df(
        spark, [dict(table_name=name) for name in mapping]
    )
    by_table = union_all(
        [
            table_names_df,
            result,
            quarantined_df.selectExpr("file_name AS table_name", "reason"),
        ]
    ).groupBy("table_name")
    metric_columns = {"loaded": "row_key", "skipped": "reason", "vectors": "embedding"}
    outputs.report(
        "embedding_report",
        by_table.agg(
            *[F.count(column).alias(name) for name, column in metric_columns.items()]
        ),
    )
    return result


def _resolve_layout(name: str, config: Mapping) -> layouts.TableLayout:
    """Return the table's published layout, if any, extended with the key and columns from its mapping entry."""
    layout = layouts.PUBLISHED_LAYOUTS.get(name, layouts.TableLayout(name, (), {}))
    key = (config["key"],) if "key" in config else layout.key
    if not key or layout.counters:
        raise ValueError(f"{name} can be embedded only if it has a key and no counters")
    column_types = {
        key_column: layouts.UUID if key_column.endswith("id") else layouts.TEXT
        for key_column in key
    }
    column_types = (
        dict.fromkeys([*key, config["text"], *config.get("columns", ())], layouts.TEXT)
        | column_types
    )
    new_columns = {
        column: column_type
        for column, column_type in column_types.items()
        if column not in layout.columns
    }
    return replace(layout, key=key, columns={**layout.columns, **new_columns})


def _source_text(layout: layouts.TableLayout, column: str) -> Column:
    text = cell(column)
    if layout.columns[column] is layouts.WEIGHTS:
        return F.when(
            is_json_object(text),
            F.array_join(F.array_distinct(F.json_object_keys(text)), " "),
        )
    return text
