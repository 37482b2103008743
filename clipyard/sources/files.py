"""Readers for plain CSV and JSON files produced by other installations and collectors."""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.functions.reuse import bind_once
from clipyard.session import task_count
from clipyard.sources.delivery import cell_value
from clipyard.sources.folders import Folder, materialize
from clipyard.sources.formats import STANDARD_CSV, FileFormat
from clipyard.sources.layouts import TableLayout
from clipyard.sources.site import SCHEMAS

# Number of low bits in a line ID that hold the line's position in its file. The high bits hold the file number.
_LINE_OFFSET_BITS = 44


def read_typed_csv(
    spark: SparkSession,
    path: str,
    layout: TableLayout,
    dialect: FileFormat = STANDARD_CSV,
) -> DataFrame:
    """Read well-formed CSV files with a common header into the layout's typed columns. Missing columns are null."""
    raw_df = spark.read.options(**dialect.options).csv(path)
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in layout.columns
        if name not in raw_df.columns
    }
    typed_cols = [
        bind_once(cell_value(F.col(name)), cell_type.parse).alias(name)
        for name, cell_type in layout.columns.items()
    ]
    return raw_df.withColumns(missing_cols).select(typed_cols)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `<table>.csv` files in a directory as delivery lines with increasing line IDs.

    Large files are read in splits, and each split numbers its lines from a multiple of its byte offset. This
    leaves gaps in the IDs, but no task needs the line counts of earlier splits.
    """
    lines_df = spark.read.text(folder, pathGlobFilter="*.csv").select(
        F.regexp_replace("_metadata.file_name", r"\.csv\z", "").alias("file_name"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("sequence"),
        F.col("value").alias("line"),
    )
    header = F.translate(
        F.min_by("line", "sequence"), '\N{BYTE ORDER MARK}"', ""
    ).alias("header_line")
    headers_df = lines_df.filter(F.col("offset") == 0).groupBy("file_name").agg(header)
    files_df = materialize(
        headers_df.withColumn(
            "number", F.row_number().over(Window.orderBy("file_name"))
        )
    )
    position = F.col("offset") * 2 + F.row_number().over(
        Window.partitionBy("file_name", "offset").orderBy("sequence")
    )
    line_id = F.shiftleft(F.col("number").cast("bigint"), _LINE_OFFSET_BITS) + F.col(
        "place"
    )
    data_df = lines_df.withColumn("place", position).filter(F.col("place") > 1)
    return data_df.join(files_df, "file_name").select(
        line_id.alias("line_id"), "file_name", "header_line", "line"
    )


def read_document_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the JSON files in `root/name` as rows of `file_path` and `body`.

    Spark's readers treat files whose names start with '_' as hidden, but a video ID may start with an
    underscore. Those files are listed and read with PyArrow on the executors.
    """
    folder = Folder(spark, f"{root}/{name}")
    visible_df = spark.read.text(
        folder.path, wholetext=True, pathGlobFilter="*.json"
    ).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("value").alias("body"),
    )
    uri = folder.uri()

    def list_hidden_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(uri)
        entries = (
            entry.base_name for entry in fs.get_file_info(FileSelector(directory))
        )
        yield pa.record_batch(
            {"name": pa.array(fnmatch.filter(entries, "_*.json"), pa.string())}
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name in batch["name"].to_pylist():
                with fs.open_input_file(f"{directory}/{file_name}") as stream:
                    yield pa.record_batch(
                        {
                            "file_path": [file_name],
                            "body": [stream.read().decode(errors="replace")],
                        }
                    )

    file_names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_hidden_files, "name string"
    )
    hidden_df = file_names_df.repartition(task_count(spark)).mapInArrow(
        read_files, SCHEMAS["staged_files"]
    )
    return visible_df.union(hidden_df).withColumn(
        "file_path", F.concat(F.lit(f"{name}/"), "file_path")
    )
