"""Jobs that ingest folders of flat files into the raw tables read by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators.upserts import union_all, anti_join
from clipyard.sources.delivery import to_csv_record
from clipyard.sources.files import read_csv_lines, read_document_files
from clipyard.sources.folders import Folder
from clipyard.sources.formats import BULK_CSV
from clipyard.sources.layouts import PUBLISHED_LAYOUTS
from clipyard.sources.site import read_table, table_path
from clipyard.sources.staged import ENHANCED_DIR, STAGING_DIR
from clipyard.sources.tables import Outputs


def import_csv_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Import a folder of `<table>.csv` files into the `csv_lines` table in `data_dir`; return line counts per file.

    Fails if `data_dir` already contains a delivery.
    """
    return _write_delivery(read_csv_lines(spark, folder), data_dir)


def import_published_tables(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Import a `build_dataset` output folder into the `csv_lines` table in `data_dir`; return line counts per file.

    Use this to feed one deployment's data to another's load jobs. Fails if `data_dir` already contains a delivery.
    """

    def read_table_lines(name: str) -> DataFrame:
        df = Outputs(spark, folder).table(name, BULK_CSV).read()
        return df.select(
            F.lit(name), F.lit(",".join(df.columns)), to_csv_record(F.array(df.columns))
        )

    lines = union_all(
        [
            read_table_lines(name).toDF("file_name", "header_line", "line")
            for name in PUBLISHED_LAYOUTS
        ]
    )
    return _write_delivery(
        lines.select(F.monotonically_increasing_id().alias("line_id"), "*"), data_dir
    )


def import_staged_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Append the documents under `folder/staging` and `folder/enhanced` to the `staged_files` table in `data_dir`.

    Existing paths are skipped, so the job can run incrementally alongside a collector. Returns all paths in the table.
    """
    existing_dirs = [
        name
        for name in (STAGING_DIR, ENHANCED_DIR)
        if Folder(spark, f"{folder}/{name}").exists()
    ]
    if not existing_dirs:
        raise FileNotFoundError(
            f"{folder} has neither {STAGING_DIR} nor {ENHANCED_DIR}"
        )
    files = union_all(
        [read_document_files(spark, folder, name) for name in existing_dirs]
    )
    path = table_path(data_dir, "staged_files")
    if Folder(spark, path).exists():
        files = anti_join(
            files, read_table(spark, data_dir, "staged_files").select("file_path")
        )
    files.hint("rebalance").write.parquet(path, mode="append")
    return read_table(spark, data_dir, "staged_files").select("file_path")


def _write_delivery(lines: DataFrame, data_dir: str) -> DataFrame:
    lines.write.parquet(table_path(data_dir, "csv_lines"))
    return (
        read_table(lines.sparkSession, data_dir, "csv_lines")
        .groupBy("file_name")
        .count()
    )
