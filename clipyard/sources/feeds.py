"""Streaming sources for the site's raw tables."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.sources.folders import Folder
from clipyard.sources.formats import FileFormat
from clipyard.sources.site import SCHEMAS, read_table, table_path
from clipyard.sources.tables import Table

# Cap the micro-batch size to bound the work lost on interruption. A large backlog takes more batches than requested.
_MAX_FILES_PER_BATCH = 8192
_MAX_BYTES_PER_BATCH = 1 << 40
# Approximate minimum file size when splitting a micro-batch into multiple files for parallelism.
_MIN_FILE_BYTES = 1 << 20


class Feed:
    """A file streaming source that reads a raw table with its declared schema.

    If the source files can't be used directly as micro-batches, the rows are staged unchanged in `inbox_path`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, inbox_path: str
    ) -> None:
        self._spark = spark
        self._schema = SCHEMAS[name]
        self._rows = read_table(spark, data_dir, name)
        self._source = Folder(spark, table_path(data_dir, name))
        self._inbox = inbox_path
        self.size = self._source.size()

    def in_any_order(self, num_batches: int) -> DataFrame:
        """Stream the rows in approximately `num_batches` micro-batches, with no ordering guarantee.

        A directory is read in place, and later runs pick up newly arrived files. A single file is first split
        into smaller files so that an interruption doesn't lose all progress.
        """
        source = (
            self._cut_into_pieces(num_batches)
            if self._source.is_file()
            else self._source
        )
        num_files = (
            self._spark.read.format("binaryFile")
            .options(recursiveFileLookup=True)
            .load(source.path)
            .count()
        )
        return self._stream(
            source.path,
            maxFilesPerTrigger=min(
                math.ceil(num_files / num_batches) or 1, _MAX_FILES_PER_BATCH
            ),
        )

    def in_order_of(self, time_column: str, num_batches: int) -> Iterator[DataFrame]:
        """Stage the rows of all new files in consecutive `time_column` ranges, yielding the stream after each range.

        Run each yielded stream to completion so that every range is exactly one micro-batch. Progress is tracked per
        file, so late-arriving rows are emitted regardless of their timestamp. Files are marked as processed only after
        all ranges have run. If interrupted earlier, they are replayed, so the streaming query must deduplicate.
        """
        inbox = Table(self._spark, self._inbox)
        processed_files = Table(self._spark, f"{self._inbox}_files")
        metadata_fields = ("file_path", "file_size", "file_modification_time")
        pending_df = self._rows.select(
            "*",
            F.struct(*[f"_metadata.{field}" for field in metadata_fields]).alias(
                "_file"
            ),
        )
        if processed_files.exists():
            pending_df = pending_df.join(processed_files.read(), "_file", "left_anti")

        boundaries = _compute_range_boundaries(
            pending_df,
            time_column,
            max(num_batches, math.ceil(self.size / _MAX_BYTES_PER_BATCH)),
        )
        if not boundaries and inbox.exists():
            yield self._stream(self._inbox)
            return
        epoch_micros = F.unix_micros(time_column)
        # Use one empty range for an empty table so that the stream runs once and creates its output tables.
        for start, end in itertools.pairwise([-(2**63), *(boundaries or [0])]):
            inbox.add(
                pending_df.filter((epoch_micros > start) & (epoch_micros <= end)).drop(
                    "_file"
                )
            )
            yield self._stream(self._inbox)
        processed_files.add(pending_df.select("_file").distinct())

    def _cut_into_pieces(self, num_batches: int) -> Folder:
        files_per_batch = min(
            self.size // num_batches // _MIN_FILE_BYTES + 1,
            self._spark.sparkContext.defaultParallelism,
        )
        rows_per_file = self._rows.count() // (num_batches * files_per_batch) + 1
        inbox = Table(
            self._spark,
            self._inbox,
            FileFormat("parquet", {"maxRecordsPerFile": str(rows_per_file)}),
        )
        inbox.add(self._rows, f"{self.size}-{self._source.modified_at()}")
        return Folder(self._spark, self._inbox)

    def _stream(self, path: str, **options: int) -> DataFrame:
        return (
            self._spark.readStream.schema(self._schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(path)
        )


def _compute_range_boundaries(
    df: DataFrame, time_column: str, num_ranges: int
) -> list[int]:
    """Return upper bounds (epoch microseconds) of time ranges with similar row counts, or [] if `df` is empty."""
    epoch_micros = F.unix_micros(time_column)
    quantiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    boundaries, max_micros = df.agg(
        F.percentile_approx(epoch_micros, quantiles, 10 * num_ranges + 100),
        F.max(epoch_micros),
    ).first()
    return [] if max_micros is None else sorted({*boundaries[:-1], max_micros})
