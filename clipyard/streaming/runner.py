"""Run a streaming query over all available input, writing each micro-batch through a `foreachBatch` callback."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clipyard.operators.skew import deduplicate_within_batches
from clipyard.session import cached, with_settings
from clipyard.sources.feeds import Feed
from clipyard.sources.tables import Outputs

# Deduplication state must be retained for as long as duplicates can arrive, so keep it on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ROWS_PER_FILE = 30_000


class StreamJob:
    """The input feed, output store and checkpoints of a streaming job.

    The number of state partitions is fixed by the first run, so size `state_partitions` for the feed's expected
    growth, at about one partition per gigabyte. A value of 0 uses one partition per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        source_table: str,
        output_dir: str | None,
        state_partitions: int,
    ) -> None:
        self.outputs = Outputs(spark, output_dir)
        self._spark = spark
        self._partitions = state_partitions or spark.sparkContext.defaultParallelism
        self._progress = self.outputs.path_of(f"progress/{name}")
        self.feed = Feed(spark, data_dir, source_table, f"{self._progress}/inbox")

    def catch_up(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Call `write_batch(batch_df, label)` for each micro-batch not yet committed to the checkpoint.

        On restart, an interrupted batch is replayed with the same rows and label; `Table.add` skips committed labels.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark 4.1 fails to cache a batch that reports an output ordering; coalescing clears that ordering.
            with cached(batch_df.coalesce(self._partitions)) as cached_df:
                # count() evaluates every partition, which commits its state even if all writes are then skipped.
                write_batch(
                    cached_df.coalesce(cached_df.count() // _ROWS_PER_FILE + 1),
                    f"batch-{batch_id}",
                )

        settings = {
            **_STATE_STORE_CONFIG,
            "spark.sql.shuffle.partitions": str(self._partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
        )
        with with_settings(self._spark, settings):
            query = writer.option(
                "checkpointLocation", f"{self._progress}/main"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by `id_column` with no watermark, so duplicates are dropped however late they arrive.

    Each batch is pre-deduplicated to limit skew, since all rows for a hot key would otherwise go to a single task.
    """
    return deduplicate_within_batches(stream_df, id_column).dropDuplicates([id_column])
