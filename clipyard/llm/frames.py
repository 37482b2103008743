"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.session import with_settings
from clipyard.sources.folders import materialize


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct alongside the working columns, to avoid column name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def unwrap_rows(wrapped: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and append `new_columns`, which replace any of the same name."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    original_columns = [F.col("row")[name].alias(name) for name in names]
    return wrapped.select(
        *original_columns, *[column.alias(name) for name, column in new_columns.items()]
    )


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared folder and delete the shuffle files used to compute it.

    Retries no longer need those files, and they would otherwise fill the disks until the next garbage collection.
    """
    with with_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at 8 MB.

    This limits memory use, since an executor and its Python worker each hold several batches at once.
    """
    return with_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_examples` rows of `labels` (`doc_id`, `label`), sampled by id hash.

    Labels other than 0 and 1 are dropped. Only the sampled labels are broadcast, so no text is shuffled.
    """
    valid_labels = labels.select("doc_id", "label").filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "text", F.col("label").cast("int")
    )
