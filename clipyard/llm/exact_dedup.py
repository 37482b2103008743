"""Exact deduplication in two passes around a Bloom filter, in built-in functions only.

The first pass adds the hash of every text to a counting Bloom filter, and keeps one bit per counter: whether it was
hit twice. The second pass looks each row up in those bits. A row with a clear bit is certainly unique and goes
straight to the result. Only the others are shuffled, and grouped by their SHA-256, which undoes false alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.llm.bloom import MAX_FILTER_MB, BloomFilter
from clipyard.llm.frames import (
    wrap_rows,
    checkpoint_and_free_shuffle,
    text_or_empty,
    unwrap_rows,
)
from clipyard.session import task_count


def mark_exact_duplicates(
    documents: DataFrame,
    content: Column | None = None,
    max_filter_mb: float = MAX_FILTER_MB,
) -> DataFrame:
    """Every row with `text_sha256`, and with `keep_id`, `group_size` and `kept` for its group of equal texts.

    `content` is what is compared, by default the column `text`; null counts as empty. The largest `doc_id` of a
    group stays, and a null id is the smallest. Of repeated rows with that id exactly one is `kept`. Input columns
    with the names of the added ones are replaced. Texts are compared whole, and an empty table gives an empty one.

    The counters are distributed and grow with the input. The bits that are broadcast are folded into at most
    `max_filter_mb`; a filter that is too small sends more rows through the shuffle, but changes no result.
    """
    content = text_or_empty() if content is None else F.coalesce(content, F.lit(""))
    hashed = wrap_rows(documents, doc_id=F.col("doc_id"), digest=F.sha2(content, 256))
    suspects, others = BloomFilter.of(hashed, "digest", 2, max_filter_mb).split(hashed)
    unique = others.select(
        "row",
        "digest",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
        F.lit(True).alias("kept"),
    )
    marked = unique.unionByName(
        _group_duplicates(checkpoint_and_free_shuffle(suspects))
    )
    return unwrap_rows(
        marked,
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=F.col("kept"),
        text_sha256=F.col("digest"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    content: Column | None = None,
    max_filter_mb: float = MAX_FILTER_MB,
) -> DataFrame:
    """The rows that `mark_exact_copies` keeps, unchanged."""
    carried = wrap_rows(
        documents,
        doc_id=F.col("doc_id"),
        text=F.col("text") if content is None else content,
    )
    return unwrap_rows(
        mark_exact_duplicates(carried, max_filter_mb=max_filter_mb).filter("kept")
    )


def _group_duplicates(suspects: DataFrame) -> DataFrame:
    """Group rows by digest in salted slices, so that a group of any size is spread over all tasks."""
    salted = suspects.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(task_count(suspects.sparkSession)))
    )
    group = Window.partitionBy("digest")
    totals = (
        salted.groupBy("digest", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumns(
            {
                "keep_id": F.max("keep_id").over(group),
                "group_size": F.sum("group_size").over(group),
            }
        )
    )
    in_slice = Window.partitionBy("digest", "salt").orderBy(F.desc("doc_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.row_number().over(in_slice) == 1
    )
    return salted.join(totals, ["digest", "salt"]).select(
        "row", "digest", "keep_id", "group_size", kept.alias("kept")
    )
