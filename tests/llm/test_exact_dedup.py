"""Tests for exact deduplication: duplicates are grouped correctly and unique rows bypass the shuffle."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clipyard.llm import queries, queries_sql
from clipyard.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from clipyard.llm.text import ascii_lower
from tests.llm.support import assert_no_python_udfs, documents, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_tuples


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.exact_copies(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert_matches_sql(result_df, sample_dir, queries_sql.EXACT_COPIES)


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    long_text = "é" * 500_000
    texts = [
        "Ab É",
        "aB É",
        "ab é",
        None,
        "",
        " ",
        long_text + "X",
        long_text + "x",
        long_text + "y",
    ]
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, texts), "Kept"),
        ascii_lower(F.col("text")),
    )
    rows = collect_sorted_tuples(
        marked_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256", "digest"
    )
    assert [row[1:3] for row in rows] == [
        (1, 2),
        (1, 2),
        (2, 1),
        (4, 2),
        (4, 2),
        (5, 1),
        (7, 2),
        (7, 2),
        (8, 1),
    ]
    assert all(kept == (doc_id == keep_id) for doc_id, keep_id, _, kept, *_ in rows)
    assert rows[0][4:] == (hashlib.sha256("ab É".encode()).hexdigest(), "digest")


def test_keeps_one_row_per_group_and_treats_null_id_as_smallest(spark):
    docs_df = with_conflicting_columns(
        documents(spark, "aaabbcc", [1, 2, 2, None, 3, None, None]), "kept", "keep_id"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "text", "doc_id", "kept") == [
        ("a", 2, "kept"),
        ("b", 3, "kept"),
        ("c", None, "kept"),
    ]


@pytest.mark.parametrize(
    ("max_filter_mb", "most_false_alarms"), [(256, 200), (0, 2000)]
)
def test_unique_rows_bypass_shuffle_with_hot_key(
    spark, max_filter_mb, most_false_alarms
):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    marked_df = mark_exact_duplicates(docs_df, max_filter_mb=max_filter_mb)
    group_counts = collect_sorted_tuples(
        marked_df.groupBy("group_size", "kept").count()
    )
    assert group_counts == [(1, True, 20_000), (10_000, False, 9999), (10_000, True, 1)]
    file_metadata = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in marked_df.inputFiles()
    ]
    num_shuffled_rows = sum(
        metadata.num_rows
        for metadata in file_metadata
        if "digest" in metadata.schema.names
    )
    assert 10_000 <= num_shuffled_rows <= 10_000 + most_false_alarms


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0
