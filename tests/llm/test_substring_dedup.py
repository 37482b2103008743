"""Tests for substring deduplication, checked against a brute-force sliding-window implementation."""

from __future__ import annotations

import random

import pytest

from clipyard.llm import queries, queries_sql
from clipyard.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_tuples


def brute_force_dedup(
    words_by_doc: dict[int, list[str]], width: int
) -> dict[int, list[str]]:
    seen_windows, deduped = set(), {}
    for doc_id, words in sorted(words_by_doc.items()):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        deduped[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen_windows.update(windows)
    return deduped


def assert_matches_brute_force(
    spark, texts: list[list[str]], width: int, partitions: int
) -> None:
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    deduped_df = remove_repeated_passages(
        documents(spark, map(" ".join, texts), doc_ids).repartition(partitions), width
    )
    rows = collect_sorted_tuples(deduped_df, "doc_id", "text", "n_words", "n_removed")
    originals = dict(zip(doc_ids, texts))
    assert {doc_id: text.split() for doc_id, text, *_ in rows} == brute_force_dedup(
        originals, width
    )
    assert all(
        len(originals[doc_id]) == n_words == len(text.split()) + n_removed
        for doc_id, text, n_words, n_removed in rows
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.passage_removals(spark, sample_dir),
        sample_dir,
        queries_sql.PASSAGE_REMOVALS,
    )


def test_matches_brute_force_for_boundary_length_passages_at_every_alignment(spark):
    rng, texts = random.Random(1), []
    for offset in range(27):
        for length in (49, 50, 51):
            passage = generate_words(rng, length)
            texts += [
                generate_words(rng, prefix_len)
                + passage
                + generate_words(rng, prefix_len % 3)
                for prefix_len in (offset, 7)
            ]
    assert_matches_brute_force(spark, texts, 50, partitions=12)


@pytest.mark.parametrize("width", [1, 7, 8])
def test_matches_brute_force_on_repetitive_texts_with_three_word_vocabulary(
    spark, width
):
    rng = random.Random(width)
    assert_matches_brute_force(
        spark,
        [rng.choices("abc", k=rng.randrange(60)) for _ in range(80)],
        width,
        partitions=8,
    )


def test_preserves_whitespace_and_other_columns_in_edge_case_rows(spark):
    long_text = "z " * 300_000
    texts = [
        "a b c a b c",
        "x\n a\tb\x0bc  y\nq",
        "a b\N{NO-BREAK SPACE}c A b c",
        None,
        "",
        long_text,
        long_text,
        long_text,
        "a b c",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, None]), "n_words", "passages"
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, 3),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "cut",
    ) == [
        (None, "a b c", 3, 0, "cut"),
        (0, texts[0], 6, 0, "cut"),
        (1, "x\n y\nq", 6, 3, "cut"),
        (2, texts[2], 5, 0, "cut"),
        (3, None, 0, 0, "cut"),
        (4, "", 0, 0, "cut"),
        (5, long_text, 300_000, 0, "cut"),
        *[(6, "", 300_000, 300_000, "cut")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
