"""Tests for Order MinHash near-duplicate detection, checked against brute-force pairwise alignment."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clipyard.llm import near_dedup, queries
from clipyard.llm.near_dedup import (
    OrderMinHash,
    bounded_lcs_length,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    documents,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import read_raw_rows, collect_sorted_tuples


def lcs_length(a: list, b: list) -> int:
    """Return the longest common subsequence length, computing the full dynamic programming table row by row."""
    dp_row = np.zeros(len(b) + 1, int)
    b_array = np.array(b)
    for item in a:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (b_array == item))
        )
    return dp_row[-1]


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    tokenized_docs = [text.lower().split() for text in texts]
    shingles = [
        [
            hash(tuple(words[start : start + 5]))
            for start in range(max(1, len(words) - 4))
        ]
        for words in tokenized_docs
    ]
    shingle_counts = list(map(Counter, shingles))
    edges = []
    inverted_index = defaultdict(list)
    for doc_id, counts in enumerate(shingle_counts):
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(postings, 2)
    }:
        min_overlap = 4 * (len(shingles[a]) + len(shingles[b])) / 9
        if (
            shingle_counts[a] & shingle_counts[b]
        ).total() >= min_overlap and lcs_length(
            shingles[a], shingles[b]
        ) >= min_overlap:
            edges.append((a, b))
    return sorted(find_connected_components(range(len(texts)), edges).items())


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position in rng.choices(range(len(words)), k=num_edits):
        words[position : position + rng.randrange(2)] = generate_words(rng, 1)
    return words


def test_query_matches_brute_force_clusters(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_raw_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_tuples(
        queries.near_copies(spark, sample_dir), "doc_id", "class_id"
    ) == brute_force_clusters(texts)


def test_matches_brute_force_near_threshold_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_SHINGLES_PER_BLOCK", 20_000)
    rng = random.Random(0)
    base, shared_prefix, revision = (
        generate_words(rng, count) for count in (150, 100, 100)
    )
    texts = [apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(90)] + [
        apply_random_edits(rng, base, 1) for _ in range(5)
    ]
    texts += [
        shared_prefix + generate_words(rng, length) for length in range(60, 3, -1)
    ]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(15)]
    texts += [base[75:] + base[:75], base[:10] * 20, base[:10] * 22, base[:10] * 40]
    texts = list(map(" ".join, texts))
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts)), "doc_id", "class_id"
    ) == brute_force_clusters(texts)


def test_handles_edge_case_rows(spark):
    long_doc = generate_words(random.Random(1), 30_000)
    texts = [
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "two words",
        "one",
        "one",
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, None, 5, 5, 6, 7]), "kept", "class_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (None,),
        (0,),
        (3,),
        (5,),
        (5,),
        (6,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(shingle_words=1, sketch_length=2, sketches=4000)
    rng = random.Random(2)
    words = generate_words(rng, 200)
    original, *variants = (
        minhash.sketch(minhash.shingles(" ".join(text)))
        for text in (
            words,
            words[:160],
            words[::-1],
            words[100:] + words[:100],
            words * 2,
        )
    )
    assert [(original == variant).mean() for variant in variants] == pytest.approx(
        [0.64, 0, 0.5, 0.25], abs=0.03
    )


@pytest.mark.parametrize("size", [1, 30, 2500])
def test_banded_lcs_is_exact_when_threshold_is_reachable(size):
    rng = random.Random(size)
    a = rng.choices(range(4), k=size)
    for b in (
        rng.choices(range(4), k=size + 3),
        a[size // 5 :] + [9],
        [9] * (size // 3) + a,
    ):
        expected = lcs_length(a, b)
        assert (
            bounded_lcs_length(a, b, expected)
            == bounded_lcs_length(b, a, expected)
            == bounded_lcs_length(a, b, 0)
            == expected
        )
        assert bounded_lcs_length(a, b, expected + 1) <= expected
