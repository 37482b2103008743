"""Tests for temperature-based source mixing: the fitted exponent and the per-source token budgets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipyard.llm import queries
from clipyard.llm.mixing import MixTarget, mix_sources
from tests.llm.support import assert_no_python_udfs, with_conflicting_columns
from tests.support import read_raw_rows, collect_sorted_tuples

MAX_DOC_LENGTH = 20


@pytest.fixture
def lopsided(spark):
    """Return documents skewed across four sources, including one dominant source and one null source."""
    source_expr = "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 10 = 1 THEN 'b' WHEN id % 10 < 4 THEN 'c' ELSE 'hot' END"
    return spark.range(3000).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        f"pmod(hash(id), {MAX_DOC_LENGTH}) + 1 AS n",
    )


def test_meets_entropy_target_and_fills_token_budgets_evenly(lopsided):
    mixture = mix_sources(lopsided, MixTarget(entropy=0.9, max_epochs=10), F.col("n"))
    source_stats = collect_sorted_tuples(
        mixture.sources, "source", "documents", "tokens", "weight", "budget"
    )
    tokens, weights = np.array([row[2:4] for row in source_stats]).T
    assert weights == pytest.approx(
        tokens**mixture.exponent / (tokens**mixture.exponent).sum()
    )
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.9, abs=1e-5
    )

    rows = collect_sorted_tuples(
        mixture.rows, "source", "doc_id", "epoch", "n_tokens", "position"
    )
    assert len({row[1:3] for row in rows}) == len(rows)
    for source, num_docs, _, weight, budget in source_stats:
        source_rows = [row for row in rows if row[0] == source]
        assert (
            budget
            == round(weight * tokens.sum())
            <= sum(row[3] for row in source_rows)
            < budget + MAX_DOC_LENGTH
        )
        assert sum(row[3] for row in source_rows if row[4] < 0.25) == pytest.approx(
            budget / 4, abs=MAX_DOC_LENGTH
        )
        sample_counts = Counter(row[1] for row in source_rows)
        assert (
            max(sample_counts.values())
            - (min(sample_counts.values()) if len(sample_counts) == num_docs else 0)
            <= 1
        )


def test_max_epochs_constrains_exponent_and_sampling_is_independent_of_partitioning(
    lopsided,
):
    target = MixTarget(entropy=1, max_epochs=1, budget=0.5)
    mixture = mix_sources(lopsided, target, F.col("n"))
    epochs = [
        budget / tokens
        for budget, tokens in collect_sorted_tuples(mixture.sources, "budget", "tokens")
    ]
    assert 0 < mixture.exponent < 1 and max(epochs) == 1
    rows = collect_sorted_tuples(mixture.rows)
    assert {row[-2] for row in rows} == {0}
    assert rows == collect_sorted_tuples(
        mix_sources(lopsided.repartition(5), target, F.col("n")).rows
    )
    assert rows != collect_sorted_tuples(
        mix_sources(lopsided, target, F.col("n"), seed=1).rows
    )


def test_keeps_all_edge_case_rows_of_only_source_with_tokens(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 200_000),
        (2, "a", None),
        (3, "a", ""),
        (4, "b", " "),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string, text string"),
        "epoch",
        "budget",
    )
    mixed_rows = collect_sorted_tuples(
        mix_sources(docs_df).rows, "doc_id", "n_tokens", "epoch", "budget"
    )
    assert mixed_rows == [
        (*row, 0, "budget") for row in [(None, 200_000), (1, 2), (1, 2), (2, 0), (3, 0)]
    ]


def test_handles_empty_input_and_rejects_infeasible_target(lopsided):
    assert mix_sources(lopsided.limit(0), tokens=F.col("n")).rows.count() == 0
    with pytest.raises(ValueError, match="within max_epochs"):
        MixTarget(max_epochs=1, budget=2)


def test_query_preserves_total_token_count_without_python_udfs(spark, sample_dir):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_raw_rows(sample_dir, "documents")
    }
    result_df = queries.source_mixture(spark, sample_dir)
    assert_no_python_udfs(result_df)
    sampled_rows = collect_sorted_tuples(result_df, "doc_id", "n_tokens")
    assert set(sampled_rows) <= set(word_counts.items())
    assert sum(n_tokens for _, n_tokens in sampled_rows) == pytest.approx(
        sum(word_counts.values()), rel=0.05
    )
