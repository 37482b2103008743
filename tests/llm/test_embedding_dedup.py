"""Tests for embedding deduplication against brute-force cosine similarity, and for the estimator's error bounds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from clipyard.llm import queries
from clipyard.llm.embedding_dedup import RotationCodes, cluster_embeddings
from tests.brute_force import normalize_rows
from tests.llm.support import (
    find_connected_components,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_query_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(
                rng, base_vectors, rng.uniform(0.89, 0.91, (1000, 1))
            ),
        ]
    ).astype(np.float32)
    rows = [
        dict(vec_id=vec_id, embedding=vector, label=vec_id % 3)
        for vec_id, vector in enumerate(vectors)
    ]
    degrees = np.array(
        collect_sorted_tuples(
            queries.embedding_links(spark, write_corpus(tmp_path, embeddings=rows))
        )
    )[:, 1]
    expected_degrees = brute_force_adjacency(vectors.astype(float)).sum(axis=1)
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum() > 800


def test_matches_brute_force_with_oversized_cell_duplicates_and_chain(spark):
    rng = np.random.default_rng(1)
    background = normalize_rows(rng.normal(size=(150, 16)))
    dense_cluster = make_vectors_at_cosine(rng, np.tile(background[0], (100, 1)), 0.99)
    chain = np.pad(
        [[math.cos(step * 0.3), math.sin(step * 0.3)] for step in range(8)],
        ((0, 0), (0, 14)),
    )
    vectors = rng.permutation(
        np.vstack(
            [
                background,
                dense_cluster,
                np.tile(dense_cluster[:2], (20, 1)),
                3 * dense_cluster[:1],
                chain,
            ]
        )
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    adjacency = brute_force_adjacency(vectors)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), cluster_id, cluster_id == vec_id)
        for vec_id, cluster_id in components.items()
    ]
    assert (
        collect_sorted_tuples(cluster_embeddings(embeddings_df, cell_size=16))
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 0.0]),
        (11, [1e-300, 0.0]),
        (11, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(12, [1.0, 0.0, 0.0]), (13, [2.0]), (14, [-2.0])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
        "kept",
        "cells",
    )
    assert collect_sorted_tuples(cluster_embeddings(embeddings_df)) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        (10, 1, 10, True),
        *[(11, 1, 10, False)] * 2,
        *[(vec_id, 0, vec_id, True) for vec_id in (12, 13, 14)],
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.embedding_links(spark, write_corpus(tmp_path)).count() == 0


@pytest.mark.parametrize(("dimension", "cosine"), [(64, 0.9), (64, 0.2), (300, 0.9)])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimension, cosine):
    rng = np.random.default_rng(2)
    quantizer = RotationCodes(confidence=2)
    indices = np.arange(2000)
    base_vectors = normalize_rows(rng.normal(size=(2000, dimension)))
    signs, factors = quantizer.encode(
        np.vstack([base_vectors, make_vectors_at_cosine(rng, base_vectors, cosine)])
    )
    estimates, *errors = quantizer.estimate(
        dimension, signs, factors, indices, indices + 2000
    )
    assert estimates.diagonal().mean() == pytest.approx(cosine, abs=0.005)
    assert (
        0.002
        < (
            estimates.diagonal() + quantizer.margin(dimension, cosine, *errors) < cosine
        ).mean()
        < 0.035
    )
