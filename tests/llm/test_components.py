"""Tests for connected components, checked against a pure-Python reference implementation."""

from __future__ import annotations

import random

import pytest

from clipyard.llm.components import connected_components
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("last_edges", [0, 40, 100_000])
def test_matches_reference_on_path_star_and_random_graphs(spark, last_edges):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(100)] + [
        (900, node) for node in range(200, 500)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    ignored_edges = [(7, None), (None, None), (2000, 2000), edges[0][::-1], edges[1]]
    components_df = connected_components(
        spark.createDataFrame(edges + ignored_edges, "node bigint, leader bigint"),
        last_edges,
    )
    assert collect_sorted_tuples(components_df) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_string_nodes_are_ordered_by_code_point_in_every_step(spark):
    path = [
        "\U0001f600",
        "\uff21",
        "\U0001f601",
        "\U0001f602",
        "\U00010000",
        "\U0001f603",
    ]
    components_df = connected_components(
        spark.createDataFrame(list(zip(path, path[1:])), "a string, b string")
    )
    assert dict(collect_sorted_tuples(components_df)) == dict.fromkeys(path, "\uff21")


def test_empty_input_returns_no_rows(spark):
    assert (
        connected_components(spark.createDataFrame([], "a string, b string")).count()
        == 0
    )
