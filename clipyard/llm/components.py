"""Connected components of a graph of any size, by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.frames import checkpoint_and_free_shuffle


def connected_components(edges: DataFrame, last_edges: int = 100_000) -> DataFrame:
    """`node` and `component`, the smallest node that it can reach, for each node that is linked to another.

    `edges` has two columns of one sortable type. Direction, repeats, loops and edges with a null end are ignored.

    In each step every node moves to a leader among itself and its neighbours, and the edges between leaders are what
    remains. The first step leads to the smallest id, which finishes stars and cliques at once. Later ones draw a new
    random order, so that a graph of any shape needs a logarithmic number of steps. A hub's edges are aggregated before
    the shuffle, and every join is between written tables, where adaptive execution can split a hot key.

    A step takes as many jobs for ten edges as for a billion. So once no more than `last_edges` are left between the
    leaders, a task merges those. The number bounds that task's memory and changes no result.
    """
    remaining = checkpoint_and_free_shuffle(_normalize_edges(edges))
    steps = []
    while not steps or remaining.count() > last_edges:
        steps.append(checkpoint_and_free_shuffle(_elect_leaders(remaining, len(steps))))
        remaining = checkpoint_and_free_shuffle(
            _normalize_edges(_contract_edges(remaining, steps[-1]))
        )
    roots = reduce(
        _compose_leaders,
        reversed(steps),
        checkpoint_and_free_shuffle(_resolve_final_leaders(remaining)),
    )
    if len(steps) == 1:
        # No random order was drawn, so every root is the smallest of its component.
        return roots.toDF("node", "component")
    roots = checkpoint_and_free_shuffle(roots)
    smallest = checkpoint_and_free_shuffle(
        roots.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return roots.join(smallest, "leader").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ends = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return ends.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    a_leads = (
        F.xxhash64(F.lit(step), "a") < F.xxhash64(F.lit(step), "b")
        if step
        else F.lit(True)
    )
    offers = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_leads, F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    best = (
        F.min_by("offer", F.xxhash64(F.lit(step), "offer")) if step else F.min("offer")
    )
    return offers.groupBy("node").agg(best.alias("leader"))


def _resolve_final_leaders(edges: DataFrame) -> DataFrame:
    """For each end of a bounded number of edges, the smallest node that they connect it to."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = {}

        def root(node):
            while (above := leaders.setdefault(node, node)) != node:
                leaders[node], node = leaders[above], above
            return node

        for batch in batches:
            kind = batch["a"].type
            for ends in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted(map(root, ends))
                leaders[high] = low
        if nodes := list(leaders):
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, kind),
                    "leader": pa.array(map(root, nodes), kind),
                }
            )

    return edges.coalesce(1).mapInArrow(merge, edges.toDF("node", "leader").schema)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    moved = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    return moved.select("leader_a", "leader_b")


def _compose_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    chained = earlier.join(later.toDF("leader", "root"), "leader", "left")
    return chained.select("node", F.coalesce("root", "leader").alias("leader"))
