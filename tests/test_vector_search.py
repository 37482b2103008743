"""Force each code path of the search operators on small inputs and compare with a brute-force score matrix."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipyard.operators.tiling import TILE_KEYS, Tiling
from clipyard.operators.vectors import audit, cells
from clipyard.operators.vectors.audit import (
    Goal,
    calibrate_search_effort,
    recall,
    score_share,
)
from clipyard.operators.vectors.factor_search import search_by_factors
from clipyard.operators.vectors.index import VectorIndex
from clipyard.operators.vectors.packing import pack, materialize_packed, unpack_vector
from clipyard.operators.vectors.scoring import EMPTY_FLAT_HITS, Ranking
from clipyard.operators.vectors.search import exact_search, search_cells, round_scores
from clipyard.operators.vectors.sparse_search import (
    search_sparse_vectors,
    build_sparse_vectors,
)
from clipyard.operators.vectors.sums import compute_weighted_sums
from clipyard.session import with_settings
from clipyard.sources.folders import materialize
from tests.brute_force import RankingComparison, normalize_rows
from tests.support import get_physical_plan, collect_sorted_tuples


def ids(matrix) -> list[str]:
    return [f"{i:05d}" for i in range(len(matrix))]


def make_vectors_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"id": ids(matrix), "vector": matrix.tolist()})
    )


def make_excluded_pairs_df(spark, excluded_mask):
    rows, columns = np.nonzero(excluded_mask)
    table = pa.table(
        {
            "query_id": np.array(ids(excluded_mask))[rows],
            "item_id": np.array(ids(excluded_mask.T))[columns],
        }
    )
    return spark.createDataFrame(table)


def compare_with_brute_force(
    hits_df, scores, excluded_mask, limit
) -> RankingComparison:
    masked_scores = np.where(excluded_mask, np.nan, scores)
    return RankingComparison(
        collect_sorted_tuples(round_scores(hits_df)),
        ids(scores),
        ids(scores.T),
        masked_scores,
        limit,
    )


def test_packing_preserves_float_values_and_double_direction(spark):
    rows = [
        ("a", [3.0, -4.0]),
        ("b", [3 * 2.0**120, -4 * 2.0**120]),
        ("c", [-3.0, 4.0]),
    ]
    floats_df = pack(spark.createDataFrame(rows, "id string, vector array<float>"))
    assert (
        collect_sorted_tuples(floats_df.select("id", unpack_vector(F.col("vector"))))
        == rows
    )
    (_, base), (_, scaled), (_, negated) = collect_sorted_tuples(
        floats_df, "id", "direction"
    )
    assert base == scaled != negated

    doubles_df = pack(make_vectors_df(spark, np.array([[3e50, -4e50]])))
    assert collect_sorted_tuples(doubles_df.select(unpack_vector(F.col("vector")))) == [
        (pytest.approx([0.6, -0.8]),)
    ]


def test_broadcast_and_tiled_search_match_including_tie_breaks(spark):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(30, 6))
    items = np.tile(rng.normal(size=(20, 6)), (4, 1))
    excluded_mask = rng.random((30, 80)) < 0.3
    excluded_mask[0], excluded_mask[1, 2:] = True, True
    queries_df = make_vectors_df(spark, queries)
    items_df = make_vectors_df(spark, items).repartition(3)
    excluded_df = make_excluded_pairs_df(spark, excluded_mask)
    single_cell_dfs = [
        materialize(df.withColumn("cell", F.lit(0))) for df in (queries_df, items_df)
    ]
    cosines = normalize_rows(queries) @ normalize_rows(items).T
    top_indices = np.argsort(
        np.where(excluded_mask, np.inf, -cosines.round(6)), axis=1, kind="stable"
    )[:, :5]
    expected = [
        (f"{q:05d}", p + 1, f"{i:05d}")
        for q, row in enumerate(top_indices)
        for p, i in enumerate(row)
        if not excluded_mask[q, i]
    ]
    for hits_df in (
        exact_search(queries_df, items_df, Ranking(5), excluded_df),
        exact_search(
            queries_df, items_df, Ranking(5), excluded_df, broadcast_queries=3
        ),
        search_cells(*single_cell_dfs, Ranking(5), excluded_df, tile=(4, 3)),
    ):
        assert (
            collect_sorted_tuples(hits_df, "query_id", "position", "item_id")
            == expected
        )
        assert "NestedLoop" not in get_physical_plan(hits_df)


def test_tiling_splits_skewed_cell_and_joins_each_pair_once(spark):
    df = spark.range(600).select(
        "id", F.when(F.col("id") < 400, -1).otherwise(F.col("id")).alias("cell")
    )
    tiling = Tiling.by_cell(df, df, 50, 50)
    assert tiling.left.groupBy(*TILE_KEYS).count().agg(F.max("count")).first()[0] < 80
    pairs_df = tiling.left.join(
        tiling.right.withColumnRenamed("id", "other"), TILE_KEYS
    ).select("id", "other")
    assert pairs_df.count() == pairs_df.distinct().count() == 400**2 + 200


@pytest.mark.parametrize("spread", [0.1, 10.0], ids=["clustered", "shapeless"])
def test_index_meets_recall_target_on_clustered_and_unclustered_data(
    spark, output_dir, spread
):
    rng = np.random.default_rng(1)
    items = np.repeat(rng.normal(size=(20, 24)), 60, axis=0) + spread * rng.normal(
        size=(1200, 24)
    )
    index = VectorIndex.of(make_vectors_df(spark, items), output_dir, cells=30)
    hits_df = index.search(make_vectors_df(spark, items), Ranking(10, skip_self=True))
    result = compare_with_brute_force(
        hits_df,
        normalize_rows(items) @ normalize_rows(items).T,
        np.eye(1200, dtype=bool),
        10,
    )
    assert result.lists_are_full and result.recall >= 0.93


def test_paginating_centroids_does_not_change_cells_or_hits(
    spark, tmp_path, monkeypatch
):
    items_df = make_vectors_df(spark, np.random.default_rng(5).normal(size=(100, 6)))

    def build_and_search(dir_name):
        index = VectorIndex.of(items_df, str(tmp_path / dir_name))
        return collect_sorted_tuples(
            index.members, "id", "cell"
        ), collect_sorted_tuples(round_scores(index.search(items_df, Ranking(3))))

    single_page_result = build_and_search("one")
    monkeypatch.setattr(cells, "CENTRES_PER_PAGE", 6)
    assert (
        build_and_search("two") == single_page_result
        and len({cell for _, cell in single_page_result[0]}) == 10
    )


def test_training_raises_when_it_does_not_converge(spark):
    vectors_df = materialize_packed(
        make_vectors_df(spark, np.random.default_rng(6).normal(size=(300, 3)))
    )
    with pytest.raises(cells.ConvergenceError):
        cells.train_cells(vectors_df, 12, settled=1.0, max_passes=1)


def test_effort_calibration_uses_only_sampled_queries(spark, monkeypatch):
    monkeypatch.setattr(audit, "AUDITED_QUERIES", 20)
    query_counts = []

    def fake_search(queries_df, effort):
        query_counts.append(queries_df.count())
        return queries_df.selectExpr("id AS query_id", f"{effort}D / 4 AS score")

    assert (
        calibrate_search_effort(
            Goal(score_share, 0.9),
            spark.range(500),
            fake_search,
            lambda queries_df: fake_search(queries_df, 4),
        )
        == 4
    )
    assert query_counts == [20] * 4


def test_merging_blocks_keeps_running_top_k_per_query():
    rng = np.random.default_rng(7)
    ranking = Ranking(3)
    queries = rng.normal(size=(4, 5))
    items = np.tile(rng.normal(size=(9, 5)), (2, 1))
    query_table, item_table = (
        pa.table({"id": ids(matrix), "vector": matrix.tolist()})
        for matrix in (queries, items)
    )
    block_hits = [
        ranking.best_in_block(query_table, item_table[start : start + 5])
        for start in (15, 0, 10, 5)
    ]
    top_hits = reduce(ranking.merged, block_hits, EMPTY_FLAT_HITS)
    top_indices = np.argsort(
        -(normalize_rows(queries) @ normalize_rows(items).T).round(6), kind="stable"
    )[:, :3]
    assert (
        list(map(int, top_hits["item_id"].to_pylist())) == top_indices.ravel().tolist()
    )


def test_index_returns_remaining_duplicates_when_first_ones_are_excluded(
    spark, output_dir
):
    rng = np.random.default_rng(2)
    items = rng.normal(size=(900, 8))
    items[:300] = items[0]
    queries = items[::10]
    excluded_mask = np.zeros((90, 900), dtype=bool)
    excluded_mask[0, :250], excluded_mask[1, 4:] = True, True
    index = VectorIndex.of(make_vectors_df(spark, items), output_dir, cells=12)
    hits_df = index.search(
        make_vectors_df(spark, queries),
        Ranking(10),
        make_excluded_pairs_df(spark, excluded_mask),
    )
    result = compare_with_brute_force(
        hits_df, normalize_rows(queries) @ normalize_rows(items).T, excluded_mask, 10
    )
    assert result.lists_are_full and result.recall >= 0.93
    assert result.found[0] == pytest.approx([1] * 10)


def test_factor_search_expands_candidates_to_meet_recall_target(spark):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(300, 3))
    items = rng.normal(size=(500, 3))
    excluded_mask = rng.random((300, 500)) < 0.05
    excluded_mask[0, 20:] = True
    factor_dfs = [
        make_vectors_df(spark, matrix).selectExpr(
            "id", "vector[0] AS bias", "vector AS factors"
        )
        for matrix in (queries, items)
    ]
    hits_df = search_by_factors(
        *factor_dfs,
        5,
        Goal(recall, 0.95),
        make_excluded_pairs_df(spark, excluded_mask),
        depth=40,
    )
    result = compare_with_brute_force(
        hits_df, queries[:, :1] + items[:, 0] + queries @ items.T, excluded_mask, 5
    )
    assert result.lists_are_full and result.recall >= 0.95


def test_sparse_search_expands_champion_lists_to_meet_score_share_target(spark):
    rng = np.random.default_rng(4)
    weights = rng.random((200, 60)) * (
        rng.random((200, 60)) < np.linspace(0.01, 0.5, 60)
    )
    entries = [
        (f"{row:05d}", int(column), float(weights[row, column]))
        for row, column in zip(*np.nonzero(weights))
    ]
    vectors_df = build_sparse_vectors(
        spark.createDataFrame(entries, "id string, feature int, weight double")
    )
    hits_df = search_sparse_vectors(
        vectors_df,
        vectors_df,
        5,
        Goal(score_share, 0.95),
        skip_self=True,
        probes=1,
        depth=4,
    )
    assert (
        compare_with_brute_force(
            hits_df, weights @ weights.T, np.eye(200, dtype=bool), 5
        ).score_share
        >= 0.95
    )


def test_weighted_sums_handle_keys_spanning_arrow_batches_and_tasks(spark):
    vectors = np.column_stack([np.ones(200), np.arange(200.0)])
    rows = [
        ("hot" if i % 3 else f"key {i % 7}", f"{i % 200:05d}", i % 5)
        for i in range(9000)
    ]
    expected = defaultdict(int)
    for key, item_id, weight in rows:
        expected[key] += weight * vectors[int(item_id)]
    weights_df = spark.createDataFrame(
        [*rows, ("nobody", "unknown", 1)], "id string, item_id string, weight int"
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        sums = collect_sorted_tuples(
            compute_weighted_sums(weights_df, make_vectors_df(spark, vectors))
        )
    assert sums == [(key, total.tolist()) for key, total in sorted(expected.items())]
