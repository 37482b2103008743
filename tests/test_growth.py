"""Test that task memory usage and shuffle size do not grow faster than the input."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from clipyard.operators.engagement import aggregate_playback
from clipyard.operators.ratings import preferences
from clipyard.operators.vectors import cells, index, latent
from clipyard.operators.vectors.blocks import to_lists
from clipyard.operators.vectors.bundles import bundle_by_task, unbundled
from clipyard.operators.vectors.packing import materialize_packed
from clipyard.operators.vectors.scoring import Ranking, dense_dot
from clipyard.operators.vectors.search import exact_search
from clipyard.operators.vectors.sums import compute_weighted_sums
from clipyard.plans import publishing
from clipyard.session import with_settings
from clipyard.sources.folders import materialize
from clipyard.sources.tables import Table
from tests.support import measure_shuffle, collect_sorted_tuples


def vectors(spark, matrix):
    """Convert a matrix to a single-partition DataFrame of vectors, using zero-padded row indices as IDs."""
    table = pa.table(
        {"id": [f"{i:05d}" for i in range(len(matrix))], "vector": list(matrix)}
    )
    return materialize(spark.createDataFrame(table).coalesce(1))


def collect_ranked_item_ids(hits_df) -> list[int]:
    return [
        int(item_id)
        for *_, item_id in collect_sorted_tuples(
            hits_df, "query_id", "position", "item_id"
        )
    ]


def brute_force_top_k(queries, items, k) -> list[int]:
    return (
        np.argsort(-np.rint(queries @ items.T * 1e6), kind="stable")[:, :k]
        .ravel()
        .tolist()
    )


def test_large_top_k_is_exact_with_bounded_task_memory(spark):
    class SizeCheckedRankingSpec(Ranking):
        def merged(self, acc, block_hits):
            merged_hits = Ranking.merged(self, acc, block_hits)
            assert len(merged_hits) < 10_000
            return merged_hits

    rng = np.random.default_rng(0)
    queries = rng.integers(1, 9, (120, 3)).astype(float)
    items = rng.integers(-9, 9, (4000, 3)).astype(float)
    # Make the items in the first sample score highest, so the score thresholds estimated from it are too high.
    items[
        [
            int(row.id)
            for row in vectors(spark, items)
            .filter("hash(id) < -0.46 * pow(2, 32)")
            .collect()
        ]
    ] += 20
    hits_df = exact_search(
        vectors(spark, queries),
        vectors(spark, items),
        SizeCheckedRankingSpec(600, dense_dot),
    )
    assert collect_ranked_item_ids(hits_df) == brute_force_top_k(queries, items, 600)


def test_low_dimensional_scoring_limits_rows_per_batch(spark):
    def size_checked_dot(items):
        assert len(items) < 6000
        return dense_dot(items)

    items = np.random.default_rng(1).normal(size=(15_000, 2))
    hits_df = exact_search(
        vectors(spark, items[:3]), vectors(spark, items), Ranking(4, size_checked_dot)
    )
    assert collect_ranked_item_ids(hits_df) == brute_force_top_k(items[:3], items, 4)


def test_centroid_comparison_limits_rows_per_batch(spark):
    items = np.random.default_rng(2).normal(size=(3000, 2))
    single_cell_model = cells.CellModel(spark.range(1).selectExpr("0 AS cell"), 1)

    def fold_step(unit_vectors, page, acc):
        return {
            "together": np.full(len(unit_vectors), len(unit_vectors)),
            "rises": unit_vectors[:, 0] > 0,
        }

    result_df = single_cell_model.fold(
        materialize_packed(vectors(spark, items)),
        fold_step,
        "together bigint, rises boolean",
    )
    _, batch_sizes, is_positive = zip(
        *collect_sorted_tuples(result_df.select("id", "place.*"))
    )
    assert max(batch_sizes) <= 1024 and list(is_positive) == (items[:, 0] > 0).tolist()


def record_shuffle_metrics(monkeypatch, module, metric="dataSize") -> list[int]:
    """Patch the module's `materialize` and return a list that collects the shuffle metric of each later call."""
    metrics = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: metrics.append(measure_shuffle(df, metric)) or materialize(df),
    )
    return metrics


def test_query_is_not_replicated_per_probed_cell(spark, output_dir, monkeypatch):
    rng = np.random.default_rng(3)
    cell_count = 10 * spark.sparkContext.defaultParallelism
    queries, items = rng.normal(size=(2, 5 * cell_count, 256)).astype(np.float32)
    vector_index = index.VectorIndex.of(vectors(spark, items), output_dir, cell_count)
    shuffle_sizes = record_shuffle_metrics(monkeypatch, index)
    assert vector_index.search(vectors(spark, queries), Ranking(2)).count() == 2 * len(
        queries
    )
    assert sum(shuffle_sizes) < queries.nbytes * (2 + cell_count / 4)


def test_exclusions_apply_per_query_across_batches_and_tiles(
    spark, output_dir, monkeypatch
):
    items = np.random.default_rng(4).normal(size=(40, 4)).astype(np.float32)
    items_df = vectors(spark, items)
    vector_index = index.VectorIndex.of(items_df, output_dir, 3)
    excluded_df = (
        items_df.select("id")
        .crossJoin(items_df.select("id"))
        .toDF("query_id", "item_id")
    )
    excluded_df = excluded_df.filter("(int(query_id) + int(item_id)) % 2 = 0")
    monkeypatch.setattr("clipyard.operators.vectors.shelves.SHELF_ITEMS", 8)
    monkeypatch.setattr("clipyard.operators.vectors.shelves.SHELF_QUERIES", 15)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual_ids = collect_ranked_item_ids(
            vector_index.search(items_df, Ranking(3), excluded_df, recall=1.0)
        )
    unit_vectors = items / np.linalg.norm(items.astype(float), axis=1, keepdims=True)
    ranked = np.reshape(brute_force_top_k(unit_vectors, unit_vectors, 40), (40, 40))
    assert actual_ids == [
        item
        for query, row in enumerate(ranked)
        for item in row[(row + query) % 2 == 1][:3]
    ]


def test_high_dimensional_scoring_limits_bytes_per_batch(spark):
    def size_checked_dot(items):
        assert items.nbytes < 4_000_000
        return dense_dot(items)

    items = np.random.default_rng(8).integers(9, size=(3000, 200)).astype(float)
    hits_df = exact_search(
        vectors(spark, items[:3]), vectors(spark, items), Ranking(4, size_checked_dot)
    )
    assert collect_ranked_item_ids(hits_df) == brute_force_top_k(items[:3], items, 4)


def test_weighted_sums_shuffle_each_vector_once_per_task(spark):
    items = np.random.default_rng(5).integers(9, size=(10, 256)).astype(float)
    weights_df = spark.range(5000, numPartitions=1).selectExpr(
        "id DIV 10", "lpad(id % 10, 5, '0')", "id DIV 10"
    )
    sums_df = compute_weighted_sums(
        weights_df.toDF("id", "item_id", "weight"), vectors(spark, items)
    )
    assert measure_shuffle(sums_df) < 5000 * items[0].nbytes / 4
    assert collect_sorted_tuples(sums_df) == [
        (i, (i * items.sum(axis=0)).tolist()) for i in range(500)
    ]


def test_long_ids_do_not_inflate_encoder_fit_shuffle(spark, monkeypatch):
    words_expr = "array_join(transform(sequence(1, 20), place -> 'word' || pmod(hash(id, place), 50)), ' ')"
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "lpad(id, 5000, '0') AS id", f"{words_expr} AS text"
    )
    shuffle_sizes = record_shuffle_metrics(monkeypatch, latent)
    assert latent.LatentEncoder.fit(texts_df, dimension=2).terms.count() == 50
    assert sum(shuffle_sizes) < 5_000_000


def test_index_build_does_not_repack_packed_vectors(spark, tmp_path, monkeypatch):
    items_df = vectors(spark, np.random.default_rng(6).normal(size=(30, 3)))
    packed = materialize_packed(items_df)
    list_index = index.VectorIndex.of(items_df, str(tmp_path / "lists"))
    monkeypatch.delattr("clipyard.operators.vectors.packing.pack")
    packed_index = index.VectorIndex.of(packed, str(tmp_path / "packed"))
    assert collect_sorted_tuples(
        packed_index.members, "id", "cell"
    ) == collect_sorted_tuples(list_index.members, "id", "cell")


def test_hot_keys_are_pre_aggregated_before_shuffle(spark):
    items = np.random.default_rng(7).integers(9, size=(2000, 64)).astype(float)
    weights_df = spark.range(2000, numPartitions=1).selectExpr(
        "id % 10", "lpad(id, 5, '0')", "1"
    )
    sums_df = compute_weighted_sums(
        weights_df.toDF("id", "item_id", "weight"),
        vectors(spark, items).hint("broadcast"),
    )
    assert measure_shuffle(sums_df) < items.nbytes / 10
    assert collect_sorted_tuples(sums_df) == [
        (i, items[i::10].sum(axis=0).tolist()) for i in range(10)
    ]


def test_per_cell_aggregation_peak_memory_is_under_twice_batch_size():
    row_indices = np.arange(10_000)
    packed = [np.ones(400, "<f4").tobytes()] * len(row_indices)
    batch = pa.record_batch(
        {"vector": packed, "rival": row_indices % 2, "moves": row_indices < 10}
    )
    tracemalloc.start()
    totals = pa.Table.from_batches(cells._aggregate_per_cell(iter([batch])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * batch.nbytes
    assert np.allclose(
        np.sum(totals["vector"].to_pylist(), axis=0), [10_000, 10, *[500] * 400]
    )


def test_publishing_shuffles_comments_once_and_never_shuffles_descriptions(
    spark, site, output_dir, monkeypatch
):
    text = "x" * 20_000
    video_ids = [f"v{i}" for i in range(50)]
    data_dir = site(
        user_profiles=[dict(userid="u")],
        videos=[
            dict(
                videoid=video_id,
                userid="gone" if video_id == "v0" else "u",
                description=text,
            )
            for video_id in video_ids
        ],
        video_comments=[
            dict(commentid=video_id, videoid=video_id, userid="u", comment=text)
            for video_id in video_ids
        ],
    )
    shuffle_sizes = record_shuffle_metrics(monkeypatch, publishing)
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: shuffle_sizes.append(measure_shuffle(df))
        or original_replace(table, df),
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = dict(
            collect_sorted_tuples(publishing.build_dataset(spark, data_dir, output_dir))
        )
    assert counts["videos"] == counts["comments"] == 49
    assert sum(shuffle_sizes) < 1.5 * len(video_ids) * len(text)


def test_views_are_shuffled_once_except_for_skewed_videos(spark):
    columns = (
        "if(id < 3000, 0, id % 10 + 1) videoid",
        "id DIV 2 userid",
        "2 watch_seconds",
        "true completed",
    )
    views_df = spark.range(23_000).selectExpr(
        "id AS activity_id", "'view' AS activity_type", *columns
    )
    totals_df = aggregate_playback(
        materialize(views_df.union(views_df.filter("activity_id < 3010")))
    )
    assert measure_shuffle(totals_df, "shuffleRecordsWritten") < 32_000
    assert collect_sorted_tuples(totals_df) == [
        (0, 3000, 6000, 3000, 1500),
        *[(video_id, 2000, 4000, 2000, 2000) for video_id in range(1, 11)],
    ]


def test_preferences_do_not_shuffle_one_row_per_rating_tag_pair(spark):
    tags_expr = "transform(sequence(10, 29), place -> id % 2 || ':' || place) AS tags"
    videos_df = spark.range(6000).selectExpr(
        "id AS videoid", tags_expr, "'music' AS category"
    )
    ratings_df = spark.range(8000).selectExpr(
        "greatest(id - 5999, 0) userid", "id % 6000 videoid", "id % 2 + 1 rating"
    )
    preferences_df = preferences(
        spark.range(2002).toDF("userid"), ratings_df, videos_df.hint("broadcast")
    )
    assert measure_shuffle(preferences_df, "shuffleRecordsWritten") < 2000 * 20 / 2
    weights = {
        row.userid: [tag.weight for tag in row.tag_preferences]
        for row in preferences_df.collect()
    }
    assert weights == {
        0: [0.5] * 20 + [1.0] * 20,
        **dict.fromkeys(range(1, 2001), [1.0] * 20),
        2001: [],
    }


def test_vectors_are_shuffled_compressed_and_sums_are_not_shuffled(spark):
    items = np.random.default_rng(9).integers(1, 9, size=(1000, 256)).astype(np.float32)
    weights_df = spark.range(1000, numPartitions=1).selectExpr(
        "nullif(id, 0) id", "lpad(id, 5, '0') item_id", "2 weight"
    )
    target_df = spark.range(1003).selectExpr(
        "id AS number", "nullif(id % 1001, 0) AS id", "map('a', id) AS kept"
    )
    sums_df = compute_weighted_sums(
        weights_df,
        materialize_packed(vectors(spark, items)).hint("broadcast"),
        onto=target_df.coalesce(1),
    )
    assert measure_shuffle(sums_df) < items.nbytes / 3
    expected = [None, *(2 * items[1:]).tolist(), None, None, (2 * items[1]).tolist()]
    assert [(row.kept["a"], row.vector) for row in sorted(sums_df.collect())] == list(
        enumerate(expected)
    )


def test_bundling_unique_values_is_lossless_and_does_not_increase_size():
    items = np.random.default_rng(10).normal(size=(200, 384)).astype(np.float32)
    batch = pa.record_batch({"vector": to_lists(items)})
    bundles = bundle_by_task(np.arange(200) // 100, batch.take)
    assert bundles.nbytes < items.nbytes
    assert [
        row["vector"]
        for bundle in bundles["bundle"].to_pylist()
        for row in unbundled(bundle).to_pylist()
    ] == items.tolist()
