"""Top-k vector search, either over all items or within the cells that each query probes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.scores import score_desc, quantize_score
from clipyard.functions.vectors import is_valid_nonzero_vector
from clipyard.operators.ranking import top_per_group
from clipyard.operators.tiling import TILE_KEYS, Tiling
from clipyard.operators.upserts import union_all, semi_join
from clipyard.operators.vectors.blocks import rebatch, to_lists, to_matrix
from clipyard.operators.vectors.scoring import HITS_SCHEMA, EMPTY_FLAT_HITS, Ranking
from clipyard.session import task_count
from clipyard.sources.folders import materialize

# Maximum number of queries, and of their excluded pairs, to broadcast to the executors.
MAX_BROADCAST_QUERIES = 4096
MAX_BROADCAST_PAIRS = 200_000

TILE_QUERIES = 1024
TILE_ITEMS = 8192

# Number of partitions whose top-k lists are merged in one task before the final merge.
_LISTS_PER_MERGE = 1024

# Tasks keep running top-k lists if either the list size or the total number of hits is within these limits.
_SHORT_LIST_SIZE = 64
_MAX_RUNNING_HITS = 1 << 16
_FLAT_HITS_SCHEMA = "query_id string, item_id string, score double"

METRICS = ("cosine", "dot_product", "euclidean")

_QUERY, _ITEM, _EXCLUDED = range(3)


def select_searchable_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    dimension: int,
    *extra_columns: str,
) -> DataFrame:
    """Select `id`, `vector` and any `extra_columns` from the rows with a valid, non-zero vector."""
    vectors = df.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).alias("vector"),
        *extra_columns,
    )
    return vectors.filter(is_valid_nonzero_vector(F.col("vector"), dimension))


def find_nearest_to_vector(
    items: DataFrame, query: Sequence[float], limit: int
) -> DataFrame:
    """Return one vector's nearest neighbours by each `metric`: highest cosine and dot product, lowest distance."""
    query_vector = np.array(query, dtype=np.float64)

    @F.arrow_udf("array<double>")
    def compute_metrics(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        dot_products = matrix @ query_vector
        cosines = dot_products / (
            np.linalg.norm(matrix, axis=1) * np.linalg.norm(query_vector)
        )
        return to_lists(
            np.column_stack(
                [cosines, dot_products, np.linalg.norm(matrix - query_vector, axis=1)]
            )
        )

    scores = F.explode(
        F.map_from_arrays(F.lit(list(METRICS)), compute_metrics("vector"))
    ).alias("metric", "score")
    nearest_first = quantize_score("score") * F.when(
        F.col("metric") == "euclidean", 1
    ).otherwise(-1)
    return top_per_group(
        items.select("id", scores), ["metric"], [nearest_first, "id"], limit
    )


def exact_search(
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    excluded: DataFrame | None = None,
    broadcast_queries: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return each query's exact top-k items, omitting the `excluded` pairs of `query_id` and `item_id`.

    A small query batch is broadcast, and the items are scanned once without being shuffled. Each partition keeps a
    running top-k list per query, and the lists are merged in two stages. A larger batch is scored in tiles, each of
    which emits only its top-k items. Lists too long to keep in a task are ranked by Spark's sort instead.
    """
    query_batch = _collect_if_small(queries.select("id", "vector"), broadcast_queries)
    excluded_pairs = None
    if query_batch is not None and excluded is not None:
        excluded_pairs = _collect_if_small(
            semi_join(excluded, queries.selectExpr("id AS query_id")),
            MAX_BROADCAST_PAIRS,
        )
    if query_batch is None or (excluded is not None and excluded_pairs is None):
        return _search_all_tiles(queries, items, ranking, excluded)
    if (
        ranking.limit > _SHORT_LIST_SIZE
        and ranking.limit * len(query_batch) > _MAX_RUNNING_HITS
    ):
        return _search_with_score_thresholds(
            query_batch, items, ranking, excluded_pairs
        )
    return _search_with_running_top_k(query_batch, items, ranking, excluded_pairs)


def _search_with_running_top_k(
    query_batch: pa.Table,
    items: DataFrame,
    ranking: Ranking,
    excluded_pairs: pa.Table | None,
) -> DataFrame:
    shared = items.sparkSession.sparkContext.broadcast((query_batch, excluded_pairs))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, excluded = shared.value
        block_hits = (
            ranking.best_in_block(queries, block, excluded)
            for block in rebatch(batches)
        )
        yield from reduce(ranking.merged, block_hits, EMPTY_FLAT_HITS).to_batches()

    hits = items.select("id", "vector").mapInArrow(scan_partition, _FLAT_HITS_SCHEMA)
    keyed_hits = hits.withColumn(
        "merge", F.floor(F.spark_partition_id() / _LISTS_PER_MERGE)
    )
    return _rank_hits(
        top_per_group(
            keyed_hits, ["query_id", "merge"], [score_desc(), "item_id"], ranking.limit
        ),
        ranking,
    )


def _search_with_score_thresholds(
    query_batch: pa.Table,
    items: DataFrame,
    ranking: Ranking,
    excluded_pairs: pa.Table | None,
) -> DataFrame:
    """Run an exact search for large k, where tasks keep no state and emit the hits that meet a per-query threshold.

    The threshold is the last score of a short top-k search on an item sample, sized so that about 2 * k items meet it.
    If it is too high for any query, the search retries with a smaller sample, which lowers and eventually removes
    the thresholds.
    """
    uniform_hash = F.hash("id") / 2**32 + 0.5
    sample_fraction = _SHORT_LIST_SIZE / (2 * ranking.limit)
    sample_ranking = replace(ranking, limit=_SHORT_LIST_SIZE)
    while True:
        sample_hits = _search_with_running_top_k(
            query_batch,
            items.filter(uniform_hash < sample_fraction),
            sample_ranking,
            excluded_pairs,
        )
        cutoff_hits = sample_hits.filter(
            F.col("position") == _SHORT_LIST_SIZE
        ).toArrow()
        thresholds = (
            cutoff_hits["score"]
            .take(pc.index_in(query_batch["id"], cutoff_hits["query_id"]))
            .fill_null(-np.inf)
            .to_numpy()
        )
        shared = items.sparkSession.sparkContext.broadcast(
            (query_batch, excluded_pairs, np.rint(thresholds * 1e6))
        )
        hits = materialize(
            items.select("id", "vector").mapInArrow(
                partial(_emit_hits_meeting_threshold, ranking, shared),
                _FLAT_HITS_SCHEMA,
            )
        )
        complete_queries = (
            hits.groupBy("query_id")
            .count()
            .filter(F.col("count") >= ranking.limit)
            .toArrow()
        )
        if set(cutoff_hits["query_id"].to_pylist()) <= set(
            complete_queries["query_id"].to_pylist()
        ):
            return _rank_hits(hits, ranking)
        sample_fraction /= 4


def _emit_hits_meeting_threshold(
    ranking: Ranking, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries, excluded, thresholds = shared.value
    for block in rebatch(batches):
        block = block.sort_by("id")
        for rows, columns, scores in ranking.best_places(queries, block, excluded):
            meets_threshold = np.rint(scores * 1e6) >= thresholds[rows]
            hits = [
                queries["id"].take(rows[meets_threshold]),
                block["id"].take(columns[meets_threshold]),
                scores[meets_threshold],
            ]
            yield from pa.table(hits, schema=EMPTY_FLAT_HITS.schema).to_batches()


def _search_all_tiles(
    queries: DataFrame, items: DataFrame, ranking: Ranking, excluded: DataFrame | None
) -> DataFrame:
    """Run an exact search in tiles. The cost is O(queries * items), so one side should be small."""
    tiling = Tiling.as_one_cell(
        queries.select("id", "vector"),
        items.select("id", "vector"),
        TILE_QUERIES,
        TILE_ITEMS,
    )
    if excluded is not None:
        excluded = semi_join(excluded, queries.selectExpr("id AS query_id"))
        excluded = semi_join(excluded, items.selectExpr("id AS item_id"))
    return _rank_hits(_score_tiles(tiling, ranking, excluded), ranking)


def search_cells(
    probes: DataFrame,
    members: DataFrame,
    ranking: Ranking,
    excluded: DataFrame | None = None,
    one_cell_per_item: bool = False,
    tile: tuple[int, int] = (TILE_QUERIES, TILE_ITEMS),
) -> DataFrame:
    """Return each query's top-k items among the members of the cells it probes. Both inputs need a `cell` column.

    An excluded pair is shuffled only to the tiles that contain both its query and its item, so a user who has rated
    millions of videos never produces an oversized row or a skewed task. Those tiles are found by joining first to
    the side that is in fewer cells: the queries, or the items if `one_cell_per_item` is set.
    """
    tiling = Tiling.by_cell(
        probes.select("cell", "id", "vector"),
        members.select("cell", "id", "vector"),
        *tile,
    )
    if excluded is not None:
        inputs_by_key = {"query_id": probes, "item_id": members}
        cells_by_key = {
            key: df.select("cell", F.col("id").alias(key))
            for key, df in inputs_by_key.items()
        }
        join_key, filter_key = (
            reversed(cells_by_key) if one_cell_per_item else cells_by_key
        )
        excluded = semi_join(
            excluded.join(cells_by_key[join_key], join_key), cells_by_key[filter_key]
        )
    hits = _score_tiles(tiling, ranking, excluded)
    if not one_cell_per_item:
        hits = hits.groupBy("query_id", "item_id").agg(F.max("score").alias("score"))
    return _rank_hits(hits, ranking)


def merge_hit_lists(block_hits: DataFrame, ranking: Ranking) -> DataFrame:
    """Merge per-block hit lists into each query's top-k. The blocks must contain disjoint items."""
    return _rank_hits(_prune_candidates(block_hits, ranking), ranking)


def round_scores(hits: DataFrame) -> DataFrame:
    """Round scores to the six decimals used for ranking, so that they are non-increasing within each list."""
    return hits.withColumn("score", quantize_score("score") / 1e6)


def _score_tiles(
    tiling: Tiling, ranking: Ranking, excluded: DataFrame | None
) -> DataFrame:
    """Compute and prune each tile's top-k hits. A tile receives its queries, items and excluded pairs as one table."""
    inputs_by_role = {_QUERY: tiling.left, _ITEM: tiling.right}
    if excluded is not None:
        inputs_by_role[_EXCLUDED] = tiling.place_pairs(excluded, "query_id", "item_id")
    roles = list(inputs_by_role)

    def score_tile(table: pa.Table) -> pa.Table:
        return ranking.best_in_block(
            *[table.filter(pc.equal(table["role"], role)) for role in roles]
        )

    tagged_rows = union_all(
        [df.withColumn("role", F.lit(role)) for role, df in inputs_by_role.items()]
    )
    tiles = tagged_rows.repartition(
        task_count(tagged_rows.sparkSession), *TILE_KEYS
    ).groupBy(*TILE_KEYS)
    return _prune_candidates(tiles.applyInArrow(score_tile, HITS_SCHEMA), ranking)


def _prune_candidates(block_hits: DataFrame, ranking: Ranking) -> DataFrame:
    """Explode the hit lists and drop hits that cannot reach the top-k; any full list's minimum score is a lower bound."""
    kth_score = F.when(F.size("hits") == ranking.limit, F.array_min("hits.score"))
    with_threshold = block_hits.withColumn(
        "floor", F.max(kth_score).over(Window.partitionBy("query_id"))
    )
    hits = with_threshold.select("query_id", "floor", F.inline("hits"))
    return hits.filter(
        F.col("floor").isNull() | (quantize_score("score") >= quantize_score("floor"))
    )


def _rank_hits(hits: DataFrame, ranking: Ranking) -> DataFrame:
    top_hits = top_per_group(
        hits, ["query_id"], [score_desc(), "item_id"], ranking.limit
    )
    return top_hits.select("query_id", "position", "item_id", "score")


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    table = df.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if len(table) <= max_rows else None
