"""Sharded search over the probed cells of an index, without replicating each query vector per cell.

Similar cells are grouped into *shards* of bounded size. A query probes more cells as the index grows, but those cells
fall into few shards, and the query is shuffled once per shard. Each task keeps one shard in memory and streams the
queries against it. Sharding only determines where a query is scored against a cell, so it does not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.tiling import TILE_KEYS, Tiling
from clipyard.operators.upserts import union_all
from clipyard.operators.vectors.blocks import to_normalized_matrix, vector_chunks
from clipyard.operators.vectors.cells import CellModel
from clipyard.operators.vectors.scoring import (
    HITS_SCHEMA,
    ScoredIndices,
    Ranking,
    build_hit_lists,
)
from clipyard.operators.vectors.search import merge_hit_lists

# A shard with more items or queries than these limits is split into tiles.
SHELF_ITEMS = 40_000
SHELF_QUERIES = 160_000
# A task prunes its buffered hits to the top k per query once it has more than this many new ones.
_MAX_BUFFERED_HITS = 1 << 17
_BISECTION_ITERATIONS = 8


def search_shards(
    probes: DataFrame,
    members: DataFrame,
    cells: CellModel,
    ranking: Ranking,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top items among the members whose `cell` is in its `cells`, omitting `excluded` pairs."""
    shard_ids = _assign_cells_to_shards(cells)
    # The optimizer constant-folds this into a single array literal.
    cell_to_shard = F.split(F.lit(" ".join(map(str, shard_ids))), " ").cast(
        "array<int>"
    )
    probed_shard = F.explode(
        F.array_distinct(F.transform("cells", lambda cell: F.get(cell_to_shard, cell)))
    )
    shard_cells = F.filter(
        "cells", lambda cell: F.get(cell_to_shard, cell) == F.col("cell")
    )
    shard_queries = probes.withColumn("cell", probed_shard).select(
        "cell", "id", "vector", shard_cells.alias("cells")
    )
    shard_items = members.selectExpr("id", "vector", "cell AS home").withColumn(
        "cell", F.get(cell_to_shard, F.col("home"))
    )
    tiling = Tiling.by_cell(shard_queries, shard_items, SHELF_QUERIES, SHELF_ITEMS)

    streamed = tiling.left.withColumnRenamed("id", "query_id")
    if excluded is not None:
        item_cells = shard_items.selectExpr("id AS item_id", "cell", "home")
        pairs = tiling.place_pairs(
            excluded.dropna(subset="query_id").join(item_cells, "item_id"),
            "query_id",
            "item_id",
        )
        streamed = union_all([streamed, pairs.withColumnRenamed("item_id", "id")])
    rows = union_all(
        [
            tiling.right.withColumn("passes", F.lit(0)),
            streamed.withColumn("passes", F.lit(1)),
        ]
    )
    # Members sort first in each tile. A query sorts after its excluded pairs because only queries have a null `home`.
    sort_keys = [*TILE_KEYS, "passes", "query_id", F.asc_nulls_last("home"), "id"]
    tiles = rows.repartition(
        3 * (int(shard_ids.max()) + 1), *TILE_KEYS
    ).sortWithinPartitions(*sort_keys)
    return merge_hit_lists(
        tiles.mapInArrow(partial(_score_tiles, ranking), HITS_SCHEMA), ranking
    )


def _assign_cells_to_shards(cells: CellModel) -> np.ndarray:
    """Return the shard id of each cell. A small index uses smaller shards so that every core gets one."""
    shard_ids = np.zeros(max(cells.count, 1), dtype=int)
    num_shards = 0
    num_cores = cells.table.sparkSession.sparkContext.defaultParallelism
    for page in cells.pages():
        sizes = page["cell_size"].to_numpy()
        capacity = min(SHELF_ITEMS, 1.5 * sizes.mean() * cells.count / num_cores)
        for rows in _bisect_into_groups(
            to_normalized_matrix(page["router"]), sizes, capacity
        ):
            shard_ids[page["cell"].to_numpy()[rows]] = num_shards
            num_shards += 1
    return shard_ids


def _bisect_into_groups(
    directions: np.ndarray, sizes: np.ndarray, capacity: float
) -> Iterator[np.ndarray]:
    """Yield groups of row indices, using bisecting k-means until each group fits `capacity` or is a single row."""
    stack = [np.arange(len(sizes))]
    while stack:
        rows = stack.pop()
        if len(rows) == 1 or sizes[rows].sum() <= capacity:
            yield rows
            continue
        centered = directions[rows] - directions[rows].mean(axis=0)
        mask = centered @ centered[0] > 0
        for _ in range(_BISECTION_ITERATIONS):
            mask = centered @ (mask @ centered) > 0
        stack += (
            [rows[mask], rows[~mask]]
            if 0 < mask.sum() < len(rows)
            else np.array_split(rows, 2)
        )


def _score_tiles(
    ranking: Ranking, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_tile = members = None
    runs = (
        run
        for batch in filter(len, batches)
        for run in _split_into_runs(batch, *TILE_KEYS, "passes")
    )
    for (*tile, is_streamed), group in groupby(runs, itemgetter(0)):
        blocks = map(itemgetter(1), group)
        if not is_streamed:
            # Release the previous shard before loading the next one.
            members = None
            current_tile = tile
            members = pa.Table.from_batches(blocks)
        elif tile == current_tile:
            for queries, pairs in _with_excluded_pairs(blocks):
                yield from _top_k_in_shard(
                    ranking, queries, members, pairs
                ).to_batches()


def _split_into_runs(
    batch: pa.RecordBatch, *key_columns: str
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split a batch into runs of consecutive rows with equal keys, yielding `(key values, rows)` for each run."""
    keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
    boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
    return (
        (keys[start].tolist(), batch[start:end])
        for start, end in pairwise([0, *boundaries, len(batch)])
    )


def _with_excluded_pairs(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each block's queries and excluded pairs. The last query id may span blocks, so its pairs carry over."""
    carryover = []
    for block in map(pa.table, blocks):
        new_pairs = (
            block.select(["query_id", "id", "home"])
            .drop_null()
            .rename_columns(["query_id", "item_id", "home"])
        )
        pairs = pa.concat_tables([*carryover, new_pairs])
        carryover = [pairs.filter(pc.equal(pairs["query_id"], block["query_id"][-1]))]
        queries = block.select(["query_id", "vector", "cells"]).filter(
            block["home"].is_null()
        )
        if len(queries):
            yield queries.rename_columns(["id", "vector", "cells"]), pairs


def _top_k_in_shard(
    ranking: Ranking, queries: pa.Table, members: pa.Table, excluded: pa.Table
) -> pa.Table:
    """Return one row per query with the top hits in its probed cells. `members` must be sorted by `home` and `id`."""
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()
    member_cells = members["home"].to_numpy()
    id_ranks = pc.rank(members["id"]).to_numpy()
    hits = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    new_hit_count = 0
    for cell in np.unique(probed_cells):
        start, end = np.searchsorted(member_cells, [cell, cell + 1])
        query_rows = query_indices[probed_cells == cell]
        cell_excluded = excluded.filter(pc.equal(excluded["home"], cell))
        cell_queries = queries.take(query_rows)
        for chunk in vector_chunks(end, start):
            for rows, columns, scores in ranking.best_places(
                cell_queries, members[chunk], cell_excluded
            ):
                hits.append((query_rows[rows], columns + chunk.start, scores))
                new_hit_count += len(rows)
            if new_hit_count > _MAX_BUFFERED_HITS:
                hits = [_select_top_k(hits, id_ranks, ranking.limit)]
                new_hit_count = 0
    return build_hit_lists(
        queries["id"], members["id"], _select_top_k(hits, id_ranks, ranking.limit)
    )


def _select_top_k(
    hits: list[ScoredIndices], id_ranks: np.ndarray, limit: int
) -> ScoredIndices:
    rows, columns, scores = map(np.concatenate, zip(*hits))
    order = np.lexsort((id_ranks[columns], -np.rint(scores * 1e6), rows))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < limit
    ]
    return rows[top_k], columns[top_k], scores[top_k]
