"""Scoring one block of queries against one block of items, inside a task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipyard.operators.vectors.blocks import (
    row_chunks,
    to_matrix,
    to_normalized_matrix,
)

# Takes the items' vectors and returns a function from queries' vectors to a matrix of queries by items.
SimilarityMeasure = Callable[[pa.ChunkedArray], Callable[[pa.ChunkedArray], np.ndarray]]

# Hits as three arrays: the row of the query, the row of the item, and the score.
ScoredIndices = tuple[np.ndarray, np.ndarray, np.ndarray]

HITS_SCHEMA = "query_id string, hits array<struct<item_id: string, score: double>>"
_HIT_TYPE = pa.struct({"item_id": pa.string(), "score": pa.float64()})
_EMPTY_HITS = pa.schema(
    {"query_id": pa.string(), "hits": pa.list_(_HIT_TYPE)}
).empty_table()
EMPTY_FLAT_HITS = pa.schema([("query_id", pa.string()), *_HIT_TYPE]).empty_table()


def dense_cosine(items: pa.ChunkedArray) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Cosine of vectors that are lists of numbers, in double precision."""
    directions = to_normalized_matrix(items).T
    return lambda queries: to_normalized_matrix(queries) @ directions


def dense_dot(items: pa.ChunkedArray) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Dot product of vectors that are lists of numbers, in double precision."""
    columns = to_matrix(items).T
    return lambda queries: to_matrix(queries) @ columns


def sparse_dot(items: pa.ChunkedArray) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Dot product of vectors that are lists of `feature` and `weight`.

    Features that many of the items have are multiplied as a dense matrix. The others are looked up.
    """
    width = len(items)
    owners, features, weights = _flatten_sparse_vectors(items)
    known, slots, sizes = np.unique(features, return_inverse=True, return_counts=True)
    by_feature = np.argsort(slots)
    starts = np.cumsum(sizes) - sizes
    is_common = sizes > max(width // 32, 16)
    dense_slots = np.cumsum(is_common) - 1
    common = is_common[slots]
    dense_items = np.zeros((is_common.sum(), width))
    dense_items[dense_slots[slots[common]], owners[common]] = weights[common]

    def score(queries: pa.ChunkedArray) -> np.ndarray:
        askers, wanted, factors = _flatten_sparse_vectors(queries)
        slot = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        present = known[slot] == wanted
        often = present & is_common[slot]
        rarely = present & ~is_common[slot]

        dense_queries = np.zeros((len(queries), len(dense_items)))
        dense_queries[askers[often], dense_slots[slot[often]]] = factors[often]
        scores = dense_queries @ dense_items

        lengths = sizes[slot[rarely]]
        entry = np.repeat(np.flatnonzero(rarely), lengths)
        step = np.arange(len(entry)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        match = by_feature[starts[slot[entry]] + step]
        np.add.at(
            scores.reshape(-1),
            askers[entry] * width + owners[match],
            factors[entry] * weights[match],
        )
        return scores

    return score


def boosted_cosine(items: pa.ChunkedArray) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """For structs of a dense `vector` and sparse `features`: the cosine, times 1 plus the features' dot product."""
    cosine = dense_cosine(items)
    boost = sparse_dot(pc.struct_field(items, "features"))
    return lambda queries: cosine(queries) * (
        1 + boost(pc.struct_field(queries, "features"))
    )


@dataclass(frozen=True)
class Ranking:
    """What a search is after: the `limit` best items by a measure, among those that score `above` a bound.

    With `skip_self`, an item with the query's own id doesn't count.
    """

    limit: int
    measure: SimilarityMeasure = dense_cosine
    above: float = -np.inf
    skip_self: bool = False

    def best_in_block(
        self, queries: pa.Table, items: pa.Table, excluded: pa.Table | None = None
    ) -> pa.Table:
        """One row per query with its best items within the block, leaving out the `excluded` pairs of ids."""
        if not len(queries) or not len(items):
            return _EMPTY_HITS
        items = items.sort_by("id")
        found = tuple(
            map(np.concatenate, zip(*self.best_places(queries, items, excluded)))
        )
        return build_hit_lists(queries["id"], items["id"], found)

    def best_places(
        self, queries: pa.Table, items: pa.Table, excluded: pa.Table | None = None
    ) -> Iterator[ScoredIndices]:
        """The hits of `best_in_block` for a few queries at a time. There must be items, sorted by id."""
        score = self.measure(items["vector"])
        width = len(items)
        barred_rows, barred_columns = self._barred(queries["id"], items["id"], excluded)
        # Less than a step of the rounded score, so it decides only ties, for the smaller id.
        tie_break = np.arange(width) / (width + 1)
        cut = max(width - self.limit, 0)
        for chunk in row_chunks(len(queries), width):
            scores = score(queries["vector"][chunk])
            here = (barred_rows >= chunk.start) & (barred_rows < chunk.stop)
            scores[barred_rows[here] - chunk.start, barred_columns[here]] = -np.inf
            allowed = scores > self.above
            rank = np.where(allowed, np.rint(scores * 1e6) - tie_break, -np.inf)
            rows, columns = np.nonzero(
                allowed & (rank >= np.partition(rank, cut, axis=1)[:, cut, None])
            )
            yield rows + chunk.start, columns, scores[rows, columns]

    def merged(self, so_far: pa.Table, block_hits: pa.Table) -> pa.Table:
        """Each query's best hits, one to a row, among those `so_far` and a result of `best_in_block`."""
        lists = block_hits["hits"].combine_chunks()
        askers = block_hits["query_id"].take(lists.value_parent_indices())
        hits = pa.concat_tables(
            [
                so_far,
                pa.table([askers, *lists.flatten().flatten()], schema=so_far.schema),
            ]
        )
        rounded = hits.append_column("rank", [-np.rint(hits["score"].to_numpy() * 1e6)])
        hits = hits.take(
            pc.sort_indices(
                rounded,
                [(name, "ascending") for name in ("query_id", "rank", "item_id")],
            )
        )
        first_of_query = _lookup_indices(hits["query_id"], hits["query_id"])
        return hits.filter(np.arange(len(hits)) - first_of_query < self.limit)

    def _barred(
        self,
        query_ids: pa.ChunkedArray,
        item_ids: pa.ChunkedArray,
        excluded: pa.Table | None,
    ) -> np.ndarray:
        pairs = [(query_ids, query_ids)] if self.skip_self else []
        if excluded is not None:
            pairs.append((excluded["query_id"], excluded["item_id"]))
        places = [
            np.stack(
                [_lookup_indices(asking, query_ids), _lookup_indices(barred, item_ids)]
            )
            for asking, barred in pairs
        ]
        both = np.concatenate([np.empty((2, 0), dtype=np.int32), *places], axis=1)
        return both[:, (both >= 0).all(axis=0)]


def build_hit_lists(
    query_ids: pa.ChunkedArray, item_ids: pa.ChunkedArray, found: ScoredIndices
) -> pa.Table:
    """One row per query with its hits, which must come in the order of the queries."""
    rows, columns, scores = found
    hits = pa.StructArray.from_arrays(
        [item_ids.take(columns).combine_chunks(), scores], ["item_id", "score"]
    )
    starts = np.searchsorted(rows, np.arange(len(query_ids) + 1)).astype(np.int32)
    return pa.table(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(starts, hits)}
    )


def _lookup_indices(ids: pa.ChunkedArray, among: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(ids, value_set=among).fill_null(-1).to_numpy()


def _flatten_sparse_vectors(
    vectors: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = pc.list_flatten(vectors)
    owners = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
    )
    return (
        owners,
        pc.struct_field(entries, "feature").to_numpy(),
        pc.struct_field(entries, "weight").to_numpy(),
    )
