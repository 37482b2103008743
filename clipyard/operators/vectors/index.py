"""An inverted file (IVF) index for approximate cosine search, which probes the cells nearest to each query."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.ranking import top_per_group
from clipyard.operators.skew import force_reshuffle
from clipyard.operators.upserts import union_all, semi_join, anti_join
from clipyard.operators.vectors import audit
from clipyard.operators.vectors.blocks import row_chunks, to_normalized_matrix
from clipyard.operators.vectors.cells import CellModel, train_cells
from clipyard.operators.vectors.packing import pack, materialize_packed
from clipyard.operators.vectors.scoring import Ranking
from clipyard.operators.vectors.search import exact_search, search_cells
from clipyard.operators.vectors.shelves import search_shards
from clipyard.sources.folders import materialize
from clipyard.sources.merging import MergeRule
from clipyard.sources.tables import Outputs, Table

_log = logging.getLogger(__name__)

# Probing compensates for imprecise cells, so training stops once this fraction of the vectors has converged.
_SETTLED = 0.85
# Number of duplicates of a vector to search beyond those that a query can return.
_SPARE_COPIES = 64
# Added to the margin so that a cell exactly on the boundary isn't dropped by floating-point error.
_ROUNDING = 1e-9
_PROBES = "cells array<int>, fits array<double>"
_LATEST_WRITE = MergeRule(["id"], latest_by=["sequence"])


@dataclass(frozen=True)
class VectorIndex:
    """Packed vectors with their assigned `cell`, the cell model, and the store that persists both."""

    members: DataFrame
    cells: CellModel
    outputs: Outputs

    @classmethod
    def of(cls, items: DataFrame, folder: str, cells: int | None = None) -> VectorIndex:
        """Load the index of exactly these items from `folder`, building it first if it doesn't exist.

        The number of cells defaults to the square root of the item count. Looking up an existing index only scans the
        items, which may be the materialized output of `pack`.
        """
        vector_type = (
            "binary" if dict(items.dtypes)["vector"] == "binary" else "array<float>"
        )
        digest = F.hex(F.bit_xor(F.xxhash64("id", F.col("vector").cast(vector_type))))
        item_count, digest = items.agg(F.count("*"), digest).first()
        cells = cells or math.ceil(math.sqrt(item_count))
        outputs = Outputs(items.sparkSession, f"{folder}/{item_count}-{digest}-{cells}")
        members = outputs.table("vectors_by_cell")
        centroids = outputs.table("centres")
        if not (members.exists() and centroids.exists()):
            packed = materialize_packed(items)
            train_cells(packed, cells, _SETTLED).store(packed, outputs)
        return cls(
            members.read().select("id", "vector", "direction", "cell"),
            CellModel(centroids.read(), cells),
            outputs,
        )

    def write(self, writes: DataFrame) -> None:
        """Upsert the `vector` with the highest `sequence` for each `id`; a null vector deletes the id.

        Vectors are assigned to the existing cells, and only the changes are stored, in one atomic append. A write that
        isn't newer than the one already applied for its id is skipped, so replays are idempotent.
        """
        changes = self._changes()
        latest = _LATEST_WRITE.apply(writes.select("id", "sequence", "vector"))
        if changes.exists():
            applied = changes.read().select("id", F.col("sequence").alias("applied"))
            latest = (
                latest.join(applied, "id", "left")
                .filter("applied IS NULL OR applied < sequence")
                .drop("applied")
            )
        latest = materialize(latest)
        if not latest.isEmpty():
            changes.add(
                latest.drop("vector").join(
                    self.cells.assign(pack(latest.dropna())), "id", "left"
                )
            )

    def updated(self) -> VectorIndex:
        """Return the index with all writes applied."""
        if not self._changes().exists():
            return self
        changes = self._changes().read().select(self.members.columns)
        return replace(
            self,
            members=union_all(
                [anti_join(self.members, changes.select("id")), changes.dropna()]
            ),
        )

    def with_features(self, features: DataFrame) -> VectorIndex:
        """Return the index with the sparse vector `features` joined on `id`, for searches by `boosted_cosine`."""
        boosted_columns = {
            "vector": F.struct("vector", "features"),
            "direction": F.xxhash64("direction", "features"),
        }
        members = (
            self.members.join(features, "id")
            .withColumns(boosted_columns)
            .drop("features")
        )
        return replace(self, members=materialize(members))

    def search(
        self,
        queries: DataFrame,
        ranking: Ranking,
        excluded: DataFrame | None = None,
        recall: float = 0.96,
    ) -> DataFrame:
        """Return each query's approximate top-k items, with exact scores.

        A query probes every cell whose cosine is within a margin of its nearest cell's. The margin is calibrated by
        running an exact search on a sample of the queries and choosing the width needed to reach the target
        `recall`. A query that still gets too few hits falls back to exact search.
        """
        queries = materialize_packed(queries)
        margin = self._margin_needed(queries, ranking, excluded, recall)
        _log.info(
            "probing those of %d cells that are within a cosine of %.3f",
            self.cells.count,
            margin,
        )
        find_cells = partial(_find_cells_within_margin, margin)
        probes = self.cells.fold(
            queries.select("id", "vector"), find_cells, _PROBES
        ).select("id", "vector", "place.cells")
        candidates, fallback_query_ids = self._without_surplus_copies(ranking, excluded)
        hits = search_shards(probes, candidates, self.cells, ranking, excluded)
        valid_hits = materialize(
            hits if fallback_query_ids is None else anti_join(hits, fallback_query_ids)
        )
        return audit.apply_exact_fallback(
            valid_hits, queries, self.members, ranking, excluded
        )

    def search_groups(
        self,
        queries: DataFrame,
        groups: DataFrame,
        ranking: Ranking,
        target: audit.Goal,
    ) -> DataFrame:
        """Return each query's top-k items among those whose `id` is listed in `groups` under the query's `group`.

        The search is pre-filtered: a query probes only the nearest cells that contain an item of its group, so other
        items never displace results, however small the group. It probes at least one cell per requested item, and
        more if the quality target requires it.
        """
        packed_queries = materialize(
            pack(queries).join(queries.select("id", "group"), "id")
        )
        group_items = materialize(groups.join(self.members.select("id", "cell"), "id"))
        members = group_items.join(self.members.select("id", "vector"), "id")
        router_vectors = pack(
            self.cells.table.selectExpr("string(cell) AS id", "router AS vector")
        )
        group_cells = group_items.selectExpr(
            "group AS cell", "string(cell) AS id"
        ).distinct()
        routers = materialize(group_cells.join(router_vectors, "id"))
        group_as_cell = {"cell": F.col("group")}

        def search_approximate(query_batch: DataFrame, effort: int) -> DataFrame:
            cell_ranking = Ranking(ranking.limit * effort)
            nearest_cells = search_cells(
                query_batch.withColumns(group_as_cell),
                routers,
                cell_ranking,
                one_cell_per_item=True,
            )
            probes = materialize(
                nearest_cells.selectExpr("query_id AS id", "int(item_id) AS cell")
            ).join(query_batch, "id")
            keyed_inputs = [
                df.withColumn("cell", F.concat_ws(" ", "cell", "group"))
                for df in (probes, members)
            ]
            return search_cells(*keyed_inputs, ranking, one_cell_per_item=True)

        def search_exact(query_batch: DataFrame) -> DataFrame:
            return search_cells(
                query_batch.withColumns(group_as_cell),
                members.withColumns(group_as_cell),
                ranking,
                one_cell_per_item=True,
            )

        return search_approximate(
            packed_queries,
            audit.calibrate_search_effort(
                target, packed_queries, search_approximate, search_exact
            ),
        )

    def _changes(self) -> Table:
        return self.outputs.table("changes", merge=_LATEST_WRITE)

    def _margin_needed(
        self,
        queries: DataFrame,
        ranking: Ranking,
        excluded: DataFrame | None,
        recall: float,
    ) -> float:
        sample = audit.sample_audit_queries(queries)
        ground_truth = exact_search(sample, self.members, ranking, excluded)
        item_cells = self.members.select(F.col("id").alias("item_id"), "cell")
        # Small enough to broadcast and collect: at most `limit` rows per sampled query.
        hit_cells = (
            item_cells.join(F.broadcast(ground_truth), "item_id")
            .select("query_id", "cell")
            .toArrow()
        )
        if not len(hit_cells):
            return 0.0
        sample_table = sample.toArrow()
        unit_vectors = to_normalized_matrix(sample_table["vector"])
        query_indices = pc.index_in(
            hit_cells["query_id"], sample_table["id"]
        ).to_numpy()
        max_cosines = np.full(len(unit_vectors), -1.0)
        hit_cell_cosines = np.full(len(query_indices), -1.0)
        for page in self.cells.pages():
            cosines = unit_vectors @ to_normalized_matrix(page["router"]).T
            cell_indices = (
                pc.index_in(hit_cells["cell"], page["cell"]).fill_null(-1).to_numpy()
            )
            max_cosines = np.maximum(max_cosines, cosines.max(axis=1))
            hit_cell_cosines = np.where(
                cell_indices >= 0,
                cosines[query_indices, cell_indices],
                hit_cell_cosines,
            )
        return (
            float(
                np.quantile(
                    max_cosines[query_indices] - hit_cell_cosines,
                    recall,
                    method="higher",
                )
            )
            + _ROUNDING
        )

    def _without_surplus_copies(
        self, ranking: Ranking, excluded: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the members with duplicate vectors capped, and the ids of queries that need the uncapped members.

        Duplicate vectors tie, and ties are broken by smallest id, so only the first few duplicates can be returned.
        The exception is a query that excludes many of those, which must be searched against all members.
        """
        max_duplicates = ranking.limit + 1 + _SPARE_COPIES
        hot_directions = (
            self.members.groupBy("direction")
            .count()
            .filter(F.col("count") > max_duplicates)
            .select("direction")
        )
        if hot_directions.isEmpty():
            return self.members, None
        hot_directions = materialize(hot_directions)
        duplicates = force_reshuffle(semi_join(self.members, hot_directions))
        capped_duplicates = materialize(
            top_per_group(duplicates, ["direction"], ["id"], max_duplicates).drop(
                "position"
            )
        )
        candidates = anti_join(self.members, hot_directions).unionByName(
            capped_duplicates
        )
        if excluded is None:
            return candidates, None
        excluded_duplicates = excluded.join(
            capped_duplicates.selectExpr("id AS item_id", "direction"), "item_id"
        )
        fallback_queries = (
            excluded_duplicates.groupBy("query_id", "direction")
            .count()
            .filter(F.col("count") > _SPARE_COPIES)
        )
        return candidates, fallback_queries.select("query_id")


def _find_cells_within_margin(
    margin: float, units: np.ndarray, page: pa.Table, so_far: pa.StructArray | None
) -> dict[str, pa.Array]:
    """Return each vector's `cells` within `margin` of its highest cosine so far, with their cosines as `fits`."""
    routers = to_normalized_matrix(page["router"])
    cell_ids = page["cell"].to_numpy()
    cosines = (
        row
        for chunk in row_chunks(len(units), len(routers))
        for row in units[chunk] @ routers.T
    )
    previous_probes = (
        [dict(cells=[], fits=[])] * len(units) if so_far is None else so_far.to_pylist()
    )
    probe_cells, probe_cosines = [], []
    for row, previous in zip(cosines, previous_probes):
        row = np.append(previous["fits"], row)
        within_margin = row >= row.max() - margin
        probe_cells.append(
            np.append(np.int32(previous["cells"]), cell_ids)[within_margin]
        )
        probe_cosines.append(row[within_margin])
    return {"cells": pa.array(probe_cells), "fits": pa.array(probe_cosines)}
