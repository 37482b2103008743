"""Cluster vectors into cells with spherical k-means. Input vectors must come from `pack`.

Centroids are kept in a table and read one page at a time. Each vector carries its best match from one page to the
next, so the number of cells is unbounded and no process has to hold more than one page of centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators.ranking import first_per_key
from clipyard.operators.vectors.blocks import (
    row_chunks,
    to_lists,
    to_normalized_matrix,
    vector_chunks,
)
from clipyard.operators.vectors.packing import unpack_vector
from clipyard.operators.vectors.sums import sum_vectors_by_id
from clipyard.sources.folders import materialize
from clipyard.sources.tables import Outputs

CENTRES_PER_PAGE = 8192

# A vector has converged unless another centroid improves its cosine similarity by more than this tolerance.
_SETTLED_WITHIN = 5e-5
# Schemas for a vector's assigned cell (`fit` is its similarity to the router) and its nearest centroid (`rival`).
_OWN = "fit double, cell int, cell_size bigint, centre_cosine double"
_RIVAL = "rival_fit double, rival int"

# Takes unit vectors, a page of centroids, and the result accumulated from earlier pages (None for the first page).
PageStep = Callable[
    [np.ndarray, pa.Table, pa.StructArray | None], dict[str, np.ndarray | pa.Array]
]


class ConvergenceError(RuntimeError):
    """Training reached the maximum number of passes before enough vectors had converged."""


@dataclass(frozen=True)
class CellModel:
    """A clustering model that assigns each vector to the cell whose `router` has the highest cosine similarity.

    `table` also holds each `cell` id, which is less than `count`, its `cell_size`, and its `centre`: the mean of
    its L2-normalized members.
    """

    table: DataFrame
    count: int

    def pages(self) -> Iterator[pa.Table]:
        """Yield the centroid table in pages of bounded size."""
        for start in range(0, self.count, CENTRES_PER_PAGE):
            page = self.table.filter(
                F.col("cell").between(start, start + CENTRES_PER_PAGE - 1)
            ).toArrow()
            if len(page):
                yield page.sort_by("cell")

    def fold(self, vectors: DataFrame, step: PageStep, fields: str) -> DataFrame:
        """Fold `step` over all pages and add the result to the vectors as `place`, a struct with the given fields.

        Rows are materialized between pages, which costs far less than scoring them against a page.
        """

        def apply_page(page: pa.Table, df: DataFrame) -> DataFrame:
            broadcast_page = df.sparkSession.sparkContext.broadcast(page)

            def apply_step(column: pa.Array, so_far: pa.Array) -> pa.Array:
                arrays = step(
                    to_normalized_matrix(column),
                    broadcast_page.value,
                    None if so_far.null_count else so_far,
                )
                return pa.StructArray.from_arrays(list(arrays.values()), list(arrays))

            @F.arrow_udf(f"struct<{fields}>")
            def step_udf(column: pa.Array, so_far: pa.Array) -> pa.Array:
                return pa.concat_arrays(
                    [
                        apply_step(column[chunk], so_far[chunk])
                        for chunk in vector_chunks(len(column))
                    ]
                )

            return df.withColumn("place", step_udf("vector", "place"))

        result = vectors.withColumn("place", F.lit(None).cast(f"struct<{fields}>"))
        for page_index, page in enumerate(self.pages()):
            result = apply_page(page, materialize(result) if page_index else result)
        return result

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add `cell`, `cell_size` and `centre_cosine` to the vectors. If the model has no cells, all get cell 0."""
        assigned = self.fold(vectors, _assign_cell, _OWN)
        return (
            assigned.select(*vectors.columns, "place.*").drop("fit").fillna({"cell": 0})
        )

    def store(self, vectors: DataFrame, outputs: Outputs) -> DataFrame:
        """Write `centres` and `vectors_by_cell`, and return the latter. A large cell spans several files."""
        by_cell = (
            self.assign(vectors)
            .hint("rebalance", "cell")
            .sortWithinPartitions("cell", "id")
        )
        return outputs.publish("vectors_by_cell", by_cell, centres=self.table)


def train_cells(
    vectors: DataFrame, max_cells: int, settled: float, max_passes: int = 100
) -> CellModel:
    """Cluster materialized vectors deterministically into at most `max_cells` cells.

    Each pass scans all vectors and shuffles one partial sum per cell and batch. Training stops once the fraction
    `settled` of the vectors has no closer centroid than its own, and raises `ConvergenceError` after `max_passes`.
    """
    cells = _reassign_cells(
        vectors, CellModel(_select_initial_centroids(vectors, max_cells), max_cells)
    )
    for _ in range(max_passes):
        updated_cells = _reassign_cells(vectors, cells)
        num_reassigned, total = updated_cells.table.agg(
            F.sum("moved_in"), F.sum("cell_size")
        ).first()
        if not total or num_reassigned <= (1 - settled) * total:
            return _renumber_cells(cells)
        cells = updated_cells
    raise ConvergenceError(
        f"less than {settled:.0%} of the vectors had settled after {max_passes} passes"
    )


def _select_initial_centroids(vectors: DataFrame, count: int) -> DataFrame:
    """Select distinct directions in hash order, so that duplicate vectors yield only one seed."""
    directions = (
        vectors.select("direction").distinct().orderBy("direction").limit(count)
    )
    numbered = directions.withColumn(
        "cell", F.row_number().over(Window.orderBy("direction")) - 1
    )
    seed_vectors = first_per_key(
        vectors.join(F.broadcast(numbered), "direction"), ["cell"], ["id"]
    )
    seeds = seed_vectors.withColumn("centre", unpack_vector("vector"))
    return materialize(
        seeds.selectExpr("cell", "1L AS cell_size", "centre", "centre AS router")
    )


def _reassign_cells(vectors: DataFrame, cells: CellModel) -> CellModel:
    """Run one k-means iteration, counting the vectors that move to a closer centroid as `moved_in`."""
    assigned = cells.fold(
        vectors.select("vector"), _assign_cell_with_rival, f"{_OWN}, {_RIVAL}"
    )
    is_reassigned = (
        F.col("place.rival_fit") - F.col("place.centre_cosine") > _SETTLED_WITHIN
    )
    assignments = assigned.select("vector", "place.rival", is_reassigned.alias("moves"))
    totals = sum_vectors_by_id(
        assignments.mapInArrow(_aggregate_per_cell, "id int, vector array<double>")
    )
    size = F.col("vector")[0]
    moved_in = F.col("vector")[1]
    sums = F.slice("vector", 3, F.size("vector"))
    centroids = totals.select(
        F.col("id").alias("cell"),
        size.cast("bigint").alias("cell_size"),
        moved_in.alias("moved_in"),
        # Casting to float drops the low-order bits, which depend on the order in which partial sums are merged.
        F.transform(sums, lambda total: (total / size).cast("float")).alias("centre"),
    )
    return CellModel(
        materialize(
            centroids.join(cells.table.selectExpr("cell", "centre AS router"), "cell")
        ),
        cells.count,
    )


def _aggregate_per_cell(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per cell: the member count, the reassigned count, then the sum of the unit vectors."""
    batches_with_order = (
        (batch, np.argsort(batch["rival"].to_numpy(), kind="stable"))
        for batch in blocks
    )
    for block in (
        batch.take(order[chunk])
        for batch, order in batches_with_order
        for chunk in vector_chunks(len(batch))
    ):
        cells, starts = np.unique(block["rival"].to_numpy(), return_index=True)
        values = np.column_stack(
            [
                np.ones(len(block)),
                np.asarray(block["moves"]),
                to_normalized_matrix(block["vector"]),
            ]
        )
        yield pa.record_batch(
            {"id": cells, "vector": to_lists(np.add.reduceat(values, starts))}
        )


def _renumber_cells(cells: CellModel) -> CellModel:
    """Renumber the cells consecutively, since some may have become empty."""
    id_mapping = cells.table.select(
        "cell", (F.row_number().over(Window.orderBy("cell")) - 1).alias("number")
    )
    renumbered = cells.table.join(id_mapping, "cell").selectExpr(
        "number AS cell", "cell_size", "centre", "router"
    )
    return CellModel(materialize(renumbered), cells.count)


def _assign_cell(
    units: np.ndarray, page: pa.Table, so_far: pa.StructArray | None
) -> dict[str, np.ndarray]:
    similarities, indices = _find_nearest_centroid(
        units, to_normalized_matrix(page["router"])
    )
    page_best = {
        "fit": similarities,
        **{name: page[name].to_numpy()[indices] for name in ("cell", "cell_size")},
    }
    return _merge_best(
        page_best
        | {
            "centre_cosine": np.vecdot(
                units, to_normalized_matrix(page["centre"])[indices]
            )
        },
        so_far,
        "fit",
    )


def _assign_cell_with_rival(
    units: np.ndarray, page: pa.Table, so_far: pa.StructArray | None
) -> dict[str, np.ndarray]:
    similarities, indices = _find_nearest_centroid(
        units, to_normalized_matrix(page["centre"])
    )
    nearest = _merge_best(
        {"rival_fit": similarities, "rival": page["cell"].to_numpy()[indices]},
        so_far,
        "rival_fit",
    )
    return _assign_cell(units, page, so_far) | nearest


def _merge_best(
    page_best: dict[str, np.ndarray], so_far: pa.StructArray | None, score_field: str
) -> dict[str, np.ndarray]:
    if so_far is None:
        return page_best
    improved = page_best[score_field] > so_far.field(score_field).to_numpy()
    return {
        name: np.where(improved, values, so_far.field(name).to_numpy())
        for name, values in page_best.items()
    }


def _find_nearest_centroid(
    units: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cosine similarity to its nearest centroid, and that centroid's row index."""
    chunk_indices = [
        (units[chunk] @ centroids.T).argmax(axis=1)
        for chunk in row_chunks(len(units), len(centroids))
    ]
    indices = np.concatenate(chunk_indices)
    return np.vecdot(units, centroids[indices]), indices
