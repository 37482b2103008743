"""Near-duplicate embedding detection with randomised-rotation binary codes (based on RaBitQ, Gao and Long, 2024).

Each unit vector is randomly rotated and quantised to its sign bits. Divided by the stored cosine between the signs
and the vector, this code is an unbiased estimate of the vector with a known error. Each vector has two codes under
independent rotations, so the dot product of one vector's first code and another's second is an unbiased estimate of
their cosine similarity.

Random-hyperplane LSH assigns vectors to small cells (buckets), using as many hash tables as the target recall needs.
Only the codes are shuffled to the cells. Full vectors are joined in only for candidates whose upper confidence bound
with another member reaches the threshold, and only those pairs are compared exactly. Each tile returns link counts
and a spanning forest rather than its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.bloom import BloomFilter
from clipyard.llm.components import connected_components
from clipyard.llm.frames import checkpoint_and_free_shuffle

_TILE_KEYS = ["dimension", "table", "cell", "low_block", "high_block"]
_ENCODED_SCHEMA = """
    vec_id bigint, dimension int, fingerprint binary, direction binary, cells array<bigint>,
    signs binary, factors binary
"""
_MIN_HYPERPLANES = 4


@dataclass(frozen=True)
class RotationCodes:
    """Binary quantiser that produces two codes of at least `bits` sign bits per vector.

    Upper confidence bounds are `confidence` standard errors above the estimate.
    """

    bits: int = 256
    confidence: float = 4.0
    seed: int = 0
    _drawn: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def rotations(self, dimension: int) -> np.ndarray:
        """Return two cached random orthonormal maps from the embedding space to the code space."""
        if dimension not in self._drawn:
            shape = 2, 8 * math.ceil(max(self.bits, dimension) / 8), dimension
            self._drawn[dimension] = np.linalg.qr(
                np.random.default_rng([self.seed, dimension]).normal(size=shape)
            ).Q
        return self._drawn[dimension]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and two correction factors for each unit vector."""
        rotated = (unit_vectors @ self.rotations(unit_vectors.shape[1]).mT).swapaxes(
            0, 1
        )
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(rotated.shape[2])
        return np.packbits(rotated > 0, axis=2).reshape(
            len(unit_vectors), -1
        ), factors.astype(np.float32)

    def estimate(
        self,
        dimension: int,
        signs: np.ndarray,
        factors: np.ndarray,
        row_indices: np.ndarray,
        col_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the estimated cosines between two sets of codes, and each code's squared quantisation error."""
        decoded, errors = [], []
        for side, (indices, rotation) in enumerate(
            zip((row_indices, col_indices), self.rotations(dimension))
        ):
            sign_vectors = (
                np.unpackbits(signs.reshape(len(signs), 2, -1)[indices, side], axis=1)
                * np.float32(2)
                - 1
            )
            scale = factors[indices, side, None] * math.sqrt(len(rotation))
            decoded.append(sign_vectors @ rotation.astype(np.float32) / scale)
            errors.append(np.maximum(1 / factors[indices, side] ** 2 - 1, 0))
        return decoded[0] @ decoded[1].T, *errors

    def margin(
        self,
        dimension: int,
        cosine: float,
        row_errors: np.ndarray,
        col_errors: np.ndarray,
    ) -> np.ndarray:
        """Return the margin of error of the estimate for a pair whose true similarity is `cosine`."""
        variance = (1 - cosine**2) * (row_errors + col_errors) + row_errors * col_errors
        return self.confidence * np.sqrt(
            variance / (self.rotations(dimension).shape[1] - 1)
        )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    cell_size: int = 512,
    codes: RotationCodes | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `kept` marks the smallest id in each connected component. Two `embedding` values are linked if the search finds
    the pair and their double-precision cosine similarity is at least `threshold`. A pair exactly at the threshold
    shares a cell with probability `recall`, and more similar pairs with higher probability. Cells hold `cell_size`
    vectors on average; oversized cells are split into tiles that together cover all their pairs.

    Exact duplicates are collapsed first, and count as links of each other and of all their neighbours. Vectors that
    are null, empty or zero, or contain null or non-finite values, have no links. Vectors of different dimensions are
    never linked. A row with a null id has no links and no component, and is kept. Rows that share an id are treated
    as one vector and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and cell_size > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and cell_size must be positive"
        )
    input_df = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    num_planes = max(
        _MIN_HYPERPLANES, math.ceil(math.log2(max(input_df.count(), 1) / cell_size))
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    num_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    search = _SimilaritySearch(
        codes or RotationCodes(), threshold, num_planes, num_tables
    )

    encoded = checkpoint_and_free_shuffle(
        input_df.dropna().mapInArrow(search.encode, _ENCODED_SCHEMA)
    )
    vector_codes = checkpoint_and_free_shuffle(
        encoded.drop("direction").dropDuplicates(["vec_id"])
    )
    groups = checkpoint_and_free_shuffle(
        vector_codes.groupBy("fingerprint").agg(
            F.min("vec_id").alias("original"), F.count("*").alias("copies")
        )
    )
    representatives = groups.withColumnRenamed("original", "vec_id")
    tiles = _replicate_to_tiles(
        vector_codes.join(representatives, "vec_id", "left_semi"), 2 * cell_size
    )
    candidates = checkpoint_and_free_shuffle(
        tiles.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: search.shortlist(tile), tiles.schema
        )
    )

    prefiltered, _ = BloomFilter.of(candidates, "vec_id").split(
        encoded.select("vec_id", "fingerprint", "direction", "cells")
    )
    vectors = (
        prefiltered.join(representatives, ["vec_id", "fingerprint"])
        .drop("fingerprint")
        .dropDuplicates(["vec_id"])
    )
    candidate_tiles = candidates.join(vectors, "vec_id").groupBy(*_TILE_KEYS)
    tile_links = checkpoint_and_free_shuffle(
        candidate_tiles.applyInArrow(
            lambda tile: search.link(tile), "original bigint, links bigint, root bigint"
        )
    )

    components = connected_components(tile_links.select("original", "root")).toDF(
        "original", "component"
    )
    group_results = groups.join(
        tile_links.groupBy("original").agg(F.sum("links").alias("links")),
        "original",
        "left",
    )
    group_results = checkpoint_and_free_shuffle(
        group_results.join(components, "original", "left")
    )
    results_by_id = vector_codes.select("vec_id", "fingerprint").join(
        group_results, "fingerprint"
    )
    row_results = input_df.select("vec_id").join(results_by_id, "vec_id", "left")
    component_id = F.coalesce("component", "original", "vec_id")
    return row_results.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _replicate_to_tiles(vector_codes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector's codes to every tile it belongs to. A tile is a pair of blocks within one cell."""
    members = vector_codes.select(
        "vec_id",
        "signs",
        "factors",
        "dimension",
        F.posexplode("cells").alias("table", "cell"),
    )
    cell_keys = _TILE_KEYS[:3]
    block_counts = members.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    with_counts = members.join(
        checkpoint_and_free_shuffle(block_counts.filter(F.col("blocks") > 1)),
        cell_keys,
        "left",
    ).fillna({"blocks": 1})
    paired = with_counts.withColumn("block", F.pmod(F.hash("vec_id"), "blocks"))
    paired = paired.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return paired.withColumns(tile_columns).drop("blocks", "other")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side steps of the search: encoding, candidate selection and exact verification."""

    codes: RotationCodes
    threshold: float
    planes: int
    tables: int

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for dimension in np.unique(lengths[lengths > 0]).tolist():
                sub_batch = batch.filter(lengths == dimension)
                values = (
                    sub_batch["embedding"]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, dimension)
                )
                max_abs = np.abs(values).max(axis=1)
                if (is_valid := np.isfinite(max_abs) & (max_abs > 0)).any():
                    yield self._encoded(
                        sub_batch["vec_id"].filter(is_valid),
                        values[is_valid] / max_abs[is_valid, None],
                    )

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Return the rows that may have a link in this tile, based on their codes."""
        return tile.take(np.union1d(*self._plausible_pairs(tile)))

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked member's verified link count and the smallest id it is connected to in this tile.

        A pair that shares a cell in several hash tables is counted only in the first.
        """
        cells = (
            tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        left, right = self._plausible_pairs(tile)
        for earlier_cells in cells.T[: tile["table"][0].as_py()]:
            is_new_pair = earlier_cells[left] != earlier_cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        unit_vectors = _unpack_matrix(tile["direction"], np.float64)
        is_linked = np.zeros(len(left), bool)
        chunk_size = max(1, (1 << 20) // unit_vectors.shape[1])
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            is_linked[chunk] = (
                np.vecdot(unit_vectors[left[chunk]], unit_vectors[right[chunk]])
                >= self.threshold
            )
        src = np.append(left[is_linked], right[is_linked])
        dst = np.append(right[is_linked], left[is_linked])
        ids = tile["vec_id"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
        roots = ids.copy()
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
        return pa.table({"original": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    def _encoded(self, ids: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True) + 0.0
        num_vectors, dimension = unit_vectors.shape
        rng = np.random.default_rng([self.codes.seed, dimension, 1])
        normals = rng.normal(size=(self.tables, dimension, self.planes))
        cells = np.column_stack(
            [
                (unit_vectors @ table > 0) @ (1 << np.arange(self.planes))
                for table in normals
            ]
        )
        signs, factors = self.codes.encode(unit_vectors)
        packed = [row.tobytes() for row in unit_vectors]
        return pa.record_batch(
            {
                "vec_id": ids,
                "dimension": np.full(num_vectors, dimension, np.int32),
                "fingerprint": list(map(xxhash.xxh3_128_digest, packed)),
                "direction": packed,
                "cells": list(cells),
                "signs": [row.tobytes() for row in signs],
                "factors": [row.tobytes() for row in factors],
            }
        )

    def _plausible_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the tile's pairs whose upper confidence bound reaches the threshold."""
        dimension, low_block, high_block = (
            tile[name][0].as_py() for name in ("dimension", "low_block", "high_block")
        )
        ids = tile["vec_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        row_indices = np.flatnonzero(blocks == low_block)
        col_indices = np.flatnonzero(blocks == high_block)
        signs = _unpack_matrix(tile["signs"], np.uint8)
        factors = _unpack_matrix(tile["factors"], np.float32)
        cosines, row_errors, col_errors = self.codes.estimate(
            dimension, signs, factors, row_indices, col_indices
        )
        max_margin = self.codes.margin(
            dimension,
            self.threshold,
            row_errors.max(initial=0),
            col_errors.max(initial=0),
        )
        i, j = np.nonzero(cosines >= self.threshold - max_margin)
        upper_bounds = cosines[i, j] + self.codes.margin(
            dimension, self.threshold, row_errors[i], col_errors[j]
        )
        is_candidate = (upper_bounds >= self.threshold) & (
            (low_block != high_block) | (ids[row_indices[i]] < ids[col_indices[j]])
        )
        return row_indices[i[is_candidate]], col_indices[j[is_candidate]]


def _unpack_matrix(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)
