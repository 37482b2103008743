"""Vector sums grouped by key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from clipyard.operators.vectors.blocks import (
    rebatch,
    to_lists,
    to_matrix,
    vector_chunks,
    restore_nulls,
)
from clipyard.operators.vectors.bundles import BUNDLE_SCHEMA, bundle_by_task, unbundled
from clipyard.session import run_concurrently

# Approximate upper bound on the number of sums a task keeps in memory.
SUMS_PER_TASK = 32_768
# An id with more terms than this may be cheaper to pre-aggregate and shuffle as one subtotal per task.
_FEW_TERMS_THRESHOLD = 64
# A subtotal stores doubles and belongs to a single id, so it is about as large as this many terms.
_TERMS_PER_SUBTOTAL = 6
# Each addition looks up all of a task's ids, so small bundles are buffered until they total this many parcels.
_PARCELS_PER_CHUNK = 1024


def compute_weighted_sums(
    weights: DataFrame,
    items: DataFrame,
    extra_terms: DataFrame | None = None,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Sum `weight` times the item vector per `id`, looking up each vector in `items` by `item_id`.

    Each task sums a bounded partition of the ids. Instead of being shuffled once per term, a vector is sent as a
    *parcel*: one record with the vector and all its ids and weights for that partition. Parcels are shuffled in
    compressed bundles. Hot keys are pre-aggregated map-side in tasks that hold many of their rows, and those tasks
    shuffle only the subtotals.

    `extra_terms` supplies additional rows of `id`, `weight` and `vector`, which need no join with `items`. If `onto` is
    given, return its rows with the summed `vector` for each `id`, or null, as in a left join. Those rows are
    co-partitioned with the sums, which avoids shuffling the sums again.
    """
    spark = weights.sparkSession
    key = F.xxhash64("id").alias("key")
    ids = weights.select("id")
    terms = weights.join(items.selectExpr("id AS item_id", "vector"), "item_id").select(
        "id", "weight", "vector"
    )
    if extra_terms is not None:
        ids, terms = (df.union(extra_terms.select(df.columns)) for df in (ids, terms))
    hot_key_counts = (
        ids.groupBy(key)
        .count()
        .filter(F.col("count") > _FEW_TERMS_THRESHOLD)
        .orderBy(F.desc("count"), "key")
    )
    frequent, (id_count,), row_count = run_concurrently(
        spark,
        lambda: hot_key_counts.limit(SUMS_PER_TASK).toArrow()["key"].to_numpy(),
        ids.agg(F.approx_count_distinct("id")).first,
        lambda: 0 if onto is None else onto.count(),
    )
    state_size = max(id_count, row_count)
    tasks = max(
        state_size // SUMS_PER_TASK + 1,
        min(spark.sparkContext.defaultParallelism, state_size),
    )

    terms = terms.select("id", F.col("weight").cast("double"), "vector", key)
    bundles = terms.mapInArrow(
        partial(_emit_term_bundles, frequent, tasks), BUNDLE_SCHEMA
    ).withColumn("has_terms", F.lit(True))
    if onto is not None:
        keyed = onto.withColumn(
            "_key", F.xxhash64(F.col("id").cast(terms.schema["id"].dataType))
        )
        bundles = bundles.union(
            keyed.mapInArrow(
                partial(_emit_row_bundles, tasks), BUNDLE_SCHEMA
            ).withColumn("has_terms", F.lit(False))
        )
    schema = StructType(list((terms.select("id") if onto is None else onto).schema))
    reducer = _sum_per_id if onto is None else _append_sums_to_rows
    return bundles.repartitionById(tasks, "task").mapInArrow(
        reducer, schema.add("vector", ArrayType(DoubleType()))
    )


def sum_vectors_by_id(df: DataFrame) -> DataFrame:
    """Sum `vector` per `id`. The input must not be skewed: no id may account for a large share of the rows."""
    schema = (
        StructType()
        .add("id", df.schema["id"].dataType)
        .add("vector", ArrayType(DoubleType()))
    )
    return (
        df.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(_sum_sorted_blocks, schema)
    )


class _VectorAccumulator:
    """Task-local running sums of vectors, keyed by id."""

    def __init__(self) -> None:
        self._ids: pa.Array | None = None
        self._values = np.zeros(0)

    def __len__(self) -> int:
        return 0 if self._ids is None else len(self._ids)

    def add(
        self, ids: pa.Array, weights: pa.Array, vectors: pa.Array, rows: np.ndarray
    ) -> np.ndarray:
        """Add `weights[i] * vectors[rows[i]]` to the sum for `ids[i]`, and return each id's accumulator slot."""
        if not len(ids):
            return np.zeros(0, np.int64)
        encoded = (
            ids if self._ids is None else pa.concat_arrays([self._ids, ids])
        ).dictionary_encode("encode")
        self._ids, slots = encoded.dictionary, encoded.indices.to_numpy()[
            -len(ids) :
        ].astype(np.int64)
        for chunk in vector_chunks(len(ids)):
            terms = to_matrix(vectors.take(rows[chunk]))
            terms *= weights[chunk].to_numpy()[:, None]
            dim = terms.shape[1]
            self._values.resize(len(self._ids) * dim, refcheck=False)
            np.add.at(
                self._values,
                (slots[chunk, None] * dim + np.arange(dim)).ravel(),
                terms.ravel(),
            )
        return slots

    def add_parcels(self, parcels: pa.Table) -> None:
        """Add each parcel's `vector`, scaled by its `weights`, to the sums for its `ids`."""
        ids, weights, vectors = (column.combine_chunks() for column in parcels.columns)
        self.add(
            ids.flatten(),
            weights.flatten(),
            vectors,
            ids.value_parent_indices().to_numpy(),
        )

    def in_chunks(self) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield `(ids, sums)` in chunks. The accumulator must not be updated afterwards."""
        if self._ids is not None:
            sums = self._values.reshape(len(self._ids), -1)
            yield from (
                (self._ids[chunk], to_lists(sums[chunk]))
                for chunk in vector_chunks(len(sums))
            )

    def of(self, ids: pa.Array) -> pa.Array:
        """Return the sum for each id, or null if the id is null or has no terms."""
        if self._ids is None:
            return pa.nulls(len(ids), pa.list_(pa.float64()))
        slots = pc.index_in(ids, value_set=self._ids, skip_nulls=True)
        return restore_nulls(slots, self._at(slots.drop_null().to_numpy()))

    def parcels(self, slots: np.ndarray) -> pa.RecordBatch:
        """Return the sums in the given slots as one parcel per id."""
        return _build_parcels(
            np.arange(len(slots)),
            self._ids.take(slots),
            np.ones(len(slots)),
            self._at(slots),
        )

    def _at(self, slots: np.ndarray) -> pa.Array:
        return to_lists(self._values.reshape(len(self), -1)[slots])


def _emit_term_bundles(
    frequent: np.ndarray, tasks: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bundles of parcels: first the unaggregated terms, then the subtotals of pre-aggregated hot keys."""
    subtotals = _VectorAccumulator()
    slot_partitions = np.zeros(0, np.int64)
    key_counts = np.zeros(len(frequent) + 1, np.int64)
    for block in filter(len, blocks):
        partition_ids = block["key"].to_numpy() % tasks
        ranks = (
            pc.index_in(block["key"], value_set=pa.array(frequent))
            .fill_null(len(frequent))
            .to_numpy()
        )
        key_counts += np.bincount(ranks, minlength=len(key_counts))
        is_hot = (ranks < len(frequent)) & (key_counts[ranks] > _TERMS_PER_SUBTOTAL)
        hot_rows = np.flatnonzero(is_hot)
        cold_rows = np.flatnonzero(~is_hot)
        slots = subtotals.add(
            block["id"].take(hot_rows),
            block["weight"].take(hot_rows),
            block["vector"],
            hot_rows,
        )
        slot_partitions.resize(len(subtotals), refcheck=False)
        slot_partitions[slots] = partition_ids[hot_rows]
        yield _bundle_terms(block, cold_rows, partition_ids[cold_rows])
    sorted_slots = np.argsort(slot_partitions, kind="stable")
    for chunk in vector_chunks(len(slot_partitions)):
        yield bundle_by_task(
            slot_partitions[sorted_slots[chunk]],
            subtotals.parcels(sorted_slots[chunk]).take,
        )


def _emit_row_bundles(
    tasks: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in filter(len, blocks):
        yield bundle_by_task(
            block["_key"].to_numpy() % tasks, block.drop_columns("_key").take
        )


def _factorize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return an integer code for each vector; only equal vectors share a code."""
    if pa.types.is_nested(vectors.type):
        vectors = pa.array([row.tobytes() for row in to_matrix(vectors)])
    return vectors.dictionary_encode().indices.to_numpy().astype(np.int64)


def _bundle_terms(
    terms: pa.RecordBatch, rows: np.ndarray, partition_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack the given rows into one bundle per target partition, with one parcel per distinct vector."""
    vector_codes = _factorize_vectors(terms["vector"])

    def group_by_vector(indices: np.ndarray) -> pa.RecordBatch:
        sorted_rows = rows[indices][
            np.argsort(vector_codes[rows[indices]], kind="stable")
        ]
        starts = np.flatnonzero(np.diff(vector_codes[sorted_rows], prepend=-1))
        vectors = terms["vector"].take(sorted_rows[starts])
        if not pa.types.is_nested(vectors.type):
            vectors = to_lists(to_matrix(vectors).astype(np.float32))
        return _build_parcels(
            starts,
            terms["id"].take(sorted_rows),
            terms["weight"].take(sorted_rows),
            vectors,
        )

    return bundle_by_task(partition_ids, group_by_vector)


def _build_parcels(
    starts: np.ndarray, ids: pa.Array, weights: pa.Array | np.ndarray, vectors: pa.Array
) -> pa.RecordBatch:
    """Build one parcel per vector, splitting `ids` and `weights` into lists at the offsets in `starts`."""
    to_list_array = partial(
        pa.ListArray.from_arrays, np.append(starts, len(ids)).astype(np.int32)
    )
    return pa.record_batch(
        {
            "ids": to_list_array(ids),
            "weights": to_list_array(weights),
            "vector": vectors,
        }
    )


def _accumulate_bundles(
    blocks: Iterator[pa.RecordBatch],
) -> tuple[_VectorAccumulator, list[bytes]]:
    """Sum a task's parcels, and return the sums with the still-compressed bundles of rows to join them to."""
    totals = _VectorAccumulator()
    row_bundles = []
    buffers_by_type = defaultdict(list)
    for block in blocks:
        row_bundles += block["bundle"].filter(pc.invert(block["has_terms"])).to_pylist()
        for bundle in block["bundle"].filter(block["has_terms"]):
            parcels = unbundled(bundle.as_py())
            buffer = buffers_by_type[parcels["vector"].type]
            buffer.append(parcels)
            if sum(map(len, buffer)) >= _PARCELS_PER_CHUNK:
                totals.add_parcels(
                    pa.Table.from_batches(buffers_by_type.pop(parcels["vector"].type))
                )
    for buffer in buffers_by_type.values():
        totals.add_parcels(pa.Table.from_batches(buffer))
    return totals, row_bundles


def _sum_per_id(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, _ = _accumulate_bundles(blocks)
    for ids, sums in totals.in_chunks():
        yield pa.record_batch({"id": ids, "vector": sums})


def _append_sums_to_rows(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, row_bundles = _accumulate_bundles(blocks)
    for block in rebatch(map(unbundled, row_bundles)):
        for batch in block.combine_chunks().to_batches():
            yield batch.append_column("vector", totals.of(batch["id"]))


def _sum_sorted_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum vectors over blocks sorted by id. A block's last id may continue in the next, so its sum carries over."""
    pending_id = pending_sum = None
    for block in (
        batch[chunk] for batch in blocks for chunk in vector_chunks(len(batch))
    ):
        ids, sums = _sum_consecutive_ids(block["id"], to_matrix(block["vector"]))
        if pending_id is not None:
            ids, sums = _sum_consecutive_ids(
                pa.concat_arrays([pending_id, ids]), np.vstack([pending_sum, sums])
            )
        pending_id, pending_sum = ids[-1:], sums[-1:]
        yield pa.record_batch({"id": ids[:-1], "vector": to_lists(sums[:-1])})
    if pending_id is not None:
        yield pa.record_batch({"id": pending_id, "vector": to_lists(pending_sum)})


def _sum_consecutive_ids(
    ids: pa.Array, values: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    runs = pc.run_end_encode(ids)
    groups = np.split(values, runs.run_ends.to_numpy()[:-1])
    return runs.values, np.array([group.sum(axis=0) for group in groups])
