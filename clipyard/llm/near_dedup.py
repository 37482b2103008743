"""Near-duplicate text detection with Order MinHash, verified by banded alignment.

Each text is represented as a sequence of word shingles. The similarity of two texts with a and b shingles is
c / (a + b - c), where c is the length of their longest common subsequence (LCS). This equals the Jaccard similarity
for order-preserving edits, and is lower when passages have been reordered.

A sketch tags each shingle with its occurrence index, selects the first few under a random permutation, and lists them
in text order. Texts with the same sketch share a bucket. Buckets are never expanded into all their pairs:

1. Collapse exact duplicates and align each bucket member with the bucket's first member. This merges most clusters.
2. In buckets that still span several clusters, prune members that share too few shingles with other clusters.
3. Compare the rest across clusters in bounded-size tiles, which return only the edges that merge two clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.bloom import bloom_join
from clipyard.llm.components import connected_components
from clipyard.llm.frames import (
    wrap_rows,
    checkpoint_and_free_shuffle,
    limit_arrow_batch_size,
    text_or_empty,
    unwrap_rows,
)
from clipyard.llm.words import hash_windows, hash_words, find_run_starts, mix64

# Approximate shingle count per side of a tile. Each text has a minimum load, which also caps the number of texts.
_SHINGLES_PER_BLOCK = 1 << 19
_LEAST_LOAD = 1 << 10
_STRIP = 1024


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters, sketching and similarity check.

    A pair with similarity s is missed with a probability of about (1 - s ** sketch_length) ** sketches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_length: int = 4
    sketches: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketch_length, self.sketches) < 1
        ):
            raise ValueError(
                "the threshold must lie above 0 and up to 1, and all sizes must be positive"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the shingle hashes in text order, ignoring case and spacing. A short text yields a single shingle."""
        word_hashes = hash_words(text.lower().encode().split() or [b""])
        return hash_windows(word_hashes, min(self.shingle_words, len(word_hashes)))

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket hash per random permutation, combining its lowest-ranked shingles in text order."""
        tagged = _hash_with_occurrence_index(shingles)
        length = min(self.sketch_length, len(shingles))
        multipliers = mix64(
            np.arange(1, self.sketches + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        ) | np.uint64(1)
        chunk_size = max(1, (1 << 21) // len(tagged))
        min_positions = [
            np.sort(
                np.argpartition(
                    multipliers[start : start + chunk_size, None] * tagged, length - 1
                )[:, :length]
            )
            for start in range(0, self.sketches, chunk_size)
        ]
        buckets = multipliers
        for selected in tagged[np.vstack(min_positions).T]:
            buckets = mix64(buckets + selected)
        return buckets.view(np.int64)

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether the similarity of two shingle sequences is at least the threshold."""
        min_length = math.ceil(
            (len(a) + len(b)) * self.threshold / (1 + self.threshold) - 1e-9
        )
        sorted_b = np.sort(b)
        overlap = np.count_nonzero(
            sorted_b.take(np.searchsorted(sorted_b, a), mode="clip") == a
        )
        return (
            min(overlap, len(b)) >= min_length
            and bounded_lcs_length(a.tolist(), b.tolist(), min_length) >= min_length
        )


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near-duplicate texts and return `doc_id`, `class_id` and `kept` for each row.

    A cluster is a connected component of similar texts. Its `class_id` is its smallest `doc_id`, which is the one
    marked `kept`. Null, empty and blank texts form one cluster. A row with a null id has no cluster and is kept. Rows
    that share an id are treated as one document and get the same result. Other columns are ignored. Texts are
    compared in full, the threshold is inclusive, and empty input produces empty output.
    """
    clustered = _with_cluster_id(
        documents.select(F.col("doc_id").cast("bigint")),
        _find_duplicate_clusters(documents, method),
    )
    return clustered.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with their columns unchanged."""
    duplicate_ids = checkpoint_and_free_shuffle(
        _find_duplicate_clusters(documents, method)
        .filter(F.col("doc_id") != F.col("class_id"))
        .select("doc_id")
    )
    return unwrap_rows(
        bloom_join(
            wrap_rows(documents, doc_id=F.col("doc_id").cast("bigint")),
            duplicate_ids,
            "left_anti",
        )
    )


def bounded_lcs_length(a: list[int], b: list[int], min_length: int) -> int:
    """Return the LCS length if it is at least `min_length`, or some value below `min_length` otherwise.

    Such an alignment skips at most len - min_length items of either sequence, which confines it to a band around the
    diagonal. The band is computed bit-parallel in strips of `a`, one row at a time, with one bit per cell.
    """
    carries, length = bytearray(len(b)), 0
    for start in range(0, len(a), _STRIP):
        strip, match_masks = a[start : start + _STRIP], {}
        for position, item in enumerate(strip):
            match_masks[item] = match_masks.get(item, 0) | 1 << position
        width = len(strip)
        unmatched = full_mask = (1 << width) - 1
        for row in range(
            max(0, start - len(a) + min_length),
            min(len(b), start + width + len(b) - min_length),
        ):
            matches = unmatched & match_masks.get(b[row], 0)
            total = unmatched + matches + carries[row]
            carries[row] = total >> width
            unmatched = (total & full_mask) | (unmatched - matches)
        length += width - unmatched.bit_count()
    return length


def _find_duplicate_clusters(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return `doc_id` and `class_id` for the documents in clusters with more than one member."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    with limit_arrow_batch_size(documents.sparkSession):
        sketches = checkpoint_and_free_shuffle(
            _compute_sketches(texts.dropna(), method)
        )
        representatives = checkpoint_and_free_shuffle(
            sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("original"))
        )
        with_representative = sketches.join(representatives, "fingerprint")
        members = checkpoint_and_free_shuffle(
            _get_non_first_members(
                with_representative.filter(F.col("doc_id") == F.col("original"))
            )
        )
        candidate_ids = checkpoint_and_free_shuffle(
            members.select(
                F.explode(F.array("doc_id", "first")).alias("doc_id")
            ).distinct()
        )
        candidates = checkpoint_and_free_shuffle(
            bloom_join(texts, candidate_ids).dropDuplicates(["doc_id"])
        )

        initial_clusters = checkpoint_and_free_shuffle(
            connected_components(_link_to_first_members(members, candidates, method))
        )
        unresolved = _prune_members(
            _with_cluster_id(members, initial_clusters), candidates, method
        )
        cross_cluster_edges = _link_across_clusters(unresolved, candidates, method)
        edges = initial_clusters.union(cross_cluster_edges).union(
            with_representative.select("doc_id", "original")
        )
        return connected_components(edges).toDF("doc_id", "class_id")


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence index, so that repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    starts = find_run_starts(shingles[order])
    occurrences = np.empty_like(shingles)
    occurrences[order] = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return mix64(shingles + occurrences)


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_text(text: pa.Scalar) -> tuple[bytes, int, np.ndarray]:
        shingles = method.shingles(text.as_py())
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            method.sketch(shingles),
        )

    @F.arrow_udf("struct<fingerprint: binary, size: int, buckets: array<bigint>>")
    def sketch_udf(batch: pa.Array) -> pa.Array:
        struct_type = pa.struct(
            {
                "fingerprint": pa.binary(),
                "size": pa.int32(),
                "buckets": pa.list_(pa.int64()),
            }
        )
        return pa.array(list(map(sketch_text, batch)), struct_type)

    return texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _get_non_first_members(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id`, `size` and `first` (the bucket's smallest id) for every member except the first."""
    members = sketches.select(F.explode("buckets").alias("bucket"), "doc_id", "size")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_buckets = checkpoint_and_free_shuffle(
        buckets.filter(F.col("first") < F.col("last")).drop("last")
    )
    return members.join(shared_buckets.hint("shuffle_hash"), "bucket").filter(
        F.col("doc_id") > F.col("first")
    )


def _link_to_first_members(
    members: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                (method.shingles(text.as_py()) for text in batch[side])
                for side in ("text", "first_text")
            ]
            yield batch.select(["doc_id", "first"]).filter(
                pa.array(map(method.are_similar, *sides), pa.bool_())
            )

    pairs = members.select("doc_id", "first").distinct().hint("merge")
    with_texts = pairs.join(candidates.toDF("first", "first_text"), "first").join(
        candidates, "doc_id"
    )
    return with_texts.mapInArrow(verify_pairs, "doc_id bigint, first bigint")


def _with_cluster_id(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = rows.join(clusters.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _filter_multi_cluster_groups(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` value occurs in more than one cluster."""
    groups = rows.groupBy(key).agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    return rows.join(
        checkpoint_and_free_shuffle(groups.filter("mixed")).hint("shuffle_hash"),
        key,
        "left_semi",
    )


def _prune_members(
    members: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the members that could still match another cluster in their bucket.

    The number of shingles a text shares with other clusters is an upper bound on its LCS with any of their texts.
    This prunes, in linear time, large groups of texts that share a bucket only because of common boilerplate.
    """

    @F.arrow_udf("array<bigint>")
    def shingles_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [method.shingles(text.as_py()).view(np.int64) for text in batch],
            pa.list_(pa.int64()),
        )

    multi_cluster_members = checkpoint_and_free_shuffle(
        _filter_multi_cluster_groups(members, "bucket").drop("first")
    )
    texts = candidates.join(
        multi_cluster_members.select("doc_id", "class_id", "size").distinct(), "doc_id"
    )
    shingles = texts.select(
        "doc_id", "class_id", "size", F.explode(shingles_udf("text")).alias("shingle")
    )
    shared_counts = (
        _filter_multi_cluster_groups(shingles, "shingle")
        .groupBy("doc_id", "size")
        .count()
    )
    eligible = shared_counts.filter(
        F.col("count") >= F.col("size") * method.threshold - 1e-9
    )
    return checkpoint_and_free_shuffle(
        multi_cluster_members.join(eligible, "doc_id", "left_semi")
    )


def _link_across_clusters(
    members: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Compare the members outside each bucket's largest cluster with all members of the bucket, tile by tile."""

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / _SHINGLES_PER_BLOCK).cast("int")

    def assign_tiles(rows: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return rows.select(
            *members.columns,
            F.lit(hash_axis == "row").alias("asks"),
            F.pmod(F.hash("doc_id"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        # The chosen edges depend on row order, so sort to keep task retries deterministic.
        return _link_tile(tile.sort_by("doc_id"), method)

    loads = members.groupBy("bucket", "class_id").agg(
        F.sum(F.greatest("size", F.lit(_LEAST_LOAD))).alias("load")
    )
    grids = loads.groupBy("bucket").agg(
        F.max_by("class_id", "load").alias("largest"),
        count_blocks(F.sum("load") - F.max("load")).alias("rows"),
        count_blocks(F.sum("load")).alias("columns"),
    )
    with_grid = members.join(
        checkpoint_and_free_shuffle(grids.filter(F.col("rows") > 0)), "bucket"
    )
    queries = with_grid.filter(F.col("class_id") != F.col("largest"))
    tiles = (
        assign_tiles(queries, "row", "column")
        .unionByName(assign_tiles(with_grid, "column", "row"))
        .join(candidates, "doc_id")
    )
    return tiles.groupBy("bucket", "row", "column").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _link_tile(tile: pa.Table, method: OrderMinHash) -> pa.Table:
    """Return a spanning forest over the tile's clusters that are connected by similar texts.

    Each shingle toggles one bit in its text's bitmap. The Hamming distance between two bitmaps is a lower bound on
    the number of shingles that cannot be aligned, so most pairs are rejected without computing an alignment.
    """
    shingles = [method.shingles(text.as_py()) for text in tile["text"]]
    sizes = np.array(list(map(len, shingles)))
    cluster_ids = np.array(tile["class_id"])
    is_query = np.array(tile["asks"])
    num_bits = 64 * math.ceil(sizes.mean() / 8)
    parity_bits = (
        np.bincount((hashes % num_bits).astype(np.int64), minlength=num_bits) & 1
        for hashes in shingles
    )
    bitmaps = np.array(list(map(np.packbits, parity_bits))).view(np.uint64)
    max_distance_ratio = (1 - method.threshold) / (1 + method.threshold)
    edges = []
    for query in np.flatnonzero(is_query):
        targets = np.flatnonzero(~is_query & (cluster_ids != cluster_ids[query]))
        distances = np.bitwise_count(bitmaps[targets] ^ bitmaps[query]).sum(axis=1)
        for target in targets[
            distances <= max_distance_ratio * (sizes[targets] + sizes[query]) + 1e-9
        ]:
            if cluster_ids[target] != cluster_ids[query] and method.are_similar(
                shingles[query], shingles[target]
            ):
                edges.append((cluster_ids[query], cluster_ids[target]))
                cluster_ids = np.where(
                    cluster_ids == cluster_ids[target], cluster_ids[query], cluster_ids
                )
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
