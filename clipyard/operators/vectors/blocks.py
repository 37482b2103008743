"""Convert blocks of vectors between Arrow and numpy within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores computed per chunk. At 2 MB, a chunk keeps task memory low and fits in the CPU cache.
_MAX_SCORES_PER_CHUNK = 1 << 18
_MIN_ROWS_PER_CHUNK = 128
_BLOCK_BYTES = 2 << 20
_BLOCK_ROWS = 4096
# Vectors converted to float64 per chunk. Converting a whole Arrow batch would take ten times as much memory.
_MAX_VECTORS_PER_CHUNK = 1024

# Element type of a packed vector: little-endian 32-bit float.
_PACKED_DTYPE = "<f4"


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width_if_empty: int = 0
) -> np.ndarray:
    """Convert equal-length list or packed vectors to a float64 matrix. For structs, the `vector` field is used."""
    if pa.types.is_struct(vectors.type):
        vectors = pc.struct_field(vectors, "vector")
    if pa.types.is_nested(vectors.type):
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    else:
        values = np.frombuffer(
            b"".join(vectors.to_numpy(zero_copy_only=False)), _PACKED_DTYPE
        )
    return values.astype(np.float64).reshape(
        len(vectors), -1 if len(vectors) else width_if_empty
    )


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like `to_matrix`, with every row L2-normalized."""
    return normalize_rows(to_matrix(vectors))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width,
        np.ascontiguousarray(matrix).ravel(),
    )


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of packed vectors."""
    return pa.array(
        [row.tobytes() for row in matrix.astype(_PACKED_DTYPE)], pa.binary()
    )


def restore_nulls(column: pa.Array, results: pa.Array) -> pa.Array:
    """Realign results computed for a column's non-null values by reinserting nulls at their original positions."""
    null_mask = column.is_null().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))


def row_chunks(num_rows: int, scores_per_row: int) -> Iterator[slice]:
    """Yield row slices that each produce a bounded number of scores."""
    chunk_size = max(
        _MIN_ROWS_PER_CHUNK, _MAX_SCORES_PER_CHUNK // max(scores_per_row, 1)
    )
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def vector_chunks(end: int, offset: int = 0) -> Iterator[slice]:
    """Yield slices from `offset` to `end` (exclusive) that each hold a bounded number of vectors."""
    return (
        slice(start, min(start + _MAX_VECTORS_PER_CHUNK, end))
        for start in range(offset, end, _MAX_VECTORS_PER_CHUNK)
    )


def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split and coalesce record batches into non-empty tables of bounded byte size and row count."""
    buffer = []
    for batch_slice in (
        batch[chunk] for batch in batches for chunk in vector_chunks(len(batch))
    ):
        buffer.append(batch_slice)
        if (
            sum(buffered.nbytes for buffered in buffer) >= _BLOCK_BYTES
            or sum(map(len, buffer)) >= _BLOCK_ROWS
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
