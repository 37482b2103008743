"""Pack a vector's 32-bit floats into a single binary value.

Spark reads, writes and serializes arrays element by element, but copies binary values in bulk. Vectors that a job
materializes or reads more than once are therefore packed first, which makes each later pass several times faster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from clipyard.operators.vectors.blocks import (
    to_lists,
    to_matrix,
    to_packed,
    normalize_rows,
    vector_chunks,
)
from clipyard.sources.folders import materialize

# Unit vectors have the same direction if their components match when rounded to this many fractional bits.
_DIRECTION_PRECISION = 14


def pack(vectors: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each `id` with its packed `vector`, a scale-invariant `direction` hash, and any `extra_columns`.

    Floats are preserved exactly. Doubles may overflow 32 bits, so double vectors are normalized to unit length.
    """
    is_float32 = vectors.schema["vector"].dataType.elementType == FloatType()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[chunk] for batch in batches for chunk in vector_chunks(len(batch))
        ):
            matrix = to_matrix(block["vector"])
            unit_vectors = normalize_rows(matrix)
            hash_coefficients = np.random.default_rng(0).integers(
                -(2**63), 2**63 - 1, unit_vectors.shape[1]
            )
            direction = (
                np.rint(unit_vectors * 2**_DIRECTION_PRECISION).astype(np.int64)
                @ hash_coefficients
            )
            vector = to_packed(matrix if is_float32 else unit_vectors)
            passthrough = {name: block[name] for name in extra_columns}
            yield pa.record_batch(
                {
                    "id": block["id"],
                    "vector": vector,
                    "direction": direction,
                    **passthrough,
                }
            )

    base_schema = (
        StructType()
        .add("id", vectors.schema["id"].dataType)
        .add("vector", "binary")
        .add("direction", "long")
    )
    output_schema = StructType([*base_schema, *vectors.select(*extra_columns).schema])
    return vectors.select("id", "vector", *extra_columns).mapInArrow(
        pack_batches, output_schema
    )


def materialize_packed(vectors: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack and materialize the vectors for repeated reads. Already packed vectors are returned unchanged."""
    is_array = isinstance(vectors.schema["vector"].dataType, ArrayType)
    return materialize(pack(vectors, *extra_columns)) if is_array else vectors


def unpack_vector(vector: Column | str) -> Column:
    """Convert a packed vector to an array of floats."""

    @F.arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        return to_lists(to_matrix(vectors).astype(np.float32))

    return unpack(vector)
