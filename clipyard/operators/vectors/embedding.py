"""Text embedding with a pluggable encoder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.text import tokenize_with_accents, trim_white_space
from clipyard.functions.vectors import DIMENSION
from clipyard.operators.vectors.blocks import to_packed, normalize_rows


class Encoder(Protocol):
    """Interface for adding a packed `vector` of `dimension` floats to rows with non-blank `text`."""

    name: str
    dimension: int

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `vector` column."""


@dataclass(frozen=True)
class HashingEncoder:
    """A model-free encoder that applies binary feature hashing to a text's terms and L2-normalizes the result."""

    dimension: int = DIMENSION
    name: str = "hashing"

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `vector` column."""
        dimension = self.dimension

        @F.arrow_udf("binary")
        def encode_multi_hot(indices: pa.Array) -> pa.Array:
            matrix = np.zeros((len(indices), dimension), dtype=np.float32)
            matrix[
                pc.list_parent_indices(indices).to_numpy(),
                pc.list_flatten(indices).to_numpy(),
            ] = 1
            return to_packed(normalize_rows(matrix))

        tokenized = df.withColumn("_terms", tokenize_with_accents(F.col("text")))
        hashed = HashingTF(
            numFeatures=dimension, inputCol="_terms", outputCol="_counts"
        ).transform(tokenized)
        return hashed.select(
            *df.columns,
            encode_multi_hot(F.unwrap_udt("_counts")["indices"]).alias("vector"),
        )


@dataclass(frozen=True)
class ModelEncoder:
    """Wraps any embedding model. `load` runs once per task and returns a function that maps texts to a matrix."""

    name: str
    load: Callable[[], Callable[[list[str]], np.ndarray]]
    dimension: int = DIMENSION

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `vector` column, one Arrow batch at a time. A wrong shape or non-finite value fails the job."""
        load, dimension = self.load, self.dimension

        @F.arrow_udf("binary")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for texts in batches:
                matrix = np.asarray(model(texts.to_pylist()), dtype=np.float32)
                if (
                    matrix.shape != (len(texts), dimension)
                    or not np.isfinite(matrix).all()
                ):
                    raise ValueError(
                        f"the encoder must return {dimension} finite values per text"
                    )
                yield to_packed(matrix)

        return df.withColumn("vector", encode_batches("text"))


def has_text() -> Column:
    """Return whether `text` contains any non-whitespace character. Never null."""
    return F.coalesce(trim_white_space(F.col("text")) != "", F.lit(False))


def embed_texts(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the embedding of `text` as `vector`. Rows with null or blank text are kept with a null vector."""
    return encoder.encode(df.filter(has_text())).unionByName(
        df.filter(~has_text()), allowMissingColumns=True
    )
