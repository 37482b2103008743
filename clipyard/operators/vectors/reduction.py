"""Dimensionality reduction with PCA, and L2 normalization of vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.operators.upserts import union_all
from clipyard.operators.vectors.blocks import (
    to_lists,
    to_matrix,
    normalize_rows,
    restore_nulls,
)
from clipyard.operators.vectors.embedding import Encoder
from clipyard.operators.vectors.sums import sum_vectors_by_id
from clipyard.session import run_concurrently
from clipyard.sources.tables import Outputs, Table

# Variances below this fraction of the largest are treated as numerical noise.
_VARIANCE_EPSILON = 1e-13


@dataclass(frozen=True)
class PcaModel:
    """The mean and principal `axes` of the training vectors, with one axis per row in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray
    variance_kept: float
    fitted_on: int

    @classmethod
    def fit(cls, vectors: DataFrame, dimension: int, n_components: int) -> PcaModel:
        """Fit on the `vector` column in a single pass.

        Each task sums the outer products of its vectors, and only the resulting matrix, whose size depends on the
        dimension alone, is decomposed on the driver. The first vector is subtracted from all vectors beforehand
        to avoid catastrophic cancellation when the data is far from the origin.
        """
        first_row = vectors.select("vector").first()
        if first_row is None:
            return cls(np.zeros(dimension), np.zeros((n_components, dimension)), 1.0, 0)
        (origin,) = to_matrix(pa.array([first_row.vector]))

        def compute_partial_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((dimension + 1, dimension + 1))
            for batch in filter(len, batches):
                shifted = np.column_stack(
                    [to_matrix(batch["vector"]) - origin, np.ones(len(batch))]
                )
                gram += shifted.T @ shifted
            if gram[-1, -1]:
                yield pa.record_batch(
                    {"id": np.arange(dimension + 1), "vector": to_lists(gram)}
                )

        partial_moments = vectors.select("vector").mapInArrow(
            compute_partial_moments, "id bigint, vector array<double>"
        )
        moments = to_matrix(
            sum_vectors_by_id(partial_moments).toArrow().sort_by("id")["vector"]
        )
        count = moments[-1, -1]
        offset = moments[-1, :-1] / count
        axes, explained_variance_ratio = _principal_axes(
            moments[:-1, :-1] / count - np.outer(offset, offset), n_components
        )
        return cls(origin + offset, axes, explained_variance_ratio, int(count))

    @classmethod
    def stored_or_fitted(
        cls, table: Table, vectors: DataFrame, dimension: int, n_components: int
    ) -> PcaModel:
        """Load the model from `table`, or fit and save one if it is missing or was fitted on no rows.

        Vectors reduced in different runs are comparable only if the runs use the same axes.
        """
        if table.exists():
            row = table.read().first()
            saved_model = cls(
                np.array(row.mean), np.array(row.axes), row.variance_kept, row.fitted_on
            )
            if saved_model.axes.shape != (n_components, dimension):
                raise ValueError(
                    f"{table.path} holds axes of shape {saved_model.axes.shape}, not {(n_components, dimension)}"
                )
            if saved_model.fitted_on:
                return saved_model
        model = cls.fit(vectors, dimension, n_components)
        row = {**vars(model), "mean": model.mean.tolist(), "axes": model.axes.tolist()}
        table.replace(table.spark.createDataFrame(pa.Table.from_pylist([row])))
        return model

    def project(self, vector: Column) -> Column:
        """Project the vector onto the principal axes as an array of doubles, preserving nulls."""
        mean = self.mean
        axes = np.ascontiguousarray(self.axes)

        @F.arrow_udf("array<double>")
        def project_batch(vectors: pa.Array) -> pa.Array:
            # Unlike matmul, einsum computes every row the same way, so identical vectors get identical projections.
            matrix = to_matrix(vectors.drop_null(), len(mean))
            return restore_nulls(
                vectors, to_lists(np.einsum("ij,kj->ik", matrix - mean, axes))
            )

        return project_batch(vector)


def load_or_fit_pca_models(
    encoded_dfs: Sequence[DataFrame],
    sizes: Sequence[int],
    encoder: Encoder,
    outputs: Outputs,
) -> dict[int, PcaModel]:
    """Load the encoder's PCA model for each output size, fitting missing ones on all DataFrames with that size."""

    def load_or_fit(size: int) -> PcaModel:
        vectors = union_all(
            [
                df.select("vector").dropna()
                for df, output_size in zip(encoded_dfs, sizes)
                if output_size == size
            ]
        )
        table = outputs.table(f"reduction-{encoder.name}-{size}")
        return PcaModel.stored_or_fitted(table, vectors, encoder.dimension, size)

    distinct_sizes = sorted(set(sizes))
    return dict(
        zip(
            distinct_sizes,
            run_concurrently(
                outputs.spark, *[partial(load_or_fit, size) for size in distinct_sizes]
            ),
        )
    )


def norm_and_unit_vector(vector: Column) -> Column:
    """Return a struct of a valid vector's `norm` and `unit_vector`. Zero vectors and nulls are preserved.

    Spark interprets higher-order array functions element by element, which is several times slower than an Arrow UDF.
    """

    @F.arrow_udf("norm double, unit_vector array<float>")
    def normalize_batch(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors.drop_null())
        fields = [
            np.linalg.norm(matrix, axis=1),
            to_lists(normalize_rows(matrix).astype(np.float32)),
        ]
        return restore_nulls(
            vectors, pa.StructArray.from_arrays(fields, ["norm", "unit_vector"])
        )

    return normalize_batch(vector)


def _principal_axes(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, float]:
    """Return the leading unit eigenvectors and their total explained variance ratio.

    Each axis has its largest-magnitude entry positive, so signs are stable across refits. Zero-variance axes are zeroed.
    """
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = np.where(
        variances > max(variances[-1], 0) * _VARIANCE_EPSILON, variances, 0
    )[::-1]
    axes = eigenvectors.T[::-1][:n_components]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    explained_variance_ratio = (
        min(float(variances[:n_components].sum() / variances.sum()), 1.0)
        if variances.any()
        else 1.0
    )
    return axes * signs * (variances[:n_components, None] > 0), explained_variance_ratio
