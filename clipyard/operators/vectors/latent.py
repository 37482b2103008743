"""A latent semantic analysis (LSA) text encoder fitted on the catalogue."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators.skew import force_reshuffle
from clipyard.operators.text_index import term_counts
from clipyard.operators.vectors.blocks import (
    to_lists,
    to_matrix,
    to_packed,
    normalize_rows,
)
from clipyard.operators.vectors.sums import sum_vectors_by_id, compute_weighted_sums
from clipyard.sources.folders import materialize

# Eigenvalues below this fraction of the largest are treated as numerical noise.
_NOISE = 1e-10
# Extra components that are computed and then dropped, to improve the accuracy of the leading ones.
_OVERSAMPLING = 32


@dataclass(frozen=True)
class LatentEncoder:
    """Encodes a text by projecting its TF-IDF weights onto the catalogue's leading singular vectors.

    Terms that occur in similar contexts get similar vectors, so texts can match without sharing a word.
    Out-of-vocabulary terms are ignored, and a text with only such terms gets the zero vector, which matches nothing.
    """

    terms: DataFrame
    dimension: int
    name: str = "latent"

    @classmethod
    def fit(cls, texts: DataFrame, dimension: int = 96) -> LatentEncoder:
        """Fit on rows of `id` and `text`, using randomized SVD with one power iteration.

        Each multiplication by the TF-IDF matrix is a join and an aggregation, and the term vectors stay distributed.
        Only a small square matrix, sized by the dimension, is collected to the driver.
        """
        # Every term carries its text's id through several shuffles, so replace the id with a 64-bit hash.
        hashed_id = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
        counts = materialize(
            term_counts(texts.withColumn("id", hashed_id), "id", F.col("text"))
        )
        idf = counts.groupBy("term").agg(
            F.log1p(texts.count() / F.count("*")).alias("rarity")
        )
        tfidf = counts.join(force_reshuffle(idf), "term").withColumn(
            "weight", _sublinear_tf() * F.col("rarity")
        )
        l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("id")))
        normalized_tfidf = materialize(
            tfidf.withColumn("weight", F.col("weight") / l2_norm)
        )
        doc_term_matrix = normalized_tfidf.selectExpr("id", "term AS item_id", "weight")
        term_doc_matrix = normalized_tfidf.selectExpr(
            "term AS id", "id AS item_id", "weight"
        )

        sketch_size = dimension + _OVERSAMPLING
        random_vector = F.transform(
            F.sequence(F.lit(1), F.lit(sketch_size)), lambda i: F.hash("id", i) / 2**31
        )
        vectors = _stored(
            texts.select("id", random_vector.alias("vector")).withColumn(
                "id", hashed_id
            ),
            np.eye(sketch_size),
        )
        for weights in (term_doc_matrix, doc_term_matrix, term_doc_matrix):
            vectors = _stored(
                compute_weighted_sums(weights, vectors), np.eye(sketch_size)
            )
        term_vectors = _stored(
            vectors, _orthonormalization_matrix(vectors, sketch_size)[:, -dimension:]
        )
        return cls(
            term_vectors.join(idf.withColumnRenamed("term", "id"), "id"), dimension
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add a `vector` column. Duplicate texts are encoded only once."""

        @F.arrow_udf("binary")
        def normalize_and_pack(vectors: pa.Array) -> pa.Array:
            return to_packed(normalize_rows(to_matrix(vectors)))

        keyed_rows = rows.withColumn("_text_id", F.unhex(F.md5("text")))
        counts = term_counts(
            keyed_rows.select("_text_id", "text").distinct(), "_text_id", F.col("text")
        )
        known_terms = counts.join(self.terms.selectExpr("id AS term", "rarity"), "term")
        weights = known_terms.select(
            "id", "term", _sublinear_tf() * F.col("rarity")
        ).toDF("id", "item_id", "weight")
        sums = compute_weighted_sums(materialize(weights), self.terms).toDF(
            "_text_id", "_sum"
        )
        vector = normalize_and_pack(
            F.coalesce("_sum", F.array_repeat(F.lit(0.0), self.dimension))
        )
        return keyed_rows.join(sums, "_text_id", "left").select(
            *rows.columns, vector.alias("vector")
        )


def _sublinear_tf() -> Column:
    return 1 + F.log("term_count")


def _stored(vectors: DataFrame, projection: np.ndarray) -> DataFrame:
    """Multiply the vectors by `projection`, then pack and materialize the result."""

    @F.arrow_udf("binary")
    def project_and_pack(column: pa.Array) -> pa.Array:
        return to_packed(to_matrix(column) @ projection)

    return materialize(vectors.withColumn("vector", project_and_pack("vector")))


def _orthonormalization_matrix(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Return the matrix that orthonormalizes the vectors' columns, up to their rank, in ascending eigenvalue order."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["vector"], dimension) for batch in batches)
        gram = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((dimension, dimension))
        )
        yield pa.record_batch({"id": np.arange(dimension), "vector": to_lists(gram)})

    gram_rows = (
        sum_vectors_by_id(
            vectors.mapInArrow(compute_partial_gram, "id bigint, vector array<double>")
        )
        .toArrow()
        .sort_by("id")
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        to_matrix(gram_rows["vector"]) if len(gram_rows) else np.eye(dimension)
    )
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > _NOISE * eigenvalues[-1], eigenvalues, np.inf)
    )
