"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, which makes the model linear. The normal equations are
accumulated per partition, so only their fixed-size sum is solved on the driver.
"""

from __future__ import annotations

import operator
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.frames import sample_labelled_documents, checkpoint_and_free_shuffle
from clipyard.llm.words import iter_utf8_texts

# Character classes whose relative frequencies are used as statistics. All other bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+=@^_`~",
    "/<>[\\]{|}",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 11
_CALIBRATION_BINS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel on the text statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus an intercept column."""
        angles = (statistics - self.centre) @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([sinusoids, np.ones((len(angles), 1))])


@dataclass(frozen=True)
class QualityModel:
    """A feature map, its ridge weights, and the isotonic curve that maps a ridge score to a probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    frequencies: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.03,
    max_examples: int = 500_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model from `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low quality.

    At most `max_examples` labels are used. The kernel width is `bandwidth` times the typical distance of the
    standardised statistics from their mean. Calibration uses leave-one-out scores to avoid in-sample bias. Null labels
    are ignored, and duplicate labels count as separate examples. With no labels, the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = _compute_statistics_matrix(texts).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, _NUM_STATISTICS), values
        )

    sample = sample_labelled_documents(documents, labels, max_examples)
    examples = checkpoint_and_free_shuffle(
        sample.select(compute_statistics("text").alias("statistics"), "label")
    )
    features = _sample_fourier_features(examples, frequencies, bandwidth, seed)
    equations = _compute_normal_equations(examples, features)
    # Avoid `inv`: the multithreaded LU factorisation in some OpenBLAS builds hangs after a fork.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(len(equations)), hermitian=True
    )
    weights = inverse @ equations[:, -1]
    return QualityModel(
        features, weights, *_calibrate(examples, features, weights, inverse)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that each row's `text` is high quality.

    Null text is scored as an empty string, and identical texts get identical scores. Each row is scored independently
    on its full text, regardless of its length or other columns. Empty input produces an empty DataFrame.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        ridge_scores = model.features(_compute_statistics_matrix(texts)) @ model.weights
        return pa.array(
            np.interp(ridge_scores, model.knots, model.probabilities).round(9)
        )

    return documents.withColumn("score", predict_probability("text"))


def text_statistics(text: bytes) -> list[float]:
    """Compute language-agnostic statistics: character class ratios, word and line lengths, and repetition metrics."""
    byte_count = max(len(text), 1)
    words = text.split()
    lines = [line.strip() for line in text.splitlines() if line.strip()]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    class_counts = np.bincount(
        np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8),
        minlength=len(_CHARACTER_CLASSES) + 1,
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *np.sqrt(class_counts / byte_count).tolist(),
        np.log(byte_count),
        np.log(byte_count / word_count),
        np.log(word_count / line_count),
        np.log1p(word_lengths.max(initial=0)),
        np.count_nonzero((word_lengths > 1) & (word_lengths < 4)) / word_count,
        len(set(words)) / word_count,
        len(set(lines)) / line_count,
        sum(map(len, set(lines))) / byte_count,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / line_count,
        min(len(zlib.compress(text, 1)) / byte_count, 1.0),
    ]


def pool_adjacent_violators(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return isotonic regression knots and values for (count, score sum, label sum) bins in ascending score order."""
    pools: list[np.ndarray] = []
    for sums in map(np.array, bins):
        while pools and pools[-1][2] * sums[0] > sums[2] * pools[-1][0]:
            sums = sums + pools.pop()
        pools.append(sums)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _classify_byte(byte: int) -> int:
    return next(
        (index for index, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars),
        len(_CHARACTER_CLASSES),
    )


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def _compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text) for text in iter_utf8_texts(texts)]).reshape(
        -1, _NUM_STATISTICS
    )


def _extract_features_and_labels(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
    return features(statistics), batch["label"].to_numpy().astype(float)


def _sample_fourier_features(
    examples: DataFrame, frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [f"statistics[{i}]" for i in range(_NUM_STATISTICS)]
    moments = examples.selectExpr(
        *[
            f"coalesce({moment}({c}), 0)"
            for moment in ("avg", "stddev_pop")
            for c in columns
        ]
    )
    mean, stddev = np.reshape(moments.first(), (2, _NUM_STATISTICS))
    # Floor the standard deviation so that standardisation does not amplify near-constant statistics.
    length_scales = np.maximum(stddev, 0.05) * bandwidth * np.sqrt(_NUM_STATISTICS)
    normal_samples = np.random.default_rng(seed).normal(
        size=(_NUM_STATISTICS, frequencies)
    )
    return FourierFeatures(mean, normal_samples / length_scales[:, None])


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [X^T X | X^T y], summed per partition and combined with `treeAggregate`."""
    dim = 2 * features.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim + 1))
        for batch in batches:
            inputs, labels = _extract_features_and_labels(batch, features)
            total += inputs.T @ np.column_stack([inputs, labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total)
    )
    return (
        np.zeros(dim * (dim + 1))
        + partial_sums.treeAggregate(0.0, operator.add, operator.add)
    ).reshape(dim, dim + 1)


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, labels = _extract_features_and_labels(batch, features)
            leverage = np.einsum("ij,ij->i", inputs @ inverse, inputs)
            scores = (inputs @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"score": np.clip(scores, -0.5, 1.5), "label": labels}
            )

    scored = examples.mapInArrow(score_leave_one_out, "score double, label double")
    bins = scored.groupBy(F.floor(F.col("score") * _CALIBRATION_BINS)).agg(
        F.count("*"), F.sum("score"), F.sum("label")
    )
    return pool_adjacent_violators(
        [row[1:] for row in sorted(bins.collect())] or [(1, 0.0, 0.5)]
    )
