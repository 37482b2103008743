"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a logistic regression on binary word and stem features. Each labelled sentence with an identity term is
paired with a copy that has the term swapped, and the squared logit difference is added to the loss (counterfactual
logit pairing). Weights are non-negative, so adding benign text cannot lower the score of a toxic document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.frames import sample_labelled_documents

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("american", "mexican", "chinese", "indian", "russian", "turkish", "nigerian"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_STEM_LENGTHS = (4, 5, 6, 7)
# A term is considered informative only if it raises the odds of toxicity by at least this factor.
_MIN_ODDS_RATIO = 3
# Per-step feature dropout rate for toxic examples. Toxic terms tend to co-occur, so this makes each predictive alone.
_DROPOUT = 0.5
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: the bias (log-odds of a text with no known terms) and per-term weights."""

    bias: float
    weights: Mapping[str, float]

    def probability(self, text: str | None) -> float:
        """Return the probability that the text is toxic."""
        weight_sum = math.fsum(
            self.weights[term] for term in self.weights.keys() & terms_of(text)
        )
        return 1 / (1 + math.exp(-self.bias - weight_sum))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 0.2,
    min_evidence: float = 10.0,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model from `labels` (`doc_id`, `label`), where 1 is toxic and 0 is non-toxic.

    At most `max_examples` labels are used. Terms are counted in Spark, and those associated with the toxic class with
    a G statistic of at least `min_evidence` form the vocabulary. Only the distinct sets of vocabulary terms are
    collected to the driver for fitting. `pairing` scales the counterfactual penalty and `sparsity` the L1 penalty.

    Null labels are ignored, and duplicate labels count as separate examples. With no labels, every text scores 0.5.
    """
    examples = sample_labelled_documents(documents, labels, max_examples)
    vocabulary = _select_vocabulary(examples, min_evidence)
    patterns = _count_term_patterns(examples, vocabulary, identity_terms)
    is_counterfactual = patterns["label"].is_null()
    bias, weights = _fit(
        patterns.drop_null(),
        patterns.filter(is_counterfactual),
        len(vocabulary),
        pairing,
        sparsity,
    )
    return ToxicityModel(
        bias,
        {
            term: weight
            for term, weight in zip(vocabulary, weights.tolist())
            if weight > 0
        },
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that each row's `text` is toxic.

    Null or empty text gets the model's minimum score, and identical texts get identical scores. Each row is scored
    independently on its full text, regardless of its length or other columns. Empty input produces an empty DataFrame.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    return documents.withColumn("score", predict_probability("text"))


def terms_of(text: str | None) -> set[str]:
    """Return the text's lowercased words, each with a trailing space as an end marker, plus their prefixes as stems."""
    words = {word + " " for word in set(_WORD_PATTERN.findall((text or "").lower()))}
    return words.union(*({word[:length] for word in words} for length in _STEM_LENGTHS))


def generate_counterfactuals(
    text: str, substitutes: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased (original, counterfactual) pair for each sentence that contains an identity term.

    `substitutes` maps each term to its possible replacements. The sentence's CRC32 selects one deterministically.
    """
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        words, checksum = _WORD_PATTERN.findall(sentence), zlib.crc32(sentence.encode())
        swapped = [
            (
                substitutes[word][checksum % len(substitutes[word])]
                if word in substitutes
                else word
            )
            for word in words
        ]
        if swapped != words:
            yield " ".join(words), " ".join(swapped)


def _select_vocabulary(examples: DataFrame, min_evidence: float) -> list[str]:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts_by_label = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                counts_by_label[label].update(terms_of(text.as_py()))
            for label, counts in enumerate(counts_by_label):
                doc_freqs = np.fromiter(counts.values(), np.int64)
                yield pa.record_batch(
                    {
                        "term": pa.array(counts, pa.string()),
                        "texts": doc_freqs,
                        "toxic": label * doc_freqs,
                    }
                )

    total, total_toxic = examples.agg(F.count("*"), F.sum("label")).first()
    if not total or total_toxic in (0, total):
        return []
    by_term = examples.mapInArrow(
        count_terms, "term string, texts bigint, toxic bigint"
    ).groupBy("term")
    n_docs = F.sum("texts")
    n_toxic = F.sum("toxic")
    base_rate = total_toxic / total
    g_statistic = _deviance(n_toxic, n_docs, base_rate) + _deviance(
        total_toxic - n_toxic, total - n_docs, base_rate
    )
    meets_odds_ratio = n_toxic * (
        total - n_docs - total_toxic + n_toxic
    ) >= _MIN_ODDS_RATIO * (n_docs - n_toxic) * (total_toxic - n_toxic)
    flagged_terms = by_term.agg(
        (meets_odds_ratio & (g_statistic >= min_evidence)).alias("telling")
    )
    return sorted(row.term for row in flagged_terms.filter("telling").collect())


def _deviance(n_toxic: Column, n_docs: Column, base_rate: float) -> Column:
    """Return a document group's contribution to the G statistic, given an expected toxic fraction of `base_rate`."""
    cells = [
        (n_toxic, n_docs * base_rate),
        (n_docs - n_toxic, n_docs * (1 - base_rate)),
    ]
    return sum(
        F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )


def _count_term_patterns(
    examples: DataFrame, vocabulary: list[str], identity_terms: Sequence[Sequence[str]]
) -> pa.Table:
    """Count the distinct patterns of vocabulary term ids.

    Labelled rows list a text's terms in `has`. Rows with a null label are counterfactual pairs, where `has` lists the
    terms that the swap removes and `lacks` the terms that it adds.
    """
    term_ids = {term: index for index, term in enumerate(vocabulary)}
    substitutes = {
        term.lower(): [other.lower() for other in group if other != term]
        for group in identity_terms
        for term in group
        if len(set(group)) > 1
    }
    identity_words = {term + " " for term in substitutes}
    schema = pa.schema(
        {
            "label": pa.int32(),
            "has": pa.list_(pa.int32()),
            "lacks": pa.list_(pa.int32()),
        }
    )

    def to_term_ids(terms: set[str]) -> list[int]:
        return sorted(term_ids[term] for term in term_ids.keys() & terms)

    def extract_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for example in batch.to_pylist():
                terms = terms_of(example["text"])
                rows.append(
                    {"label": example["label"], "has": to_term_ids(terms), "lacks": []}
                )
                for pair in (
                    generate_counterfactuals(example["text"], substitutes)
                    if terms & identity_words
                    else ()
                ):
                    before, after = map(terms_of, pair)
                    rows.append(
                        {
                            "has": to_term_ids(before - after),
                            "lacks": to_term_ids(after - before),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    patterns = examples.mapInArrow(
        extract_patterns, "label int, has array<int>, lacks array<int>"
    )
    return (
        patterns.groupBy(*schema.names)
        .count()
        .coalesce(1)
        .sortWithinPartitions(*schema.names)
        .toArrow()
    )


class _DesignMatrix:
    """A sparse (COO) matrix with one row per pattern: +1 for the terms in `has` and -1 for those in `lacks`."""

    def __init__(self, patterns: pa.Table, width: int) -> None:
        positive = patterns["has"].combine_chunks()
        negative = patterns["lacks"].combine_chunks()
        self.rows = np.concatenate(
            [
                term_ids.value_parent_indices().to_numpy()
                for term_ids in (positive, negative)
            ]
        )
        self.columns = np.concatenate(
            [term_ids.flatten().to_numpy() for term_ids in (positive, negative)]
        )
        self.signs = np.repeat(
            [1.0, -1.0], [len(positive.flatten()), len(negative.flatten())]
        )
        self.counts = patterns["count"].to_numpy()
        self.width = width

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.signs * weights[self.columns], len(self.counts)
        )

    def gradient(self, score_grads: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.signs * (score_grads * self.counts)[self.rows],
            self.width,
        )


def _fit(
    examples: pa.Table,
    counterfactuals: pa.Table,
    width: int,
    pairing: float,
    sparsity: float,
) -> tuple[float, np.ndarray]:
    """Minimise log loss + pairing * sum(logit_diff^2) + sparsity * sum(weights) by projected Adam (weights >= 0)."""
    labels = examples["label"].to_numpy()
    inputs = _DesignMatrix(examples, width)
    pair_diffs = _DesignMatrix(counterfactuals, width)
    parameters, first_moment, second_moment = np.zeros((3, width + 1))
    weights = parameters[:-1]
    is_non_toxic = labels[inputs.rows] == 0
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        inputs.signs = is_non_toxic | (rng.random(len(is_non_toxic)) >= _DROPOUT)
        errors = 1 / (1 + np.exp(-parameters[-1] - inputs.scores(weights))) - labels
        weight_grads = (
            inputs.gradient(errors)
            + 2 * pairing * pair_diffs.gradient(pair_diffs.scores(weights))
            + sparsity
        )
        gradient = np.append(weight_grads, errors @ inputs.counts)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        parameters -= (
            0.3
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        np.maximum(weights, 0, out=weights)
    return float(parameters[-1]), weights
