"""Tests for the quality and toxicity classifiers, evaluated on held-out labels. All toxic examples are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from clipyard.llm import queries
from clipyard.llm.quality import (
    FourierFeatures,
    pool_adjacent_violators,
    score_quality,
    text_statistics,
    train_quality,
)
from clipyard.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    documents,
    make_labels_df,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_raw_rows, collect_sorted_tuples

PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    ("query", "label", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", (0, 5), 0.3),
        (queries.toxicity_scores, "toxic", (1, 3), 0.7),
    ],
    ids=["quality", "toxicity"],
)


def is_held_out(doc_id: int, fold: tuple[int, int]) -> bool:
    return zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]


@PARAMETRIZE_CLASSIFIERS
def test_predicts_held_out_labels(spark, large_dir, query, label, fold, threshold):
    true_labels = {
        row["doc_id"]: row[label] for row in read_raw_rows(large_dir, "labels")
    }
    rows = collect_sorted_tuples(query(spark, large_dir))
    assert [row[0] for row in rows] == sorted(
        row["doc_id"] for row in read_raw_rows(large_dir, "documents")
    )
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == is_held_out(doc_id, fold)
            and 0 <= score <= 1
            and predicted == (score >= threshold)
        )
    actual, scores, predicted = np.array(
        [
            (true_labels[row[0]], *row[2:])
            for row in rows
            if row[1] and row[0] in true_labels
        ]
    ).T
    assert (actual == predicted).mean() >= 0.98
    assert (
        actual[predicted == 1].mean() >= 0.93 and predicted[actual == 1].mean() >= 0.88
    )
    assert scores.mean() == pytest.approx(actual.mean(), abs=0.02)


@PARAMETRIZE_CLASSIFIERS
def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, label, fold, threshold
):
    labels = read_raw_rows(sample_dir, "labels")
    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"], fold)} for row in labels
    ]
    text_rows = [
        dict(doc_id=row["doc_id"], text=row["text"])
        for row in read_raw_rows(sample_dir, "documents")
    ]
    data_dirs = sample_dir, write_corpus(
        tmp_path, documents=text_rows[::-1], labels=flipped_labels
    )
    before, after = (
        [row[2] for row in collect_sorted_tuples(query(spark, data_dir))]
        for data_dir in data_dirs
    )
    assert before == pytest.approx(after, abs=1e-6)


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality, score_quality), (train_toxicity, score_toxicity)],
)
@pytest.mark.parametrize(
    "labels", [[], [1, None, 7], [0, 0, 1, 1, 0, 1]], ids=["none", "one_class", "both"]
)
def test_scores_edge_case_rows(spark, train, score, labels):
    texts = [None, "", " \n", "word " * 200_000, "🙂", "🙂", "🙂"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, None]), "score"
    )
    model = train(docs_df, make_labels_df(spark, labels))
    scores = [row.score for row in score(docs_df, model).select("score").collect()]
    assert len(scores) == 7 and all(0 <= value <= 1 for value in scores)
    assert scores[0] == scores[1] and scores[4] == scores[5] == scores[6]
    assert labels or set(scores) == {0.5}
    assert score(docs_df.limit(0), model).collect() == []


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 5000)))(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.04
    )


def test_aggregated_normal_equations_match_least_squares_fit(spark):
    rng = random.Random(1)
    labels = [i % 2 for i in range(40)]
    texts = [
        [" # ", " "][label].join(generate_words(rng, rng.randint(3, 60)))
        for label in labels
    ]
    model = train_quality(
        documents(spark, texts),
        make_labels_df(spark, labels),
        frequencies=8,
        ridge=0.25,
    )
    features = model.features(
        np.array([text_statistics(text.encode()) for text in texts])
    )
    expected, *_ = np.linalg.lstsq(
        np.vstack([features, 0.5 * np.eye(17)]), labels + [0] * 17
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_isotonic_calibration_pools_adjacent_violators():
    knots, values = pool_adjacent_violators(
        [(2, 0.0, 0), (1, 1.0, 1), (3, 6.0, 1), (1, 3.0, 1)]
    )
    assert knots.tolist() == [0, 1.75, 3] and values.tolist() == [0, 0.5, 1]


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals(
            "Cats purr. The Women sing!\nMenus", {"women": ["men"], "men": ["women"]}
        )
    )
    assert pairs == [("the women sing", "the men sing")]


def test_counterfactual_pairing_prevents_false_positives_on_neutral_identity_mentions(
    spark,
):
    rng = random.Random(2)
    phrases = [("gay idiot", 1)] * 60 + [("idiot", 1)] * 10
    phrases += [("straight", 0)] * 20 + [("", 0)] * 200
    docs_df = documents(
        spark, [" ".join([*generate_words(rng, 6), phrase]) for phrase, _ in phrases]
    )
    labels_df = make_labels_df(spark, [label for _, label in phrases])
    baseline_model = train_toxicity(docs_df, labels_df, pairing=0)
    paired_model = train_toxicity(docs_df, labels_df)
    neutral_text = "My neighbour is gay."
    assert (
        baseline_model.probability(neutral_text) > 0.7
        and paired_model.probability(neutral_text) < 0.1
    )
    assert paired_model.probability(neutral_text) == pytest.approx(
        paired_model.probability("My neighbour is straight."), abs=0.02
    )
    assert paired_model.probability("Fine weather. " * 50_000 + "You IDIOT!") > 0.9
