"""Test approximate viewer counts against exact counts, and sentiment predictions against held-out scores."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from clipyard.operators.sentiment import SentimentModel
from clipyard.plans.comments import backfill_sentiment
from clipyard.plans.engagement import unique_viewers_approx
from tests.support import (
    parse_utc,
    read_raw_rows,
    report,
    read_output_table,
    collect_sorted_tuples,
)

PARAMETRIZE_ALL_DATASETS = pytest.mark.parametrize(
    "data_dir", ["sample", "large", "awkward", "empty"], indirect=True
)


@PARAMETRIZE_ALL_DATASETS
def test_approx_unique_viewers_are_within_tolerance(spark, data_dir):
    viewers = defaultdict(set)
    for event in read_raw_rows(data_dir, "user_activity"):
        if event["activity_type"] == "view" and None not in (
            event["videoid"],
            event["userid"],
        ):
            for period in ("all", event["activity_timestamp"].date().isoformat()):
                viewers[event["videoid"], period].add(event["userid"])
    rows = collect_sorted_tuples(unique_viewers_approx(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(viewers)
    assert all(
        estimate == pytest.approx(len(viewers[video, period]), rel=0.03)
        for video, period, estimate in rows
    )


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark, site):
    view = dict(
        activity_type="view", videoid="hit", activity_timestamp=parse_utc("2024-12-01")
    )
    events = [view | dict(userid=str(i)) for i in range(30_000)] + [
        view | dict(videoid="one", userid="")
    ]
    baseline, with_duplicates = (
        collect_sorted_tuples(unique_viewers_approx(spark, site(user_activity=rows)))
        for rows in (events, events[::-3] + events)
    )
    assert baseline == with_duplicates
    assert [estimate for _, _, estimate in baseline] == pytest.approx(
        [30_000, 30_000, 1, 1], rel=0.03
    )


@PARAMETRIZE_ALL_DATASETS
def test_sentiment_beats_mean_baseline_and_preserves_existing_scores(
    spark, data_dir, output_dir
):
    comments = {
        row["commentid"]: row for row in read_raw_rows(data_dir, "video_comments")
    }
    rows = collect_sorted_tuples(backfill_sentiment(spark, data_dir, output_dir))
    backfilled = dict(
        collect_sorted_tuples(
            read_output_table(spark, output_dir, "comments"),
            "commentid",
            "sentiment_score",
        )
    )
    assert [row[0] for row in rows] == sorted(comments) == list(backfilled)
    scores_by_split = defaultdict(list)
    predictions_by_text = defaultdict(set)
    for commentid, split, label, predicted in rows:
        score = comments[commentid]["sentiment_score"]
        assert label == (score if score is not None and 0 <= score <= 1 else None)
        assert split == (
            "unscored"
            if label is None
            else "test" if commentid.startswith(("0", "1", "2")) else "train"
        )
        assert 0 <= predicted <= 1 and backfilled[commentid] == pytest.approx(
            predicted if label is None else label
        )
        scores_by_split[split].append((label, predicted))
        predictions_by_text[(comments[commentid]["comment"] or "").lower()].add(
            predicted
        )
    assert all(len(predictions) == 1 for predictions in predictions_by_text.values())
    if len(scores_by_split["train"]) >= 1000:
        label, predicted = np.array(scores_by_split["test"]).T
        mae = np.abs(label - predicted).mean()
        assert (
            mae
            <= 0.8
            * np.abs(label - np.array(scores_by_split["train"])[:, 0].mean()).mean()
        )
        (accuracy,) = report(spark, output_dir, "sentiment_accuracy")
        assert accuracy["model_error"] == pytest.approx(mae)


def test_sentiment_model_learns_large_vocabulary(spark):
    training_df = spark.range(60_000).selectExpr(
        "concat('word', id % 1500) AS comment", "double(id % 2) AS score"
    )
    predictions_df = SentimentModel.fit(training_df).predict(training_df.distinct())
    assert predictions_df.filter("abs(predicted - score) < 0.1").count() >= 1495


def test_sentiment_ignores_case_and_held_out_labels(spark, site):
    training = [
        dict(
            commentid=f"a{n}",
            comment=["awful", "süß"][n % 2],
            sentiment_score=float(n % 2),
        )
        for n in range(60)
    ]
    held_out = [
        dict(commentid=f"0{n}", comment="SÜSS!", sentiment_score=0.0)
        for n in range(200)
    ]
    test_df = backfill_sentiment(
        spark, site(video_comments=training + held_out)
    ).filter("sample_role = 'test'")
    assert all(
        predicted > 0.9 for (predicted,) in collect_sorted_tuples(test_df, "predicted")
    )
