"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import corpus_pipeline
from clipyard.llm.corpus import read_corpus
from clipyard.sources.folders import materialize
from tests.llm.support import generate_words, with_conflicting_columns, write_corpus
from tests.support import collect_sorted_tuples


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 80)) for _ in range(130)]
    # Add synthetic toxic texts, an exact duplicate, a near duplicate, a null text and an empty text.
    texts[100:] = [text + " idiot" for text in texts[100:]] + [
        texts[0].upper(),
        texts[1] + " more",
        None,
        "",
    ]
    rows = [
        dict(doc_id=doc_id, text=text, source="hot" if doc_id % 5 else None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        dict(doc_id=doc_id, toxic=int(doc_id >= 100)) for doc_id in range(10, 120)
    ]
    data_dir = write_corpus(tmp_path, documents=rows + rows[2:3], labels=labels)

    stage_dfs = [
        with_conflicting_columns(
            read_corpus(spark, data_dir, "documents"), "score", "kept", "epoch"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    stage_rows = [Counter(collect_sorted_tuples(df)) for df in stage_dfs[:-1]]
    assert all(after <= before for before, after in itertools.pairwise(stage_rows))
    toxic_rows, exact_duplicates, near_duplicates, dropped_by_mixing = (
        before - after for before, after in itertools.pairwise(stage_rows)
    )
    assert [row[0] for row in toxic_rows] == list(range(100, 130))
    assert [row[0] for row in exact_duplicates] == [0, 2, 132] and [
        row[0] for row in near_duplicates
    ] == [131]
    assert 9 <= len(dropped_by_mixing) <= 11 and {
        row[3] for row in dropped_by_mixing
    } == {"hot"}
    assert {doc_id for (doc_id,) in collect_sorted_tuples(stage_dfs[-1], "doc_id")} == {
        row[0] for row in stage_rows[-1]
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
