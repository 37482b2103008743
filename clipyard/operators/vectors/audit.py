"""Quality control for approximate search: calibration against exact results, and an exact-search fallback."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.integrity import create_settings_df
from clipyard.operators.upserts import semi_join, anti_join
from clipyard.operators.vectors.scoring import Ranking
from clipyard.operators.vectors.search import MAX_BROADCAST_QUERIES, exact_search
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize
from clipyard.sources.tables import Outputs

_log = logging.getLogger(__name__)

AUDITED_QUERIES = 512
# Above this effort a search approaches brute force, so a warning is logged.
_USUAL_EFFORT = 8

# Takes the approximate and exact hits for the audited queries and returns a ratio from 0 to 1.
QualityMetric = Callable[[pd.DataFrame, pd.DataFrame], float]


def score_share(found: pd.DataFrame, exact: pd.DataFrame) -> float:
    """Return the total score of the found hits as a fraction of the exact total. Scores must be positive."""
    return found["score"].sum() / exact["score"].sum()


def recall(found: pd.DataFrame, exact: pd.DataFrame) -> float:
    """Return the fraction of exact hits that were found, counting an equally scored hit as a match."""
    min_scores = found["query_id"].map(exact.groupby("query_id")["score"].min())
    return (found["score"] >= min_scores - 1e-6).sum() / len(exact)


@dataclass(frozen=True)
class Goal:
    """A metric and the value a search must reach. If `outputs` is set, the result is reported to `search_quality`."""

    quality: QualityMetric
    target: float
    outputs: Outputs | None = None


def sample_audit_queries(queries: DataFrame) -> DataFrame:
    """Return a deterministic pseudo-random sample of queries for evaluating an approximate search.

    Queries are prefiltered to about twice the sample size, so the final task doesn't receive a full sample per partition.
    """
    uniform_hash = F.hash("id") / 2**32 + 0.5
    candidates = queries.where(uniform_hash * queries.count() <= 2 * AUDITED_QUERIES)
    return materialize(candidates.orderBy(uniform_hash, "id").limit(AUDITED_QUERIES))


def calibrate_search_effort(
    quality_target: Goal,
    queries: DataFrame,
    search: Callable[[DataFrame, int], DataFrame],
    exact: Callable[[DataFrame], DataFrame],
) -> int:
    """Return the lowest effort in 1, 2, 4, ... at which `search(sample, effort)` meets the quality target.

    Calibration uses only a sample of the queries, so the caller runs the full search just once. `search` must become
    exact at a high enough effort, which guarantees termination; difficult data only increases the cost.
    """
    spark, sample, effort = queries.sparkSession, sample_audit_queries(queries), 1
    ground_truth, found = run_concurrently(
        spark,
        lambda: _to_pandas(exact(sample)),
        lambda: _to_pandas(search(sample, effort)),
    )
    while (
        achieved := (
            float(quality_target.quality(found, ground_truth))
            if len(ground_truth)
            else 1.0
        )
    ) < quality_target.target - 1e-6:
        effort *= 2
        found = _to_pandas(search(sample, effort))
    level = logging.WARNING if effort > _USUAL_EFFORT else logging.INFO
    _log.log(
        level,
        "it takes an effort of %d to reach a %s of %.3f",
        effort,
        quality_target.quality.__name__,
        achieved,
    )
    if quality_target.outputs:
        metrics = dict(
            measure=quality_target.quality.__name__,
            target=quality_target.target,
            reached=achieved,
            effort=effort,
        )
        quality_target.outputs.report(
            "search_quality",
            create_settings_df(spark, [metrics | dict(audited_hits=len(ground_truth))]),
        )
    return effort


def apply_exact_fallback(
    found: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    excluded: DataFrame | None,
) -> DataFrame:
    """Replace the hits of every query that has fewer than `ranking.limit` with exact search results."""
    complete_ids = found.where(F.col("position") == ranking.limit).select("query_id")
    if not (num_incomplete := queries.count() - complete_ids.count()):
        return found
    _log.log(
        logging.WARNING if num_incomplete > MAX_BROADCAST_QUERIES else logging.INFO,
        "%d queries are answered exactly",
        num_incomplete,
    )
    incomplete_ids = materialize(
        anti_join(queries.select("id"), complete_ids.toDF("id"))
    )
    exact = exact_search(semi_join(queries, incomplete_ids), items, ranking, excluded)
    return anti_join(found, incomplete_ids.toDF("query_id")).unionByName(exact)


def _to_pandas(hits: DataFrame) -> pd.DataFrame:
    return hits.select("query_id", "score").toArrow().to_pandas()
