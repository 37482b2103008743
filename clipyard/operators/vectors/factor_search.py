"""Top-k retrieval for a matrix factorization model, without scoring every pair.

Queries and items have an `id`, a `bias` and a short array of `factors`. The score of a pair is the sum of both
biases and the dot product of the factors.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.vectors import norm
from clipyard.operators.vectors.audit import (
    Goal,
    calibrate_search_effort,
    apply_exact_fallback,
)
from clipyard.operators.vectors.scoring import Ranking, dense_dot
from clipyard.operators.vectors.search import TILE_QUERIES, exact_search, search_cells
from clipyard.sources.folders import materialize

_MAX_SIGN_BITS = 8
# Factors are bucketed by floor(log2(norm)), clamped to this minimum.
_MIN_NORM_EXPONENT = -4
# An item's optimistic score for a bucket is its score for a query this many standard deviations above the mean.
_OPTIMISM_FACTOR = 2.0


def search_by_factors(
    queries: DataFrame,
    items: DataFrame,
    limit: int,
    target: Goal,
    excluded: DataFrame | None = None,
    depth: int = 256,
) -> DataFrame:
    """Return each query's approximate top-k items, subject to the quality target. The scores are exact.

    A few items with a high bias or a large factor norm rank first for most queries, so it is more effective to bucket
    the queries than the items. Each bucket's queries are scored against the `depth` candidates with the highest
    optimistic score for that bucket. The candidate lists grow until a sample meets the target, and a query that
    runs out of candidates falls back to exact search.
    """
    ranking = Ranking(limit, dense_dot)
    query_vectors, item_vectors = _to_augmented_vectors(queries, items)
    query_count, rank = queries.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("factors")))
    ).first()
    bucketed_queries = query_vectors.withColumn(
        "cell",
        _factor_bucket_key(
            signs=min(int(math.log2(query_count // TILE_QUERIES + 1)), _MAX_SIGN_BITS)
        ),
    )

    factor_columns = [F.col("factors")[i] for i in range(rank)]
    stddev = F.sqrt(
        F.try_divide(sum(map(F.var_pop, factor_columns), F.lit(0.0)), F.lit(rank))
    )
    bucket_vector = F.array(
        *[
            F.round(value, 9)
            for value in (
                F.lit(1.0),
                _OPTIMISM_FACTOR * stddev,
                *map(F.avg, factor_columns),
            )
        ]
    )
    buckets = bucketed_queries.groupBy(F.col("cell").alias("id")).agg(
        bucket_vector.alias("vector")
    )
    optimistic_items = items.withColumn(
        "vector", _prepend_to_factors(F.col("bias"), norm(F.col("factors")))
    )

    @cache
    def get_candidates(effort: int) -> DataFrame:
        top_items = exact_search(
            buckets, optimistic_items, Ranking(depth * effort**2, dense_dot)
        )
        return materialize(
            top_items.selectExpr("query_id AS cell", "item_id AS id").join(
                item_vectors, "id"
            )
        )

    def search(query_batch: DataFrame, effort: int) -> DataFrame:
        return search_cells(query_batch, get_candidates(effort), ranking, excluded)

    effort = calibrate_search_effort(
        target,
        bucketed_queries,
        search,
        lambda sample: exact_search(sample, item_vectors, ranking, excluded),
    )
    hits = materialize(search(bucketed_queries, effort))
    return apply_exact_fallback(hits, query_vectors, item_vectors, ranking, excluded)


def _to_augmented_vectors(
    queries: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a `vector` to queries and items such that the dot product of a pair equals its score, biases included."""
    one, bias = F.lit(1.0), F.col("bias")
    query_vectors = queries.withColumn("vector", _prepend_to_factors(one, bias))
    return query_vectors, items.select(
        "id", _prepend_to_factors(bias, one).alias("vector")
    )


def _prepend_to_factors(*values: Column) -> Column:
    return F.concat(F.array(*values), F.col("factors").cast("array<double>"))


def _factor_bucket_key(signs: int) -> Column:
    """Build a bucket key from the exponent of the factors' norm and the signs of their first `signs` values."""
    exponent = F.greatest(
        F.floor(F.log2(norm(F.col("factors")))), F.lit(_MIN_NORM_EXPONENT)
    )
    sign_bits = [
        F.when(F.get("factors", i) < 0, "-").otherwise("+") for i in range(signs)
    ]
    return F.concat(exponent.cast("string"), *sign_bits)
