"""Predict user ratings of videos, and recommend videos for users or users for videos."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.vectors import dot_product
from clipyard.operators.ratings import STAR_RANGE
from clipyard.operators.vectors.audit import Goal, recall
from clipyard.operators.vectors.factor_search import search_by_factors
from clipyard.session import run_concurrently
from clipyard.sources.folders import materialize

# The number of ALS blocks depends on the data size, not the cluster size, so every cluster trains the same model.
# This is the approximate number of ratings shared by one user block and one video block.
_RATINGS_PER_BLOCK_PAIR = 10_000


@dataclass(frozen=True)
class RatingModel:
    """Biased matrix factorisation: global mean + video bias + user bias + dot product of their latent factors.

    `sides` maps 'userid' and 'videoid' to a DataFrame with that id column, `bias` and `factors`.
    """

    mean: float
    sides: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        damping: float = 4.0,
        rank: int = 16,
        regularisation: float = 0.15,
        max_iter: int = 4,
    ) -> RatingModel:
        """Train on one `rating` per user and video. Pass materialized input, as it is read several times.

        Each bias is a mean residual with `damping` extra zeros, which limits the effect of a single rating. ALS
        then fits latent factors to the remaining residuals. The defaults give the factors as much weight as
        possible while increasing held-out error by less than 1%.
        """
        count, mean = ratings.agg(
            F.count("*"), F.coalesce(F.avg("rating"), F.lit(3.0))
        ).first()
        num_blocks = math.isqrt(count // _RATINGS_PER_BLOCK_PAIR) + 1
        residuals_df = ratings.select(
            "userid", "videoid", (F.col("rating") - mean).alias("rest")
        )
        biases = {}
        for key in ("videoid", "userid"):
            damped_bias_df = residuals_df.groupBy(key).agg(
                F.round(F.sum("rest") / (F.count("*") + damping), 9).alias("bias")
            )
            biases[key] = materialize(
                damped_bias_df.withColumn("id", _assign_int_id(key, num_blocks))
            )
            updated_columns = {"rest": F.col("rest") - F.col("bias"), key: F.col("id")}
            residuals_df = (
                residuals_df.join(biases[key], key)
                .withColumns(updated_columns)
                .drop("bias", "id")
            )
        if not count:
            empty_factors = F.array().cast("array<float>")
            return cls(
                mean,
                {
                    key: bias_df.withColumn("factors", empty_factors).drop("id")
                    for key, bias_df in biases.items()
                },
            )

        als = ALS(
            rank=rank, maxIter=max_iter, regParam=regularisation, seed=1
        ).setNumBlocks(num_blocks)
        als_model = als.setParams(
            userCol="userid", itemCol="videoid", ratingCol="rest"
        ).fit(residuals_df)
        users, videos = run_concurrently(
            ratings.sparkSession,
            lambda: _join_factors(biases["userid"], als_model.userFactors),
            lambda: _join_factors(biases["videoid"], als_model.itemFactors),
        )
        return cls(mean, {"userid": users, "videoid": videos})

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` and `cold_start` to user-video pairs. Terms for an unseen user or video count as zero."""
        users = self.sides["userid"].selectExpr(
            "userid", "bias AS generosity", "factors AS taste"
        )
        videos = self.sides["videoid"].selectExpr(
            "videoid", "bias AS quality", "factors AS style"
        )
        terms = [
            F.col("generosity"),
            F.col("quality"),
            dot_product(F.col("taste"), F.col("style")),
        ]
        prediction = sum(map(F.zeroifnull, terms), F.lit(self.mean))
        is_cold_start = F.col("generosity").isNull() | F.col("quality").isNull()
        joined_df = pairs.join(videos, "videoid", "left").join(users, "userid", "left")
        return joined_df.select(
            *pairs.columns,
            _clip_prediction(prediction),
            is_cold_start.alias("cold_start"),
        )

    def best_partners(
        self,
        key: str,
        rated_pairs: DataFrame,
        limit: int,
        target: Goal = Goal(recall, 0.95),
    ) -> DataFrame:
        """Return the top videos for each 'userid', or the top users for each 'videoid', by `predicted` rating.

        Pairs in `rated_pairs` are excluded.
        """
        (other_key,) = set(self.sides) - {key}
        queries, items = (
            self.sides[side].withColumnRenamed(side, "id") for side in (key, other_key)
        )
        hits = search_by_factors(
            queries,
            items,
            limit,
            target,
            rated_pairs.select(key, other_key).toDF("query_id", "item_id"),
        )
        pairs = hits.withColumnsRenamed({"query_id": key, "item_id": other_key})
        return pairs.select(
            key, other_key, _clip_prediction(F.col("score") + self.mean)
        )


def _assign_int_id(key: str, num_blocks: int) -> Column:
    """Assign each distinct key a unique 32-bit id, as ALS requires. Keys are hashed evenly across the blocks."""
    block = F.pmod(F.hash(key), F.lit(num_blocks))
    return (
        F.row_number().over(Window.partitionBy(block).orderBy(key)) * num_blocks + block
    )


def _join_factors(biases: DataFrame, factors: DataFrame) -> DataFrame:
    return materialize(
        biases.join(factors.withColumnRenamed("features", "factors"), "id").drop("id")
    )


def _clip_prediction(prediction: Column) -> Column:
    return F.round(
        F.least(F.greatest(prediction, F.lit(STAR_RANGE[0])), F.lit(STAR_RANGE[-1])), 6
    ).alias("predicted")
