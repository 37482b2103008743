"""A bag-of-words sentiment model for comments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.text import tokenize_with_accents, text_or_default
from clipyard.session import cached

# Smoothing for rare terms: each term is treated as if it also appeared in this many neutral comments.
_NEUTRAL_PSEUDOCOUNT = 5
# Hashing terms into a fixed number of buckets bounds the model size without dropping any term.
_NUM_HASH_BUCKETS = 1 << 20


@dataclass(frozen=True)
class SentimentModel:
    """Ridge regression on the normalized counts of sentiment-bearing terms. Without any, it predicts the mean."""

    mean: float
    pipeline: PipelineModel | None = None

    @classmethod
    def fit(cls, training_df: DataFrame, min_z_score: float = 2.5) -> SentimentModel:
        """Train on rows of `comment` and `score`.

        Most words carry no sentiment and would only add noise. A term is selected if the scores of its comments
        differ from the mean by at least `min_z_score` standard errors. All selected terms become features of the
        regression, which is solved iteratively.
        """
        count, mean, stddev = training_df.agg(
            F.count("*"), F.avg("score"), F.stddev_pop("score")
        ).first()
        if not stddev:
            return cls(0.5 if mean is None else mean)
        with cached(_with_terms(training_df).select("_terms", "score")) as tokenized_df:
            significant_terms_df = _compute_term_z_scores(
                tokenized_df, mean, stddev
            ).filter(F.col("evidence") >= min_z_score)
            vocabulary = (
                significant_terms_df.select("term")
                .toArrow()
                .sort_by("term")["term"]
                .to_pylist()
            )
            return cls(
                mean,
                (
                    _fit_pipeline(tokenized_df, vocabulary, penalty=stddev / count)
                    if vocabulary
                    else None
                ),
            )

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add a `predicted` score from 0 to 1, based only on the comment text."""
        if self.pipeline is None:
            return comments.withColumn("predicted", F.lit(self.mean))
        clipped = F.least(F.greatest("_raw", F.lit(0.0)), F.lit(1.0))
        return self.pipeline.transform(_with_terms(comments)).select(
            *comments.columns, clipped.alias("predicted")
        )


def _compute_term_z_scores(
    tokenized_df: DataFrame, mean: float, stddev: float
) -> DataFrame:
    """For each `term`, compute how many standard errors its comments' scores are from the overall mean."""
    z_score = (
        F.sum(F.col("score") - mean)
        / F.sqrt(F.count("*") + _NEUTRAL_PSEUDOCOUNT)
        / stddev
    )
    occurrences_df = tokenized_df.select(
        F.explode(F.array_distinct("_terms")).alias("term"), "score"
    )
    return occurrences_df.groupBy("term").agg(
        F.round(F.abs(z_score), 6).alias("evidence")
    )


def _fit_pipeline(
    tokenized_df: DataFrame, vocabulary: list[str], penalty: float
) -> PipelineModel:
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_terms", outputCol="_counts"
        ),
        Normalizer(p=1.0, inputCol="_counts", outputCol="_mix"),
    ]
    ridge = LinearRegression(
        regParam=penalty, solver="l-bfgs", tol=1e-4, standardization=False
    )
    ridge.setParams(featuresCol="_mix", labelCol="score", predictionCol="_raw")
    return PipelineModel(
        [*stages, ridge.fit(PipelineModel(stages).transform(tokenized_df))]
    )


def _with_terms(comments: DataFrame) -> DataFrame:
    """Add hashed `_terms`. Text is uppercased first so that spellings like 'ß' and 'ss' give the same term."""
    terms = tokenize_with_accents(text_or_default(F.upper("comment")))
    return comments.withColumn(
        "_terms",
        F.transform(
            terms, lambda term: F.hex(F.pmod(F.hash(term), F.lit(_NUM_HASH_BUCKETS)))
        ),
    )
