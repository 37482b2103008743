"""Text models that generate a video's description from its title and transcript.

A model takes rows of `video_id`, `title` and `text` and returns `video_id`, `enhanced_description` and
`error`. Videos left without a description are retried on the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.text import (
    tokenize_with_accents,
    null_if_empty,
    text_or_default,
    single_line,
    truncate_words,
    split_words,
)
from clipyard.operators.ranking import top_per_group
from clipyard.session import task_count
from clipyard.sources.folders import materialize

MAX_PROMPT_WORDS = 6000
TRUNCATION_NOTICE = "\n\n[Transcript truncated for length]"

PROMPT = (
    "Below are the title and the transcript of a video. Describe it for the catalogue in two to four factual "
    "paragraphs: what is shown, which topics come up, and what a viewer will take away. Do not advertise."
    "\n\nTitle: %s\n\nTranscript:\n%s"
)


class TextModel(Protocol):
    """The model interface used by the enhancement job."""

    name: str

    def describe(self, videos: DataFrame) -> DataFrame:
        """Generate a description for each video."""


def prompt_text(transcript: Column, max_words: int = MAX_PROMPT_WORDS) -> Column:
    """Truncate a transcript to fit a generative model's context window, appending a notice if truncated."""
    return truncate_words(transcript, max_words, TRUNCATION_NOTICE)


@dataclass(frozen=True)
class PromptedModel:
    """Adapter for any generative model. `connect` runs once per task and returns a prompt-to-response function."""

    name: str
    connect: Callable[[], Callable[[str], str]]
    max_words: int = MAX_PROMPT_WORDS
    concurrency: int | None = None

    def describe(self, videos: DataFrame) -> DataFrame:
        """Call the model once per video. A connection error fails the task; other errors fail only that video."""
        connect = self.connect

        def generate_descriptions(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            generate = connect()
            for batch in batches:
                responses = [
                    _generate_answer(generate, video_id, prompt)
                    for video_id, prompt in batch.itertuples(index=False)
                ]
                yield pd.DataFrame(
                    responses, columns=["video_id", "enhanced_description", "error"]
                )

        prompt = F.format_string(
            PROMPT,
            text_or_default(F.col("title")),
            prompt_text(F.col("text"), self.max_words),
        )
        prompts_df = videos.select("video_id", prompt.alias("prompt"))
        repartitioned_df = prompts_df.repartition(
            self.concurrency or task_count(videos.sparkSession), "video_id"
        )
        return repartitioned_df.mapInPandas(
            generate_descriptions,
            "video_id string, enhanced_description string, error string",
        )


@dataclass(frozen=True)
class ExtractiveModel:
    """TF-IDF summariser that needs no external service. It lists top terms and quotes the passages that cover most.

    A term scores high if it is frequent in the video, especially if also in the title, and rare in other videos. IDF
    outweighs term frequency because speech is full of filler words. The transcript is never truncated.
    """

    rarity: DataFrame
    topics: int = 6
    passages: int = 3
    passage_words: int = 24
    name: str = "extractive-tf-idf"

    @classmethod
    def fit(cls, videos: DataFrame) -> ExtractiveModel:
        """Compute each term's inverse document frequency (IDF) across the transcripts."""
        terms_df = videos.select(
            F.explode(F.array_distinct(tokenize_with_accents(F.col("text")))).alias(
                "term"
            )
        )
        idf = F.log((videos.count() + 1) / (F.count("*") + 0.5)).alias("rarity")
        return cls(materialize(terms_df.groupBy("term").agg(idf)))

    def describe(self, videos: DataFrame) -> DataFrame:
        """Build a description of up to three paragraphs: the title, the topics and the quoted passages."""
        chunks = F.regexp_extract_all(
            F.array_join(split_words(F.col("text")), " "),
            F.lit(f"[^ ]++(?: [^ ]++){{0,{self.passage_words - 1}}}+"),
            0,
        )
        topics = F.col("topics")
        paragraphs = [
            null_if_empty(single_line(F.col("title"))),
            F.concat(F.lit("Main topics: "), F.array_join(topics, ", "), F.lit(".")),
            F.concat(
                F.lit("From the video: "),
                F.array_join(self._densest(chunks, topics), " ... "),
            ),
        ]
        return videos.join(self._topics(videos), "video_id", "left").select(
            "video_id",
            F.when(topics.isNotNull(), F.concat_ws("\n\n", *paragraphs)).alias(
                "enhanced_description"
            ),
            F.when(topics.isNull(), "the transcript has no words").alias("error"),
        )

    def _topics(self, videos: DataFrame) -> DataFrame:
        terms_df = videos.select(
            "video_id", tokenize_with_accents(F.col("title")).alias("titled"), "text"
        ).select(
            "video_id",
            "titled",
            F.explode(tokenize_with_accents(F.col("text"))).alias("term"),
        )
        title_boost = F.when(F.array_contains("titled", F.col("term")), 2).otherwise(1)
        term_stats_df = (
            terms_df.groupBy("video_id", "term")
            .agg(F.sum(title_boost).alias("uses"))
            .join(self.rarity, "term")
        )
        top_terms_df = top_per_group(
            term_stats_df,
            ["video_id"],
            [(F.log1p("uses") * F.col("rarity") ** 2).desc(), "term"],
            self.topics,
        )
        ranked_terms = F.sort_array(F.collect_list(F.struct("position", "term")))
        return top_terms_df.groupBy("video_id").agg(
            ranked_terms["term"].alias("topics")
        )

    def _densest(self, chunks: Column, topics: Column) -> Column:
        def score_chunk(chunk: Column, index: Column) -> Column:
            topic_count = F.size(
                F.array_intersect(topics, tokenize_with_accents(chunk))
            )
            return F.struct(
                (-topic_count).alias("rank"),
                F.struct(index.alias("place"), chunk.alias("run")).alias("quote"),
            )

        return F.sort_array(
            F.slice(F.sort_array(F.transform(chunks, score_chunk)), 1, self.passages)[
                "quote"
            ]
        )["run"]


def _generate_answer(
    generate: Callable[[str], str], video_id: str, prompt: str
) -> tuple[str, str | None, str | None]:
    try:
        response = generate(prompt).strip()
    except ConnectionError:
        raise
    except Exception as error:
        return video_id, None, f"{type(error).__name__}: {error}"
    return (
        (video_id, response, None)
        if response
        else (video_id, None, "the model gave no answer")
    )
